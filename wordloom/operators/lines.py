"""Operations on line-level DataFrames, the input to all word statistics and the line index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.functions.text import lines_of, words

LINE_KEY = ("file_id", "byte_offset")


def split_into_lines(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Explode a multi-line text column into one row per `line`, with a 1-based `line_no`."""
    lines = df.select(
        "*", F.posexplode(lines_of(text_col)).alias("line_no", "line")
    ).drop(text_col)
    return lines.withColumn("line_no", F.col("line_no") + 1)


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Drop redelivered lines, keeping one row per (file_id, byte_offset)."""
    return lines.dropDuplicates(list(LINE_KEY))


def tokenize(lines: DataFrame) -> DataFrame:
    """Replace the `line` column with a `words` array."""
    return lines.withColumn("words", words("line")).drop("line")
