"""Jobs that write daily index segments of named documents and merge them into one index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.calendar import utc_day
from wordloom.jobs.arguments import validate_job_args
from wordloom.operators.postings import build_multi_line_postings
from wordloom.operators.sections import STANDARD_HEADERS, HeaderFormat, assign_sections
from wordloom.plans.joins import lookup_join
from wordloom.sources.filesystem import publishing, require_complete
from wordloom.sources.index_store import StoredIndex

SEGMENT_SCHEMA = "term string, doc_name string, tf bigint, n_lines bigint, segment date"


def write_daily_segments(
    lines: DataFrame, path: str, headers: HeaderFormat = STANDARD_HEADERS
) -> None:
    """Write one index per UTC day, as the partition `segment=<day>`, in one pass over the lines.

    Each file is assigned in full to the day on which its last line was loaded.
    """
    file_dates = lines.groupBy("file_id").agg(
        utc_day(F.max("loaded_at")).alias("segment"), F.count("*").alias("n_rows")
    )
    doc_lines = assign_sections(lines.drop("loaded_at"), headers)
    dated_lines = lookup_join(doc_lines, file_dates, ["file_id"], load="n_rows")
    sort_cols = ["segment", "term", "doc_name"]
    segments = build_multi_line_postings(
        dated_lines, ["segment", "doc_name"]
    ).repartitionByRange(*sort_cols)
    with publishing(lines.sparkSession, path) as staging_path:
        segments.sortWithinPartitions(*sort_cols).write.partitionBy("segment").parquet(
            staging_path
        )


def merge_segments(
    spark: SparkSession, parts: int, input_path: str, output_path: str
) -> StoredIndex:
    """Merge stored segments into one index, summing counts for documents in multiple segments.

    The merge neither modifies the segments nor reads its own output, so retrying after an
    interruption does not double-count.
    """
    validate_job_args(spark, parts, input_path, output_path)
    require_complete(spark, input_path)
    merged = (
        spark.read.schema(SEGMENT_SCHEMA)
        .parquet(input_path)
        .groupBy("term", "doc_name")
        .agg(
            F.sum("tf").alias("tf"),
            F.sum("n_lines").alias("n_lines"),
            F.count("*").alias("n_segments"),
        )
    )
    return StoredIndex.write(merged, output_path, parts, ["doc_name"])
