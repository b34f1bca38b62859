"""Integrity checks for incoming files, run before counting or indexing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wordloom.sources.file_checks import check_files, raise_if_corrupt
from wordloom.sources.file_lists import FileList
from wordloom.sources.filesystem import publishing


def verify_files(
    spark: SparkSession,
    input_paths: str | Sequence[str],
    output_path: str,
    strict: bool = False,
    previous_report_path: str | None = None,
) -> DataFrame:
    """Check that every file fully decodes, and write a report of valid and corrupt files.

    Returns the written report, which has the schema of `check_files`. If `strict`, corrupt files
    raise an error naming them, and nothing is published. Files marked valid in the report at
    `previous_report_path` are not reread unless they have changed, but still appear in the new one.
    """
    files = FileList(spark, input_paths)
    with publishing(spark, output_path) as staging_path:
        report = check_files(files, previous_report_path)
        report.write.parquet(staging_path)
        reader = spark.read.schema(report.schema)
        if strict:
            raise_if_corrupt(reader.parquet(staging_path))
    return reader.parquet(output_path)
