"""Argument validation that every file-to-file job runs before reading any data."""

from pyspark.sql import SparkSession

from wordloom.errors import require_positive
from wordloom.sources.filesystem import require_absent, require_input


def validate_job_args(
    spark: SparkSession, n_partitions: int, input_path: str, output_path: str
) -> None:
    """Raise if the partition count is invalid, the input is missing or the output exists."""
    require_positive("parts", n_partitions)
    require_input(spark, input_path)
    require_absent(spark, output_path)
