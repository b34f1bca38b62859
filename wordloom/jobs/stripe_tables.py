"""Aggregate input stripes into a stored table that supports point lookups by word."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from wordloom.errors import InvalidStoreError
from wordloom.jobs.arguments import validate_job_args
from wordloom.operators.stripes import merge_in_blocks
from wordloom.sources.filesystem import as_table
from wordloom.sources.sorted_parts import SortedParts


def merge_stripe_tables(
    spark: SparkSession,
    parts: int,
    input_path: str,
    output_path: str,
    value_field: str = "n",
    base_path: str | None = None,
) -> SortedParts:
    """Sum `value_field` over Parquet rows of (w1, stripe), and store the totals sorted by word.

    Output rows are the blocks produced by `merge_in_blocks`, so a stripe may be of any length.
    `base_path` is an earlier output of this job to include in the totals; it is not modified.
    """
    validate_job_args(spark, parts, input_path, output_path)
    stripes = _select_stripes(spark.read.parquet(input_path), value_field, input_path)
    if base_path:
        stripes = stripes.union(
            _select_stripes(
                SortedParts(spark, base_path).rows(), value_field, base_path
            )
        )
    blocks = as_table(merge_in_blocks(stripes, value_field), "stripe-blocks")
    return SortedParts.write(blocks, output_path, parts, "w1", ["block_no"])


def _select_stripes(df: DataFrame, value_field: str, path: str) -> DataFrame:
    match {field.name: field.dataType for field in df.schema}:
        case {"w1": _, "stripe": ArrayType(elementType=StructType(names=fields))}:
            if {"w2", value_field} <= set(fields):
                entries = F.transform(
                    "stripe",
                    lambda entry: F.struct(
                        *(entry[f].alias(f) for f in ("w2", value_field))
                    ),
                )
                return df.select("w1", entries.alias("stripe"))
    raise InvalidStoreError(
        f"{path} holds no rows (w1, stripe) with entries (w2, {value_field})"
    )
