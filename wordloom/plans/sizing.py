"""Helpers for measuring DataFrame sizes and reading the session limits that apply to them."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from wordloom.errors import ListTooLongError
from wordloom.plans.lineage import materialize, collect_aggregates

FIELD_BYTES = 8
READ_BYTES_PER_TASK = 32 * 2**20
SIZE_UNITS = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40, "p": 2**50}


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, preferring AQE's initial partition count if set."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by (unskewed) keys ahead of an operation that multiplies the row count.

    The partition count is explicit because Spark would otherwise derive it from the current size.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the broadcast join threshold in bytes; negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * SIZE_UNITS[unit]


def measure_bytes(rows: DataFrame) -> int:
    """Return the total uncompressed size of all rows in bytes.

    The optimiser's estimates are not a substitute: they ignore the fan-out of `explode` and the
    compression ratio of stored tables.
    """
    return collect_aggregates(rows, n_bytes=F.sum(row_bytes(rows))).n_bytes or 0


def row_bytes(rows: DataFrame) -> Column:
    """Return an expression for the uncompressed size of each row in bytes."""
    return _width(F.struct(*rows.columns), rows.schema)


def compact(rows: DataFrame) -> DataFrame:
    """Materialise the DataFrame and reduce its partition count with `coalesce_by_size`."""
    materialized_df = materialize(rows)
    return coalesce_by_size(
        materialized_df, measure_bytes(coalesce_by_size(materialized_df, 0))
    )


def coalesce_by_size(materialized_df: DataFrame, n_bytes: int) -> DataFrame:
    """Coalesce a checkpoint to the partition count needed for its size or the available cores.

    Spark packs small files into shared tasks, but runs one task per checkpoint partition.
    """
    n_cores = materialized_df.sparkSession.sparkContext.defaultParallelism
    return materialized_df.coalesce(max(n_cores, n_bytes // READ_BYTES_PER_TASK + 1))


def validate_list_lengths(
    lengths_df: DataFrame, longest: int, alternative: str
) -> None:
    """Raise `ListTooLongError`, suggesting `alternative`, if a (key, length) row exceeds `longest`.

    Call it before collecting a key's rows into a single value, so that no task receives too many.
    """
    oversized_df = lengths_df.toDF("key", "length").filter(F.col("length") > longest)
    if largest := oversized_df.orderBy(F.desc("length"), "key").first():
        raise ListTooLongError(
            f"the list of {largest.key!r} has {largest.length:,} entries, and one row may hold"
            f" {longest:,}. Nothing is cut short: use {alternative}, or raise `longest` if the"
            " executors have more than 3 GB"
        )


def _width(value: Column, data_type: DataType) -> Column:
    base_size = F.lit(FIELD_BYTES).cast("long")
    if isinstance(data_type, StructType):
        return sum(
            (_width(value[field.name], field.dataType) for field in data_type),
            base_size,
        )
    if isinstance(data_type, ArrayType):
        array_size = F.aggregate(
            value, base_size, lambda acc, x: acc + _width(x, data_type.elementType)
        )
        return F.coalesce(array_size, base_size)
    if isinstance(data_type, (StringType, BinaryType)):
        return F.coalesce(base_size + F.octet_length(value), base_size)
    return base_size
