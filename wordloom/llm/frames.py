"""Helpers for adding columns to a caller's DataFrame without name collisions, in bounded batches."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wordloom.plans.lineage import named

PASSTHROUGH_COLUMN = "carried"
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20


def nest_columns(
    rows: DataFrame, columns: Sequence[str] = ("*",), **temp_columns: Column
) -> DataFrame:
    """Nest `columns` in one struct so that they cannot collide with the added temporary columns."""
    return rows.select(
        F.struct(*columns).alias(PASSTHROUGH_COLUMN), *named(temp_columns)
    )


def carried(name: str) -> Column:
    """Return one of the passthrough columns nested by `nest_columns`."""
    return F.col(PASSTHROUGH_COLUMN)[name]


def unnest_columns(rows: DataFrame, **new_columns: Column) -> DataFrame:
    """Restore the columns nested by `nest_columns` and append new ones, replacing any of the same name."""
    passthrough_names = [
        name
        for name in rows.schema[PASSTHROUGH_COLUMN].dataType.names
        if name.lower() not in new_columns
    ]
    return rows.select(
        *[carried(name).alias(name) for name in passthrough_names], *named(new_columns)
    )


def with_arrow_columns(
    rows: DataFrame, compute: Callable[..., tuple], output_ddl: str, *inputs: Column
) -> DataFrame:
    """Add the columns declared in `output_ddl` by applying `compute` to Arrow batches of the inputs.

    `compute` takes one array per input and returns one sequence per output column.
    """
    limit_arrow_batch_size(rows.sparkSession)
    schema = StructType.fromDDL(output_ddl)
    fields = list(to_arrow_type(schema))

    def process_batch(*arrays: pa.Array) -> pa.Array:
        results = [
            pa.array(values, f.type) for values, f in zip(compute(*arrays), fields)
        ]
        return pa.StructArray.from_arrays(results, fields=fields)

    # Mark the UDF as nondeterministic so Spark does not re-evaluate it for a filter on its result.
    computed = F.arrow_udf(process_batch, schema).asNondeterministic()(*inputs)
    new_columns = {name: F.col("computed")[name] for name in schema.names}
    return unnest_columns(nest_columns(rows, computed=computed), **new_columns)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at BATCH_BYTES, unless the session already configures a size.

    A task buffers its batch off-heap, and the buffer outlives the task until the next full garbage
    collection. With Spark's default size, tasks on long texts accumulate gigabytes of such buffers.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def text_bytes(text: Column | str) -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")
