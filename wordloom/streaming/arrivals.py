"""Streaming sources for directories of incoming Parquet files."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.errors import require_positive
from wordloom.sources.filesystem import publishing, get_stored_size
from wordloom.sources.tables import SCHEMAS, read_table, get_table_path

FILES_PER_BATCH = 1000
REPLAY_FILE_BYTES = 128 * 2**20
MIN_REPLAY_FILE_BYTES = 256 * 2**10


def read_input_stream(
    spark: SparkSession,
    input_dir: str,
    table: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read the files arriving in `input_dir` as a stream with the declared schema of `table`."""
    require_positive("files_per_batch", files_per_batch)
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(input_dir)


def deduplicate_stream(stream_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by key over its entire history, with no watermark.

    Spark's state store retains every key. The shuffle that feeds it has no map-side combine, so
    each task first deduplicates its own batches to keep a hot key from overloading a single task.
    """
    key_cols = list(key)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key_cols)).append_column(
                "row", [np.arange(len(batch))]
            )
            first_rows = indexed_keys.group_by(key_cols, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_rows["row_min"].combine_chunks())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        key_cols
    )


def replay_table(
    spark: SparkSession, corpus_dir: str, table: str, input_dir: str, n_batches: int
) -> DataFrame:
    """Write a table to `input_dir`, range-partitioned by `loaded_at`, and return it as a stream.

    Used to backfill a new streaming job. There are at least `n_batches` micro-batches, and more
    if a batch would otherwise exceed FILES_PER_BATCH files.
    """
    require_positive("n_batches", n_batches)
    batch_bytes = (
        get_stored_size(spark, get_table_path(corpus_dir, table)).n_bytes / n_batches
    )
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(batch_bytes / MIN_REPLAY_FILE_BYTES),
    )
    files_per_batch = max(1, parallelism, math.ceil(batch_bytes / REPLAY_FILE_BYTES))
    source_df = read_table(spark, corpus_dir, table)
    partitioned_df = source_df.repartitionByRange(
        files_per_batch * n_batches, "loaded_at", F.xxhash64(*source_df.columns)
    )
    with publishing(spark, input_dir) as staging_dir:
        partitioned_df.write.parquet(staging_dir)
    return read_input_stream(
        spark, input_dir, table, min(files_per_batch, FILES_PER_BATCH)
    )
