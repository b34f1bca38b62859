"""Reliable checkpointing of intermediate results, so that they survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Row, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as the cluster names it in spark.checkpoint.dir.

    Only a session in local mode may leave it unset; it then gets a folder until Python exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="wordloom-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared checkpoint directory.

    Use it for expensive results that are read more than once, and to truncate lineage in loops.
    """
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete each action's shuffle files when it finishes instead of at a later garbage collection.

    A DataFrame built inside this context and executed twice would find its shuffle files missing
    and trigger stage retries, so build DataFrames returned to the caller after the context exits.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, True)
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, previous_value)


def collect_aggregates(rows: DataFrame, **aggregates: Column) -> Row:
    """Compute global aggregates and return them as a single row."""
    return rows.agg(*named(aggregates)).collect()[0]


def named(columns: dict[str, Column]) -> list[Column]:
    """Return the columns of a mapping, each aliased to its key."""
    return [column.alias(name) for name, column in columns.items()]
