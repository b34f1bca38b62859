"""Base class and shared configuration for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wordloom.errors import InvalidStoreError
from wordloom.plans.lineage import materialize
from wordloom.sources.filesystem import exists
from wordloom.sources.load_store import LoadStore

# Use RocksDB because tracking every key would outgrow Spark's default on-heap state store.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Base class for jobs that commit each micro-batch of `source` rows to a store as one load.

    After a restart, Spark replays an unfinished batch with the same batch ID. The store tracks
    the IDs it has committed, so every batch is applied exactly once.
    """

    source: str

    def __init__(self, path: str, store: LoadStore):
        self.path = path
        self.store = store

    def start(self, stream_df: DataFrame, every: str = "1 minute") -> StreamingQuery:
        """Start and return a query that updates the result at the `every` interval until stopped."""
        return self._start(stream_df, processingTime=every)

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all currently available input, then stop."""
        self._start(stream_df, availableNow=True).awaitTermination()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last committed batch. Safe to read while the job runs."""

    @abstractmethod
    def _changes(self, batch_df: DataFrame) -> Mapping[str, DataFrame]:
        """Return the rows to write for a micro-batch, keyed by table name."""

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply stream-level transformations, which may keep state across micro-batches."""
        return stream_df

    def _start(self, stream_df: DataFrame, **trigger_options) -> StreamingQuery:
        checkpoint_path = f"{self.path}/_checkpoint"
        if "batch-0" in self.store.applied_loads() and not exists(
            self.store.spark, checkpoint_path
        ):
            # Batch IDs would restart at 0, and the store would skip new batches as already applied.
            raise InvalidStoreError(
                f"{self.path} holds results but has lost its checkpoint"
            )
        prepared_df = self._prepare(stream_df)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Materialize so that state is updated exactly once, even if the store skips this batch.
            input_df = batch_df if prepared_df is stream_df else materialize(batch_df)
            self.store.apply(f"batch-{batch_id}", lambda: self._changes(input_df))

        writer = prepared_df.writeStream.foreachBatch(process_batch).trigger(
            **trigger_options
        )
        with _temporary_defaults(stream_df.sparkSession, ROCKSDB_STATE_SETTINGS):
            return writer.start(checkpointLocation=checkpoint_path)


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily set any missing session configs. A streaming query copies them when it starts."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
