"""Joins between a large, skewed table and a smaller one whose size is not known in advance.

The smaller side is measured and broadcast if it is within spark.sql.autoBroadcastJoinThreshold.
Otherwise both sides are shuffled, and the hot keys of the large side are salted.

Joins without skew need none of this. Where they use the "merge" hint, it prevents Spark from
broadcasting a table of words based on a size estimate derived from the compressed text.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.plans.lineage import materialize, named, collect_aggregates
from wordloom.plans.sizing import (
    get_broadcast_threshold,
    coalesce_by_size,
    measure_bytes,
    row_bytes,
    get_shuffle_partitions,
)

# Hot keys are split into shards of 1/SHARDS_PER_TASK of the average task load, so that tasks stay
# balanced even when several shards hash to the same partition.
SHARDS_PER_TASK = 4
# Use a shuffle hash join up to this many build-side bytes per task to avoid sorting the large side.
HASH_JOIN_BYTES_PER_TASK = 32 * 2**20
# Target partition size for iterative joins, which incur per-task overhead on every iteration.
LOOP_BYTES_PER_TASK = 8 * 2**20
# Fraction of rows sampled to detect hot keys. It affects partitioning only, never the join result.
SAMPLE_FRACTION = 0.01
# The hottest keys are selected from log-scale frequency buckets, which avoids sorting them.
LEVELS_PER_DOUBLING = 4


class LookupTable:
    """A table that is materialised and measured once, then joined to any number of larger tables.

    `load` optionally names a column holding each key's row count in the larger table, or an
    upper bound on it. Providing it skips the sampling pass.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str], load: str | None = None):
        materialized_df = materialize(table)
        self.keys = list(keys)
        self.load = load
        self.n_bytes = measure_bytes(materialized_df)
        self.table = coalesce_by_size(materialized_df, self.n_bytes)
        self.is_small = self.n_bytes <= get_broadcast_threshold(table.sparkSession)

    def onto(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Return the result of `rows.join(table, keys, how)` for an inner, left, semi or anti join."""
        if self.is_small:
            return rows.join(F.broadcast(self.table), self.keys, how)
        if self.load:
            key_counts_df = self.table.select(
                _route(self.keys), F.col(self.load).alias("_load")
            )
        else:
            key_counts_df = _estimate_key_loads(rows, self.keys)
        salting = _Salting(key_counts_df, self.keys)
        return salting.join(salting.scatter(rows), self.table, self.n_bytes, how)

    def onto_even(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join like `onto`, but skip sampling and salting. Use it for unskewed keys, such as IDs."""
        table = (
            F.broadcast(self.table)
            if self.is_small
            else hint_shuffle_join(self.table, self.n_bytes)
        )
        return rows.join(table, self.keys, how)

    def onto_stored(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Run an inner or left join like `onto`, for rows that are cheap to scan twice.

        The table must have one row per key. The hottest keys are broadcast up to the threshold, and
        only rows with the remaining keys are shuffled. When keys are words, few such rows remain.
        """
        threshold = get_broadcast_threshold(rows.sparkSession)
        if self.is_small or threshold <= 0:
            return self.onto(rows, how)
        hot_lookup_df = self._busiest(rows, threshold)
        remaining_df = rows.join(
            F.broadcast(hot_lookup_df.select(self.keys)), self.keys, "anti"
        )
        return rows.join(F.broadcast(hot_lookup_df), self.keys).unionByName(
            self.onto(remaining_df, how)
        )

    def _busiest(self, rows: DataFrame, budget_bytes: int) -> DataFrame:
        """Return the lookup rows with the most frequent keys that fit within `budget_bytes`."""
        if self.load:
            with_counts_df = self.table.withColumn("_load", F.col(self.load))
        else:
            hashed_df = self.table.select("*", _route(self.keys))
            with_counts_df = hashed_df.join(
                _estimate_key_loads(rows, self.keys).hint("merge"), "_route"
            )
        bucket = F.floor(LEVELS_PER_DOUBLING * F.log2(F.col("_load") + 1))
        selected_buckets = []
        sizes_df = (
            with_counts_df.filter(bucket.isNotNull())
            .groupBy(bucket)
            .agg(F.sum(row_bytes(self.table)))
        )
        for bucket_id, n_bytes in sorted(sizes_df.collect(), reverse=True):
            if (budget_bytes := budget_bytes - n_bytes) >= 0:
                selected_buckets.append(bucket_id)
        return materialize(
            with_counts_df.filter(bucket.isin(selected_buckets)).select(
                self.table.columns
            )
        )


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    load: str | None = None,
) -> DataFrame:
    """Run a one-off join of `rows` with `table`; see `LookupTable`."""
    return LookupTable(table, keys, load).onto(rows, how)


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add per-group aggregates to every row, grouping by the (non-null) keys.

    This replaces a window partitioned by the keys. It scans `rows` twice, so the input should be
    stored or materialised.
    """
    totals_df = rows.groupBy(*keys).agg(F.count("*").alias("_rows"), *named(aggregates))
    return lookup_join(rows, totals_df, keys, load="_rows").drop("_rows")


@contextmanager
def repeated_join(
    rows: DataFrame, keys: Sequence[str], table_bytes: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Prepare `rows` to be joined with a new table on every iteration of a loop.

    `table_bytes` must be an upper bound on the size of each table. Yields a function that joins
    one table to the rows, which are cached and shuffled at most once for the whole loop.
    """
    spark = rows.sparkSession
    salting = None
    if table_bytes > get_broadcast_threshold(spark):
        salting = _Salting(_estimate_key_loads(rows, keys), keys)
        n_partitions_by_size = (
            measure_bytes(rows) + table_bytes
        ) // LOOP_BYTES_PER_TASK + 1
        n_cores = spark.sparkContext.defaultParallelism
        n_partitions = min(
            get_shuffle_partitions(spark), max(n_partitions_by_size, n_cores)
        )
        rows = salting.scatter(rows).repartition(n_partitions, *keys, "_salt")
    cached_df = rows.persist(StorageLevel.MEMORY_AND_DISK)

    def join(table: DataFrame) -> DataFrame:
        if salting is None:
            return cached_df.join(F.broadcast(table), list(keys))
        return salting.join(cached_df, table, table_bytes, "inner")

    try:
        yield join
    finally:
        cached_df.unpersist()


def hint_shuffle_join(table: DataFrame, n_bytes: int) -> DataFrame:
    """Hint a shuffle hash join if the table's partitions fit in memory, else a sort-merge join."""
    fits_in_memory = n_bytes <= HASH_JOIN_BYTES_PER_TASK * get_shuffle_partitions(
        table.sparkSession
    )
    return table.hint("shuffle_hash" if fits_in_memory else "merge")


class _Salting:
    """Salts each hot key across a number of shards proportional to its row count.

    A key is hot if it has more than 1/K of the rows, where K is SHARDS_PER_TASK times the number
    of shuffle partitions. Fewer than K keys can be hot and each is identified by an 8-byte hash,
    so the broadcast list of hot keys does not grow with the data.
    """

    def __init__(self, key_counts_df: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        n_partitions = get_shuffle_partitions(key_counts_df.sparkSession)
        total_rows = collect_aggregates(key_counts_df, total=F.sum("_load")).total or 0
        rows_per_shard = max(total_rows / (SHARDS_PER_TASK * n_partitions), 1.0)
        self.heavy = materialize(
            key_counts_df.filter(F.col("_load") > rows_per_shard)
            .groupBy("_route")
            .agg(F.ceil(F.max("_load") / rows_per_shard).cast("int").alias("_shards"))
        )

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Add a salt derived only from each row's values, so task retries are deterministic."""
        # Spark cannot hash map columns, so cast them to strings.
        hash_cols = [
            F.col(c).cast("string") if "map<" in dtype else c
            for c, dtype in rows.dtypes
        ]
        return self._salted(rows, lambda n_shards: F.pmod(F.hash(*hash_cols), n_shards))

    def join(
        self, salted_df: DataFrame, table: DataFrame, n_bytes: int, how: str
    ) -> DataFrame:
        """Join salted rows with a table, replicating each table row for every salt of its key."""
        replicated_df = self._salted(
            table, lambda n_shards: F.explode(F.sequence(F.lit(0), n_shards - 1))
        )
        return salted_df.join(
            hint_shuffle_join(replicated_df, n_bytes), [*self.keys, "_salt"], how
        ).drop("_salt")

    def _salted(
        self, rows: DataFrame, salt_fn: Callable[[Column], Column]
    ) -> DataFrame:
        with_shards_df = rows.select("*", _route(self.keys)).join(
            F.broadcast(self.heavy), "_route", "left"
        )
        return with_shards_df.select(
            *rows.columns, salt_fn(F.coalesce("_shards", F.lit(1))).alias("_salt")
        )


def _route(keys: Sequence[str]) -> Column:
    return F.xxhash64(*keys).alias("_route")


def _estimate_key_loads(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    sample_df = rows.sample(SAMPLE_FRACTION, seed=0)
    return materialize(sample_df.groupBy(_route(keys)).agg(F.count("*").alias("_load")))
