"""A stored table of bigram counts that is updated incrementally, without recounting old text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.errors import BatchConflictError
from wordloom.functions.calendar import utc_day, utc_week
from wordloom.operators.bigrams import extract_bigrams
from wordloom.plans.lineage import materialize
from wordloom.sources.filesystem import as_table
from wordloom.sources.load_store import LoadStore, Table

PAIR_SCHEMA = "w1 string, w2 string, n bigint, first_day date, last_day date"
BATCH_CHECKSUM_SCHEMA = "name string, n_rows bigint, checksum decimal(38)"


class PairCountTable:
    """Word pair counts, with the first and last UTC date on which each pair was loaded.

    Merges are idempotent: a replayed batch is skipped if its rows are unchanged, and raises
    `BatchConflictError` if they differ.
    """

    def __init__(self, spark: SparkSession, path: str):
        tables = {
            "pairs": Table(PAIR_SCHEMA, merge=_merge_pair_counts),
            "receipts": Table(BATCH_CHECKSUM_SCHEMA),
        }
        self.store = LoadStore(spark, path, tables)

    def merge_load(self, batch_name: str, lines: DataFrame) -> bool:
        """Merge the pair counts of one batch of lines, and return whether the batch was new."""
        checksum = self._checked(
            _compute_batch_checksums(lines).withColumn("name", F.lit(batch_name))
        )
        return self._merge(batch_name, _count_pairs(lines), checksum)

    def merge_weeks(self, lines: DataFrame) -> None:
        """Backfill lines as one batch per UTC week, skipping weeks that are already merged.

        All new weeks are counted in one pass over the text, and then merged one by one. Pass
        only complete weeks, since each week can be merged only once.
        """
        week = F.col("name")
        weekly_lines = lines.withColumn(
            "name", F.concat(F.lit("week-"), utc_week("loaded_at"))
        )
        checksums = self._checked(_compute_batch_checksums(weekly_lines, "name"))
        new_lines = weekly_lines.filter(~week.isin(self.store.applied_loads()))
        counts = as_table(
            _count_pairs(new_lines, "name"), "weekly-pairs", partition_by=["name"]
        )
        for (batch_name,) in sorted(checksums.select(week).collect()):
            self._merge(
                batch_name,
                counts.filter(week == batch_name),
                checksums.filter(week == batch_name),
            )

    def counts(self) -> DataFrame:
        """Return (w1, w2, n, first_day, last_day), aggregated over all merged batches."""
        return self.store.read("pairs")

    def _checked(self, checksums: DataFrame) -> DataFrame:
        stored = self.store.read("receipts")
        checksums = materialize(checksums.select(*stored.columns))
        if conflict := checksums.join(stored, "name", "semi").subtract(stored).first():
            raise BatchConflictError(
                f"{conflict.name} was merged before, with other rows"
            )
        return checksums

    def _merge(self, batch_name: str, counts: DataFrame, checksum: DataFrame) -> bool:
        return self.store.apply(
            batch_name, lambda: {"pairs": counts, "receipts": checksum}
        )


def _compute_batch_checksums(lines: DataFrame, *by: str) -> DataFrame:
    """Compute the row count and an order-independent checksum for each group."""
    row_hash = F.xxhash64("line", "loaded_at").cast("decimal(28)")
    return lines.groupBy(*by).agg(
        F.count("*").alias("n_rows"), F.sum(row_hash).alias("checksum")
    )


def _count_pairs(lines: DataFrame, *by: str) -> DataFrame:
    load_date = utc_day("loaded_at")
    dated_lines = lines.withColumns(
        {"n": F.lit(1), "first_day": load_date, "last_day": load_date}
    )
    return _merge_pair_counts(
        extract_bigrams(dated_lines, [*by, "n", "first_day", "last_day"]), *by
    )


def _merge_pair_counts(pairs: DataFrame, *by: str) -> DataFrame:
    return pairs.groupBy(*by, "w1", "w2").agg(
        F.sum("n").alias("n"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )
