"""Streaming jobs that maintain word and bigram counts from text lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.calendar import utc_day
from wordloom.operators.bigrams import compute_next_word_frequencies, count_transitions
from wordloom.operators.vocabulary import count_words
from wordloom.sources.load_store import LoadStore, Table, sum_by_key
from wordloom.sources.tables import SCHEMAS
from wordloom.streaming.job import StreamJob

MICROS_PER_MINUTE = 60_000_000


class NextWordFrequencies(StreamJob):
    """Cumulative bigram counts and both next-word frequency measures.

    Only counts are stored. A new line changes the relative frequencies of all bigrams starting
    with its words, so frequencies are computed on read and each batch writes only its own bigrams.
    """

    source = "text_lines"

    def __init__(self, spark: SparkSession, path: str):
        transitions_table = Table(
            "w1 string, w2 string, n bigint", merge=sum_by_key(["w1", "w2"], "n")
        )
        super().__init__(
            path, LoadStore(spark, path, {"transitions": transitions_table})
        )

    def result(self) -> DataFrame:
        """Return the current bigram statistics as (w1, w2, n, by_occurrences, by_successors)."""
        return compute_next_word_frequencies(self.store.read("transitions"))

    def _changes(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        return {"transitions": count_transitions(batch_df)}


class DailyWordCounts(StreamJob):
    """Word counts per UTC date of `written_at`. Undated and late rows are quarantined.

    Lateness is based on each row's `loaded_at` and `written_at` rather than a watermark, so the
    result does not depend on the order in which files are processed.
    """

    source = "text_lines"

    def __init__(self, spark: SparkSession, path: str, allowed_delay_minutes: int = 60):
        counts_table = Table(
            "written_day date, term string, n bigint",
            merge=sum_by_key(["written_day", "term"], "n"),
            sort_by=["term"],
            partition_by=["written_day"],
        )
        quarantine_table = Table(f"{SCHEMAS[self.source]}, reason string")
        super().__init__(
            path,
            LoadStore(
                spark, path, {"counts": counts_table, "set_aside": quarantine_table}
            ),
        )
        self._allowed_delay = allowed_delay_minutes * MICROS_PER_MINUTE

    def result(self) -> DataFrame:
        """Return the current daily word counts as (written_day, term, n)."""
        return self.store.read("counts")

    def set_aside(self) -> DataFrame:
        """Return the rows excluded from the counts, with a `reason` of "late" or "undated"."""
        return self.store.read("set_aside")

    def _changes(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        delay_micros = F.unix_micros("loaded_at") - F.unix_micros("written_at")
        reason = F.when(delay_micros.isNull(), "undated").when(
            delay_micros > self._allowed_delay, "late"
        )
        on_time_df = batch_df.filter(reason.isNull()).withColumn(
            "written_day", utc_day("written_at")
        )
        return {
            "counts": count_words(on_time_df, ["written_day"]),
            "set_aside": batch_df.filter(reason.isNotNull()).withColumn(
                "reason", reason
            ),
        }
