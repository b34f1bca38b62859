"""Streaming jobs for term lookups against a static index and alerts on saved searches."""

from pyspark.sql import DataFrame, SparkSession

from wordloom.operators.lines import LINE_KEY
from wordloom.operators.search import PreparedSearches
from wordloom.plans.joins import LookupTable, lookup_join
from wordloom.sources.index_store import TERMS_SCHEMA, StoredIndex
from wordloom.sources.load_store import LoadStore, Table
from wordloom.streaming.arrivals import deduplicate_stream
from wordloom.streaming.job import StreamJob

ALERTS_SCHEMA = "search_id bigint, file_id bigint, byte_offset bigint, line string"


class TermAnswers(StreamJob):
    """Term statistics (df, total_tf, max_tf) for each lookup, all 0 if the term is not indexed."""

    source = "term_lookups"

    def __init__(self, spark: SparkSession, path: str, index: StoredIndex):
        results_table = Table(f"lookup_id bigint, {TERMS_SCHEMA}")
        super().__init__(path, LoadStore(spark, path, {"answers": results_table}))
        self._dictionary = LookupTable(index.terms(), ["term"])

    def result(self) -> DataFrame:
        """Return the current lookup results as (lookup_id, term, df, total_tf, max_tf)."""
        return self.store.read("answers")

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(stream_df.select("lookup_id", "term"), ["lookup_id"])

    def _changes(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        term_lookup = self._dictionary
        if not term_lookup.is_small:
            # Filter the dictionary to the batch's terms first to avoid shuffling it on every batch.
            terms_df = batch_df.select("term").distinct()
            term_lookup = LookupTable(
                lookup_join(term_lookup.table, terms_df, ["term"], "semi"), ["term"]
            )
        return {"answers": term_lookup.onto(batch_df, "left").fillna(0)}


class SearchAlerts(StreamJob):
    """Emits one alert for each pair of saved search and matching line."""

    source = "text_lines"

    def __init__(self, spark: SparkSession, path: str, searches_df: DataFrame):
        super().__init__(path, LoadStore(spark, path, {"alerts": Table(ALERTS_SCHEMA)}))
        self._searches = PreparedSearches(searches_df)

    def result(self) -> DataFrame:
        """Return the current alerts as (search_id, file_id, byte_offset, line)."""
        return self.store.read("alerts")

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(stream_df.select(*LINE_KEY, "line"), LINE_KEY)

    def _changes(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        return {"alerts": self._searches.satisfying(batch_df)}
