"""Streaming jobs that maintain keyword rankings and indexes from new articles and edits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.jobs.editable_index import EditableIndex
from wordloom.operators.dumps import OK, STANDARD_ENVELOPE, Envelope, parse_dump_lines
from wordloom.operators.keywords import (
    KEYWORD_KEY,
    KeywordLists,
    count_articles_by_keyword,
)
from wordloom.sources.load_store import LoadStore, Table, sum_by_key
from wordloom.streaming.job import StreamJob

RANKING_SCHEMA = "list_name string, keyword string, n_articles bigint, rank bigint"
REJECTED_LINES_SCHEMA = "shard_id bigint, line_no bigint, status string, line string"


class KeywordRanking(StreamJob):
    """Cumulative ranking of each keyword list over dump lines, overwritten after each batch."""

    source = "dump_lines"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keyword_lists: KeywordLists,
        envelope: Envelope = STANDARD_ENVELOPE,
    ):
        tables = {
            "ranking": Table(RANKING_SCHEMA, replaced=True),
            "quarantine": Table(REJECTED_LINES_SCHEMA),
        }
        super().__init__(path, LoadStore(spark, path, tables))
        self._lists = keyword_lists
        self._envelope = envelope

    def result(self) -> DataFrame:
        """Return (list_name, keyword, n_articles, rank). All counts are 0 before the first batch."""
        ranking_df = self.store.read("ranking")
        if self.store.applied_loads():
            return ranking_df
        return self._lists.rank_all(ranking_df.drop("rank"))

    def quarantine(self) -> DataFrame:
        """Return the lines that could not be parsed as an article, with their `status`."""
        return self.store.read("quarantine")

    def _changes(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        parsed_df = parse_dump_lines(batch_df, self._envelope)
        counts_df = count_articles_by_keyword(
            self._lists.match(parsed_df, ["shard_id", "line_no"])
        )
        previous_counts_df = self.store.read("ranking").drop("rank")
        totals_df = sum_by_key(KEYWORD_KEY, "n_articles")(
            counts_df.unionByName(previous_counts_df)
        )
        return {
            "ranking": self._lists.rank_all(totals_df),
            "quarantine": parsed_df.filter(F.col("status") != OK),
        }


class EditedKeywordIndex(StreamJob):
    """Index from keyword to article IDs, built from a snapshot and updated by a stream of edits."""

    source = "article_edits"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keyword_lists: KeywordLists,
        snapshot: DataFrame,
    ):
        self.index = EditableIndex(
            spark,
            path,
            entries_of=lambda articles_df: keyword_lists.match(
                articles_df, ["article_id"]
            ),
            schema="list_name string, keyword string, article_id bigint",
            sort_by="keyword",
        )
        super().__init__(path, self.index.edits)
        self.index.index_snapshot(snapshot)
        self._lists = keyword_lists

    def result(self) -> DataFrame:
        """Return each keyword's snapshot (`n_before`) and current (`n_articles`) article counts."""
        baseline_df = count_articles_by_keyword(self.index.snapshot_entries())
        baseline_df = baseline_df.withColumnRenamed("n_articles", "n_before")
        counts_df = baseline_df.join(
            count_articles_by_keyword(self.index.entries()), list(KEYWORD_KEY), "full"
        )
        return self._lists.with_zeros(counts_df).drop("pos")

    def _changes(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        return self.index.changes(batch_df)
