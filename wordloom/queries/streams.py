"""Queries that backfill each streaming job by replaying the history of its source table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wordloom.jobs.indexing import index_lines
from wordloom.operators.keywords import KeywordLists
from wordloom.operators.lines import deduplicate_lines
from wordloom.queries import bigrams, sql
from wordloom.queries.indexes import INDEX_PARTS
from wordloom.sources.filesystem import create_scratch_folder
from wordloom.sources.tables import read_table
from wordloom.streaming.arrivals import replay_table
from wordloom.streaming.indexes import LineIndex, NamedIndex
from wordloom.streaming.job import StreamJob
from wordloom.streaming.keywords import EditedKeywordIndex, KeywordRanking
from wordloom.streaming.search import SearchAlerts, TermAnswers
from wordloom.streaming.word_statistics import DailyWordCounts, NextWordFrequencies

REPLAY_BATCHES = 3


def stream_bigram_relfreq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update bigram counts and both next-word frequencies as lines arrive."""
    return _run_backfill(spark, data_dir, NextWordFrequencies)


NEXT_WORD_FREQUENCIES_SQL = bigrams.NEXT_WORD_FREQUENCIES_SQL


def stream_line_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the postings of incoming lines to a stored index, ignoring redelivered lines."""
    return _run_backfill(spark, data_dir, LineIndex)


LINE_POSTINGS_SQL = f"SELECT * FROM {sql.LINE_POSTINGS}"


def stream_named_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index named documents from out-of-order blocks, reassigning lines when a header is late."""
    return _run_backfill(spark, data_dir, NamedIndex)


NAMED_POSTINGS_SQL = f"SELECT term, doc_name, tf FROM {sql.NAMED_POSTINGS}"


def stream_keyword_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the ranking of each keyword list as dump shards arrive."""
    keyword_lists = KeywordLists(read_table(spark, data_dir, "keyword_lists"))
    return _run_backfill(spark, data_dir, KeywordRanking, keyword_lists)


DUMP_RANKING_SQL = f"""
SELECT list_name, keyword, n_articles,
       row_number() OVER (PARTITION BY list_name ORDER BY n_articles DESC, pos DESC) AS rank
FROM (SELECT list_name, keyword, pos, count(piece) AS n_articles
      FROM {sql.KEYWORDS} LEFT JOIN {sql.explode_distinct_tokens(sql.PARSED_DUMPS)} ON piece = keyword
      GROUP BY ALL)"""


def stream_daily_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per event-time day as lines arrive, quarantining late and undated lines."""
    return _run_backfill(spark, data_dir, DailyWordCounts)


DAILY_WORD_COUNTS_SQL = f"""
SELECT {sql.utc_date("written_at")} AS written_day, term, count(*) AS n
FROM {sql.LINE_WORDS} WHERE epoch_us(loaded_at) - epoch_us(written_at) <= 3600000000
GROUP BY ALL"""


def stream_term_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the line index, then serve a stream of term lookups from it, each exactly once."""
    lines = deduplicate_lines(read_table(spark, data_dir, "text_lines"))
    index = index_lines(
        lines, f"{create_scratch_folder(spark, 'line-index')}/index", INDEX_PARTS
    )
    return _run_backfill(spark, data_dir, TermAnswers, index)


TERM_ANSWERS_SQL = f"""
SELECT lookup_id, term, coalesce(df, 0) AS df, coalesce(total_tf, 0) AS total_tf,
       coalesce(max_tf, 0) AS max_tf
FROM (SELECT DISTINCT lookup_id, term FROM term_lookups)
LEFT JOIN (SELECT term, df, sum(tf)::BIGINT AS total_tf, max(tf) AS max_tf
           FROM {sql.LINE_POSTINGS} GROUP BY ALL) USING (term)"""


def stream_keyword_index_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a stream of article edits to the keyword index and its counts."""
    keyword_lists = KeywordLists(read_table(spark, data_dir, "keyword_lists"))
    snapshot = read_table(spark, data_dir, "articles")
    return _run_backfill(spark, data_dir, EditedKeywordIndex, keyword_lists, snapshot)


EDITED_MENTION_COUNTS_SQL = f"""
SELECT list_name, keyword, coalesce(before.n, 0) AS n_before, coalesce(after.n, 0) AS n_articles
FROM {sql.KEYWORDS}
LEFT JOIN (SELECT piece, count(*) AS n FROM {sql.explode_distinct_tokens("articles")} GROUP BY ALL) before
    ON before.piece = keyword
LEFT JOIN (SELECT piece, count(*) AS n FROM {sql.explode_distinct_tokens(sql.EDITED_ARTICLES)} GROUP BY ALL) after
    ON after.piece = keyword"""


def stream_saved_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever an incoming line matches a saved search."""
    return _run_backfill(
        spark, data_dir, SearchAlerts, read_table(spark, data_dir, "saved_searches")
    )


SEARCH_ALERTS_SQL = f"""
SELECT search_id, file_id, byte_offset, line
FROM (SELECT *, {sql.tokenize("line")} AS held FROM {sql.DISTINCT_LINES})
JOIN {sql.SEARCHES} ON list_has_all(held, wanted) AND NOT list_has_any(held, unwanted)"""


def _run_backfill(
    spark: SparkSession, data_dir: str, job_factory: Callable[..., StreamJob], *job_args
) -> DataFrame:
    scratch_dir = create_scratch_folder(spark, "stream")
    job = job_factory(spark, f"{scratch_dir}/job", *job_args)
    job.catch_up(
        replay_table(
            spark, data_dir, job.source, f"{scratch_dir}/inbox", REPLAY_BATCHES
        )
    )
    return job.result()
