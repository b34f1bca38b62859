"""Word-level queries: counts, frequency ranks, and per-corpus distinctive words and statistics."""

from pyspark.sql import DataFrame, SparkSession

from wordloom.operators import vocabulary
from wordloom.queries import sql
from wordloom.sources.tables import read_text_table


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of every word."""
    return vocabulary.count_words(read_text_table(spark, data_dir, "text_lines"))


WORD_COUNTS_SQL = f"SELECT * FROM {sql.WORD_COUNTS}"


def word_frequency_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank words by frequency, with the cumulative share of the text covered at each rank."""
    return vocabulary.rank_by_frequency(word_counts(spark, data_dir))


FREQUENCY_RANKS_SQL = f"""
SELECT term, n, row_number() OVER falling AS rank, sum(n) OVER falling / sum(n) OVER () AS coverage
FROM {sql.WORD_COUNTS} WINDOW falling AS (ORDER BY n DESC, term)"""


def corpus_distinctive_words(
    spark: SparkSession, data_dir: str, k: int = 50
) -> DataFrame:
    """Return the top `k` words overrepresented in each corpus, ranked by log-likelihood ratio."""
    return vocabulary.find_distinctive_words(
        read_text_table(spark, data_dir, "text_lines"), "corpus", k
    )


DISTINCTIVE_WORDS_SQL = f"""
WITH counts AS (
    SELECT corpus, term, count(*) AS n FROM {sql.LINE_WORDS} WHERE corpus IS NOT NULL GROUP BY ALL),
cells AS (
    SELECT *, sum(n) OVER (PARTITION BY term) - n AS m, sum(n) OVER (PARTITION BY corpus) AS c,
           sum(n) OVER () - c AS d, (n + m) / (c + d) AS p
    FROM counts),
scored AS (
    SELECT corpus, term, n, 2 * (n * ln(n / (c * p)) + if(m = 0, 0, m * ln(m / (d * p)))) AS score
    FROM cells WHERE n * d > m * c)
SELECT *, row_number() OVER (PARTITION BY corpus ORDER BY round(score, 6) DESC, term) AS rank
FROM scored QUALIFY rank <= 50"""


def corpus_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files, lines, duplicate rows, words, distinct terms and distinct bigrams per corpus."""
    return vocabulary.compute_corpus_stats(
        read_text_table(spark, data_dir, "text_lines")
    )


CORPUS_PROFILE_SQL = f"""
WITH sizes AS (
    SELECT corpus, count(DISTINCT file_id) AS n_files, count(*) AS n_rows,
           count(*) - count(DISTINCT (file_id, byte_offset)) AS n_repeated,
           count(*) FILTER (len({sql.tokenize("line")}) = 0) AS n_wordless,
           sum(len({sql.tokenize("line")}))::BIGINT AS n_words
    FROM text_lines GROUP BY ALL),
terms AS (
    SELECT corpus, count(*) AS n_terms, count(*) FILTER (n = 1) AS n_single
    FROM (SELECT corpus, term, count(*) AS n FROM {sql.LINE_WORDS} GROUP BY ALL) GROUP BY ALL),
pairs AS (SELECT corpus, count(DISTINCT (w1, w2)) AS n_pairs FROM {sql.LINE_BIGRAMS} GROUP BY ALL)
SELECT sizes.*, coalesce(n_terms, 0) AS n_terms, coalesce(n_single, 0) AS n_single_terms,
       coalesce(n_pairs, 0) AS n_distinct_pairs
FROM sizes
LEFT JOIN terms ON terms.corpus IS NOT DISTINCT FROM sizes.corpus
LEFT JOIN pairs ON pairs.corpus IS NOT DISTINCT FROM sizes.corpus"""
