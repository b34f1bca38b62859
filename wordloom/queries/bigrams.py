"""Bigram queries: counts, stripes, next-word frequencies and collocations."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wordloom.jobs import pair_statistics
from wordloom.jobs.incremental_pairs import PairCountTable
from wordloom.operators import bigrams, cooccurrence, stripes
from wordloom.operators.lines import LINE_KEY, deduplicate_lines, split_into_lines
from wordloom.queries import sql
from wordloom.sources.filesystem import create_scratch_folder
from wordloom.sources.pair_files import read_pair_files
from wordloom.sources.tables import read_table, read_text_table
from wordloom.sources.text_files import write_files, write_lines

PairJob = Callable[[SparkSession, int, str, str], None]


def adjacent_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return every bigram occurrence with the key of its source line."""
    return bigrams.extract_bigrams(
        read_text_table(spark, folder, "text_lines"), LINE_KEY
    )


ADJACENT_PAIRS_SQL = f"SELECT file_id, byte_offset, w1, w2 FROM {sql.LINE_BIGRAMS}"


def bigram_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the bigrams in the `text_lines` table."""
    return bigrams.pair_counts(read_text_table(spark, folder, "text_lines"))


def bigram_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Count bigrams with a job that reads text files and writes sorted tab-separated files."""
    lines_df = read_text_table(spark, folder, "text_lines")
    output_path = _run_file_job(pair_statistics.count_pairs, write_lines, lines_df)
    return read_pair_files(spark, output_path, "n", "bigint")


PAIR_COUNTS_SQL = f"SELECT * FROM {sql.BIGRAM_COUNTS}"


def bigram_stripes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Count each word's successors in raw files and write the counts grouped by word."""
    files_df = read_table(spark, folder, "text_files")
    output_path = _run_file_job(pair_statistics.count_stripes, write_files, files_df)
    return read_pair_files(spark, output_path, "n", "bigint")


FILE_PAIR_COUNTS_SQL = f"""
SELECT w1, w2, count(*) AS n FROM {sql.explode_bigrams(sql.FILE_LINES)} GROUP BY ALL"""


def relfreq_by_occurrences_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write each bigram's frequency relative to all occurrences of its first word."""
    lines_df = read_text_table(spark, folder, "text_lines")
    output_path = _run_file_job(
        pair_statistics.share_by_occurrences, write_lines, lines_df
    )
    return read_pair_files(spark, output_path, "rel_freq", "double")


RELFREQ_BY_OCCURRENCES_SQL = f"""
SELECT w1, w2, p.n / w.n AS rel_freq
FROM {sql.BIGRAM_COUNTS} p JOIN {sql.WORD_COUNTS} w ON term = w1"""


def relfreq_by_successors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write each word's next-word distribution."""
    lines_df = read_text_table(spark, folder, "text_lines")
    output_path = _run_file_job(
        pair_statistics.share_by_successors, write_lines, lines_df
    )
    return read_pair_files(spark, output_path, "rel_freq", "double")


RELFREQ_BY_SUCCESSORS_SQL = f"""
SELECT w1, w2, n / sum(n) OVER (PARTITION BY w1) AS rel_freq FROM {sql.BIGRAM_COUNTS}"""


def next_word_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each bigram's count and both relative frequencies in one pass over the lines."""
    lines_df = read_text_table(spark, folder, "text_lines")
    return bigrams.compute_next_word_frequencies(bigrams.count_transitions(lines_df))


NEXT_WORD_FREQUENCIES_SQL = f"""
SELECT w1, w2, p.n, p.n / w.n AS by_occurrences,
       p.n / sum(p.n) OVER (PARTITION BY w1) AS by_successors
FROM {sql.BIGRAM_COUNTS} p JOIN {sql.WORD_COUNTS} w ON term = w1"""


def line_stripes(spark: SparkSession, folder: str) -> DataFrame:
    """Build a stripe of successor counts for each word in each deduplicated line."""
    lines_df = deduplicate_lines(read_table(spark, folder, "text_lines"))
    return stripes.stripes_per_line(lines_df, LINE_KEY)


LINE_STRIPES_SQL = f"""
SELECT file_id, byte_offset, w1, list({{'w2': w2, 'n': n}} ORDER BY w2) AS stripe
FROM (SELECT *, count(*) AS n FROM {sql.explode_bigrams(sql.DISTINCT_LINES)} GROUP BY ALL)
GROUP BY ALL"""


def merge_stripes(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the stripe batches into one stripe per word, summing the counts."""
    return stripes.merge_stripes(read_table(spark, folder, "stripe_batches"))


def flatten_stripes(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the stripe batches into one row per word pair, with no limit on stripe length."""
    return stripes.add_stripes(read_table(spark, folder, "stripe_batches"))


STRIPE_SUMS_SQL = """
SELECT w1, e.w2 AS w2, sum(coalesce(e.n, 0))::BIGINT AS n
FROM (SELECT w1, unnest(stripe) AS e FROM stripe_batches) WHERE e.w2 IS NOT NULL GROUP BY ALL"""

MERGED_STRIPES_SQL = f"""
SELECT w1, coalesce(list({{'w2': w2, 'n': n}} ORDER BY w2) FILTER (w2 IS NOT NULL), []) AS stripe
FROM (SELECT DISTINCT w1 FROM stripe_batches) LEFT JOIN ({STRIPE_SUMS_SQL}) USING (w1)
GROUP BY ALL"""


def merge_stripe_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the stripe batches, splitting long stripes into blocks of at most 1,024 entries."""
    return stripes.merge_in_blocks(read_table(spark, folder, "stripe_batches"))


STRIPE_BLOCKS_SQL = f"""
SELECT w1, block_no, n_successors,
       coalesce(list({{'w2': w2, 'n': n}} ORDER BY w2) FILTER (w2 IS NOT NULL), []) AS stripe
FROM (SELECT *, count(w2) OVER (PARTITION BY w1) AS n_successors,
             (row_number() OVER (PARTITION BY w1 ORDER BY w2) - 1) // 1024 AS block_no
      FROM (SELECT DISTINCT w1 FROM stripe_batches) LEFT JOIN ({STRIPE_SUMS_SQL}) USING (w1))
GROUP BY ALL"""


def flatten_stripe_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Sum weighted stripes per word pair and add each weight relative to its first word's total."""
    return stripes.compute_relative_weights(read_table(spark, folder, "stripe_batches"))


RELATIVE_WEIGHTS_SQL = """
SELECT *, weight / sum(weight) OVER (PARTITION BY w1) AS rel_weight
FROM (SELECT w1, e.w2 AS w2, sum(e.weight) AS weight
      FROM (SELECT w1, unnest(stripe) AS e FROM stripe_batches)
      WHERE e.w2 IS NOT NULL AND isfinite(e.weight) AND e.weight > 0 GROUP BY ALL)"""


def top_bigrams(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """Return the `k` most frequent bigrams for each document language."""
    lines_df = split_into_lines(read_text_table(spark, folder, "documents"))
    return bigrams.get_top_bigrams(lines_df, ["lang"], k)


TOP_BIGRAMS_SQL = f"""
WITH lines AS (SELECT lang, unnest({sql.split_lines("text")}) AS line FROM documents)
SELECT *, row_number() OVER (PARTITION BY lang ORDER BY n DESC, w1, w2) AS rank
FROM (SELECT lang, w1, w2, count(*) AS n FROM {sql.explode_bigrams("lines")} GROUP BY ALL)
QUALIFY rank <= 100"""


def next_word_suggestions(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Return the `k` most likely next words for each word, for use in text completion."""
    return bigrams.get_top_successors(bigram_counts(spark, folder), k)


TOP_SUCCESSORS_SQL = f"""
SELECT w1, w2, n, row_number() OVER (PARTITION BY w1 ORDER BY n DESC, w2) AS rank,
       n / sum(n) OVER (PARTITION BY w1) AS rel_freq
FROM {sql.BIGRAM_COUNTS} QUALIFY rank <= 5"""


def word_successor_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-word statistics, including successor entropy and how often it ends a line."""
    lines_df = read_text_table(spark, folder, "text_lines")
    return bigrams.compute_successor_stats(bigrams.count_transitions(lines_df))


SUCCESSOR_PROFILE_SQL = f"""
WITH pairs AS (SELECT *, n / sum(n) OVER (PARTITION BY w1) AS p FROM {sql.BIGRAM_COUNTS})
SELECT term, n, (n - coalesce(followed, 0))::BIGINT AS n_line_final,
       coalesce(successors, 0) AS n_successors, coalesce(predecessors, 0) AS n_predecessors, entropy
FROM {sql.WORD_COUNTS}
LEFT JOIN (SELECT w1 AS term, sum(n) AS followed, count(*) AS successors,
                  sum(p * log2(1 / p)) AS entropy FROM pairs GROUP BY ALL) USING (term)
LEFT JOIN (SELECT w2 AS term, count(*) AS predecessors FROM pairs GROUP BY ALL) USING (term)"""


def collocation_scores(
    spark: SparkSession, folder: str, min_count: int = 5
) -> DataFrame:
    """Score bigrams by pointwise mutual information (PMI) and Dice coefficient."""
    return cooccurrence.score_collocations(bigram_counts(spark, folder), min_count)


COLLOCATIONS_SQL = f"""
SELECT w1, w2, n, log2(n * total / (a * b)) AS pmi, 2 * n / (a + b) AS dice
FROM (SELECT *, sum(n) OVER () AS total, sum(n) OVER (PARTITION BY w1) AS a,
             sum(n) OVER (PARTITION BY w2) AS b FROM {sql.BIGRAM_COUNTS})
WHERE n >= 5"""


def ngram_relative_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Compute counts and next-word frequencies for repeated n-grams of three to five words."""
    return cooccurrence.find_frequent_ngrams(
        read_text_table(spark, folder, "text_lines")
    )


FREQUENT_NGRAMS_SQL = f"""
WITH numbered AS (SELECT row_number() OVER () AS line_id, line FROM text_lines),
grams AS (
    SELECT n_words, term AS next_word,
           string_agg(term, ' ') OVER (PARTITION BY n_words, line_id ORDER BY pos
               ROWS BETWEEN n_words - 1 PRECEDING AND 1 PRECEDING) AS context
    FROM (SELECT *, unnest([3, 4, 5]) AS n_words FROM {sql.explode_words("numbered")})
    QUALIFY pos >= n_words)
SELECT *, n / sum(n) OVER (PARTITION BY context) AS rel_freq
FROM (SELECT n_words, context, next_word, count(*) AS n FROM grams GROUP BY ALL)
QUALIFY n >= 2"""


def window_cooccurrence(
    spark: SparkSession, folder: str, window_size: int = 2
) -> DataFrame:
    """Compute the word co-occurrence matrix, using `window_size` words on either side."""
    return cooccurrence.count_cooccurrences(
        read_text_table(spark, folder, "text_lines"), window_size
    )


WINDOW_COUNTS_SQL = f"""
WITH numbered AS (SELECT row_number() OVER () AS line_id, line FROM text_lines),
placed AS MATERIALIZED {sql.explode_words("numbered")}
SELECT a.term AS w1, b.term AS w2, count(*) AS n
FROM (SELECT *, pos + unnest([-2, -1, 1, 2]) AS other FROM placed) a
JOIN placed b ON a.line_id = b.line_id AND a.other = b.pos
GROUP BY ALL"""


def bigram_counts_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally merge weekly batches of lines into a stored table of bigram counts."""
    table = PairCountTable(spark, create_scratch_folder(spark, "pair-counts"))
    table.merge_weeks(read_text_table(spark, folder, "text_lines"))
    return table.counts()


DATED_PAIR_COUNTS_SQL = f"""
SELECT w1, w2, count(*) AS n,
       {sql.utc_date("min(loaded_at)")} AS first_day, {sql.utc_date("max(loaded_at)")} AS last_day
FROM {sql.LINE_BIGRAMS} GROUP BY ALL"""


def _run_file_job(
    job: PairJob, export_fn: Callable[[DataFrame, str], None], df: DataFrame
) -> str:
    """Export `df` as text, run a file job with one partition per core and return the output path."""
    spark = df.sparkSession
    scratch_dir = create_scratch_folder(spark, "pair-job")
    export_fn(df, f"{scratch_dir}/text")
    job(
        spark,
        spark.sparkContext.defaultParallelism,
        f"{scratch_dir}/text",
        f"{scratch_dir}/pairs",
    )
    return f"{scratch_dir}/pairs"
