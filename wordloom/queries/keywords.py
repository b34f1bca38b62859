"""Queries that match, index, rank and report on keywords in articles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.jobs import articles as article_jobs
from wordloom.operators import keyword_reports, keywords
from wordloom.operators.keywords import KeywordLists, count_articles_by_keyword
from wordloom.queries import sql
from wordloom.sources.filesystem import create_scratch_folder
from wordloom.sources.keyword_index import KeywordIndex
from wordloom.sources.tables import read_table, read_text_table
from wordloom.sources.text_files import write_lines

# Keywords to rank over the documents, covering case variants, punctuation and regex metacharacters.
DOCUMENT_KEYWORDS = ("the", "The", "in", "de", "der", "|", "of,", "C++")


def keyword_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank fifteen programming languages over dump shard files, both directly and via an index."""
    scratch_dir = create_scratch_folder(spark, "language-ranking")
    write_lines(
        read_table(spark, data_dir, "dump_lines"), f"{scratch_dir}/shards", ["shard_id"]
    )
    return article_jobs.rank_keywords(
        spark, [f"{scratch_dir}/shards"], f"{scratch_dir}/report"
    )


LANGUAGE_RANKING_SQL = f"""
WITH listed AS (
    SELECT unnest(names) AS keyword, generate_subscripts(names, 1) AS pos
    FROM (SELECT {list(article_jobs.LANGUAGES)} AS names))
SELECT keyword, n_articles, row_number() OVER (ORDER BY n_articles DESC, pos DESC) AS rank,
       if(n_articles > 0, row_number() OVER (ORDER BY n_articles DESC, keyword), NULL) AS index_rank
FROM (SELECT keyword, pos, count(piece) AS n_articles
      FROM listed LEFT JOIN {sql.explode_distinct_tokens(sql.PARSED_DUMPS)} ON piece = keyword GROUP BY ALL)"""


def filter_mentions(
    spark: SparkSession, data_dir: str, keyword: str = "Java"
) -> DataFrame:
    """Return the articles that mention a keyword and log their count."""
    articles = read_table(spark, data_dir, "articles").select(
        "article_id", "title", "text"
    )
    matched_articles, _ = article_jobs.extract_mentions(articles, keyword)
    return matched_articles


MENTIONING_ARTICLES_SQL = """
SELECT article_id, title, text FROM articles WHERE list_contains(string_split(text, ' '), 'Java')"""


def count_mentions(
    spark: SparkSession, data_dir: str, keyword: str = "Java"
) -> DataFrame:
    """Count the articles that mention a keyword, without materializing them."""
    return keywords.count_mentions(read_table(spark, data_dir, "articles"), keyword)


MENTION_COUNT_SQL = f"""
SELECT 'Java' AS keyword, count(*) AS n_articles FROM ({MENTIONING_ARTICLES_SQL})"""


def match_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each article to every listed keyword that it mentions."""
    return _lists(spark, data_dir).match(
        read_table(spark, data_dir, "articles"), ["article_id"]
    )


KEYWORD_MATCHES_SQL = f"SELECT * FROM {sql.MENTIONS}"


def keyword_index(
    spark: SparkSession, data_dir: str, list_name: str = "languages"
) -> DataFrame:
    """Persist an index from each keyword to the full articles that mention it, then reload it."""
    articles = read_table(spark, data_dir, "articles").select(
        "article_id", "title", "text"
    )
    index = _write_keyword_index(articles, _lists(spark, data_dir, list_name))
    return index.entries().select("keyword", "n_articles", *articles.columns)


KEYWORD_INDEX_SQL = f"""
SELECT keyword, count(*) OVER (PARTITION BY keyword) AS n_articles, article_id, title, text
FROM {sql.MENTIONS} JOIN articles USING (article_id) WHERE list_name = 'languages'"""


def rank_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each list's keywords by article count, including keywords with no mentions."""
    keyword_lists = _lists(spark, data_dir)
    matches = keyword_lists.match(
        read_table(spark, data_dir, "articles"), ["article_id"]
    )
    return keyword_lists.rank_all(count_articles_by_keyword(matches))


KEYWORD_RANKING_SQL = f"""
SELECT list_name, keyword, n_articles,
       row_number() OVER (PARTITION BY list_name ORDER BY n_articles DESC, pos DESC) AS rank
FROM (SELECT list_name, keyword, pos, count(piece) AS n_articles
      FROM {sql.KEYWORDS} LEFT JOIN {sql.explode_distinct_tokens("articles")} ON piece = keyword GROUP BY ALL)"""


def rank_from_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist an index from keyword to article IDs, then rank each list by article count."""
    keyword_lists = _lists(spark, data_dir)
    index = _write_keyword_index(
        read_table(spark, data_dir, "articles"), keyword_lists, payload=()
    )
    return keyword_lists.rank_mentioned(index.group_sizes())


INDEX_RANKING_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY list_name ORDER BY n_articles DESC, keyword) AS rank
FROM (SELECT list_name, keyword, count(*) AS n_articles FROM {sql.MENTIONS} GROUP BY ALL)"""


def rank_matched_keywords(
    spark: SparkSession,
    data_dir: str,
    target_keywords: Sequence[str] = DOCUMENT_KEYWORDS,
) -> DataFrame:
    """Rank the keywords that occur in the documents, in a single pass and without an index."""
    keyword_lists = KeywordLists.of(spark, target_keywords)
    matches = keyword_lists.match(
        read_text_table(spark, data_dir, "documents"), ["doc_id"]
    )
    return keyword_lists.rank_mentioned(count_articles_by_keyword(matches)).drop(
        "list_name"
    )


DOCUMENT_KEYWORD_RANKING_SQL = f"""
SELECT *, row_number() OVER (ORDER BY n_articles DESC, keyword) AS rank
FROM (SELECT piece AS keyword, count(*) AS n_articles
      FROM {sql.explode_distinct_tokens("documents")} WHERE piece IN {DOCUMENT_KEYWORDS} GROUP BY ALL)"""


def keyword_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and Jaccard similarity for keyword pairs within each list."""
    return keyword_reports.compute_keyword_overlaps(
        read_table(spark, data_dir, "articles"), _lists(spark, data_dir)
    )


KEYWORD_OVERLAPS_SQL = f"""
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY list_name, keyword) AS n_articles FROM {sql.MENTIONS})
SELECT list_name, a.keyword AS keyword_a, b.keyword AS keyword_b, count(*) AS n_both,
       count(*) / (max(a.n_articles) + max(b.n_articles) - count(*)) AS jaccard
FROM sized a JOIN sized b USING (list_name, article_id) WHERE a.keyword < b.keyword
GROUP BY ALL"""


def keyword_near_misses(
    spark: SparkSession, data_dir: str, list_name: str = "languages"
) -> DataFrame:
    """Count the articles that exact matching misses because of case or adjacent punctuation."""
    articles = read_text_table(spark, data_dir, "articles")
    return keyword_reports.count_near_misses(
        articles, _lists(spark, data_dir, list_name)
    ).drop("list_name")


NEAR_MISSES_SQL = f"""
WITH letters AS (SELECT 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS upper),
texts AS (SELECT text, translate(text, upper, lower(upper)) AS folded FROM articles, letters),
tried AS (
    SELECT keyword, list_contains(string_split(text, ' '), keyword) AS exact,
           regexp_matches(folded, '(^|[^a-z0-9+#])'
               || regexp_escape(translate(keyword, upper, lower(upper)))
               || '([^a-z0-9+#]|$)') AS loose
    FROM (SELECT * FROM {sql.KEYWORDS}, letters WHERE list_name = 'languages')
    LEFT JOIN texts ON true)
SELECT keyword, count(*) FILTER (exact) AS n_exact,
       count(*) FILTER (loose AND NOT exact) AS n_missed
FROM tried GROUP BY ALL"""


def keyword_phrase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles and occurrences for single-word and multi-word keywords."""
    articles = read_text_table(spark, data_dir, "articles")
    return keyword_reports.count_phrases(articles, _lists(spark, data_dir))


PHRASE_COUNTS_SQL = f"""
WITH texts AS (
    SELECT article_id, unnest(parts) AS piece, generate_subscripts(parts, 1) AS place
    FROM (SELECT article_id, regexp_extract_all(text, '[^ ]+') AS parts FROM articles)),
phrases AS (
    SELECT list_name, keyword, len(parts) AS n_parts, unnest(parts) AS piece,
           generate_subscripts(parts, 1) AS step
    FROM (SELECT *, regexp_extract_all(keyword, '[^ ]+') AS parts FROM {sql.KEYWORDS})),
found AS (
    SELECT list_name, keyword, article_id, place - step AS start
    FROM texts JOIN phrases USING (piece) GROUP BY ALL HAVING count(*) = max(n_parts))
SELECT list_name, keyword, count(DISTINCT article_id) AS n_articles, count(start) AS n_occurrences
FROM (SELECT DISTINCT list_name, keyword FROM phrases) LEFT JOIN found USING (list_name, keyword)
GROUP BY ALL"""


def keyword_rank_by_month(
    spark: SparkSession, data_dir: str, list_name: str = "languages"
) -> DataFrame:
    """Rank a list's keywords within each month of article creation."""
    articles = read_table(spark, data_dir, "articles")
    keyword_lists = _lists(spark, data_dir, list_name)
    return keyword_reports.rank_keywords_by_month(articles, keyword_lists).drop(
        "list_name"
    )


MONTHLY_RANKING_SQL = f"""
WITH dated AS (
    SELECT article_id, date_trunc('month', {sql.utc_date("created_at")})::DATE AS month_start,
           count(*) OVER (PARTITION BY month_start) AS n_created
    FROM articles WHERE created_at IS NOT NULL)
SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY n_articles DESC, keyword) AS rank
FROM (SELECT month_start, keyword, count(*) AS n_articles, count(*) / max(n_created) AS share
      FROM dated JOIN {sql.MENTIONS} USING (article_id)
      WHERE list_name = 'languages' GROUP BY ALL)"""


def title_mention_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all titles by how many other articles mention them."""
    return keyword_reports.rank_titles_by_mentions(
        read_table(spark, data_dir, "articles")
    )


TITLE_RANKING_SQL = f"""
SELECT *, row_number() OVER (ORDER BY n_articles DESC, title) AS rank
FROM (SELECT t.title, count(piece) AS n_articles
      FROM (SELECT DISTINCT title FROM articles WHERE title <> '') t
      LEFT JOIN (SELECT piece FROM {sql.explode_distinct_tokens("articles")} WHERE piece IS DISTINCT FROM title)
          ON piece = t.title
      GROUP BY ALL)"""


def _lists(
    spark: SparkSession, data_dir: str, list_name: str | None = None
) -> KeywordLists:
    keywords_df = read_table(spark, data_dir, "keyword_lists")
    return KeywordLists(
        keywords_df
        if list_name is None
        else keywords_df.filter(F.col("list_name") == list_name)
    )


def _write_keyword_index(
    articles: DataFrame,
    keyword_lists: KeywordLists,
    payload: Sequence[str] = ("title", "text"),
) -> KeywordIndex:
    path = f"{create_scratch_folder(articles.sparkSession, 'keyword-index')}/index"
    return KeywordIndex.write(articles, ["article_id"], keyword_lists, path, payload)
