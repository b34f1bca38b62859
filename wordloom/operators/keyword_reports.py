"""Detailed reports for keyword rankings: overlaps, near misses, phrases and trends."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.functions.calendar import utc_month
from wordloom.functions.text import ascii_lower, pieces
from wordloom.operators.keywords import (
    KEYWORD_KEY,
    KeywordLists,
    count_articles_by_keyword,
)
from wordloom.operators.phrases import find_phrases
from wordloom.plans.joins import LookupTable, lookup_join
from wordloom.plans.lineage import materialize
from wordloom.plans.ranking import rank_all

# Characters allowed in a name such as C++, C# or MP3, after ASCII lowercasing.
NAME_CHAR_PATTERN = "[a-z0-9+#]"


def compute_keyword_overlaps(
    articles: DataFrame, keyword_lists: KeywordLists
) -> DataFrame:
    """Compute n_both and the Jaccard index for each pair of a list's keywords that share an article.

    Articles are pre-aggregated by the set of keywords they mention. Pairs are generated from the
    distinct sets only, and every generated pair appears in the result.
    """
    keyword_sets = materialize(
        keyword_lists.match(articles, ["article_id"])
        .groupBy("list_name", "article_id")
        .agg(F.sort_array(F.collect_list("keyword")).alias("keywords"))
        .groupBy("list_name", "keywords")
        .agg(F.count("*").alias("n"))
    )
    exploded = keyword_sets.select(
        "*", F.posexplode("keywords").alias("place", "keyword")
    )
    sizes = LookupTable(
        exploded.groupBy(*KEYWORD_KEY).agg(F.sum("n").alias("size")), KEYWORD_KEY
    )
    remaining_keywords = F.slice("keywords", F.col("place") + 2, F.size("keywords"))
    pairs = (
        exploded.select(*KEYWORD_KEY, F.explode(remaining_keywords).alias("other"), "n")
        .groupBy(*KEYWORD_KEY, "other")
        .agg(F.sum("n").alias("n_both"))
    )
    with_size_a = sizes.onto(pairs).withColumnsRenamed(
        {"keyword": "keyword_a", "size": "size_a"}
    )
    with_both_sizes = sizes.onto(with_size_a.withColumnRenamed("other", "keyword"))
    union_size = F.col("size_a") + F.col("size") - F.col("n_both")
    return with_both_sizes.select(
        "list_name",
        "keyword_a",
        F.col("keyword").alias("keyword_b"),
        "n_both",
        (F.col("n_both") / union_size).alias("jaccard"),
    )


def count_near_misses(articles: DataFrame, keyword_lists: KeywordLists) -> DataFrame:
    """Count each keyword's articles with an exact match (n_exact) or only a loose one (n_missed).

    Loose matching ignores ASCII case and adjacent characters that cannot be part of a name, so
    "(java)" matches Java but "JavaScript" does not. Every exact match is also a loose match.
    """
    matches = find_phrases(
        articles.select(
            "article_id", _split_names_and_delimiters("text").alias("tokens")
        ),
        keyword_lists.entries.select(
            *KEYWORD_KEY, _split_names_and_delimiters("keyword").alias("phrase")
        ),
    )
    delimited = matches.filter(
        ~F.concat_ws("", "before", "after").rlike(NAME_CHAR_PATTERN)
    )
    loose_counts = delimited.groupBy(*KEYWORD_KEY).agg(
        F.count_distinct("article_id").alias("n_loose")
    )
    exact_counts = count_articles_by_keyword(
        keyword_lists.match(articles, ["article_id"])
    )
    return keyword_lists.with_zeros(
        loose_counts.join(exact_counts, list(KEYWORD_KEY), "left")
    ).select(
        *KEYWORD_KEY,
        F.col("n_articles").alias("n_exact"),
        (F.col("n_loose") - F.col("n_articles")).alias("n_missed"),
    )


def count_phrases(articles: DataFrame, keyword_lists: KeywordLists) -> DataFrame:
    """Count n_articles and n_occurrences for each keyword, as a phrase of one or more tokens."""
    matches = find_phrases(
        articles.select("article_id", pieces("text").alias("tokens")),
        keyword_lists.entries.select(*KEYWORD_KEY, pieces("keyword").alias("phrase")),
    )
    counts = matches.groupBy(*KEYWORD_KEY).agg(
        F.count_distinct("article_id").alias("n_articles"),
        F.count("*").alias("n_occurrences"),
    )
    return (
        keyword_lists.with_zeros(counts)
        .filter(F.size(pieces("keyword")) > 0)
        .drop("pos")
    )


def rank_keywords_by_month(
    articles: DataFrame, keyword_lists: KeywordLists
) -> DataFrame:
    """Rank the mentioned keywords in each UTC month, with their share of the month's articles."""
    dated = articles.filter(F.col("created_at").isNotNull())
    dated = dated.withColumn("month_start", utc_month("created_at"))
    counts = count_articles_by_keyword(
        keyword_lists.match(dated, ["article_id", "month_start"]), ["month_start"]
    )
    monthly_totals = dated.groupBy("month_start").agg(F.count("*").alias("n_created"))
    shares = lookup_join(
        counts, monthly_totals, ["month_start"], load="n_created"
    ).select(
        "month_start",
        *KEYWORD_KEY,
        "n_articles",
        (F.col("n_articles") / F.col("n_created")).alias("share"),
    )
    return keyword_lists.rank_mentioned(shares, ["month_start"])


def get_distinct_titles(articles: DataFrame) -> DataFrame:
    """Return the distinct titles that are neither null nor empty."""
    return articles.filter(F.col("title") != "").select("title").distinct()


def extract_non_title_tokens(articles: DataFrame) -> DataFrame:
    """Return (title, piece) for each distinct token in an article's text, except its own title."""
    tokens = articles.select(
        "title", F.explode(F.array_distinct(pieces("text"))).alias("piece")
    )
    return tokens.filter(~F.col("piece").eqNullSafe(F.col("title")))


def rank_titles_by_mentions(articles: DataFrame) -> DataFrame:
    """Rank all titles by the number of articles that mention them, excluding self-mentions.

    There are as many titles as articles, so mentions are aggregated first, then joined one-to-one.
    """
    counts = extract_non_title_tokens(articles).groupBy(F.col("piece").alias("title"))
    counts = counts.agg(F.count("*").alias("n_articles"))
    title_counts = (
        get_distinct_titles(articles)
        .join(counts.hint("merge"), "title", "left")
        .fillna(0)
    )
    return rank_all(title_counts, [F.desc("n_articles"), "title"])


def _split_names_and_delimiters(text_col: str) -> Column:
    """Split lowercased text into runs of name characters and single delimiters, dropping nothing."""
    return F.regexp_extract_all(
        ascii_lower(text_col), F.lit(f"(?s){NAME_CHAR_PATTERN}+|."), 0
    )
