"""Match keywords against articles and rank them by article count.

An article mentions a keyword if its `text`, split on spaces, has a token exactly equal to it.
Case and punctuation matter, titles are not searched, and an article counts once regardless of how
often it mentions a keyword. Any number of keywords is matched in a single pass over the articles.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.functions.text import mentions, pieces
from wordloom.plans.joins import LookupTable
from wordloom.plans.ranking import (
    SortOrder,
    number_rows_within_groups,
    assign_range_slices,
)

KEYWORD_KEY = ("list_name", "keyword")


class KeywordLists:
    """Ordered keyword lists, prepared for matching, built from rows of (list_name, pos, keyword).

    Null and empty keywords are dropped. Duplicates within a list keep their first position.
    """

    def __init__(self, entries: DataFrame):
        non_empty = entries.filter(F.col("keyword") != "")
        deduplicated = non_empty.groupBy(*KEYWORD_KEY).agg(F.min("pos").alias("pos"))
        self._lookup = LookupTable(deduplicated, ["keyword"])
        self.entries = self._lookup.table

    @classmethod
    def of(cls, spark: SparkSession, keywords: Sequence[str]) -> "KeywordLists":
        """Create a single keyword list from a Python sequence."""
        if isinstance(keywords, str) or not keywords or not all(keywords):
            raise ValueError(
                "expected a list of at least one keyword, none of them empty"
            )
        data = {
            "list_name": ["keywords"] * len(keywords),
            "pos": range(1, len(keywords) + 1),
            "keyword": list(keywords),
        }
        return cls(spark.createDataFrame(pa.table(data)))

    def match(self, articles: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return (list_name, keyword, `keep_cols`) for each article and each keyword it mentions.

        `keep_cols` should identify an article, so skewed keywords can be spread across partitions.
        """
        tokens = articles.select(
            *keep_cols, F.explode(F.array_distinct(pieces("text"))).alias("keyword")
        )
        return self._lookup.onto(tokens).select(*KEYWORD_KEY, *keep_cols)

    def group_articles(self, articles: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Like `match`, but keep all article columns. `key_cols` must uniquely identify an article."""
        if self._lookup.is_small:
            return self.match(articles, articles.columns)
        # Shuffle only the keys, since shuffling full rows would copy the text once per token.
        matched = self.match(articles, key_cols).join(articles, list(key_cols))
        return matched.select(*KEYWORD_KEY, *articles.columns)

    def with_zeros(self, counts: DataFrame) -> DataFrame:
        """Add `pos` to per-keyword counts and fill in zeros for missing keywords."""
        return self.entries.join(counts, list(KEYWORD_KEY), "left").fillna(0)

    def rank_all(self, counts: DataFrame) -> DataFrame:
        """Rank every keyword in each list by `n_articles`, breaking ties by descending `pos`."""
        ranked = self._rank(
            self.with_zeros(counts), [F.desc("n_articles"), F.desc("pos")]
        )
        return ranked.drop("pos")

    def rank_mentioned(
        self, counts: DataFrame, group_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Rank only the keywords in `counts`, per list and `group_cols`, breaking ties by keyword."""
        return self._rank(counts, [F.desc("n_articles"), "keyword"], group_cols)

    def _rank(
        self, df: DataFrame, order: SortOrder, group_cols: Sequence[str] = ()
    ) -> DataFrame:
        partition_cols = ["list_name", *group_cols]
        if self._lookup.is_small:
            rank = F.row_number().over(
                Window.partitionBy(*partition_cols).orderBy(*order)
            )
            return df.withColumn("rank", rank.cast("long"))
        ranked = number_rows_within_groups(
            assign_range_slices(df, order), partition_cols, order, "rank"
        )
        return ranked.select(*df.columns, "rank")


def filter_mentions(articles: DataFrame, keyword: str) -> DataFrame:
    """Return the articles that mention `keyword`, which must not be empty."""
    return articles.filter(mentions("text", keyword))


def count_mentions(articles: DataFrame, keyword: str) -> DataFrame:
    """Return a single (keyword, n_articles) row, even if no article mentions the keyword."""
    article_count = filter_mentions(articles, keyword).agg(
        F.count("*").alias("n_articles")
    )
    return article_count.select(F.lit(keyword).alias("keyword"), "n_articles")


def count_articles_by_keyword(
    matches: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate matches or a keyword index into (list_name, keyword, `group_cols`, n_articles)."""
    return matches.groupBy(*KEYWORD_KEY, *group_cols).agg(
        F.count("*").alias("n_articles")
    )
