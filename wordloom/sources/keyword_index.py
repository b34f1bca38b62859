"""An index that stores full articles under each keyword they mention."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wordloom.operators.keywords import (
    KEYWORD_KEY,
    KeywordLists,
    count_articles_by_keyword,
)
from wordloom.plans.joins import lookup_join
from wordloom.sources.filesystem import as_table
from wordloom.sources.sorted_parts import SortedParts


class KeywordIndex:
    """Articles sorted by keyword, so each group can be of any size and be read independently."""

    def __init__(self, spark: SparkSession, path: str):
        self._groups = SortedParts(spark, path)

    @classmethod
    def write(
        cls,
        articles: DataFrame,
        key: Sequence[str],
        keyword_lists: KeywordLists,
        path: str,
        payload: Sequence[str] = ("title", "text"),
    ) -> "KeywordIndex":
        """Write the index with each article's identifying `key` and its `payload` columns."""
        groups = keyword_lists.group_articles(articles, key).select(
            *KEYWORD_KEY, *key, *payload
        )
        return cls.write_groups(as_table(groups, "groups"), key, path)

    @classmethod
    def write_groups(
        cls, groups: DataFrame, key: Sequence[str], path: str
    ) -> "KeywordIndex":
        """Write the index from the output of `KeywordLists.group_articles`."""
        SortedParts.write(groups, path, 1, "keyword", key)
        return cls(groups.sparkSession, path)

    def articles_of(self, keyword: str) -> DataFrame:
        """Return the articles that mention `keyword`."""
        return self._groups.rows_for([keyword])

    def group_sizes(self) -> DataFrame:
        """Return (list_name, keyword, n_articles) per mentioned keyword, without reading text."""
        return count_articles_by_keyword(self._groups.rows())

    def entries(self) -> DataFrame:
        """Return all rows, each with the size of its keyword group as `n_articles`."""
        return lookup_join(
            self._groups.rows(), self.group_sizes(), KEYWORD_KEY, load="n_articles"
        )
