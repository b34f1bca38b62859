"""Tests for keyword mention matching and the three keyword ranking methods."""

import pytest

from tests.support.compare import get_physical_plan, collect_sorted
from wordloom.jobs.articles import extract_mentions
from wordloom.operators.keywords import (
    KeywordLists,
    count_articles_by_keyword,
    count_mentions,
)
from wordloom.queries import keywords as keyword_queries
from wordloom.sources.keyword_index import KeywordIndex


def articles_of(spark, *texts):
    rows = [(article_id, "Java", text) for article_id, text in enumerate(texts, 1)]
    return spark.createDataFrame(rows, "article_id long, title string, text string")


def test_mention_requires_exact_space_delimited_token(spark):
    hits = ["Java", "on  Java island", "Java and Java"]
    misses = [
        "Java, too",
        "java",
        "JavaScript",
        "a\tJava",
        "a\nJava",
        "a\u00a0Java",
        "",
        None,
    ]
    mentions_df, n_articles = extract_mentions(
        articles_of(spark, *hits, *misses), "Java"
    )
    assert (collect_sorted(mentions_df, "article_id"), n_articles) == (
        [(1,), (2,), (3,)],
        3,
    )


@pytest.mark.parametrize("keyword", ["Kotlin", "two words", ".*"])
def test_unmatched_keyword_has_zero_count(spark, keyword):
    assert collect_sorted(count_mentions(articles_of(spark, "two words"), keyword)) == [
        (keyword, 0)
    ]


def test_empty_keywords_are_rejected(spark):
    with pytest.raises(ValueError, match="empty"):
        count_mentions(articles_of(spark, "text"), "")
    for keywords in ([], ["Java", ""], "Java"):
        with pytest.raises(ValueError, match="at least one keyword"):
            KeywordLists.of(spark, keywords)


def test_rankings_differ_only_in_zero_counts_and_tie_breaking(
    spark, tmp_path, either_join
):
    articles_df = articles_of(
        spark, "nothing", "Scala runs on Java", "just Scala", "just Java"
    )
    keyword_lists = KeywordLists.of(spark, ["Java", "Scala", "C++", "Java"])
    counts_df = count_articles_by_keyword(
        keyword_lists.match(articles_df, ["article_id"])
    )
    index = KeywordIndex.write(
        articles_df, ["article_id"], keyword_lists, str(tmp_path / "index")
    )

    columns = ("rank", "keyword", "n_articles")
    full_ranking = [(1, "Scala", 2), (2, "Java", 2), (3, "C++", 0)]
    assert collect_sorted(keyword_lists.rank_all(counts_df), *columns) == full_ranking
    for df in (counts_df, index.group_sizes()):
        assert collect_sorted(keyword_lists.rank_mentioned(df), *columns) == [
            (1, "Java", 2),
            (2, "Scala", 2),
        ]
    assert collect_sorted(index.articles_of("Java"), "article_id") == [(2,), (4,)]


def test_ranking_scans_text_column_once_for_all_keywords(spark, sample_corpus):
    plan = get_physical_plan(keyword_queries.rank_keywords(spark, sample_corpus))
    assert plan.count("FileScan") == 1
    assert "ReadSchema: struct<text:string>" in plan
