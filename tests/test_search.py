"""Tests for search and its helpers, on small examples and at sizes that change the query plan."""

import re

import pytest

from tests.support.compare import get_physical_plan, collect_sorted
from wordloom.operators import postings, search, suggestions
from wordloom.operators.lines import LINE_KEY
from wordloom.sources.sorted_parts import SortedParts

LINE_SCHEMA = "file_id long, byte_offset long, line string"


def make_searches_df(spark, *queries):
    rows = [(search_id, query, None) for search_id, query in enumerate(queries, 1)]
    return spark.createDataFrame(rows, "search_id long, wanted string, unwanted string")


def test_phrase_search_counts_overlaps_and_ignores_duplicate_lines(spark):
    lines = spark.createDataFrame(
        [(1, 0, "b, A a; a")] * 2 + [(1, 9, "a b a")], LINE_SCHEMA
    )
    assert collect_sorted(
        search.find_phrase_matches(lines, make_searches_df(spark, "a a"))
    ) == [(1, 1, 0, 2, 2)]


def test_proximity_search_returns_minimum_span(spark, tmp_path):
    texts = [(1, "red x x fox x x x hen fox x red"), (2, "red fox")]
    postings_df = postings.build_positional_postings(
        spark.createDataFrame(texts, ["doc", "text"]), ["doc"]
    )
    index = SortedParts.write(postings_df, str(tmp_path / "index"), 2, "term")
    spans = search.find_proximity_matches(
        index, make_searches_df(spark, "red fox hen", "fox red"), "doc"
    )
    assert collect_sorted(spans) == [(1, 1, 4), (2, 1, 3), (2, 2, 2)]
    assert "In(term, [fox,hen,red])" in get_physical_plan(spans)


def test_top_postings_by_tf_are_found_across_blocks(spark, tmp_path, plans):
    term_freqs = [1, 1, 3, 1, 1, 1, 2, 2, 1, 5, 2, 1]
    lines = spark.createDataFrame(
        [(1, i, "fox " * n) for i, n in enumerate(term_freqs)], LINE_SCHEMA
    )
    blocks = postings.with_skip_data(
        postings.build_inverted_index(lines, LINE_KEY, "line", 2)
    )
    index = SortedParts.write(blocks, str(tmp_path / "index"), 2, "term", ["block_no"])
    top_postings = search.get_top_postings_by_tf(
        index, spark.createDataFrame([("fox",)], ["term"]), k=3
    )
    assert collect_sorted(top_postings, "rank", "byte_offset", "tf") == [
        (1, 9, 5),
        (2, 2, 3),
        (3, 6, 2),
    ]
    pruning_plan, fetch_plan = [plan for plan in plans if "EqualTo(term,fox)" in plan]
    assert "postings:" not in pruning_plan and "postings:" in fetch_plan
    pushed_filter = re.search(
        r"Or\(Not\(EqualTo\(term,fox\)\),In\(block_no, \[(.*?)]", fetch_plan
    )
    assert sorted(pushed_filter[1].split(",")) == ["1", "3", "4"]


def test_corrections_use_edit_distance_one_and_handle_very_long_terms(spark):
    vocabulary = [("cat", 2), ("cut", 5), ("cot", 5), ("z" * 1_000_000, 9)]
    query_terms = ["ct", "cats", "Cat", "cta", "cat"]
    corrections = suggestions.suggest_corrections(
        spark.createDataFrame(vocabulary, ["term", "df"]),
        spark.createDataFrame(list(enumerate(query_terms)), ["lookup_id", "term"]),
    )
    expected = [("Cat", "cat"), ("cats", "cat"), ("ct", "cot"), ("cta", None)]
    assert collect_sorted(corrections, "term", "suggestion") == expected
