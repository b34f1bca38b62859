"""Tests that compare the graph queries with single-machine reference implementations."""

import math
import random
from collections import Counter
from itertools import pairwise

import pytest

from tests.support import corpora, plain
from tests.support.compare import collect_sorted
from wordloom.graphs.components import connected_components
from wordloom.queries import networks


def assert_scores(df, expected):
    scores = dict(df.collect())
    assert scores == pytest.approx(expected, rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1)


def assert_shortest_paths(spark, corpus_dir):
    pair_counts = plain.pair_counts(plain.read_corpus_lines(corpus_dir))
    w1_totals = plain.marginal(pair_counts, 0)
    costs = {(a, b): math.log(w1_totals[a] / n) for (a, b), n in pair_counts.items()}
    paths = networks.most_likely_word_paths(spark, corpus_dir).collect()
    expected_steps = plain.shortest_distances(dict.fromkeys(pair_counts, 1), "silver")
    assert {row.term: row.min_steps for row in paths} == expected_steps
    expected_costs = plain.shortest_distances(costs, "silver")
    assert {row.term: row.min_cost for row in paths} == pytest.approx(expected_costs)


def test_word_pagerank(spark, corpus):
    lines = plain.read_corpus_lines(corpus)
    expected = plain.pagerank(plain.word_counts(lines), plain.pair_counts(lines))
    assert_scores(networks.word_pagerank(spark, corpus), expected)


def test_article_pagerank(spark, corpus):
    articles = [
        article for article in corpora.read(corpus, "articles") if article["title"]
    ]
    titles = {article["title"] for article in articles}
    links = {
        (article["title"], target)
        for article in articles
        for target in titles.intersection((article["text"] or "").split(" "))
        - {article["title"]}
    }
    assert_scores(
        networks.article_pagerank(spark, corpus), plain.pagerank(titles, Counter(links))
    )


def test_article_pagerank_is_uniform_without_links(spark, tmp_path):
    corpus_dir = corpora.write(tmp_path, articles=[(1, "A", "A"), (2, "B", None)])
    assert_scores(networks.article_pagerank(spark, corpus_dir), {"A": 0.5, "B": 0.5})


def test_most_likely_word_paths(spark, corpus):
    assert_shortest_paths(spark, corpus)


def test_paths_with_thousands_of_hops_are_fully_traversed(spark, tmp_path):
    rare_words = " ".join(corpora.word(n) for n in range(3000))
    lines = [f"silver {rare_words} goal beyond"] * 9 + [
        "silver goal",
        "closed loop closed",
    ]
    assert_shortest_paths(
        spark, corpora.write(tmp_path, text_lines=corpora.make_line_rows(lines))
    )


def test_paths_require_source_word_in_corpus(spark, awkward_corpus):
    assert networks.most_likely_word_paths(spark, awkward_corpus, "absent").isEmpty()
    isolated_df = networks.most_likely_word_paths(spark, awkward_corpus, "alone")
    assert collect_sorted(isolated_df) == [("alone", 0, 0.0)]


def test_collocation_groups(spark, corpus):
    pair_counts = plain.pair_counts(plain.read_corpus_lines(corpus))
    w1_totals = plain.marginal(pair_counts, 0)
    w2_totals = plain.marginal(pair_counts, 1)
    components = plain.components(
        (a, b)
        for (a, b), n in pair_counts.items()
        if a != b and n >= 5 and 20 * n >= w1_totals[a] + w2_totals[b]
    )
    expected = sorted(
        (term, min(component), len(component)) for term, component in components.items()
    )
    assert (
        expected
        and collect_sorted(networks.collocation_groups(spark, corpus)) == expected
    )


def test_connected_components_handles_long_paths_and_hubs(spark):
    shuffled_ids = random.Random(0).sample(range(1000, 1500), 500)
    edges = [
        *pairwise(range(300)),
        *pairwise(shuffled_ids),
        *[(9999, n) for n in range(2000, 2300)],
    ]
    result_df = connected_components(spark.createDataFrame(edges, "src long, dst long"))
    assert collect_sorted(result_df) == sorted(
        (n, min(component)) for n, component in plain.components(edges).items()
    )
