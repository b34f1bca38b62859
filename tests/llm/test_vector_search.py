"""Test the LSH forest and the bit-sliced index against brute force."""

import math

import numpy as np
import pytest

from tests.llm import support
from tests.support.compare import collect_sorted
from wordloom.llm import queries
from wordloom.llm.bit_slices import BitSlicedIndex
from wordloom.llm.prefix_forest import (
    LABEL_BITS,
    Hyperplanes,
    Shard,
    SortedTrees,
    nearest_neighbours,
)

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTORS = [None, [1.0, None], [math.nan, 1.0], [1.0, -math.inf]]


def brute_force_top_k(vectors, query_ids, k):
    rows = []
    for query_id in query_ids:
        candidates = []
        for vec_id, vector in vectors.items():
            score = 0
            for x, y in zip(vectors[query_id], vector):
                score += x * y
            candidates += [(-score, vec_id)] * (vec_id != query_id)
        rows += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(sorted(candidates)[:k], 1)
        ]
    return sorted(rows)


def compute_recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


@pytest.fixture(scope="module")
def odd_vectors():
    """Return vectors with mixed dimensions and norms, and some negative IDs. A third are identical."""
    rng = np.random.default_rng(0)
    samples = (rng.standard_normal((300, 7)) * rng.uniform(0.1, 9, (300, 1))).tolist()
    vectors = {n - 50: samples[0 if n % 3 == 0 else n] for n in range(300)}
    return vectors | {300: [0.5, -2.0], 310: [0.0] * 7, 320: [], 330: [-1e-9] * 7}


def make_embeddings_with_extra_columns(spark, vectors):
    rows = [*vectors.items(), (0, vectors[0]), (None, vectors[1])]
    rows += [(1000 + 10 * n, vector) for n, vector in enumerate(INVALID_VECTORS)]
    return support.with_extra_columns(
        spark.createDataFrame(rows, EMBEDDING_SCHEMA), "vector", "shard", "score"
    )


def test_forest_query_reaches_90_percent_recall_with_exact_scores(spark, medium_corpus):
    actual = collect_sorted(queries.nearest_embeddings(spark, medium_corpus))
    expected = support.query_duckdb(queries.EXACT_NEIGHBOURS_SQL, medium_corpus)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert compute_recall(actual, expected) >= 0.9
    scores = {(row[0], row[2]): row[3] for row in expected}
    assert all(
        scores.get((q, i), score) == pytest.approx(score, 1e-12)
        for q, _, i, score in actual
    )


def test_recall_holds_for_unequal_norms_across_shards(spark):
    rng = np.random.default_rng(1)
    samples = rng.standard_normal((2000, 16)) * rng.lognormal(0, 0.3, (2000, 1))
    vectors = dict(enumerate(samples.tolist()))
    df = spark.createDataFrame(vectors.items(), EMBEDDING_SCHEMA)
    result_df = nearest_neighbours(df, df.filter("vec_id < 50"), 10, shard_rows=700)
    assert (
        compute_recall(
            collect_sorted(result_df), brute_force_top_k(vectors, range(50), 10)
        )
        >= 0.9
    )


@pytest.mark.parametrize(("k", "shard_rows"), [(5, 100), (400, 100), (5, 3)])
def test_exhaustive_forest_search_is_exact_on_edge_case_rows(
    spark, odd_vectors, monkeypatch, k, shard_rows
):
    monkeypatch.setattr("wordloom.llm.prefix_forest.LEAF_ROWS", 2)
    df = make_embeddings_with_extra_columns(spark, odd_vectors)
    query_df = df.filter("vec_id % 10 = 0")
    result_df = nearest_neighbours(df, query_df, k, 1, n_trees=3, shard_rows=shard_rows)
    nonzero_vectors = {
        vec_id: vector for vec_id, vector in odd_vectors.items() if any(vector)
    }
    assert collect_sorted(result_df) == brute_force_top_k(
        nonzero_vectors, [n for n in nonzero_vectors if n % 10 == 0], k
    )


def test_large_norm_outliers_do_not_cause_full_scan():
    rng = np.random.default_rng(3)
    planes = Hyperplanes(96, 64, 0)
    vectors = np.tile(rng.normal(size=(200, 64)), (50, 1)) + rng.normal(
        0, 0.3, (10_000, 64)
    )
    vectors[-5:] *= [[10], [10], [30], [100], [1e30]]
    shard = Shard(np.arange(10_000), vectors, planes)
    n_hits = 0
    for row, labels in enumerate(planes.labels(vectors[:100])):
        ids, _ = shard.nearest(row, vectors[row], labels, -math.inf, 20, 0.93)
        expected_ids = [
            other for other in np.argsort(-vectors @ vectors[row])[:21] if other != row
        ][:20]
        n_hits += len(set(ids) & set(expected_ids))
    assert n_hits >= 0.9 * 100 * 20 and shard.n_scored < 0.05 * 100 * 10_000


def test_score_threshold_from_other_shards_prunes_search():
    planes = Hyperplanes(96, 64, 0)
    vectors = np.random.default_rng(4).normal(size=(5000, 64))
    scored_counts = []
    for score_threshold in (-math.inf, 60):
        shard = Shard(np.arange(5000), vectors, planes)
        shard.nearest(
            0, vectors[0], planes.labels(vectors[:1])[0], score_threshold, 20, 0.93
        )
        scored_counts.append(shard.n_scored)
    assert scored_counts[1] < scored_counts[0] / 10


def test_ascend_first_visits_each_row_at_longest_common_prefix():
    labels = np.random.default_rng(2).integers(2**LABEL_BITS, size=(500, 4))
    first_visit_depths = {}
    for depth, rows in SortedTrees(labels).ascend(labels[7] ^ 5):
        first_visit_depths = dict.fromkeys(rows.tolist(), depth) | first_visit_depths
    min_xors = (labels ^ labels[7] ^ 5).min(axis=1).tolist()
    assert first_visit_depths == {
        row: LABEL_BITS - x.bit_length() for row, x in enumerate(min_xors)
    }


def test_bit_sliced_query_matches_reference_sql(spark, medium_corpus):
    result_df = queries.top_quantised_products(spark, medium_corpus)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert collect_sorted(result_df) == support.query_duckdb(
        queries.TOP_QUANTISED_PRODUCTS_SQL, medium_corpus
    )


@pytest.mark.parametrize(("scale", "k"), [(0.2, 5), (64, 400), (1e7, 5)])
def test_bit_sliced_search_is_exact_on_edge_case_rows(spark, odd_vectors, scale, k):
    df = make_embeddings_with_extra_columns(spark, odd_vectors)
    index = BitSlicedIndex.build(df, scale, shard_rows=100)
    result_df = index.search(df.filter("vec_id % 10 = 0"), k, block_queries=20)
    quantised = {
        i: [math.floor(scale * x) for x in vector] for i, vector in odd_vectors.items()
    }
    assert collect_sorted(result_df) == brute_force_top_k(
        quantised, [n for n in quantised if n % 10 == 0], k
    )


def test_scores_saturate_on_int64_overflow(spark):
    df = spark.createDataFrame(
        [(1, [1e30]), (2, [1e30]), (3, [-1e30]), (4, [0.0])], EMBEDDING_SCHEMA
    )
    result_df = BitSlicedIndex.build(df, 64).search(df.filter("vec_id = 1"), 3)
    assert collect_sorted(result_df) == [
        (1, 1, 2, 2**63 - 1),
        (1, 2, 4, 0),
        (1, 3, 3, 1 - 2**63),
    ]


@pytest.mark.parametrize("embeddings", [[], [(0, [1.0])]])
@pytest.mark.parametrize(
    "query", [queries.nearest_embeddings, queries.top_quantised_products]
)
def test_returns_no_rows_without_candidates(spark, tmp_path, query, embeddings):
    assert (
        query(spark, support.write_corpus(tmp_path, embeddings=embeddings)).collect()
        == []
    )
