"""Test count-vector R-trees and the Jaccard join against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from tests.llm import support
from tests.support import plain
from tests.support.compare import collect_sorted
from wordloom.llm import count_boxes, count_forest, jaccard_join, queries
from wordloom.llm.count_boxes import Boxes, PackedRTrees
from wordloom.llm.jaccard_join import JaccardJoin, deduplicate_by_component

DOCUMENT_SCHEMA = "doc_id long, text string"


def reference_shingles(text, length=5):
    words = re.findall(r"[^\x20\x09-\x0d]+", support.lower_ascii(text))
    n_shingles = max(len(words) - length + 1, bool(words))
    return frozenset(" ".join(words[n : n + length]) for n in range(n_shingles))


def reference_similar_pairs(shingle_sets, percent=80):
    return [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(sorted(shingle_sets.items()), 2)
        if x & y and 100 * len(x & y) >= percent * len(x | y)
    ]


def reference_components(documents, length=5, percent=80):
    shingle_sets = {
        doc_id: reference_shingles(text, length) for doc_id, text in documents
    }
    components = plain.components(
        [pair[:2] for pair in reference_similar_pairs(shingle_sets, percent)]
    )
    return sorted(
        (n, len(shingles), min(components.get(n, [n])))
        for n, shingles in shingle_sets.items()
    )


def edited(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choices(support.VOCABULARY, k=rng.randrange(3))
    return words


@pytest.fixture(scope="module")
def odd_documents():
    rng = random.Random(0)
    base_words, long_words = (support.prose(rng, n).split() for n in (120, 30_000))
    revisions = [support.prose(rng, 90).split()]
    for _ in range(40):
        revisions.append(edited(rng, revisions[-1], rng.randint(1, 2)))
    near_threshold = [edited(rng, base_words, rng.randint(1, 4)) for _ in range(120)]
    sentences = [support.prose(rng, 40) for _ in range(7)]
    sentence_samples = [rng.sample(sentences, rng.randint(4, 6)) for _ in range(50)]
    # Sets of 100, 80 and 63 shingles: the first two just meet the threshold, the last two just miss it.
    prefixes = [long_words[:104], long_words[:84], long_words[:67]]
    text_parts = [
        *revisions,
        *near_threshold,
        *sentence_samples,
        *prefixes,
        long_words,
        edited(rng, long_words, 200),
    ]
    texts = [
        None,
        None,
        "",
        " \x0b\r\n",
        "One",
        "oNE\x0c",
        "É",
        "é",
        "a b\x1cc",
        "a b c",
    ]
    texts += [
        "a " * 5,
        "a " * 9,
        *map(" ".join, text_parts),
        *[" ".join(revisions[3]).upper()] * 30,
    ]
    return list(enumerate(rng.sample(texts, len(texts)), -20))


@pytest.mark.parametrize("frontier", [3, count_boxes.FRONTIER])
def test_rtree_join_yields_exactly_the_pairs_whose_overlap_bound_meets_threshold(
    monkeypatch, frontier
):
    monkeypatch.setattr(count_boxes, "FRONTIER", frontier)
    rng = np.random.default_rng(0)
    counts = rng.integers(0, 30, (12, 6))[rng.integers(0, 12, 500)]
    counts += rng.integers(0, 4, counts.shape)
    size = counts.sum(axis=1) + rng.integers(0, 9, 500)
    component = rng.integers(0, 40, 500)
    points = Boxes(
        counts, size, 180 * counts.sum(axis=1) // 80 - size, component, component
    )
    batches = PackedRTrees(points, np.array([0, 1, 300])).join(
        *np.array([[0, 1, 1], [0, 1, 2]]), 80
    )
    actual = [
        (min(a, b), max(a, b), bound)
        for batch in batches
        for a, b, bound in zip(*batch)
    ]
    bounds = np.minimum(counts[:, None], counts).sum(axis=2)
    assert actual and sorted(actual) == [
        (a, b, bounds[a, b])
        for a in range(1, 300)
        for b in range(a + 1, 500)
        if component[a] != component[b]
        and 180 * bounds[a, b] >= 80 * (size[a] + size[b])
    ]


@pytest.mark.parametrize("kind", ["sample", "odd", "empty"])
def test_query_matches_reference_sql(
    spark, sample_corpus, odd_documents, tmp_path, kind
):
    corpus_dir = support.write_corpus(
        tmp_path, documents=odd_documents if kind == "odd" else []
    )
    corpus_dir = sample_corpus if kind == "sample" else corpus_dir
    actual = collect_sorted(queries.jaccard_components(spark, corpus_dir))
    assert actual == support.query_duckdb(queries.JACCARD_COMPONENTS_SQL, corpus_dir)
    assert kind != "odd" or actual == reference_components(odd_documents)


def test_components_are_exact_with_deep_trees_loose_bounds_and_small_quotas(
    spark, odd_documents, monkeypatch, no_broadcast
):
    monkeypatch.setattr(count_forest, "UPPER_FANOUT", 4)
    monkeypatch.setattr(count_forest, "NEARBY_POINTS", 2)
    monkeypatch.setattr(jaccard_join, "QUOTA_GROWTH", 8)
    docs_df = spark.createDataFrame(odd_documents, DOCUMENT_SCHEMA)
    join = JaccardJoin(docs_df, shingle_words=3, percent=90, n_groups=2, page_points=5)
    assert collect_sorted(join.components()) == reference_components(
        odd_documents, 3, 90
    )


def test_links_and_members_match_brute_force_on_distinct_shingle_sets(
    spark, odd_documents
):
    join = JaccardJoin(
        spark.createDataFrame(odd_documents, DOCUMENT_SCHEMA), page_points=16
    )
    shingle_sets = {doc_id: reference_shingles(text) for doc_id, text in odd_documents}
    canonical_ids = {
        shingles: doc_id
        for doc_id, shingles in reversed(shingle_sets.items())
        if shingles
    }
    assert collect_sorted(join.members()) == [
        (n, len(s), canonical_ids.get(s, n)) for n, s in shingle_sets.items()
    ]
    expected = reference_similar_pairs(
        {doc_id: shingles for shingles, doc_id in canonical_ids.items()}
    )
    assert collect_sorted(join.links()) == expected
    assert any(jaccard == 0.8 for *_, jaccard in expected)


def test_candidate_count_is_linear_for_near_duplicates_and_templated_texts(
    spark, monkeypatch
):
    rng = random.Random(1)
    candidate_counts = []
    original_verify = JaccardJoin._verified

    def count_and_verify(join, candidates):
        candidate_counts.append(candidates.count())
        return original_verify(join, candidates)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    base_words = support.prose(rng, 150).split()
    template = support.prose(rng, 90)
    texts = [" ".join(edited(rng, base_words, 1)) for _ in range(3000)]
    texts += [f"{template} {support.prose(rng, 15)}" for _ in range(3000)]
    components_df = JaccardJoin(
        spark.createDataFrame(enumerate(texts), DOCUMENT_SCHEMA)
    ).components()
    assert collect_sorted(components_df, "doc_id", "component_id") == [
        (n, n * (n >= 3000)) for n in range(6000)
    ]
    assert sum(candidate_counts) < 3 * 3000


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    text, other_text = (support.prose(random.Random(seed), 100) for seed in (1, 2))
    rows = [
        (1, text),
        (1, text),
        (2, f"{text} more"),
        (None, text),
        (3, other_text),
        (3, other_text[::-1]),
    ]
    docs_df = support.with_extra_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), "id", "size", "digest"
    )
    assert collect_sorted(JaccardJoin(docs_df).components()) == [
        (1, 96, 1),
        (2, 97, 1),
        (3, 96, 3),
    ]


def test_deduplication_keeps_one_intact_document_per_component(
    spark, odd_documents, no_broadcast
):
    assignments = reference_components(odd_documents)
    component_ids = {component_id for _, _, component_id in assignments}
    rows = [
        (None, "no id"),
        *sorted(odd_documents + odd_documents[:9], key=lambda row: row[0]),
    ]
    docs_df = support.with_extra_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), "component_id", "_word"
    )
    components_df = spark.createDataFrame(
        assignments, "doc_id long, n_shingles long, component_id long"
    )
    deduped_df = deduplicate_by_component(docs_df, components_df)
    assert deduped_df.columns == docs_df.columns and len(component_ids) < len(
        assignments
    )
    assert collect_sorted(deduped_df, "doc_id", "text") == [
        row for row in rows if row[0] in {None, *component_ids}
    ]
