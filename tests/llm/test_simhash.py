"""Test SimHash fingerprints, the trie join and connected components against brute force."""

import random
import re
import string

import numpy as np
import pytest
import xxhash

from tests.llm import support
from tests.support import corpora, plain
from tests.support.compare import collect_sorted
from wordloom.llm import queries, simhash, trie_join

ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0d]+", (text or "").translate(ASCII_LOWER_TABLE))
    shingles = [
        " ".join(words[n : n + 4]) for n in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints, max_distance):
    keys = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(keys[:, None] ^ keys) <= max_distance
    labels = np.arange(len(keys))
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, len(keys)).min(axis=1), labels
    ):
        labels = new_labels
    return labels.tolist()


def make_chained_keys(n_keys, max_bit_flips):
    """Generate keys by flipping a few bits of earlier ones, producing chains and near misses."""
    rng = random.Random(0)
    keys = [0, 2**64 - 1, 2**63]
    while len(keys) < n_keys:
        flipped_bits = rng.sample(range(64), rng.randint(1, max_bit_flips))
        keys.append(rng.choice(keys) ^ sum(1 << bit for bit in flipped_bits))
    return sorted(set(keys))


@pytest.mark.parametrize("max_distance", [0, 1, 3, 4, 9])
@pytest.mark.parametrize("frontier", [50, trie_join.FRONTIER])
def test_combined_trie_components_match_brute_force(
    monkeypatch, max_distance, frontier
):
    monkeypatch.setattr(trie_join, "FRONTIER", frontier)
    keys = make_chained_keys(600, max_distance + 2)
    edges = []
    for trie_index in range(max_distance + 1):
        shift = trie_index * (64 // (max_distance + 1))
        rotated = np.array(
            [(key << shift | key >> (64 - shift)) % 2**64 for key in keys], np.uint64
        )
        order = np.argsort(rotated)
        edges += zip(
            order, order[trie_join.find_key_components(rotated[order], max_distance)]
        )
    components = plain.components(edges)
    assert [min(components[n]) for n in range(len(keys))] == reference_components(
        keys, max_distance
    )


def test_splits_oversized_nodes_across_tasks(spark):
    keys = make_chained_keys(1500, 6)
    signed_keys = np.array(keys, np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        enumerate(signed_keys), "id long, fingerprint long"
    )
    components = plain.components(
        collect_sorted(trie_join.find_spanning_edges(fingerprints_df, 4, task_rows=25))
    )
    assert [
        min(components.get(n, [n])) for n in range(len(keys))
    ] == reference_components(keys, 4)


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(0)
    words = support.prose(rng, 300).split()
    revisions = []
    for _ in range(40):
        words[rng.randrange(300)] = "edited"
        revisions.append(" ".join(words))
    short_texts = [
        None,
        "",
        " \x0b\r\n",
        "One",
        "one two\x0cTHREE",
        "a b\x1cc É",
        "a a a a a b",
    ]
    return [
        *short_texts,
        *revisions,
        *[revisions[0].upper()] * 25,
        support.prose(rng, 70_000),
    ]


@pytest.mark.parametrize("corpus_kind", ["sample", "odd", "empty"])
def test_query_matches_brute_force(
    spark, sample_corpus, odd_texts, tmp_path, corpus_kind
):
    edge_case_docs = list(enumerate(odd_texts, -5)) if corpus_kind == "odd" else []
    corpus_dir = support.write_corpus(tmp_path, documents=edge_case_docs)
    corpus_dir = sample_corpus if corpus_kind == "sample" else corpus_dir
    documents = sorted(
        (row["doc_id"], row["text"]) for row in corpora.read(corpus_dir, "documents")
    )
    fingerprints = [reference_fingerprint(text) for _, text in documents]
    root_indices = reference_components(fingerprints, 4) if documents else []
    assert collect_sorted(queries.near_duplicate_components(spark, corpus_dir)) == [
        (doc_id, f"{fingerprint:016x}", documents[root_index][0])
        for (doc_id, _), fingerprint, root_index in zip(
            documents, fingerprints, root_indices
        )
    ]


def test_deduplication_keeps_one_document_per_component(spark, no_broadcast):
    rng = random.Random(1)
    long_text = support.prose(rng, 2000)
    short_text = support.prose(rng, 50)
    rows = [
        (3, long_text),
        (3, long_text),
        (4, f"{long_text} More."),
        (5, short_text),
        (None, short_text),
        (7, None),
    ]
    documents = spark.createDataFrame([*rows, (8, "")], "doc_id int, text string")
    documents = support.with_extra_columns(
        documents, "fingerprint", "component_id", "order"
    )
    deduplicated_df = simhash.drop_near_duplicates(documents)
    assert deduplicated_df.dtypes == documents.dtypes
    result = deduplicated_df.collect()
    assert sorted(row[:2] for row in result) == [
        (3, long_text),
        (5, short_text),
        (7, None),
    ]
    support.assert_extra_columns_preserved(result)
