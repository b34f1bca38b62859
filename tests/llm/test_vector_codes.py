"""Test trie search and product quantisation codebooks and codes against brute force."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import support
from tests.support import corpora
from tests.support.compare import collect_sorted
from wordloom.llm import part_trie, queries
from wordloom.llm.vector_codes import Codebooks

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"


def reference_nearest(subvectors, centroids):
    distances = np.square(subvectors[:, None] - centroids).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def reference_codes(rows):
    def is_valid(vector):
        return vector is not None and all(
            x is not None and math.isfinite(x) for x in vector
        )

    rows = sorted(
        (row for row in rows if is_valid(row["embedding"])), key=lambda r: r["vec_id"]
    )
    if not rows:
        return []
    quantised = np.array(
        [[math.floor(256 * x) for x in row["embedding"]] for row in rows]
    )
    codes, errors, codebook_values = [], 0, []
    for subvectors in np.split(quantised, 16, axis=1):
        centroids = subvectors[:64].copy()
        for _ in range(2):
            nearest, _ = reference_nearest(subvectors, centroids)
            for cluster in set(nearest):
                centroids[cluster] = (
                    subvectors[nearest == cluster].sum(axis=0)
                    // (nearest == cluster).sum()
                )
        nearest, error = reference_nearest(subvectors, centroids)
        codes, errors, codebook_values = (
            [*codes, nearest],
            errors + error,
            [*codebook_values, *centroids.flat],
        )
    digest = hashlib.sha256(",".join(map(str, codebook_values)).encode()).hexdigest()
    error_by_label = Counter()
    for row, error in zip(rows, errors):
        error_by_label[row["label"]] += error
    return sorted(
        (
            row["vec_id"],
            "".join(f"{n:02x}" for n in code),
            error,
            error_by_label[row["label"]],
            digest,
        )
        for row, code, error in zip(rows, zip(*codes), errors)
    )


def make_skewed_embeddings(n_rows):
    """Build low-cardinality embeddings so that subvectors repeat and distances tie.

    A third of the rows share the same vector.
    """
    rng = random.Random(0)
    vectors = [[rng.randint(-5, 5) / 512 for _ in range(48)] for _ in range(n_rows)]
    vectors[::3] = [vectors[0]] * len(vectors[::3])
    rows = [
        (9 - n, vector, rng.choice([None, 0, 1])) for n, vector in enumerate(vectors)
    ]
    invalid_vectors = [
        None,
        *([value] + [0.0] * 47 for value in (None, math.nan, math.inf, -math.inf)),
    ]
    invalid_rows = [(-999 - n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    return [*rows, *rows[-2:], (10, [0.0] * 48, 0), *invalid_rows]


@pytest.mark.parametrize("nodes_at_once", [1, 7, part_trie.NODES_AT_ONCE])
@pytest.mark.parametrize("height", [1, 4, 9])
def test_trie_search_matches_brute_force(monkeypatch, nodes_at_once, height):
    monkeypatch.setattr(part_trie, "NODES_AT_ONCE", nodes_at_once)
    subvectors, centroids = np.split(
        np.random.default_rng(0).integers(-3, 4, (920, height)), [900]
    )
    unique_rows, inverse = part_trie.unique_rows_with_inverse(subvectors)
    assert unique_rows.tolist() == sorted(
        map(list, set(map(tuple, subvectors.tolist())))
    )
    actual = np.stack(part_trie.find_nearest_centroids(unique_rows, centroids))[
        :, inverse
    ]
    assert np.array_equal(actual, reference_nearest(subvectors, centroids))


@pytest.mark.parametrize("kind", ["sample", "odd", "few", "empty"])
def test_query_matches_brute_force(spark, sample_corpus, tmp_path, every_task, kind):
    rows = {"odd": make_skewed_embeddings(600), "few": make_skewed_embeddings(5)}.get(
        kind, []
    )
    corpus_dir = (
        sample_corpus
        if kind == "sample"
        else support.write_corpus(tmp_path, embeddings=rows)
    )
    expected = reference_codes(corpora.read(corpus_dir, "embeddings"))
    assert collect_sorted(queries.embedding_codes(spark, corpus_dir)) == expected


def test_saved_codebooks_report_actual_reconstruction_error(spark, tmp_path):
    vectors = np.random.default_rng(1).normal(size=(300, 8)).astype(np.float32)
    df = spark.createDataFrame(enumerate(vectors.tolist()), EMBEDDING_SCHEMA)
    df = support.with_extra_columns(df, "code", "leaf", "weight")
    Codebooks.fit(df, n_parts=4, n_entries=16, n_rounds=3).save(
        spark, f"{tmp_path}/books"
    )
    codebooks = Codebooks.load(spark, f"{tmp_path}/books")
    rows = codebooks.decode(codebooks.encode(df)).orderBy("vec_id").collect()
    support.assert_extra_columns_preserved(rows)
    residuals = np.floor(256 * vectors) - np.floor(
        256 * np.array([row.decoded for row in rows])
    )
    assert [row.error for row in rows] == np.square(residuals).sum(axis=1).tolist()
    untrained_df = Codebooks.fit(df, n_parts=4, n_entries=16, n_rounds=0).encode(df)
    assert sum(row.error for row in rows) < sum(
        row.error for row in untrained_df.collect()
    )


def test_encodes_ragged_vectors_extreme_values_and_null_ids(spark):
    rows = [
        (1, [0.5, 0.5, 0.5]),
        (2, []),
        (3, [3e38, -3e38]),
        (None, [0.5]),
        (4, [0.0, 0.0]),
    ]
    df = spark.createDataFrame(rows, EMBEDDING_SCHEMA)
    codebooks = Codebooks.fit(df, n_parts=2)
    assert codebooks.entries.shape == (2, 5, 2)
    encoded = collect_sorted(codebooks.encode(df), "vec_id", "code", "error")
    assert [code.hex() for _, code, _ in encoded] == [
        "0401",
        "0000",
        "0101",
        "0201",
        "0101",
    ]
    assert not any(error for *_, error in encoded)
    single_centroid_df = Codebooks.fit(df, n_parts=2, n_entries=1).encode(df)
    assert all(error > 0 for (error,) in collect_sorted(single_centroid_df, "error"))


def test_decode_propagates_nulls_and_rejects_invalid_codes(spark):
    codebooks = Codebooks(np.arange(12).reshape(2, 3, 2), scale=2)

    def decode_codes(*codes):
        codes_df = spark.createDataFrame(
            pa.table({"code": pa.array(codes, pa.binary())})
        ).coalesce(1)
        return [row.decoded for row in codebooks.decode(codes_df).collect()]

    first = [1.25, 1.75, 5.25, 5.75]
    second = [0.25, 0.75, 3.25, 3.75]
    assert decode_codes(None, bytes([1, 2]), None, bytes(2)) == [
        None,
        first,
        None,
        second,
    ]
    assert decode_codes(None) == [None]
    for invalid_code in (bytes(1), bytes([0, 3])):
        with pytest.raises(Exception, match="2 bytes below 3"):
            decode_codes(bytes(2), invalid_code)
