"""Test importance weights, resampling and radix sort against pure Python references."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import support
from tests.support import corpora
from tests.support.compare import collect_sorted
from wordloom.llm import queries
from wordloom.llm.importance import (
    HashedNgrams,
    ImportanceModel,
    select_sampled_documents,
    resample,
)
from wordloom.llm.radix_sort import counting_sort_pass, radix_rank

DOCUMENT_SCHEMA = "doc_id long, text string"


def reference_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", support.lower_ascii(text))


def reference_buckets(text, longest):
    words = reference_words(text)
    ngrams = [
        words[i : i + n]
        for n in range(1, longest + 1)
        for i in range(len(words) - n + 1)
    ]
    return [zlib.crc32(" ".join(ngram).encode()) % 10_000 for ngram in ngrams]


def reference_resample(documents, targets, longest=1, percent=10):
    raw_counts = Counter(
        bucket for _, text in documents for bucket in reference_buckets(text, longest)
    )
    target_counts = Counter(
        bucket for text in targets for bucket in reference_buckets(text, longest)
    )
    n_raw = raw_counts.total() + 10_000
    n_target = target_counts.total() + 10_000
    ratios = {
        bucket: (target_counts[bucket] + 1) * n_raw / ((n + 1) * n_target)
        for bucket, n in raw_counts.items()
    }
    rows, candidates = [], []
    for doc_id, text in documents:
        buckets = reference_buckets(text, longest)
        weight = sum(math.floor(1000 * math.log(ratios[bucket])) for bucket in buckets)
        id_hash = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        gumbel_noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        rows.append([doc_id, len(buckets), weight, weight + gumbel_noise, None])
        if len(reference_words(text)) >= 20:
            candidates.append(rows[-1])
    candidates.sort(key=lambda row: (-row[3], row[0]))
    for rank, row in enumerate(candidates[: percent * len(candidates) // 100], 1):
        row[4] = rank
    return Counter(map(tuple, rows))


@pytest.fixture(scope="module")
def odd_documents():
    rng = random.Random(0)
    short_texts = [
        None,
        "",
        " ,;_`{",
        "Don't É é x2Y",
        *(" ".join("a" * n) for n in (19, 20)),
    ]
    # Include enough duplicates to produce tied scores.
    texts = [*short_texts, *[support.prose(rng, 20)] * 400, support.prose(rng, 60_000)]
    texts += [support.prose(rng, rng.randint(5, 60)) for _ in range(100)]
    return [*enumerate(texts, -50), (2**63 - 1, texts[9]), (-(2**63), texts[9])]


@pytest.mark.parametrize("kind", ["sample", "odd", "no target", "empty"])
def test_query_matches_python_reference(
    spark, sample_corpus, odd_documents, tmp_path, kind
):
    targets = (
        [(1, support.prose(random.Random(1), 3000)), (2, None)] if kind == "odd" else []
    )
    documents = [] if kind == "empty" else odd_documents
    corpus_dir = support.write_corpus(tmp_path, documents=documents, benchmark=targets)
    corpus_dir = sample_corpus if kind == "sample" else corpus_dir
    expected = reference_resample(
        [(row["doc_id"], row["text"]) for row in corpora.read(corpus_dir, "documents")],
        [row["text"] for row in corpora.read(corpus_dir, "benchmark")],
    )
    result_df = queries.resampled_documents(spark, corpus_dir)
    assert {dtype for _, dtype in result_df.dtypes} == {"bigint"}
    assert Counter(collect_sorted(result_df)) == expected


def test_handles_bigrams_ties_duplicate_rows_and_column_collisions(
    spark, odd_documents
):
    rows = odd_documents[:-2] + odd_documents[5:12]
    targets = ["a a don t"]
    docs_df = support.with_extra_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), "weight", "position"
    )
    target_df = spark.createDataFrame(enumerate(targets), DOCUMENT_SCHEMA)
    model = ImportanceModel.fit(docs_df, target_df, HashedNgrams(longest=2))
    actual = collect_sorted(resample(docs_df, model, percent=90))
    assert Counter(actual) == reference_resample(rows, targets, longest=2, percent=90)
    sampled = {(doc_id, score) for doc_id, _, _, score, rank in actual if rank}
    assert len({score for _, score in sampled}) < len(sampled)
    support.assert_extra_columns_preserved(model.weigh(docs_df).collect())


def test_resampling_favours_target_distribution_and_skips_null_ids(spark):
    rng = random.Random(2)

    def random_text(vocab_offset):
        return " ".join(
            rng.choices(support.VOCABULARY[vocab_offset : vocab_offset + 700], k=40)
        )

    rows = [(n, random_text(0 if n % 5 == 0 else 500)) for n in range(200)] + [
        (None, random_text(0))
    ]
    docs_df = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    target_df = spark.createDataFrame(
        [(n, random_text(0)) for n in range(100)], DOCUMENT_SCHEMA
    )
    actual = collect_sorted(
        resample(docs_df, ImportanceModel.fit(docs_df, target_df), percent=20)
    )
    assert [row[0] for row in actual if row[4]] == list(range(0, 200, 5))
    assert actual[0][:2] == (None, 40) and actual[0][3:] == (None, None)


def test_sampled_documents_are_returned_intact_with_best_rank(spark, no_broadcast):
    long_text = "word " * 100_000
    rows = [
        (1, "left"),
        (2, long_text),
        (3, "twice"),
        (3, "twice"),
        (4, None),
        (None, "no id"),
    ]
    docs_df = support.with_extra_columns(
        spark.createDataFrame(rows, "doc_id int, text string")
    )
    ranks = [(1, None), (2, 2), (3, 3), (3, 4), (4, 1), (None, None)]
    ranks_df = spark.createDataFrame(ranks, "doc_id long, rank long")
    sampled = select_sampled_documents(docs_df, ranks_df).collect()
    support.assert_extra_columns_preserved(sampled)
    actual = sorted((row.draw_rank, row.text) for row in sampled)
    assert actual == [(1, None), (2, long_text), (3, "twice"), (3, "twice")]
    assert select_sampled_documents(docs_df, ranks_df.limit(0)).isEmpty()


def test_model_save_and_load_preserves_features_and_gains(spark, tmp_path):
    model = ImportanceModel(
        HashedNgrams(longest=2, n_buckets=3), np.array([-7000, 0, 12])
    )
    model.save(spark, f"{tmp_path}/model")
    loaded = ImportanceModel.load(spark, f"{tmp_path}/model")
    assert (loaded.features, loaded.gains.tolist()) == (model.features, [-7000, 0, 12])


@pytest.mark.parametrize("digit_bits", [3, 16])
def test_radix_rank_orders_by_composite_key_with_many_ties(spark, digit_bits):
    rng = random.Random(3)
    rows = [(rng.choice([7, 7, rng.randint(-9, 9)]), 5, n) for n in range(-100, 400)]
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "a int, same int, digit long"
    )
    keys = [F.bitwise_not("a"), F.col("same"), F.col("digit")]
    ranked_df = radix_rank(df, keys, digit_bits, block_rows=16)
    expected = sorted(rows, key=lambda row: (-row[0], row[2]))
    assert collect_sorted(ranked_df, "rank", *df.columns) == [
        (n, *r) for n, r in enumerate(expected, 1)
    ]


def test_counting_sort_pass_is_stable(spark):
    df = spark.range(100).selectExpr("id", "99 - id AS position")
    actual = collect_sorted(
        counting_sort_pass(df, F.col("id") % 3, block_rows=7), "position", "id"
    )
    assert actual == list(enumerate(sorted(range(99, -1, -1), key=lambda n: n % 3)))


def test_equal_keys_get_consecutive_ranks_and_null_keys_are_rejected(spark):
    assert collect_sorted(radix_rank(spark.range(3), [F.lit(4)]), "rank") == [
        (1,),
        (2,),
        (3,),
    ]
    with pytest.raises(ValueError, match="null"):
        radix_rank(spark.range(3), [F.nullif(F.col("id"), F.lit(1))])
