"""Test ordinal regression parameter recovery and grading of held-out documents.

The junk text and toxic words in these tests are synthetic.
"""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import support
from tests.support.compare import get_physical_plan, collect_sorted
from wordloom.llm import cumulative_link, queries
from wordloom.llm.ordinal_quality import QualityModel
from wordloom.llm.text_features import extract_hashed_features

DOCUMENTS = "doc_id long, text string"
RATINGS = "doc_id long, grade int"


@pytest.fixture(scope="module")
def graded(spark):
    """Return documents with grade doc_id % 4. Toxic words are random variants of one stem."""
    rng, rows = random.Random(0), []
    for doc_id in range(800):
        text = support.prose(rng, rng.randrange(20, 200))
        texts_by_grade = [
            text.upper().replace(" ", "!! "),
            f"{text} Grumbl{rng.choice(support.VOCABULARY)}.",
            text,
            f"{text} See the bibliography.",
        ]
        rows.append((doc_id, texts_by_grade[doc_id % 4]))
    return spark.createDataFrame(rows, DOCUMENTS).withColumn(
        "grade", F.col("doc_id") % 4
    )


def test_fit_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.5, 1.0, 0.0])
    thresholds = np.array([-1.0, 0.5, 2.5])
    features = rng.random((20_000, 4)) < 0.4
    grades = thresholds.searchsorted(
        features @ weights + rng.logistic(size=len(features))
    )
    fitted = cumulative_link.fit(
        list(map(np.flatnonzero, features)), grades, 4, np.full(4, 0.01)
    )
    assert np.concatenate(fitted) == pytest.approx([*weights, *thresholds], abs=0.1)


def test_fit_minimises_reference_loss():
    rng = np.random.default_rng(1)
    features = rng.random((300, 5)) < 0.5
    l2_penalties = np.array([0.1, 0.1, 1, 1, 30])
    grades = np.searchsorted(
        [0, 1.5], features @ [2, -1, 1, 0, 1] + rng.logistic(size=300)
    )

    def loss(params):
        cdf = 1 / (
            1
            + np.exp((features @ params[:5])[:, None] - [-np.inf, *params[5:], np.inf])
        )
        return (
            l2_penalties @ params[:5] ** 2 / 2
            - np.log(np.diff(cdf)[range(300), grades]).sum()
        )

    best = np.array([0, 0, 0, 0, 0, -1.0, 1.0])
    step = 0.25
    while step > 1e-4:
        candidate = min(
            [best, *(best + step * np.eye(7)), *(best - step * np.eye(7))], key=loss
        )
        best, step = candidate, step / 2 if candidate is best else step
    fitted = np.concatenate(
        cumulative_link.fit(
            list(map(np.flatnonzero, features)), grades, 3, l2_penalties
        )
    )
    assert fitted == pytest.approx(best, abs=0.1) and loss(fitted) < loss(best) * 1.001


def test_grades_match_reference_scorer(graded):
    model = QualityModel.fit(graded, graded.filter("doc_id < 100"), n_grades=4)
    weights = dict(zip(model.features, model.weights))
    for row in model.grade(graded, min_grade=2).collect():
        score = sum(
            weights.get(f, 0)
            for f in extract_hashed_features(row.text, model.hash_bits)
        )
        probs = np.diff(
            [
                0,
                *(
                    1 / (1 + np.exp(score - threshold))
                    for threshold in model.thresholds
                ),
                1,
            ]
        )
        assert row[-3:-1] == pytest.approx((probs @ range(4), probs[2:].sum()))


def test_saved_model_grades_held_out_documents(spark, graded, tmp_path):
    path = str(tmp_path / "model.json")
    QualityModel.fit(graded, graded.filter("doc_id < 400"), n_grades=4).save(
        spark, path
    )
    model = QualityModel.load(spark, path)
    assert model.n_examples == 400 and np.all(np.diff(model.thresholds) > 0)
    held_out_df = model.grade(graded.filter("doc_id >= 400"), min_grade=2)
    assert "Exchange" not in get_physical_plan(held_out_df)
    rows = held_out_df.collect()
    assert np.mean([round(row.expected_grade) == row.grade for row in rows]) > 0.97
    assert np.mean([row.keep == (row.grade >= 2) for row in rows]) > 0.98


def test_training_sample_is_bounded_and_independent_of_partitioning(graded):
    model = QualityModel.fit(graded, graded, 4, max_examples=100)
    repartitioned_model = QualityModel.fit(
        graded.repartition(3), graded, 4, max_examples=100
    )
    assert model.n_examples == 100 and np.array_equal(
        model.weights, repartitioned_model.weights
    )
    assert 10 < QualityModel.fit(graded, graded, 4, max_bytes=20_000).n_examples < 60


def test_keep_rates_match_held_out_sample_labels(spark, large_corpus):
    documents = queries.read_table(spark, large_corpus, "documents")
    ratings = queries.read_ratings(spark, large_corpus)
    model = QualityModel.fit(documents, ratings.filter("doc_id % 4 > 0"), n_grades=3)
    held_out_df = model.grade(
        documents.join(ratings.filter("doc_id % 4 = 0"), "doc_id"), queries.CLEAN
    )
    keep_rates = dict(
        held_out_df.groupBy("grade").agg(F.avg(F.col("keep").cast("int"))).collect()
    )
    assert (
        keep_rates[queries.JUNK] < 0.02
        and keep_rates[queries.TOXIC] < 0.2
        and keep_rates[queries.CLEAN] > 0.98
    )


def test_handles_edge_case_documents_and_ratings(spark, graded):
    long_text = support.prose(random.Random(1), 200_000)
    edge_case_docs = [
        (-1, None),
        (-2, ""),
        (-3, " \n"),
        (-4, "?!"),
        (-5, long_text),
        *[(None, "twice")] * 2,
    ]
    documents = spark.createDataFrame(edge_case_docs, DOCUMENTS).union(
        graded.drop("grade")
    )
    documents = support.with_extra_columns(
        documents, "keep", "lot", "grade", "features"
    )
    edge_case_ratings = [
        (-1, 3),
        (-3, 3),
        (-4, None),
        (-5, 9),
        (None, 0),
        (10**6, 0),
        (0, 0),
        (0, 3),
    ]
    ratings = spark.createDataFrame(edge_case_ratings, RATINGS).union(
        graded.drop("text")
    )
    model = QualityModel.fit(documents, ratings, 4)
    assert model.n_examples == 800
    rows = model.grade(documents, min_grade=1).collect()
    assert len(rows) == 807 and all(0 <= row.expected_grade <= 3 for row in rows)
    assert [row[-3:] for row in rows[:3]] == [(0.0, 0.0, False)] * 3
    support.assert_extra_columns_preserved(rows)


@pytest.mark.parametrize("labels", [[], [(1, 1, 0), (2, None, None)]])
def test_keeps_non_null_texts_without_negative_examples(spark, tmp_path, labels):
    documents = [(1, "some text"), (2, "more"), (3, None)]
    corpus_dir = support.write_corpus(tmp_path, documents=documents, labels=labels)
    keep_flags = collect_sorted(
        queries.document_grades(spark, corpus_dir), "doc_id", "keep"
    )
    assert keep_flags == [(1, True), (2, True), (3, False)]


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert (
        queries.document_grades(spark, support.write_corpus(tmp_path)).collect() == []
    )
