"""Tests for language model smoothing, interpolation, word vectors and text generation."""

import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from tests.support import corpora, plain
from tests.support.compare import collect_sorted
from wordloom.models.generation import generate_lines
from wordloom.models.held_out import fit_mixture_weights
from wordloom.models.kneser_ney import KneserNeyModel
from wordloom.models.next_word import NextWordPredictor
from wordloom.operators.bigrams import pair_counts
from wordloom.plans import eigenvectors
from wordloom.queries import models
from wordloom.sources.tables import read_table


def test_reloaded_model_probabilities_sum_to_one_over_seen_and_unseen_pairs(
    spark, awkward_corpus, tmp_path
):
    lines_df = read_table(spark, awkward_corpus, "text_lines")
    path = str(tmp_path / "model")
    KneserNeyModel.fit(pair_counts(lines_df)).save(path)
    vocabulary = plain.word_counts(plain.read_corpus_lines(awkward_corpus))
    pairs = [(w1, w2) for w1 in ("the", "cat", "alone", "unknown") for w2 in vocabulary]
    scored_df = KneserNeyModel.load(spark, path).score(
        spark.createDataFrame(pairs, ["w1", "w2"])
    )
    totals = [total for _, total in scored_df.groupBy("w1").sum("prob").collect()]
    assert totals == pytest.approx([1] * 4)


def test_reloaded_predictor_uses_longest_known_context(spark, tmp_path):
    lines_df = spark.createDataFrame([("a b c",), ("b d",), ("b d",)], ["line"])
    NextWordPredictor.fit(lines_df).save(str(tmp_path / "model"))
    contexts = [("a", "b"), ("z", "b"), (None, "c"), (None, None)]
    model = NextWordPredictor.load(spark, str(tmp_path / "model"))
    assert collect_sorted(
        model.predict(spark.createDataFrame(contexts, ["before_last", "last"]))
    ) == [
        (None, None, "b", 0),
        (None, "c", "b", 0),
        ("a", "b", "c", 2),
        ("z", "b", "d", 1),
    ]


def test_interpolation_weights_reach_reference_em_log_likelihood(spark, corpus):
    train_lines = plain.read_corpus_lines(corpus)
    unigram_counts = plain.word_counts(train_lines)
    bigram_counts = plain.pair_counts(train_lines)
    context_counts = plain.marginal(bigram_counts, 0)
    n_words = unigram_counts.total()
    texts = [article["text"] or "" for article in corpora.read(corpus, "articles")]
    held_out_counts = plain.pair_counts(
        line for text in texts for line in re.split("[\r\n]", text)
    )
    probs = np.array(
        [
            (
                bigram_counts[a, b] / max(context_counts[a], 1),
                unigram_counts[b] / n_words,
                1 / (len(unigram_counts) + 1),
            )
            for a, b in held_out_counts.elements()
        ]
    )
    em_weights = np.full(3, 1 / 3)
    for _ in range(2000):
        em_weights *= (probs / (probs @ em_weights)[:, None]).mean(axis=0)

    fitted_weights = dict(models.interpolation_weights(spark, corpus).collect())
    weights = np.array(
        [fitted_weights[name] for name in ("bigram", "unigram", "uniform")]
    )
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
    assert np.log(probs @ weights).mean() >= np.log(probs @ em_weights).mean() - 1e-4


@pytest.mark.parametrize(
    ("cases", "expected"),
    [
        ([(0.0, 0.0, 1.0, 5)], [0, 0, 1]),
        ([(0.5, 0.499, 0.1, 5)], [1, 0, 0]),
        ([(1.0, 0.0, 1e-9, 3), (0.0, 1.0, 1e-9, 1)], [0.75, 0.25, 0]),
    ],
)
def test_mixture_weights_can_lie_on_simplex_boundary(spark, cases, expected):
    probs_df = spark.createDataFrame(cases, "a double, b double, c double, n long")
    weights = [
        weight
        for _, weight in collect_sorted(fit_mixture_weights(probs_df, ["a", "b", "c"]))
    ]
    assert weights == pytest.approx(expected, abs=2e-3)


def test_interpolation_weights_are_empty_without_held_out_pairs(spark, empty_corpus):
    assert models.interpolation_weights(spark, empty_corpus).isEmpty()


def test_words_with_similar_contexts_are_nearest_neighbours(spark, tmp_path):
    rng = random.Random(0)
    clusters = [
        [corpora.word(100 * cluster_id + n) for n in range(15)]
        for cluster_id in range(12)
    ]
    patterns = [rng.sample(clusters, 3) for _ in range(20)]
    lines = [" ".join(map(rng.choice, rng.choice(patterns))) for _ in range(8000)]
    edge_case_lines = ["alone", "Alone!", None, "", "42"]
    corpus_dir = corpora.write(
        tmp_path, text_lines=corpora.make_line_rows([*lines, *edge_case_lines])
    )

    vectors = {
        row.term: row.vector for row in models.word_vectors(spark, corpus_dir).collect()
    }
    assert vectors.pop("alone") == [0] * 32
    assert vectors.keys() == plain.word_counts(lines).keys()
    terms = list(vectors)
    matrix = np.array(list(vectors.values()))
    assert np.linalg.norm(matrix, axis=1) == pytest.approx(1, abs=1e-5)
    nearest = (matrix @ matrix.T - 2 * np.eye(len(terms))).argmax(axis=1)
    assert np.mean([term[:2] == terms[i][:2] for term, i in zip(terms, nearest)]) > 0.95


def test_word_vectors_match_exact_eigendecomposition(spark, sample_corpus):
    lines = [plain.words(line) for line in plain.read_corpus_lines(sample_corpus)]
    term_ids = {
        term: n for n, term in enumerate({word for line in lines for word in line})
    }
    counts = np.zeros((len(term_ids), len(term_ids)))
    for a, b in (
        pair for line in lines for gap in (1, 2) for pair in zip(line, line[gap:])
    ):
        counts[term_ids[a], term_ids[b]] += 1
    counts += counts.T
    expected_counts = np.outer(counts.sum(axis=0), counts.sum(axis=0)) / counts.sum()
    lifts = np.divide(
        counts,
        expected_counts,
        out=np.ones_like(counts),
        where=counts > expected_counts,
    )
    eigvals, eigvecs = np.linalg.eigh(np.log(lifts))
    top_indices = np.argsort(-np.abs(eigvals))[:32]
    expected = eigvecs[:, top_indices] * np.abs(eigvals[top_indices]) ** 0.5

    frequent_rows = models.word_vectors(spark, sample_corpus).filter("n >= 5").collect()
    actual = np.array([row.vector for row in frequent_rows])
    expected = expected[[term_ids[row.term] for row in frequent_rows]]
    expected /= np.linalg.norm(expected, axis=1, keepdims=True)
    assert np.abs(actual @ actual.T - expected @ expected.T).max() < 0.01


@pytest.mark.parametrize("n_keys", [0, 3, 60])
def test_eigenvectors_are_correct_across_multiple_matrix_blocks(
    spark, monkeypatch, no_broadcast, n_keys
):
    monkeypatch.setattr(eigenvectors, "PANEL_ROWS", 20)
    monkeypatch.setattr(eigenvectors, "STRIP_ENTRIES", 500)
    basis, _ = np.linalg.qr(np.random.default_rng(0).standard_normal((n_keys, n_keys)))
    eigvals = (-0.6) ** np.arange(n_keys)
    entries = [
        (*key, float(weight))
        for key, weight in np.ndenumerate(basis * eigvals @ basis.T)
    ]
    entries_df = spark.createDataFrame(entries, "a long, b long, weight double")
    rows = collect_sorted(
        eigenvectors.compute_dominant_eigenvectors(entries_df, 4, 1e-5, power=1)
    )
    actual = np.reshape([row for _, row in rows], (n_keys, 4))
    expected = (basis * eigvals)[:, :4]
    assert actual @ actual.T == pytest.approx(expected @ expected.T, abs=1e-5)


def count_transitions(lines):
    return Counter(
        transition
        for words in lines
        if words
        for transition in pairwise(["", *words, ""])
    )


def test_generated_lines_follow_corpus_transition_probabilities(spark, medium_corpus):
    source_lines = [
        tuple(words)
        for line in plain.read_corpus_lines(medium_corpus)
        if (words := plain.words(line))
    ]
    generated = dict(collect_sorted(models.generate_text(spark, medium_corpus)))
    assert list(generated) == list(range(1, len(source_lines) + 1))
    source_counts = count_transitions(source_lines)
    generated_counts = count_transitions(generated.values())
    assert generated_counts.keys() <= source_counts.keys()
    source_totals = plain.marginal(source_counts, 0)
    generated_totals = plain.marginal(generated_counts, 0)
    for (a, b), n in source_counts.items():
        expected = generated_totals[a] * n / source_totals[a]
        assert abs(generated_counts[a, b] - expected) <= 6 * expected**0.5 + 6
    long_lines = {tuple(words) for words in generated.values() if len(words) >= 5}
    assert len(long_lines & set(source_lines)) < 0.05 * len(long_lines)


def test_generated_lines_are_deterministic_for_given_seed(spark, no_broadcast):
    texts = ["a b c", "a b d", "b c", "e a c", None, "42"] * 5 + ["a f", "f c", "g"]
    lines_df = spark.createDataFrame([(text,) for text in texts], "line string")
    generated = collect_sorted(generate_lines(lines_df))
    assert len(generated) == 23 and generated != collect_sorted(
        generate_lines(lines_df, seed=1)
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("wordloom.models.generation.PAGE_TICKETS", 7)
        for common_steps in (1, 8):
            assert (
                collect_sorted(generate_lines(lines_df.repartition(3), 0, common_steps))
                == generated
            )


def test_empty_corpus_generates_no_lines(spark, empty_corpus):
    assert models.generate_text(spark, empty_corpus).collect() == []
