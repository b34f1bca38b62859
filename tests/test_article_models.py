"""Test the article models against brute-force reference results and held-out labels."""

import random
from collections import defaultdict

import numpy as np
import pytest

from tests.support import corpora, plain
from tests.support.compare import collect_sorted
from wordloom.models.topic_classifier import TopicClassifier, compute_accuracy
from wordloom.queries import models
from wordloom.sources.tables import read_table, read_text_table


@pytest.fixture(params=[False, True], ids=["sampled", "exact"])
def is_exact(request):
    return request.param


def test_held_out_topic_predictions_are_accurate(spark, medium_corpus):
    predictions = models.article_topic_classifier(spark, medium_corpus)
    articles = read_table(spark, medium_corpus, "articles")
    assert collect_sorted(predictions, "article_id", "topic") == collect_sorted(
        articles, "article_id", "topic"
    )
    assert predictions.filter("predicted IS NULL").isEmpty()
    assert compute_accuracy(predictions) > 0.8


@pytest.mark.parametrize("article_id", [2, 5, 10])
def test_held_out_prediction_matches_leave_one_out_refit(
    spark, awkward_corpus, tmp_path, article_id
):
    articles = read_table(spark, awkward_corpus, "articles")
    id_filter = f"article_id = {article_id}"
    held_out = (
        TopicClassifier.fit(articles).predict_held_out(articles).filter(id_filter)
    )
    TopicClassifier.fit(articles.filter(f"NOT {id_filter}")).save(
        str(tmp_path / "model")
    )
    refitted = TopicClassifier.load(spark, str(tmp_path / "model")).predict(
        articles.filter(id_filter)
    )
    assert collect_sorted(held_out.drop("topic")) == collect_sorted(refitted)
    assert refitted.first().predicted is not None


def assert_clusters(rows, corpus_dir):
    """Check cosine similarities and assignment stability, and return the normalised centroids."""
    ids, vectors = plain.tfidf_matrix(corpus_dir)
    by_id = {row.article_id: row for row in rows}
    assert sorted(row.article_id for row in rows) == sorted(ids)
    clusters = np.array([by_id[article_id].cluster_no for article_id in ids])
    sums = np.eye(8)[clusters].T @ vectors
    centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-300)
    cosines = vectors @ centroids.T
    assigned_cosines = cosines[np.arange(len(ids)), clusters]
    assert [by_id[article_id].similarity for article_id in ids] == pytest.approx(
        assigned_cosines
    )
    assert np.mean(assigned_cosines >= cosines.max(axis=1) - 1e-9) >= 0.97
    return centroids


def test_clusters_are_stable_and_align_with_topic_labels(spark, medium_corpus):
    rows = models.article_clusters(spark, medium_corpus).collect()
    assert_clusters(rows, medium_corpus)
    assert (
        plain.purity({row.article_id: row.cluster_no for row in rows}, medium_corpus)
        > 0.6
    )


def test_topic_model_aligns_with_labels_and_mixtures_sum_to_one(spark, medium_corpus):
    rows = models.article_topic_model(spark, medium_corpus).collect()
    mixtures = defaultdict(dict)
    for row in rows:
        mixtures[row.article_id][row.theme_no] = row.share
    assert sorted(mixtures) == sorted(plain.tfidf_matrix(medium_corpus)[0])
    assert [sum(mixture.values()) for mixture in mixtures.values()] == pytest.approx(
        [1] * len(mixtures)
    )
    assert len({tuple(row.theme_words) for row in rows}) == 8
    dominant_topics = {
        article_id: max(mixture, key=mixture.get)
        for article_id, mixture in mixtures.items()
    }
    assert plain.purity(dominant_topics, medium_corpus) > 0.7


def test_topic_model_recovers_synthetic_topics_despite_edge_cases_and_duplicates(
    spark, tmp_path, no_broadcast
):
    rng = random.Random(0)
    topics = [[corpora.word(100 * topic + n) for n in range(20)] for topic in range(3)]
    texts = [" ".join(rng.choices(topics[n % 3], k=30)) for n in range(90)]
    texts += [" ".join(topics[0] + topics[1]), None, "", "42 ?!", *[texts[2]] * 60]
    corpus_dir = corpora.write(
        tmp_path, articles=[(n, None, text) for n, text in enumerate(texts)]
    )

    rows = models.article_topic_model(spark, corpus_dir, k=3).collect()
    assert {row.article_id for row in rows} == set(range(len(texts))) - {91, 92, 93}
    mixtures = defaultdict(lambda: [0.0] * 3)
    for row in rows:
        (true_topic,) = [
            n for n, words in enumerate(topics) if set(row.theme_words) <= set(words)
        ]
        mixtures[row.article_id][true_topic] = row.share
    assert all(mixtures[n][n % 3] > 0.95 for n in range(90))
    assert mixtures[90] == pytest.approx([0.5, 0.5, 0], abs=0.05)
    assert mixtures[100] == mixtures[2]
