"""Tests that the next-word predictor trains on both context lengths in a single shuffle."""

from tests.conftest import BROADCAST_THRESHOLD_KEY
from tests.support.compare import assert_matches_sql
from tests.support.traffic import shuffle_traffic
from tests.test_ngram_traffic import (
    make_high_cardinality_lines,
    write_common_prefix_corpus,
)
from wordloom.models.next_word import NextWordPredictor
from wordloom.operators import cooccurrence
from wordloom.queries import models


def test_training_shuffles_each_token_position_once(spark):
    with shuffle_traffic(spark) as metrics:
        NextWordPredictor.fit(make_high_cardinality_lines(spark)).predictions.collect()
    assert 0 < metrics.n_rows < 11_000


def test_scores_match_sql_for_frequent_and_rare_contexts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cooccurrence, "PLACES_PER_TASK", 1500)
    session = spark.newSession()
    corpus_dir = write_common_prefix_corpus(tmp_path)
    session.conf.set(BROADCAST_THRESHOLD_KEY, "500")
    actual = models.next_word_predictor(session, corpus_dir).toArrow()
    assert_matches_sql(actual, models.PREDICTOR_SCORES_SQL, corpus_dir)
