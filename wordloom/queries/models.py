"""Queries that train language models on the lines and topic models on the articles."""

import logging

from pyspark.sql import DataFrame, SparkSession

from wordloom.models import held_out
from wordloom.models.clusters import Clustering
from wordloom.models.generation import generate_lines
from wordloom.models.kneser_ney import KneserNeyModel
from wordloom.models.next_word import NextWordPredictor
from wordloom.models.themes import ThemeModel
from wordloom.models.topic_classifier import TopicClassifier, compute_accuracy
from wordloom.models.word_vectors import learn_word_vectors
from wordloom.operators.bigrams import pair_counts
from wordloom.operators.lines import split_into_lines
from wordloom.operators.vectors import unit_vectors
from wordloom.plans.lineage import materialize
from wordloom.queries import sql
from wordloom.sources.filesystem import resolve_output_path, write_json
from wordloom.sources.tables import read_text_table

log = logging.getLogger(__name__)


def smoothed_bigram_model(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Fit and save an interpolated Kneser-Ney model and return its observed bigrams."""
    model = KneserNeyModel.fit(
        pair_counts(read_text_table(spark, data_dir, "text_lines"))
    )
    return model.save(resolve_output_path(spark, "model", store)).seen_pairs()


KNESER_NEY_SQL = f"""
SELECT w1, w2, (n - 0.75) / followed + backoff * continuation AS prob, backoff, continuation
FROM (SELECT *, sum(n) OVER (PARTITION BY w1) AS followed,
             0.75 * count(*) OVER (PARTITION BY w1) / followed AS backoff,
             count(*) OVER (PARTITION BY w2) / count(*) OVER () AS continuation
      FROM {sql.BIGRAM_COUNTS})"""


def bigram_model_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a bigram model on the lines and compute its perplexity on the articles, per topic."""
    train_df = read_text_table(spark, data_dir, "text_lines")
    return held_out.perplexity(
        train_df, _read_article_lines(spark, data_dir), ["topic"]
    )


PERPLEXITY_SQL = f"""
WITH pairs AS {sql.BIGRAM_COUNTS}, words AS {sql.WORD_COUNTS},
scored AS (
    SELECT topic, pairs.n, coalesce(pairs.n, 0) / followed AS b,
           (coalesce(words.n, 0) + 1) / (SELECT coalesce(sum(n + 1), 0) + 1 FROM words) AS u
    FROM {sql.explode_bigrams(sql.ARTICLE_LINES)}
    LEFT JOIN pairs USING (w1, w2)
    LEFT JOIN (SELECT w1, sum(n) AS followed FROM pairs GROUP BY ALL) USING (w1)
    LEFT JOIN words ON term = w2)
SELECT topic, count(*) AS n_pairs, count(*) FILTER (n IS NULL) AS n_unseen,
       exp(avg(-ln(coalesce(0.5 * b + 0.5 * u, u)))) AS perplexity
FROM scored GROUP BY ALL"""


def interpolation_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit weights for the lines' bigram, unigram and uniform models on the held-out articles."""
    train_df = read_text_table(spark, data_dir, "text_lines")
    return held_out.fit_interpolation_weights(
        train_df, _read_article_lines(spark, data_dir)
    )


def next_word_predictor(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Train a next-word predictor on the lines, save it and evaluate it on the articles."""
    model = NextWordPredictor.fit(read_text_table(spark, data_dir, "text_lines"))
    return model.save(resolve_output_path(spark, "model", store)).evaluate(
        _read_article_lines(spark, data_dir)
    )


PREDICTOR_SCORES_SQL = f"""
WITH numbered AS (
    SELECT *, row_number() OVER () AS line_id
    FROM (SELECT true AS trains, line FROM text_lines
          UNION ALL SELECT false, line FROM {sql.ARTICLE_LINES})),
places AS MATERIALIZED (
    SELECT trains, term, lag(term, 1) OVER line AS one, lag(term, 2) OVER line || ' ' || one AS two
    FROM {sql.explode_words("numbered")} WINDOW line AS (PARTITION BY line_id ORDER BY pos)),
best AS (
    SELECT context, first(term ORDER BY n DESC, term) AS guess
    FROM (SELECT *, count(*) AS n
          FROM (SELECT unnest(['', one, two]) AS context, term FROM places WHERE trains)
          GROUP BY ALL)
    GROUP BY ALL)
SELECT CASE WHEN b2.guess IS NOT NULL THEN 2 WHEN b1.guess IS NOT NULL THEN 1 ELSE 0 END
           AS context_words,
       count(*) AS n_predictions,
       count(*) FILTER (term = coalesce(b2.guess, b1.guess, b0.guess)) AS n_correct
FROM places JOIN best b0 ON b0.context = ''
LEFT JOIN best b1 ON b1.context = one LEFT JOIN best b2 ON b2.context = two
WHERE NOT trains GROUP BY 1"""


def generate_text(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Generate as many lines as the corpus has by sampling from its next-word frequencies."""
    return generate_lines(read_text_table(spark, data_dir, "text_lines"), seed)


def article_topic_classifier(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Train a topic classifier on labeled articles and return held-out predictions for all articles.

    An article's own label is not used to predict its topic. The held-out accuracy is logged and
    saved alongside the model.
    """
    articles = read_text_table(spark, data_dir, "articles")
    model_path = resolve_output_path(spark, "model", store)
    predictions = materialize(
        TopicClassifier.fit(articles).save(model_path).predict_held_out(articles)
    )
    report = {"held_out_accuracy": compute_accuracy(predictions)}
    write_json(spark, f"{model_path}/report.json", report)
    log.info("topic classifier: %s", report)
    return predictions


def article_clusters(
    spark: SparkSession, data_dir: str, k: int = 8, store: str | None = None
) -> DataFrame:
    """Cluster the articles by their weighted term frequencies and save the centroids."""
    vectors = unit_vectors(read_text_table(spark, data_dir, "articles"), "article_id")
    return (
        Clustering.fit(vectors, k)
        .save(resolve_output_path(spark, "model", store))
        .assignments
    )


def article_topic_model(
    spark: SparkSession, data_dir: str, k: int = 8, store: str | None = None
) -> DataFrame:
    """Fit and save a topic model; return each article's topic mixture with the topics' terms."""
    vectors = unit_vectors(read_text_table(spark, data_dir, "articles"), "article_id")
    return (
        ThemeModel.fit(vectors, k)
        .save(resolve_output_path(spark, "model", store))
        .described_mixes()
    )


def word_vectors(spark: SparkSession, data_dir: str, size: int = 32) -> DataFrame:
    """Learn dense word embeddings in which words with similar contexts are close together."""
    return learn_word_vectors(read_text_table(spark, data_dir, "text_lines"), size)


def _read_article_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_into_lines(read_text_table(spark, data_dir, "articles"))
