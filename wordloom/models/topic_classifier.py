"""A multinomial naive Bayes article classifier that uses the full vocabulary."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.functions.text import group_repeated_words, words
from wordloom.models.stored import TableModel
from wordloom.operators.postings import count_runs
from wordloom.plans.joins import lookup_join
from wordloom.plans.lineage import materialize, collect_aggregates
from wordloom.plans.ranking import desc_rounded, top_k

# Added once to every article. Its counts give the number of articles per topic, and it ensures
# that every article joins to every topic, even if it has no words.
BIAS_TERM = ""
# Smoothing pseudocount per word, split across topics in proportion to their total word counts.
PRIOR_PSEUDOCOUNT = 10.0


@dataclass(frozen=True)
class TopicClassifier(TableModel):
    """Term counts (term, topic, n) from the labeled articles, and each topic's n_words."""

    counts: DataFrame
    topics: DataFrame

    @classmethod
    def fit(cls, articles: DataFrame) -> "TopicClassifier":
        """Train on the articles whose `topic` is not null."""
        features = _extract_features(
            articles.filter(F.col("topic").isNotNull()), "topic"
        )
        counts = materialize(
            features.groupBy("term", "topic").agg(F.sum("tf").alias("n"))
        )
        n_words = F.sum(F.when(F.col("term") != BIAS_TERM, F.col("n")).otherwise(0))
        return cls(counts, counts.groupBy("topic").agg(n_words.alias("n_words")))

    def predict(self, articles: DataFrame) -> DataFrame:
        """Return (article_id, predicted) for new articles."""
        unlabeled = articles.withColumn("topic", F.lit(None).cast("string"))
        return self.predict_held_out(unlabeled).drop("topic")

    def predict_held_out(self, articles: DataFrame) -> DataFrame:
        """Return leave-one-out predictions (article_id, topic, predicted) for training articles.

        The model consists of counts, so each labeled article's own contribution is subtracted
        while it is scored. This gives leave-one-out cross-validation in a single pass.
        """
        total_words = collect_aggregates(self.topics, n=F.sum("n_words")).n or 0
        features = _extract_features(
            articles.withColumnRenamed("topic", "label"), "article_id", "label"
        )
        model = lookup_join(self.counts, self.topics, ["topic"])

        tf = F.col("tf")
        length = F.col("length")
        is_true_topic = F.col("label") == F.col("topic")
        term_count = F.col("n") - F.when(is_true_topic, tf).otherwise(0)
        topic_words = F.col("n_words") - F.when(is_true_topic, length).otherwise(0)
        corpus_words = total_words - F.when(
            F.col("label").isNotNull(), length
        ).otherwise(0)
        pseudocount = PRIOR_PSEUDOCOUNT * (topic_words + 1) / (corpus_words + 1)
        is_bias = F.col("term") == BIAS_TERM
        # ln(0) is null, which excludes a topic whose only article is the one being scored.
        log_prior = F.max(F.when(is_bias, F.ln(term_count)))
        log_likelihood = F.sum(
            F.when(is_bias, 0.0).otherwise(tf * F.log1p(term_count / pseudocount))
        )
        scores = (
            lookup_join(features, model, ["term"])
            .groupBy("article_id", F.col("topic").alias("predicted"))
            .agg((log_prior + log_likelihood).alias("score"))
            .filter(F.col("score").isNotNull())
        )
        predictions = top_k(
            scores, ["article_id"], [desc_rounded("score", 6), "predicted"], 1
        )
        labels = articles.select("article_id", "topic")
        return labels.join(
            predictions.select("article_id", "predicted"), "article_id", "left"
        )


def compute_accuracy(predictions: DataFrame) -> float | None:
    """Return the fraction of labeled articles predicted correctly, or None if there are none."""
    labeled = predictions.filter(F.col("topic").isNotNull())
    is_correct = F.col("predicted").eqNullSafe(F.col("topic"))
    return collect_aggregates(labeled, share=F.avg(is_correct.cast("int"))).share


def _extract_features(articles: DataFrame, *keep_cols: str) -> DataFrame:
    """Return (`keep_cols`, length, term, tf) for each article's terms, including BIAS_TERM."""
    runs = F.array_append(group_repeated_words("words"), f"{BIAS_TERM} ")
    tokenized = articles.withColumn("words", words("text")).withColumn(
        "length", F.size("words")
    )
    return count_runs(tokenized, runs, [*keep_cols, "length"])
