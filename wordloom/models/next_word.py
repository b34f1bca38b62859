"""A next-word predictor that backs off from trigrams to bigrams, and then to unigrams."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.models.stored import TableModel
from wordloom.operators.cooccurrence import count_ngrams, count_ngrams_by_head
from wordloom.operators.lines import tokenize
from wordloom.plans.joins import LookupTable, lookup_join
from wordloom.plans.lineage import materialize
from wordloom.plans.ranking import top_k


@dataclass(frozen=True)
class NextWordPredictor(TableModel):
    """A table of (context_words, context, prediction), where `context` is space-separated."""

    predictions: DataFrame

    @classmethod
    def fit(cls, lines: DataFrame) -> "NextWordPredictor":
        """Learn the most frequent next word for each context, breaking ties alphabetically."""
        order_by = [F.desc("n"), "next_word"]
        top_ngrams = top_k(count_ngrams(lines, (1,)), ["context"], order_by, 1)
        for counts in count_ngrams_by_head(lines, (2, 3)):
            if counts is not None:
                top_ngrams = top_ngrams.unionByName(
                    top_k(counts, ["head", "context"], order_by, 1).drop("head")
                )
        return cls(
            top_ngrams.select(
                (F.col("n_words") - 1).alias("context_words"),
                "context",
                F.col("next_word").alias("prediction"),
            )
        )

    def predict(self, contexts: DataFrame) -> DataFrame:
        """Add `prediction` and `context_words` to rows with nullable (before_last, last) columns.

        Returns no rows if the model was trained on no words.
        """
        top_unigram = self._after(0).first()
        trigram_context = F.concat("before_last", F.lit(" "), "last")
        # Join on one-word contexts first: most are common words, so few rows are shuffled.
        df = contexts.withColumn("context_1", F.col("last"))
        df = LookupTable(self._after(1), ["context_1"]).onto_stored(df, "left")
        df = lookup_join(
            df.withColumn("context_2", trigram_context),
            self._after(2),
            ["context_2"],
            "left",
        )
        trigram_pred = F.col("prediction_2")
        bigram_pred = F.col("prediction_1")
        fallback = F.lit(top_unigram.prediction_0 if top_unigram else None)
        context_size = (
            F.when(trigram_pred.isNotNull(), 2)
            .when(bigram_pred.isNotNull(), 1)
            .otherwise(0)
        )
        return df.select(
            *contexts.columns,
            F.coalesce(trigram_pred, bigram_pred, fallback).alias("prediction"),
            context_size.alias("context_words"),
        ).filter(F.col("prediction").isNotNull())

    def evaluate(self, lines: DataFrame) -> DataFrame:
        """Predict every word in `lines` and return (context_words, n_predictions, n_correct)."""
        position = F.col("place")
        ngram_counts = (
            tokenize(lines)
            .select("words", F.posexplode_outer("words").alias("place", "word"))
            .filter(position.isNotNull())
            .groupBy(
                F.get("words", position - 2).alias("before_last"),
                F.get("words", position - 1).alias("last"),
                "word",
            )
            .agg(F.count("*").alias("n"))
        )
        n_correct = F.when(F.col("prediction") == F.col("word"), F.col("n")).otherwise(
            0
        )
        return (
            self.predict(materialize(ngram_counts))
            .groupBy("context_words")
            .agg(F.sum("n").alias("n_predictions"), F.sum(n_correct).alias("n_correct"))
        )

    def _after(self, context_size: int) -> DataFrame:
        return self.predictions.filter(F.col("context_words") == context_size).select(
            F.col("context").alias(f"context_{context_size}"),
            F.col("prediction").alias(f"prediction_{context_size}"),
        )
