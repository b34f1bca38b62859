"""An interpolated Kneser-Ney bigram model, following Chen and Goodman (1998)."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.models.stored import TableModel
from wordloom.plans.joins import lookup_join
from wordloom.plans.lineage import materialize


@dataclass(frozen=True)
class KneserNeyModel(TableModel):
    """P(w2 | w1) = discounted count / bigrams starting with w1 + backoff(w1) * continuation(w2).

    A fixed discount is subtracted from every observed bigram count. The backoff weight of w1 is the
    probability mass this frees, redistributed in proportion to each w2's distinct predecessors.
    """

    pairs: DataFrame
    first_words: DataFrame
    second_words: DataFrame

    @classmethod
    def fit(cls, pair_counts: DataFrame, discount: float = 0.75) -> "KneserNeyModel":
        """Fit the model to bigram counts (w1, w2, n)."""
        if not 0 <= discount <= 1:
            raise ValueError(f"the discount must lie between 0 and 1, not {discount}")
        counts = materialize(pair_counts)
        n_distinct = F.count("*")
        return cls(
            pairs=counts.select(
                "w1", "w2", (F.col("n") - discount).alias("discounted")
            ),
            first_words=counts.groupBy("w1").agg(
                F.sum("n").alias("followed"),
                (discount * n_distinct / F.sum("n")).alias("backoff"),
            ),
            second_words=counts.groupBy("w2").agg(
                F.try_divide(n_distinct, F.lit(counts.count())).alias("continuation")
            ),
        )

    def seen_pairs(self) -> DataFrame:
        """Return (w1, w2, prob, backoff, continuation) for the bigrams seen in training."""
        return self._interpolate(self.pairs).select(
            "w1", "w2", "prob", "backoff", "continuation"
        )

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add `prob` to (w1, w2) rows, using w2's continuation probability if w1 is unknown."""
        with_counts = lookup_join(pairs, self.pairs, ["w1", "w2"], "left")
        return self._interpolate(with_counts).select(*pairs.columns, "prob")

    def _interpolate(self, pairs: DataFrame) -> DataFrame:
        pairs = lookup_join(pairs, self.first_words, ["w1"], "left")
        pairs = lookup_join(pairs, self.second_words, ["w2"], "left")
        discounted_prob = F.zeroifnull(F.col("discounted") / F.col("followed"))
        backoff_prob = F.coalesce("backoff", F.lit(1.0)) * F.zeroifnull("continuation")
        return pairs.withColumn("prob", discounted_prob + backoff_prob)
