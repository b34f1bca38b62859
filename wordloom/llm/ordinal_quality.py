"""An ordinal quality classifier trained on graded ratings.

The model is fitted on a bounded sample of the rated documents. Scoring is a single pass over the
full texts with no shuffle, and the model sent to the executors has a fixed size.
"""

from dataclasses import asdict, astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.errors import require_positive
from wordloom.llm.cumulative_link import feature_effects, fit, tail_probabilities
from wordloom.llm.frames import null_to_empty, with_arrow_columns
from wordloom.llm.text_features import extract_hashed_features
from wordloom.sources.filesystem import as_table, read_json, write_json

GRADE_SCHEMA = "expected_grade double, tail_probability double, keep boolean"
# Minimum number of examples a feature must appear in to be eligible for a weight.
MIN_EXAMPLES = 3


@dataclass(frozen=True)
class QualityModel:
    """The `weights` of selected hashed text `features` and the thresholds between grades 0, 1, ..."""

    hash_bits: int
    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    n_examples: int

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        ratings: DataFrame,
        n_grades: int,
        max_examples: int = 20_000,
        max_bytes: int = 32 * 2**20,
        hash_bits: int = 22,
        penalty: float = 0.1,
        seed: int = 0,
    ) -> "QualityModel":
        """Fit a model to documents (doc_id, text) and their ratings (doc_id, grade).

        Distinct rated texts are randomly sampled up to `max_examples` texts or `max_bytes` in
        total; texts larger than a tenth of `max_bytes` are skipped. A text with multiple ratings
        gets the lowest. Blank texts, null ids, and grades that are null or outside 0 to
        `n_grades` - 1 are ignored. The ridge `penalty` is stronger for features with a smaller
        marginal effect on the mean grade.
        """
        require_positive("max_examples", max_examples)
        if n_grades < 2 or penalty <= 0 or not 1 <= hash_bits <= 30:
            raise ValueError(
                "a model needs two grades, a positive penalty and 1 to 30 hash bits"
            )

        def featurize(texts: pa.Array) -> tuple:
            return (
                [extract_hashed_features(text.as_py(), hash_bits) for text in texts],
            )

        valid_ratings = ratings.filter(F.col("grade").between(0, n_grades - 1))
        sample = _sample_training_examples(
            documents, valid_ratings, max_examples, max_bytes, seed
        )
        sample = with_arrow_columns(
            sample, featurize, "features array<int>", F.col("text")
        )
        sample = as_table(
            sample.filter(F.size("features") > 0).drop("text"), "examples"
        )
        features, effects = _select_informative_features(sample, n_grades)

        def reindex_features(examples: pa.Array) -> tuple:
            index_by_hash = np.full(2**hash_bits, -1, np.int32)
            index_by_hash[features] = np.arange(len(features))
            rows = (index_by_hash[example.values.to_numpy()] for example in examples)
            return ([row[row >= 0] for row in rows],)

        table = with_arrow_columns(
            sample, reindex_features, "features array<int>", F.col("features")
        ).toArrow()
        if not table.num_rows:
            return cls(
                hash_bits, features, np.empty(0), np.full(n_grades - 1, -np.inf), 0
            )
        order = np.argsort(table["lot"].to_numpy())
        examples = [table["features"][row].values.to_numpy() for row in order]
        fitted = fit(
            examples, table["grade"].to_numpy()[order], n_grades, penalty / effects**2
        )
        return cls(hash_bits, features, *fitted, table.num_rows)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single JSON file, which must not already exist."""
        write_json(
            spark, path, {k: np.asarray(v).tolist() for k, v in asdict(self).items()}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a saved model."""
        params = read_json(spark, path)
        features = np.array(params.pop("features"), int)
        weights, thresholds = (
            np.array(params.pop(name)) for name in ("weights", "thresholds")
        )
        return cls(features=features, weights=weights, thresholds=thresholds, **params)

    def grade(
        self, documents: DataFrame, min_grade: int, min_probability: float = 0.5
    ) -> DataFrame:
        """Add `expected_grade`, `tail_probability` and `keep` to a DataFrame with a `text` column.

        `tail_probability` is P(grade >= `min_grade`), and `keep` is true if it is at least
        `min_probability`. No rows are filtered out, and empty input returns no rows. Texts are
        never truncated. Null and blank texts get grade 0 with probability 1. A model fitted on no
        examples gives all other texts the highest grade.
        """
        if not 1 <= min_grade <= len(self.thresholds):
            raise ValueError(f"min_grade must be from 1 to {len(self.thresholds)}")
        hash_bits, features, feature_weights, thresholds, _ = astuple(self)

        def grade_batch(texts: pa.Array) -> tuple:
            weights = np.zeros(2**hash_bits)
            weights[features] = feature_weights
            rows = [extract_hashed_features(text.as_py(), hash_bits) for text in texts]
            tail_probs = tail_probabilities(
                np.array([weights[row].sum() for row in rows]), thresholds
            )
            tail_probs[np.array([not len(row) for row in rows], bool)] = 0
            min_grade_prob = tail_probs[:, min_grade - 1]
            return (
                tail_probs.sum(axis=1),
                min_grade_prob,
                min_grade_prob >= min_probability,
            )

        return with_arrow_columns(
            documents, grade_batch, GRADE_SCHEMA, null_to_empty("text")
        )


def _sample_training_examples(
    documents: DataFrame,
    ratings: DataFrame,
    max_examples: int,
    max_bytes: int,
    seed: int,
) -> DataFrame:
    """Return a sample of (lot, text, grade), where `lot` is a seeded hash of the text.

    Sampling uses only ids and sizes, so only the selected texts are shuffled.
    """
    texts = documents.select(
        "doc_id", "text", F.xxhash64(F.lit(seed), "text").alias("lot")
    )
    sizes = texts.select("doc_id", "lot", F.octet_length("text").alias("n_bytes"))
    min_grades = ratings.groupBy("doc_id").agg(
        F.min("grade").cast("int").alias("grade")
    )
    candidates = (
        sizes.filter(F.col("n_bytes").between(1, max_bytes // 10))
        .join(min_grades.hint("merge"), "doc_id")
        .groupBy("lot")
        .agg(*(F.min(name).alias(name) for name in ("doc_id", "grade", "n_bytes")))
        .orderBy("lot")
        .limit(max_examples)
    )
    selected = candidates.toArrow().sort_by("lot")
    selected = selected.filter(np.cumsum(selected["n_bytes"].to_numpy()) <= max_bytes)
    selected_df = F.broadcast(
        documents.sparkSession.createDataFrame(selected, candidates.schema)
    )
    return (
        texts.join(selected_df, ["doc_id", "lot"])
        .select("lot", "text", "grade")
        .distinct()
    )


def _select_informative_features(
    sample: DataFrame, n_grades: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features that affect the grade, in ascending order, and their effect sizes."""
    count_cols = [f"n_{grade}" for grade in range(n_grades)]
    counts = [
        F.count_if(F.col("grade") == g).cast("int").alias(n)
        for g, n in enumerate(count_cols)
    ]
    exploded = sample.select("grade", F.explode("features").alias("feature"))
    frequent = (
        exploded.groupBy("feature")
        .agg(*counts)
        .filter(sum(map(F.col, count_cols)) >= MIN_EXAMPLES)
    )
    table = frequent.toArrow().sort_by("feature")
    feature_counts = np.array([table[name].to_numpy() for name in count_cols])
    grade_totals = np.array(sample.agg(*counts).first())
    effects = (
        feature_effects(feature_counts, grade_totals) if table.num_rows else np.empty(0)
    )
    return table["feature"].to_numpy()[effects > 0], effects[effects > 0]
