"""Sample documents that resemble a target corpus (Xie et al., "Data Selection for Language
Models via Importance Resampling", 2023).

Both corpora are modelled as bags of hashed n-grams. A document's weight is its log-likelihood
ratio under the two models, summed from an array of per-bucket log ratios. Taking the top weights
after adding Gumbel noise samples without replacement in proportion to the likelihood ratio.
Logarithms are fixed-point integers (thousandths), so sums do not depend on the order of terms.

Texts are scanned twice and never shuffled. Only one count per bucket is collected to the driver.
"""

import math
import string
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.errors import require_positive
from wordloom.llm.frames import (
    limit_arrow_batch_size,
    nest_columns,
    unnest_columns,
    text_bytes,
    with_arrow_columns,
)
from wordloom.llm.radix_sort import radix_rank
from wordloom.plans.joins import LookupTable
from wordloom.plans.lineage import materialize
from wordloom.plans.sieve import BloomFilter
from wordloom.sources.filesystem import read_json, write_json

FIXED_POINT_SCALE = 1000
SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
# Lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
WORD_TRANSLATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(SEPARATORS),
)


@dataclass(frozen=True)
class HashedNgrams:
    """Word n-gram features of length 1 to `longest`, hashed into buckets with CRC-32."""

    longest: int = 1
    n_buckets: int = 10_000

    def __post_init__(self):
        require_positive("longest", self.longest)
        require_positive("n_buckets", self.n_buckets)

    def buckets(self, words: list[bytes]) -> np.ndarray:
        """Return the bucket index of every n-gram, including duplicates."""
        higher_order_ngrams = (
            map(
                b" ".join, zip(*(islice(words, start, None) for start in range(length)))
            )
            for length in range(2, self.longest + 1)
        )
        return (
            np.fromiter(map(zlib.crc32, chain(words, *higher_order_ngrams)), np.int64)
            % self.n_buckets
        )

    def histogram(self, texts: DataFrame) -> np.ndarray:
        """Count the n-grams of the `text` column per bucket."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(self.n_buckets, np.int64)
            for text in chain.from_iterable(batch[0] for batch in batches):
                np.add.at(counts, self.buckets(split_words(text.as_py())), 1)
            yield pa.record_batch(
                {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
            )

        limit_arrow_batch_size(texts.sparkSession)
        partial_counts = texts.select(text_bytes("text")).mapInArrow(
            count_partition, "bucket long, n long"
        )
        totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
        histogram = np.zeros(self.n_buckets, np.int64)
        histogram[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
        return histogram


UNIGRAMS = HashedNgrams()


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log ratios of smoothed n-gram frequencies, target corpus over raw corpus."""

    features: HashedNgrams
    gains: np.ndarray

    @classmethod
    def fit(
        cls, raw: DataFrame, target: DataFrame, features: HashedNgrams = UNIGRAMS
    ) -> "ImportanceModel":
        """Fit on the full `text` of both tables. An empty table gives a uniform distribution."""
        raw_counts, target_counts = (
            features.histogram(texts) + 1.0 for texts in (raw, target)
        )
        ratios = target_counts * raw_counts.sum() / (raw_counts * target_counts.sum())
        log_ratios = [
            math.floor(FIXED_POINT_SCALE * math.log(ratio)) for ratio in ratios
        ]
        return cls(features, np.array(log_ratios, np.int64))

    def weigh(self, documents: DataFrame) -> DataFrame:
        """Add `n_words`, `n_features` and `weight`, which are 0 for texts that are null or have no words."""

        def compute_weights(texts: pa.Array) -> np.ndarray:
            columns = np.zeros((3, len(texts)), np.int64)
            for row, text in enumerate(texts):
                words = split_words(text.as_py())
                buckets = self.features.buckets(words)
                columns[:, row] = len(words), len(buckets), self.gains[buckets].sum()
            return columns

        output_ddl = "n_words long, n_features long, weight long"
        return with_arrow_columns(
            documents, compute_weights, output_ddl, text_bytes("text")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file so that later batches are weighted consistently."""
        write_json(
            spark,
            path,
            {"features": asdict(self.features), "gains": self.gains.tolist()},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ImportanceModel":
        """Load a model written by `save`."""
        payload = read_json(spark, path)
        return cls(
            HashedNgrams(**payload["features"]), np.array(payload["gains"], np.int64)
        )


def split_words(text: bytes) -> list[bytes]:
    """Tokenize into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    return text.translate(WORD_TRANSLATION_TABLE).split()


def resample(
    documents: DataFrame,
    model: ImportanceModel,
    percent: int = 10,
    min_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Return (doc_id, n_features, weight, score, rank) for every row of (integer doc_id, text).

    Samples the top `percent` by score (rounded down) of the documents with at least `min_words`
    words, breaking ties by the smaller id. `rank` starts at 1 and is null for unsampled rows. Texts
    are never truncated, and null texts are treated as empty. Duplicate rows are counted separately
    and may each be sampled. A row with a null id has no score and is not eligible. Other columns
    are ignored, and empty input gives empty output.
    """
    if not 0 <= percent <= 100:
        raise ValueError(f"percent must be from 0 to 100, not {percent!r}")
    weighted = model.weigh(documents.select(F.col("doc_id").cast("long"), "text")).drop(
        "text"
    )
    scored = materialize(
        weighted.withColumn("score", F.col("weight") + _gumbel_noise(seed))
    )
    is_eligible = (F.col("n_words") >= min_words) & F.col("doc_id").isNotNull()
    eligible = scored.filter(is_eligible)
    sample_size = percent * eligible.count() // 100
    ranked = radix_rank(eligible, [F.bitwise_not("score"), F.col("doc_id")])
    all_documents = ranked.unionByName(
        scored.filter(~is_eligible), allowMissingColumns=True
    )
    rank = F.when(F.col("rank") <= sample_size, F.col("rank"))
    return all_documents.select(
        "doc_id", "n_features", "weight", "score", rank.alias("rank")
    )


def select_sampled_documents(documents: DataFrame, sample: DataFrame) -> DataFrame:
    """Return the documents selected by `resample`, with all their columns plus `draw_rank`.

    Rows that share an id are all returned with that id's best rank, and rows with a null id are
    dropped. An empty sample gives no rows. A Bloom filter prunes unsampled texts before the join.
    """
    best_ranks = (
        sample.dropna(subset="rank").groupBy("doc_id").agg(F.min("rank").alias("rank"))
    )
    rank_lookup = LookupTable(best_ranks, ["doc_id"])
    nested = nest_columns(documents, doc_id=F.col("doc_id").cast("long"))
    sampled = rank_lookup.onto_even(
        BloomFilter(rank_lookup.table, ["doc_id"]).passing(nested)
    )
    return unnest_columns(sampled, draw_rank=F.col("rank"))


def _gumbel_noise(seed: int) -> Column:
    """Derive Gumbel noise from the seed and `doc_id` only, so task retries are deterministic."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-FIXED_POINT_SCALE * F.log(-F.log(uniform)))
