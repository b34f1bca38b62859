"""Represent documents as sets of word shingles, reduced to the shingles shared with other sets.

Each shingle is identified by a 64-bit hash. Shingles that occur in exactly the same sets are
grouped into a *passage*, weighted by its shingle count. The intersection size of two sets is the
total weight of their common passages, so a set is fully described by its size and a passage list
that is usually much shorter than its text.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm.frames import text_bytes, with_arrow_columns
from wordloom.llm.text_features import HASH_MULTIPLIER
from wordloom.plans.joins import LookupTable
from wordloom.plans.sieve import BloomFilter
from wordloom.sources.filesystem import as_table

# The prefilter samples this multiple of the fraction of unshared shingles a matching set may have.
PREFILTER_MARGIN = 1.5


def compute_shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the sorted, distinct hashes of a text's word shingles.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than
    `shingle_words` words yields one shingle, and a text with no words yields none.
    """
    words = np.frombuffer(
        b"".join(map(xxhash.xxh3_64_digest, text.lower().split())), np.uint64
    )
    n_shingles = max(len(words) - shingle_words, 0) + 1
    hashes = words[:n_shingles]
    for start in range(1, min(shingle_words, len(words))):
        hashes = hashes * HASH_MULTIPLIER + words[start : start + n_shingles]
    hashes = np.sort(hashes.view(np.int64))
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def summarize_shingle_sets(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Aggregate (id, text) rows to (id, n_rows, size, digest). Equal sets have equal digests."""

    def summarize_batch(texts: pa.Array) -> tuple:
        sets = [compute_shingle_set(text.as_py(), shingle_words) for text in texts]
        return list(map(len, sets)), list(map(xxhash.xxh3_128_digest, sets))

    summaries = with_arrow_columns(
        documents, summarize_batch, "size long, digest binary", text_bytes("text")
    )
    summaries = summaries.withColumn("text_hash", F.xxhash64("text")).drop("text")
    chosen = F.min_by(F.struct("size", "digest"), "text_hash").alias("chosen")
    per_id = summaries.groupBy("id").agg(F.count("*").alias("n_rows"), chosen)
    return per_id.select("id", "n_rows", "chosen.*")


def prefilter_candidates(
    documents: DataFrame, sets: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Return the ids in `sets`, except those that provably share under `percent` of their shingles.

    Only one range of hashes is sampled. A set with too many unshared shingles in that range alone
    cannot match any other set; the rest remain candidates for the full comparison.
    """
    sample_fraction = min(1.0, PREFILTER_MARGIN * (100 - percent) / 100)
    max_hash = min(int(sample_fraction * 2**64) - 2**63, 2**63 - 1)
    sampled = _with_shingles(
        documents, shingle_words, lambda hashes: hashes[hashes <= max_hash]
    )
    unshared = (
        _explode_shingles(sampled)
        .groupBy("shingle")
        .agg(F.min("id").alias("id"), F.count("*").alias("n_holders"))
        .filter(F.col("n_holders") == 1)
        .groupBy("id")
        .agg(F.count("*").alias("n_unshared"))
    )
    max_shared = F.col("size") - F.zeroifnull("n_unshared")
    # Always keep duplicate ids, since their counts may combine different texts.
    is_candidate = (100 * max_shared >= percent * F.col("size")) | (F.col("n_rows") > 1)
    return (
        sets.join(unshared.hint("merge"), "id", "left")
        .filter(is_candidate)
        .select("id")
    )


def find_shared_passages(
    documents: DataFrame, ids: DataFrame, shingle_words: int
) -> DataFrame:
    """Return (id, size, passages, weights) for `ids` with shared shingles, rarest passage first."""
    id_lookup = LookupTable(ids, ["id"])
    texts = id_lookup.onto_even(
        BloomFilter(id_lookup.table, ["id"]).passing(documents), "semi"
    )
    texts = texts.groupBy("id").agg(F.min_by("text", F.xxhash64("text")).alias("text"))
    postings = _explode_shingles(
        as_table(_with_shingles(texts, shingle_words), "shingle-sets")
    )

    shingle_aggs = F.bit_xor(F.xxhash64("id")).alias("passage"), F.count("*").alias(
        "n_holders"
    )
    shared = (
        postings.groupBy("shingle").agg(*shingle_aggs).filter(F.col("n_holders") > 1)
    )
    # Use one representative shingle per passage, since any set containing it contains the rest.
    passage_aggs = F.min("shingle").alias("shingle"), F.count("*").cast("int").alias(
        "weight"
    )
    passage_lookup = LookupTable(
        shared.groupBy("passage", "n_holders").agg(*passage_aggs), ["shingle"]
    )
    # Nothing downstream needs partitioning by shingle, so Spark can split skewed join keys itself.
    matched = passage_lookup.onto_even(
        BloomFilter(passage_lookup.table, ["shingle"]).passing(postings)
    )
    sorted_passages = F.sort_array(
        F.collect_list(F.struct("n_holders", "passage", "weight"))
    )
    return (
        matched.groupBy("id", "size")
        .agg(sorted_passages.alias("listed"))
        .selectExpr(
            "id", "size", "listed.passage AS passages", "listed.weight AS weights"
        )
    )


def _with_shingles(
    documents: DataFrame, shingle_words: int, select: Callable = np.asarray
) -> DataFrame:
    def shingle_batch(texts: pa.Array) -> tuple:
        sets = [compute_shingle_set(text.as_py(), shingle_words) for text in texts]
        return list(map(len, sets)), list(map(select, sets))

    schema = "size long, shingles array<long>"
    return with_arrow_columns(
        documents, shingle_batch, schema, text_bytes("text")
    ).drop("text")


def _explode_shingles(sets: DataFrame) -> DataFrame:
    return sets.select("id", "size", F.explode("shingles").alias("shingle"))
