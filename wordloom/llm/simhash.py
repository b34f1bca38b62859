"""Near-duplicate detection with SimHash (Charikar, 2002; Manku et al., 2007).

Texts are scanned once to compute fingerprints. Fingerprints are deduplicated before candidate
pairs are generated, so many copies of a document cost no more to match than a single one.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.errors import require_positive
from wordloom.graphs.components import connected_components
from wordloom.llm.frames import (
    carried,
    nest_columns,
    null_to_empty,
    unnest_columns,
    with_arrow_columns,
)
from wordloom.llm.trie_join import find_spanning_edges
from wordloom.plans.joins import LookupTable, lookup_join
from wordloom.plans.lineage import materialize
from wordloom.plans.ranking import top_k
from wordloom.plans.sieve import BloomFilter

HASH_SEED = 42
# Number of shingles hashed and counted per batch when processing a long text.
SHINGLE_BATCH_SIZE = 2**16 - 1


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the text's SimHash as a signed 64-bit integer.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles. Words are split
    on ASCII whitespace, with A-Z lowercased. A text with fewer than `shingle_words` words is a
    single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_digest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while digests := b"".join(islice(hashes, SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for each input row of (integer doc_id, text).

    Documents are connected if their fingerprints are within Hamming distance `max_distance`.
    `component_id` is the minimum id in the document's connected component, including its own.
    Null texts and texts with no words have fingerprint 0 and are matched like any other. Duplicate
    rows are preserved, and rows with a null id are dropped before matching. Texts are never
    truncated, and empty input returns no rows.
    """
    require_positive("shingle_words", shingle_words)

    def fingerprint_batch(texts: pa.Array) -> tuple:
        return ([fingerprint(text.as_py(), shingle_words) for text in texts],)

    valid_docs = documents.select(F.col("doc_id").cast("long"), "text").dropna(
        subset="doc_id"
    )
    fingerprints = with_arrow_columns(
        valid_docs,
        fingerprint_batch,
        "fingerprint long",
        null_to_empty("text").cast("binary"),
    )
    fingerprints = materialize(fingerprints.drop("text"))
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("id"), F.count("*").alias("n_docs")
        )
    )
    components = connected_components(
        find_spanning_edges(distinct_fingerprints, max_distance)
    )
    duplicate_groups = (
        distinct_fingerprints.join(
            components.withColumnRenamed("node", "id").hint("merge"), "id", "left"
        )
        .filter((F.col("n_docs") > 1) | F.col("component").isNotNull())
        .select(
            "fingerprint", "n_docs", F.coalesce("component", "id").alias("component")
        )
    )
    return lookup_join(
        fingerprints, duplicate_groups, ["fingerprint"], "left", load="n_docs"
    ).select(
        "doc_id", "fingerprint", F.coalesce("component", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group, with all its columns.

    If several rows share that id, only one is kept. Rows with a null id are dropped. Documents
    with no duplicates are not shuffled.
    """
    groups = find_near_duplicate_groups(documents, shingle_words, max_distance)
    is_canonical = F.bool_or(F.col("doc_id") == F.col("component_id")).alias("stays")
    id_stats = groups.groupBy("doc_id").agg(is_canonical, F.count("*").alias("n_rows"))
    duplicate_ids = materialize(
        id_stats.filter(~F.col("stays") | (F.col("n_rows") > 1))
    )
    nested_docs = nest_columns(documents, doc_id=F.col("doc_id").cast("long")).dropna(
        subset="doc_id"
    )
    candidates, unique_docs = BloomFilter(duplicate_ids, ["doc_id"]).split(nested_docs)
    deduplicated = top_k(candidates, ["doc_id"], [F.xxhash64(carried("text"))], 1)
    canonical_docs = LookupTable(
        duplicate_ids.filter(~F.col("stays")), ["doc_id"]
    ).onto_even(deduplicated, "anti")
    return unnest_columns(unique_docs).union(unnest_columns(canonical_docs))
