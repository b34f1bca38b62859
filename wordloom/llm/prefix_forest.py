"""Approximate nearest neighbour search by inner product, using an LSH forest.

Each tree labels a vector with a long random-hyperplane hash and stores the labels in a sorted
array, so a subtree is a contiguous range (Bawa et al., "LSH Forest", 2005). A query starts at its
longest matching prefix, then all trees shorten the prefix in lockstep and the new candidates are
scored exactly. There is no fixed candidate budget. The search stops once any row that beats the
current k-th best would have been found with the target probability (Aumüller et al., "PUFFINN",
2019), so the recall guarantee holds on any data, and clustered data only shortens the search.

That bound is tight only when the vectors have similar norms, so each shard has one forest per norm
band. The bands are searched together and share the k-th best score as a pruning threshold, which is
also passed on to the remaining shards, in rounds of increasing size. Labels are three times the
size of the vectors, so each task builds its shard's forests locally, once, and streams the queries
through them.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.errors import require_positive
from wordloom.llm import tiles
from wordloom.plans.lineage import collect_aggregates
from wordloom.plans.ranking import top_k
from wordloom.sources.filesystem import as_table

# Minimum ratio of the smallest to the largest norm within a band.
BAND_NORM_RATIO = 0.8
# Bands with at most this many rows are treated as a single leaf and scanned in full.
LEAF_ROWS = 64
QUERY_BATCH_GROWTH = 8
MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"
LABEL_BITS = 40


@dataclass(frozen=True)
class Hyperplanes:
    """The random hyperplanes of an LSH forest, regenerated from the seed in each task."""

    n_trees: int
    width: int
    seed: int

    def labels(self, vectors: np.ndarray) -> np.ndarray:
        """Return an integer hash per vector and tree, with one sign bit per hyperplane."""
        rng = np.random.default_rng(self.seed)
        bit_values = 1 << np.arange(LABEL_BITS)
        planes = (
            rng.standard_normal((self.width, LABEL_BITS)) for _ in range(self.n_trees)
        )
        return np.stack(
            [(vectors @ normals > 0) @ bit_values for normals in planes], axis=1
        )


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.93,
    n_trees: int = 96,
    shard_rows: int = 32_768,
    seed: int = 0,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for the top `k` inner products found per query.

    Both inputs have columns (vec_id, embedding). Every row is indexed, and each true neighbour is
    found with probability at least `recall`; a recall of 1 makes the search exact. Scores are
    exact, ties go to the smaller id, and a query never matches its own id.

    Rows with a null id are ignored, as are vectors that are null, all zero, or contain a null or
    non-finite component. Rows are deduplicated by id. Shorter vectors are zero-padded. An empty
    input gives an empty result.
    """
    require_positive("k", k)
    require_positive("n_trees", n_trees)
    if not 0 < recall <= 1:
        raise ValueError(f"recall must be above 0 and at most 1, not {recall!r}")
    vectors = _filter_nonzero_vectors(embeddings)
    query_vectors = _filter_nonzero_vectors(queries)
    stats = collect_aggregates(
        vectors, n_rows=F.count("*"), width=F.max(F.size("vector"))
    )
    planes = Hyperplanes(n_trees, stats.width or 1, seed)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Index and search each shard. A shard's vectors must arrive before its queries."""
        shards = {}
        for (shard_id, is_query), group in groupby(
            _split_by_shard_and_kind(batches), itemgetter(0)
        ):
            chunks = map(itemgetter(1), group)
            if not is_query:
                table = pa.Table.from_batches(chunks)
                matrix = tiles.as_matrix(table["vector"], planes.width).astype(float)
                shards = {shard_id: Shard(table["vec_id"].to_numpy(), matrix, planes)}
            elif shard_id in shards:
                yield from (
                    shards[shard_id].answer(chunk, k, recall) for chunk in chunks
                )

    n_shards = tiles.count_partitions(stats.n_rows, shard_rows)
    first = 0
    end = embeddings.sparkSession.sparkContext.defaultParallelism
    index = tiles.assign_partitions(vectors, "shard", n_shards)
    if end < n_shards:
        index = as_table(index, "shards")
    query_vectors = tiles.assign_partitions(query_vectors, "shard", 1).withColumn(
        "bar", F.lit(-math.inf)
    )
    top_matches = None
    while first < n_shards:
        last = min(end, n_shards) - 1
        round_queries = query_vectors
        if top_matches:
            top_matches = as_table(top_matches, "neighbours")
            thresholds = top_matches.filter(F.col("rank") == k).selectExpr(
                "query_id AS vec_id", "score"
            )
            round_queries = query_vectors.join(
                thresholds.hint("merge"), "vec_id", "left"
            )
            round_queries = round_queries.withColumn(
                "bar", F.coalesce("score", "bar")
            ).drop("score")
        probes = round_queries.withColumn(
            "shard", F.explode(F.sequence(F.lit(first), F.lit(last)))
        )
        round_index = index.filter(F.col("shard").between(first, last))
        matches = (
            round_index.unionByName(probes, allowMissingColumns=True)
            .repartitionById(last + 1 - first, F.col("shard") - first)
            .sortWithinPartitions("shard", F.isnotnull("bar"))
            .mapInArrow(search_partition, MATCH_SCHEMA)
        )
        matches = matches.union(top_matches.drop("rank")) if top_matches else matches
        top_matches = top_k(matches, ["query_id"], [F.desc("score"), "vec_id"], k)
        first, end = end, end * QUERY_BATCH_GROWTH
    return top_matches.select("query_id", F.col("rank").cast("int"), "vec_id", "score")


class SortedTrees:
    """All trees of a forest in one sorted array, with each label prefixed by its tree number."""

    def __init__(self, labels: np.ndarray):
        n_trees = labels.shape[1]
        self.heads = np.arange(1, n_trees + 1) << LABEL_BITS
        entries = (labels | self.heads).ravel()
        order = np.argsort(entries)
        # Sentinels at both ends ensure that every range has an entry on either side.
        self.entries = np.concatenate(
            [[0], entries[order], [(n_trees + 1) << LABEL_BITS]]
        )
        self.rows = np.pad(order // n_trees, 1).astype(np.int32)

    def ascend(self, labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield decreasing prefix lengths, each with the rows that newly match in any tree."""
        query_keys = labels | self.heads
        starts = ends = self.entries.searchsorted(query_keys)
        shift = 0
        while shift < LABEL_BITS:
            # The best match outside a range is adjacent to it, so skip levels that add no rows.
            mismatch = np.minimum(
                self.entries[starts - 1] ^ query_keys, self.entries[ends] ^ query_keys
            )
            shift = min(int(mismatch.min()).bit_length(), LABEL_BITS)
            prefixes = query_keys >> shift << shift
            new_starts, new_ends = self.entries.searchsorted(
                [prefixes, prefixes + (1 << shift)]
            )
            added = _concat_ranges(
                np.concatenate([new_starts, ends]), np.concatenate([starts, new_ends])
            )
            yield LABEL_BITS - shift, self.rows[added]
            starts, ends = new_starts, new_ends


class Shard:
    """An in-memory index of vectors sorted by descending norm, with one forest per norm band.

    `n_scored` is the total number of candidates scored across all searches.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, planes: Hyperplanes):
        norms = np.linalg.norm(vectors, axis=1).clip(np.finfo(float).tiny)
        order = np.argsort(-norms)
        self.ids = ids[order]
        self.vectors = vectors[order]
        self.norms = norms[order]
        self.planes, self.n_scored = planes, 0
        # Candidates are prefiltered using single-precision unit vectors.
        self.rough = (self.vectors / self.norms[:, None]).astype(np.float32)
        self.rounding = (planes.width + 2) * float(np.finfo(np.float32).eps)
        self.bands, start, labels = [], 0, planes.labels(self.vectors)
        while start < len(ids):
            end = np.searchsorted(
                -self.norms, -BAND_NORM_RATIO * self.norms[start], "right"
            )
            trees = SortedTrees(labels[start:end]) if end - start > LEAF_ROWS else None
            self.bands.append((start, end, trees))
            start = end

    def answer(self, queries: pa.RecordBatch, k: int, recall: float) -> pa.RecordBatch:
        """Return MATCH_SCHEMA rows for queries (vec_id, vector, bar); `bar` is the threshold."""
        matrix = tiles.as_matrix(queries["vector"], self.planes.width).astype(float)
        query_ids = queries["vec_id"].to_numpy()
        thresholds = queries["bar"].to_numpy()
        search_args = zip(query_ids, matrix, self.planes.labels(matrix), thresholds)
        ids, scores = zip(*(self.nearest(*args, k, recall) for args in search_args))
        columns = [
            query_ids.repeat(list(map(len, ids))),
            np.concatenate(ids),
            np.concatenate(scores),
        ]
        return pa.record_batch(columns, ["query_id", "vec_id", "score"])

    def nearest(
        self,
        query_id: int,
        query: np.ndarray,
        labels: np.ndarray,
        threshold: float,
        k: int,
        recall: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top `k` candidates, pruning any well below `threshold`."""
        query_norm = np.linalg.norm(query) or 1
        unit_query, threshold = (query / query_norm).astype(
            np.float32
        ), threshold / query_norm
        candidates = np.empty(0, int)
        cosines = np.empty(0)

        def search_band(
            start: int, end: int, trees: SortedTrees | None
        ) -> Iterator[tuple]:
            """Yield a band's new candidates level by level until the recall target is met."""
            seen = self.ids[start:end] == query_id
            for depth, matches in (
                trees.ascend(labels) if trees else [(LABEL_BITS, slice(None))]
            ):
                previously_seen = seen.copy()
                seen[matches] = True
                yield -depth, start + np.flatnonzero(seen ^ previously_seen)
                min_cosine = threshold / self.norms[start if threshold > 0 else end - 1]
                if self._chance_to_miss(min_cosine, depth) < 1 - recall:
                    return

        bands = [
            band
            for band in self.bands
            if self.norms[band[0]] * (1 + self.rounding) >= threshold
        ]
        for _, new_rows in heapq.merge(
            *(search_band(*band) for band in bands), key=itemgetter(0)
        ):
            self.n_scored += len(new_rows)
            candidates = np.concatenate([candidates, new_rows])
            cosines = np.concatenate(
                [cosines, self.rough.take(new_rows, axis=0) @ unit_query]
            )
            norms = self.norms[candidates]
            if len(candidates) >= k:
                threshold = max(
                    threshold, np.partition((cosines - self.rounding) * norms, -k)[-k]
                )
            keep_mask = (cosines + self.rounding) * norms >= threshold
            candidates = candidates[keep_mask]
            cosines = cosines[keep_mask]
        # Sum strictly left to right so that equal vectors tie regardless of where they are stored.
        scores = np.cumsum(self.vectors[candidates] * query, axis=1)[:, -1] + 0.0
        order = np.lexsort([self.ids[candidates], -scores])[:k]
        return self.ids[candidates[order]], scores[order]

    def _chance_to_miss(self, cosine: float, depth: int) -> float:
        """Bound the probability that no tree matches a row with this cosine on `depth` bits."""
        collision_prob = 1 - math.acos(min(max(cosine, -1), 1)) / math.pi
        return (1 - collision_prob**depth) ** self.planes.n_trees


def _split_by_shard_and_kind(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    """Yield ((shard, is_query), rows) for each run of rows in a batch that share that key."""
    for batch in batches:
        keys = 2 * batch["shard"].to_numpy() + batch["bar"].is_valid().to_numpy(False)
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(keys, prepend=-1)), len(keys)]
        ):
            yield divmod(int(keys[start]), 2), batch[start:end]


def _filter_nonzero_vectors(df: DataFrame) -> DataFrame:
    return tiles.filter_finite_vectors(
        df.filter(F.exists("embedding", lambda x: x != 0))
    )


def _concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the integers of several half-open ranges into one array."""
    sizes = ends - starts
    cumulative_sizes = sizes.cumsum()
    return np.arange(cumulative_sizes[-1]) + (ends - cumulative_sizes).repeat(sizes)
