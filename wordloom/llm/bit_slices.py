"""Exact top-k search by integer inner product, using a bit-sliced index.

A slice is a bitmap that holds one bit of one component for all rows of a shard. A query sums the
slices with bitwise adders, 64 rows per machine word, producing the slices of all scores. The top
rows are then selected by scanning from the most significant slice downward (Rinfret, O'Neil and
O'Neil, "Bit-Sliced Index Arithmetic", 2001).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm import tiles
from wordloom.plans.lineage import collect_aggregates
from wordloom.sources.filesystem import as_table

SHARD_SCHEMA = "shard int, ids array<bigint>, lows array<bigint>, slices binary"
MAX_COMPONENT = 2**61
MAX_SCORE = 2**63 - 1


@dataclass(frozen=True)
class BitSlicedIndex:
    """An index of (vec_id, embedding) rows, with each component x quantised to floor(scale * x).

    `shards` has one row per shard: its sorted IDs, the minimum of each component, and the bit
    slices of the components' offsets from that minimum.

    Rows with a null ID, a null vector, or a null or non-finite component are dropped from both the
    index and the queries. Rows are deduplicated by ID, and shorter vectors are zero-padded.
    Components beyond +/-2^61 and scores beyond 64 bits saturate.
    """

    shards: DataFrame
    n_shards: int
    width: int
    scale: float

    @classmethod
    def build(
        cls, embeddings: DataFrame, scale: float, shard_rows: int = 32_768
    ) -> "BitSlicedIndex":
        """Build the index from all valid rows, and store it in the shared directory."""
        vectors = _quantise_vectors(embeddings, scale)
        stats = collect_aggregates(
            vectors, n_rows=F.count("*"), width=F.max(F.size("vector"))
        )
        n_shards = tiles.count_partitions(stats.n_rows, shard_rows)
        width = stats.width or 1

        def build_shard(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("vec_id")
            values = tiles.as_matrix(rows["vector"], width)
            min_values = values.min(axis=0)
            offsets = (values - min_values).T
            n_slices = max(1, int(offsets.max()).bit_length())
            slices = np.stack(
                [_pack_bits((offsets >> bit) & 1) for bit in range(n_slices)]
            )
            return pa.table(
                {
                    "shard": rows["shard"][:1],
                    "ids": [rows["vec_id"].to_numpy()],
                    "lows": [min_values],
                    "slices": [slices.tobytes()],
                }
            )

        sharded_vectors = tiles.assign_partitions(vectors, "shard", n_shards)
        shards = sharded_vectors.groupBy("shard").applyInArrow(
            build_shard, SHARD_SCHEMA
        )
        return cls(as_table(shards, "slices"), n_shards, width, scale)

    def search(
        self, queries: DataFrame, k: int, block_queries: int = 32_768
    ) -> DataFrame:
        """Return the exact top `k` matches of each query as (query_id, rank, vec_id, score).

        Ties are broken by the smaller ID, and a query never matches its own ID. The result is
        empty if the index or the query table is empty.
        """
        width = self.width

        def search_tile(
            shard_table: pa.Table, query_block: pa.Table
        ) -> Iterator[tuple]:
            shard = _Shard(shard_table)
            for query in zip(
                query_block["vec_id"].to_numpy(),
                tiles.as_matrix(query_block["vector"], width),
            ):
                yield shard.best(*query, k)

        query_vectors = _quantise_vectors(queries, self.scale)
        return tiles.search_tiles(
            self.shards,
            self.n_shards,
            query_vectors,
            block_queries,
            search_tile,
            "bigint",
            k,
        )


class _Shard:
    def __init__(self, shard_table: pa.Table):
        self.ids = shard_table["ids"][0].values.to_numpy()
        min_values = shard_table["lows"][0].values.to_numpy().astype(object)
        self.n_words = len(_pack_bits(self.ids))
        slices = np.frombuffer(shard_table["slices"][0].as_py(), np.uint64)
        slices = slices.reshape(-1, len(min_values), self.n_words)
        # Negative weights use the bitwise complement: the offset below the max representable value.
        self.slices = np.concatenate([slices, ~slices], axis=1)
        self.origins = np.concatenate([min_values, min_values + 2 ** len(slices) - 1])

    def best(
        self, query_id: int, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and scores of the top `k` rows, excluding `query_id`."""
        components = np.arange(len(weights)) + len(weights) * (weights < 0)
        sum_slices = self._weighted_sum(components, np.abs(weights))
        top_rows = _top_k_rows(sum_slices, _pack_bits(self.ids != query_id), k)
        bits = (sum_slices.view(np.uint8)[:, top_rows // 8] >> (top_rows % 8)) & 1
        powers_of_two = np.array([1 << bit for bit in range(len(sum_slices))], object)
        scores = (
            powers_of_two @ bits.astype(object)
            + weights.astype(object) @ self.origins[components]
        )
        return self.ids[top_rows], scores.clip(-MAX_SCORE, MAX_SCORE).astype(np.int64)

    def _weighted_sum(self, components: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute the slices of the weighted sum by shift-and-add, least significant first."""
        n_shifts = int(weights.max()).bit_length()
        components_by_shift = [
            components[(weights >> shift) & 1 == 1] for shift in range(n_shifts)
        ]
        zero = np.zeros((1, self.n_words), np.uint64)
        sum_slices, carries = [], []
        while carries or len(sum_slices) < len(self.slices) + n_shifts:
            bit = len(sum_slices)
            addends = [
                self.slices[bit - shift, selected]
                for shift, selected in enumerate(components_by_shift)
                if 0 <= bit - shift < len(self.slices)
            ]
            sum_slice, carries = _add_bitmaps(
                np.concatenate([zero, *carries, *addends])
            )
            sum_slices.append(sum_slice)
        return np.stack(sum_slices)


def _add_bitmaps(bitmaps: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add the bitmaps of one bit position with carry-save adders; return the sum and carries."""
    carries = []
    while n_triples := len(bitmaps) // 3:
        a = bitmaps[:n_triples]
        b = bitmaps[n_triples : 2 * n_triples]
        c = bitmaps[2 * n_triples : 3 * n_triples]
        a_xor_b = a ^ b
        carries.append((a & b) | (a_xor_b & c))
        c ^= a_xor_b
        bitmaps = bitmaps[2 * n_triples :]
    if len(bitmaps) == 2 and (carry := bitmaps[:1] & bitmaps[1:]).any():
        carries.append(carry)
    return np.bitwise_xor.reduce(bitmaps), carries


def _top_k_rows(slices: np.ndarray, eligible: np.ndarray, k: int) -> np.ndarray:
    """Return the positions of the `k` eligible rows with the highest values."""
    selected = np.zeros_like(eligible)
    candidates = eligible
    for bitmap in slices[::-1]:
        tentative = selected | (candidates & bitmap)
        if np.bitwise_count(tentative).sum() > k:
            candidates = candidates & bitmap
        else:
            selected = tentative
            candidates = candidates & ~bitmap
    # The remaining candidates are equal in every slice. Rows are sorted by ID, which breaks the tie.
    return np.concatenate(
        [_set_bit_positions(selected), _set_bit_positions(candidates)]
    )[:k]


def _quantise_vectors(df: DataFrame, scale: float) -> DataFrame:
    limit = F.lit(float(MAX_COMPONENT))
    quantised = F.transform(
        "vector", lambda x: F.floor(F.greatest(F.least(x * scale, limit), -limit))
    )
    return tiles.filter_finite_vectors(df).withColumn("vector", quantised)


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words."""
    padded = np.zeros((*flags.shape[:-1], -(-flags.shape[-1] // 64) * 64), bool)
    padded[..., : flags.shape[-1]] = flags
    return np.packbits(padded, axis=-1, bitorder="little").view(np.uint64)


def _set_bit_positions(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.unpackbits(bitmap.view(np.uint8), bitorder="little").view(bool)
    )
