"""Vector compression to one byte per subvector (Jégou et al., "Product Quantization", 2011).

All arithmetic uses integers, so codebooks and codes are independent of partitioning. Training
deduplicates subvectors into weighted trie leaves and sorts them once, so each task gets a
contiguous range of the trie. Each iteration then shuffles only one sum per centroid. Encoding
requires no shuffle.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.errors import require_positive
from wordloom.llm.frames import limit_arrow_batch_size, with_arrow_columns
from wordloom.llm.part_trie import unique_rows_with_inverse, find_nearest_centroids
from wordloom.llm.tiles import as_matrix
from wordloom.plans.lineage import materialize, collect_aggregates
from wordloom.sources.filesystem import read_json, write_json

MAX_CODEBOOK_SIZE = 256


@dataclass(frozen=True)
class Codebooks:
    """Product quantization codebooks, where `entries[part, entry]` is a subvector centroid.

    Each component x is quantized to floor(scale * x). Rows whose `embedding` is null or contains a
    null or non-finite value are always dropped. Shorter vectors, including empty ones, are
    zero-padded. Components are clipped so that a vector's error fits in 64 bits: with 64
    dimensions and a scale of 256, the limit is about 740,000.
    """

    entries: np.ndarray
    scale: int

    @classmethod
    def fit(
        cls,
        embeddings: DataFrame,
        n_parts: int = 16,
        n_entries: int = 64,
        n_rounds: int = 2,
        scale: int = 256,
    ) -> "Codebooks":
        """Run k-means on all rows of (vec_id, embedding), seeded from the rows with the lowest ids.

        Duplicate rows count once per occurrence, and rows with a null id are chosen last as seeds.
        With fewer rows than `n_entries`, there is one centroid per row; empty input yields none.
        """
        for name, value in (
            ("n_parts", n_parts),
            ("n_entries", n_entries),
            ("scale", scale),
        ):
            require_positive(name, value)
        if n_entries > MAX_CODEBOOK_SIZE:
            raise ValueError(
                f"a byte can name at most {MAX_CODEBOOK_SIZE} entries, not {n_entries}"
            )
        valid_embeddings = embeddings.filter(_is_finite()).select("vec_id", "embedding")
        max_dim = (
            collect_aggregates(valid_embeddings, n=F.max(F.size("embedding"))).n or 1
        )
        empty_codebooks = cls(
            np.zeros((n_parts, 0, math.ceil(max_dim / n_parts)), np.int64), scale
        )
        seeds = valid_embeddings.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(
            n_entries
        )
        codebooks = replace(
            empty_codebooks, entries=empty_codebooks._cut(seeds.toArrow()["embedding"])
        )
        if codebooks.entries.size and n_rounds:
            leaves = codebooks._weighted_leaves(valid_embeddings)
            for _ in range(n_rounds):
                codebooks = codebooks._moved_to_means(leaves)
        return codebooks

    def encode(self, embeddings: DataFrame) -> DataFrame:
        """Add `code`, one byte per subvector, and `error`, the squared quantization error.

        Ties go to the lower centroid index. Vectors wider than the codebooks raise an error.
        """

        def encode_batch(vectors: pa.Array) -> tuple:
            codes = np.zeros((len(vectors), len(self.entries)), np.uint8)
            total_errors = np.zeros(len(vectors), np.int64)
            for part_id, subvectors in enumerate(self._cut(vectors)):
                leaves, inverse_indices = unique_rows_with_inverse(subvectors)
                nearest, errors = find_nearest_centroids(leaves, self.entries[part_id])
                codes[:, part_id] = nearest[inverse_indices]
                total_errors += errors[inverse_indices]
            return list(map(bytes, codes)), total_errors

        valid_embeddings = embeddings.filter(_is_finite())
        return with_arrow_columns(
            valid_embeddings,
            encode_batch,
            "code binary, error long",
            F.col("embedding"),
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Add `decoded`, the vector reconstructed from `code`, or null if the code is null.

        A code with the wrong length or an out-of-range centroid index does not belong to these
        codebooks and raises an error.
        """
        return with_arrow_columns(
            df, self._vectors, "decoded array<double>", F.col("code")
        )

    def sha256(self) -> str:
        """Return the SHA-256 of the comma-separated centroid values, to identify the codebooks."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel())).encode()
        ).hexdigest()

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the codebooks to a new JSON file."""
        shape = self.entries.shape
        values = self.entries.ravel().tolist()
        write_json(spark, path, {"scale": self.scale, "shape": shape, "values": values})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Codebooks":
        """Load codebooks written by `save`."""
        payload = read_json(spark, path)
        return cls(
            np.array(payload["values"], np.int64).reshape(payload["shape"]),
            payload["scale"],
        )

    def _vectors(self, codes: pa.Array) -> tuple:
        n_parts, n_entries, subvector_dim = self.entries.shape
        non_null_codes = codes.drop_null().to_pylist()
        centroid_ids = np.frombuffer(b"".join(non_null_codes), np.uint8).astype(
            np.int64
        )
        if (
            set(map(len, non_null_codes)) - {n_parts}
            or (centroid_ids >= n_entries).any()
        ):
            raise ValueError(
                f"a code of these codebooks is {n_parts} bytes below {n_entries}"
            )
        subvectors = self.entries[np.arange(n_parts), centroid_ids.reshape(-1, n_parts)]
        vectors = _to_list_array(
            (subvectors.reshape(-1, n_parts * subvector_dim) + 0.5) / self.scale
        )
        is_null = codes.is_null().to_numpy(zero_copy_only=False)
        return (vectors.take(pa.array(np.cumsum(~is_null) - 1, mask=is_null)),)

    def _cut(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Quantize vectors and split them into integer subvectors indexed by (part, row, dimension)."""
        n_parts, _, subvector_dim = self.entries.shape
        width = n_parts * subvector_dim
        if (pc.max(pc.list_value_length(vectors)).as_py() or 0) > width:
            raise ValueError(
                f"these codebooks are for vectors of at most {width} components"
            )
        clip_limit = math.isqrt((2**63 - 1) // width) // 2
        scaled = np.floor(as_matrix(vectors, width).astype(np.float64) * self.scale)
        quantized = scaled.clip(-clip_limit, clip_limit).astype(np.int64)
        return quantized.reshape(-1, n_parts, subvector_dim).swapaxes(0, 1)

    def _weighted_leaves(self, embeddings: DataFrame) -> DataFrame:
        """Return (part, leaf, weight) for each distinct subvector, in lexicographic order."""

        def count_subvectors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part_id, subvectors in enumerate(self._cut(batch["embedding"])):
                    leaves, inverse_indices = unique_rows_with_inverse(subvectors)
                    columns = [
                        np.full(len(leaves), part_id),
                        _to_list_array(leaves),
                        np.bincount(inverse_indices),
                    ]
                    yield pa.record_batch(columns, ["part", "leaf", "weight"])

        limit_arrow_batch_size(embeddings.sparkSession)
        subvector_counts = (
            embeddings.select("embedding")
            .mapInArrow(count_subvectors, "part long, leaf array<long>, weight long")
            .groupBy("part", "leaf")
            .agg(F.sum("weight").alias("weight"))
        )
        return materialize(subvector_counts.orderBy("part", "leaf"))

    def _moved_to_means(self, leaves: DataFrame) -> "Codebooks":
        """Run one k-means iteration, setting each centroid to the floored mean of its subvectors.

        Centroids with no assigned subvectors are left unchanged.
        """
        n_parts, n_entries, subvector_dim = self.entries.shape
        shape = (n_parts, n_entries, subvector_dim + 1)

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(shape, np.int64)
            for batch in batches:
                part_ids = batch["part"].to_numpy()
                weights = batch["weight"].to_numpy()
                subvectors = as_matrix(batch["leaf"], subvector_dim)
                weighted = np.column_stack([subvectors * weights[:, None], weights])
                for part_id in np.unique(part_ids):
                    nearest, _ = find_nearest_centroids(
                        subvectors[part_ids == part_id], self.entries[part_id]
                    )
                    np.add.at(sums[part_id], nearest, weighted[part_ids == part_id])
            yield pa.record_batch(
                {"cell": np.flatnonzero(sums), "amount": sums[sums != 0]}
            )

        partial_sums = leaves.mapInArrow(sum_partition, "cell long, amount long")
        cell_sums = (
            partial_sums.groupBy("cell").agg(F.sum("amount").alias("amount")).toArrow()
        )
        totals = np.zeros(shape, np.int64)
        totals.flat[cell_sums["cell"].to_numpy()] = cell_sums["amount"].to_numpy()
        sums, counts = totals[..., :-1], totals[..., -1:]
        return replace(
            self, entries=np.where(counts > 0, sums // counts.clip(1), self.entries)
        )


def _is_finite() -> Column:
    return F.forall("embedding", lambda component: F.abs(component) < math.inf)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
