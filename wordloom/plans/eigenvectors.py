"""Dominant eigenvectors of a large sparse symmetric matrix A, computed to a given tolerance.

Uses Chebyshev-filtered subspace iteration (Zhou and Saad, 2007) on A^2, with twice as many vectors
as requested. This takes dozens of matrix products, so both operands are packed once: the dense one
into panels of consecutive rows, and the sparse one into strips of entries that multiply one panel.
Panels and strips have a bounded size, and only width-by-width matrices are collected to the driver.

Each product shuffles one dense row per panel and key with an entry in that panel. Rows are sorted
by entry count, so most entries fall into the same few panels. Only the current step's shuffle
files and the previous step's result stay on disk.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordloom.plans import matrices, tiling
from wordloom.plans.joins import LookupTable
from wordloom.plans.lineage import materialize, releasing_shuffles
from wordloom.plans.ranking import rank_all
from wordloom.plans.sizing import repartition_by_keys
from wordloom.sources.filesystem import RollingCheckpoint, as_table

PANEL_ROWS = 2**15
STRIP_ENTRIES = 2**21
# The random initial vectors are generated in chunks of about this many keys.
KEYS_PER_CHUNK = 2**13
# Cap on a filter's relative amplification, so that weak directions are not lost to rounding.
MAX_AMPLIFICATION = 1e5
MAX_POLYNOMIAL_DEGREE = 4
# Residuals below this fraction of the largest eigenvalue of A^2 are rounding noise.
NOISE_THRESHOLD = 1e-6
# A subset of a panel's rows, with their indices. Arrays are stored as bytes, which Spark copies in bulk.
PARTIAL_SCHEMA = "panel int, places binary, values binary"
# Entries that multiply some of a panel's rows, grouped by output row ID (panel * 2^32 + place).
STRIP_SCHEMA = (
    "panel int, strip bigint, rows binary, lengths binary, places binary, values binary"
)
FIELD_DTYPES = {
    "rows": np.int64,
    "lengths": np.int32,
    "places": np.int32,
    "values": np.float32,
}
TILE_KEY = ("panel", "strip")


def compute_dominant_eigenvectors(
    entries: DataFrame, keep: int, tolerance: float, power: float = 0.0
) -> DataFrame:
    """Return the `keep` dominant eigenvectors as (key, values), given (key, key, weight) rows.

    Each is scaled by its eigenvalue's magnitude raised to `power`. Iteration stops when all of
    them satisfy |A^2 v - lambda^2 v| <= `tolerance` * lambda^2.
    """
    if tolerance < NOISE_THRESHOLD:
        raise ValueError(
            f"tolerance must be at least {NOISE_THRESHOLD}, not {tolerance!r}"
        )
    with (
        releasing_shuffles(entries.sparkSession),
        closing(
            _PackedMatrix(entries.toDF("key", "other", "weight"), 2 * keep)
        ) as matrix,
    ):
        panels, coeffs = _run_subspace_iteration(matrix, keep, tolerance, power)
    return matrix.unpack(panels, coeffs)


def _run_subspace_iteration(
    matrix: "_PackedMatrix", keep: int, tolerance: float, power: float
) -> tuple[DataFrame, np.ndarray]:
    """Return the final panels and the coefficients that combine them into scaled eigenvectors."""
    width = matrix.width
    identity = np.eye(width)
    zeros = np.zeros((width, width))
    panels = matrix.random_panels()
    while True:
        panels = matrix.step(panels, 1, np.block([[zeros, identity], [zeros, zeros]]))
        ritz_values, coeffs, residuals = _compute_ritz_pairs(matrix.gram(panels))
        if np.all(
            (residuals <= tolerance * ritz_values + NOISE_THRESHOLD * ritz_values[0])[
                :keep
            ]
        ):
            scaled = (
                coeffs
                * (ritz_values > NOISE_THRESHOLD * ritz_values[0])
                * ritz_values ** (power / 2)
            )
            return panels, np.vstack([zeros, scaled])[:, :keep]

        # T(B) with B = 2A^2/cutoff - 1 stays within [-1, 1] below the cutoff and grows fastest above it.
        cutoff = max(
            ritz_values[-1], ritz_values[keep - 1] / 4, NOISE_THRESHOLD * ritz_values[0]
        )
        growth_rate = math.acosh(max(2 * ritz_values[0] / cutoff - 1, 2))
        degree = min(
            int(math.acosh(MAX_AMPLIFICATION) / growth_rate), MAX_POLYNOMIAL_DEGREE
        )
        # The panels hold (A^2 X | X), so (T_1 | T_0) of the Ritz vectors needs no further product with A.
        panels = matrix.mix(
            panels, np.block([[2 / cutoff * coeffs, zeros], [-coeffs, coeffs]])
        )
        for _ in range(degree - 1):
            recurrence = np.block([[-2 * identity, identity], [-identity, zeros]])
            panels = matrix.step(panels, 4 / cutoff, recurrence)


def _compute_ritz_pairs(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the descending Ritz values of A^2, the Ritz vectors' coefficients in X, and residuals.

    `gram` is the Gram matrix of (A^2 X | X).
    """
    width = len(gram) // 2
    norms = np.sqrt(np.diag(gram)[width:])
    scales = np.divide(1, norms, out=np.zeros(width), where=norms > 0)
    _, basis = matrices.compute_whitening_transform(
        scales[:, None] * gram[width:, width:] * scales
    )
    basis *= scales[:, None]
    projected = basis.T @ gram[width:, :width] @ basis
    # Symmetrize, since asymmetry from rounding would show up as a residual that never converges.
    ritz_values, rotation = np.linalg.eigh((projected + projected.T) / 2)
    ritz_values = np.maximum(ritz_values[::-1], 0)
    coeffs = basis @ rotation[:, ::-1]
    image_sq_norms = np.diag(coeffs.T @ gram[:width, :width] @ coeffs)
    return ritz_values, coeffs, np.sqrt(np.maximum(image_sq_norms - ritz_values**2, 0))


class _PackedMatrix:
    def __init__(self, entries: DataFrame, width: int):
        entries = as_table(
            entries.withColumn("weight", F.col("weight").cast("float")), "entries"
        )
        keys = materialize(entries.groupBy("key").agg(F.count("*").alias("n_entries")))
        self._n_lots = max(1, math.ceil(keys.count() / KEYS_PER_CHUNK))
        keys = rank_all(keys, [F.desc("n_entries"), "key"]).selectExpr(
            "key",
            "n_entries",
            f"int((rank - 1) div {PANEL_ROWS}) AS panel",
            f"int((rank - 1) % {PANEL_ROWS}) AS place",
        )
        entries_per_panel = F.sum("n_entries").over(Window.partitionBy("panel"))
        keys = keys.withColumn("n_strips", F.ceil(entries_per_panel / STRIP_ENTRIES))
        self._latest = RollingCheckpoint()
        self.width = width
        self.keys = LookupTable(keys, ["key"], load="n_entries")

        # Spread a hot key's entries across all strips of its panel.
        strip = F.pmod(F.xxhash64("other"), F.col("n_strips")).alias("strip")
        with_source = self.keys.onto_stored(entries).select(
            "other", "weight", "panel", "place", strip
        )
        with_target = self.keys.onto_stored(
            with_source.toDF("key", "weight", "source", "column", "strip")
        )
        strip_entries = with_target.select(
            "source", "strip", "panel", "place", "column", "weight"
        )
        strips = repartition_by_keys(strip_entries, "source", "strip").groupBy(
            "source", "strip"
        )
        packed_strips = as_table(
            strips.applyInArrow(_pack_strip, STRIP_SCHEMA), "strips"
        )
        self.tiles = LookupTable(packed_strips.select(*TILE_KEY), ["panel"])
        self.strips = repartition_by_keys(packed_strips, *TILE_KEY).persist(
            StorageLevel.MEMORY_AND_DISK
        )

    def close(self) -> None:
        """Unpersist the strips, which were shuffled once and cached for all products."""
        self.strips.unpersist()

    def random_panels(self) -> DataFrame:
        """Return random initial panels that are deterministic for a given set of keys."""
        width = self.width

        def generate_chunk(keys: pa.Table) -> pa.Table:
            keys, rng = keys.sort_by("key"), np.random.default_rng(
                keys["lot"][0].as_py()
            )
            rows = rng.standard_normal((len(keys), 2 * width))
            panels = keys["panel"].to_numpy()
            places = keys["place"].to_numpy()
            partials = [
                _pack_partial(p, rows[panels == p], places[panels == p])
                for p in np.unique(panels)
            ]
            return pa.Table.from_batches(partials)

        chunks = self.keys.table.withColumn(
            "lot", F.pmod(F.hash("key"), F.lit(self._n_lots))
        )
        partials = chunks.groupBy("lot").applyInArrow(generate_chunk, PARTIAL_SCHEMA)
        return self._latest.replace(_sum_partials(partials, 2 * width))

    def mix(self, panels: DataFrame, coeffs: np.ndarray) -> DataFrame:
        """Right-multiply the panels by the small matrix `coeffs`."""
        return _map_panels(
            panels,
            lambda panel, rows: _pack_partial(panel, rows @ coeffs),
            PARTIAL_SCHEMA,
        )

    def gram(self, panels: DataFrame) -> np.ndarray:
        """Return the Gram matrix of the columns of the panels (X | Y)."""

        def compute_partial_gram(_: int, rows: np.ndarray) -> pa.RecordBatch:
            cells = (rows.T.astype(float) @ rows).ravel()
            return pa.record_batch({"cell": np.arange(len(cells)), "value": cells})

        partial_grams = _map_panels(
            panels, compute_partial_gram, "cell bigint, value double"
        )
        sums = (
            partial_grams.groupBy("cell")
            .agg(F.sum("value").alias("value"))
            .toArrow()
            .sort_by("cell")
        )
        cells = (
            sums["value"].to_numpy() if sums.num_rows else np.zeros(4 * self.width**2)
        )
        return cells.reshape(2 * self.width, -1)

    def step(self, panels: DataFrame, factor: float, coeffs: np.ndarray) -> DataFrame:
        """Given panels (X | Y), return the panels (factor * A^2 X | 0) + (X | Y) @ coeffs."""
        width = self.width

        def apply_weights(rows: np.ndarray) -> np.ndarray:
            return (
                np.float64(factor) * rows if rows.shape[1] == width else rows @ coeffs
            )

        x_panels = _map_panels(
            panels,
            lambda panel, rows: _pack_partial(panel, rows[:, :width]),
            PARTIAL_SCHEMA,
        )
        product_partials = self._shares(_sum_partials(self._shares(x_panels), width))
        return self._latest.replace(
            _sum_partials(panels.union(product_partials), 2 * width, apply_weights)
        )

    def unpack(self, panels: DataFrame, coeffs: np.ndarray) -> DataFrame:
        """Right-multiply the panels by `coeffs` and return the rows as (key, values)."""

        def explode_panel(panel: int, rows: np.ndarray) -> pa.RecordBatch:
            places = np.arange(len(rows), dtype=np.int32)
            columns = [np.full_like(places, panel), places, list(rows @ coeffs)]
            return pa.record_batch(columns, ["panel", "place", "values"])

        rows = _map_panels(
            panels, explode_panel, "panel int, place int, values array<double>"
        )
        return rows.join(self.keys.table.hint("merge"), ["panel", "place"]).select(
            "key", "values"
        )

    def _shares(self, panels: DataFrame) -> DataFrame:
        """Multiply A by `width`-column panels, returning one partial per strip and output panel."""
        width = self.width

        def multiply(strip: pa.Table, panel: pa.Table) -> pa.Table:
            ((_, _, dense),) = _read_partials(panel)
            rows, lengths, all_columns, all_weights = (
                _unpack_array(strip, name, 0) for name in FIELD_DTYPES
            )
            vectors = np.ascontiguousarray(dense.T)
            row_offsets = np.append(0, lengths.cumsum())
            sums = np.empty((len(rows), width), np.float32, "F")
            for batch in tiling.batches_of(lengths):
                entries = slice(row_offsets[batch.start], row_offsets[batch.stop])
                columns = all_columns[entries].astype(np.intp)
                weights = all_weights[entries]
                starts = row_offsets[batch] - entries.start
                products = np.empty_like(weights)
                for vector, total in zip(vectors, sums[batch].T):
                    np.multiply(
                        vector.take(columns, out=products, mode="clip"),
                        weights,
                        out=products,
                    )
                    np.add.reduceat(products, starts, out=total)
            target_panels, places = np.divmod(rows, 2**32)
            bounds = [
                *np.flatnonzero(np.diff(target_panels, prepend=-1)),
                len(target_panels),
            ]
            partials = [
                _pack_partial(target_panels[a], sums[a:b], places[a:b])
                for a, b in pairwise(bounds)
            ]
            return pa.Table.from_batches(partials)

        replicated_panels = repartition_by_keys(
            self.tiles.onto_even(panels), *TILE_KEY
        ).groupBy(*TILE_KEY)
        return (
            self.strips.groupBy(*TILE_KEY)
            .cogroup(replicated_panels)
            .applyInArrow(multiply, PARTIAL_SCHEMA)
        )


def _pack_strip(entries: pa.Table) -> pa.Table:
    entries = entries.sort_by(
        [(name, "ascending") for name in ("panel", "place", "column")]
    )
    rows = (
        entries["panel"].to_numpy().astype(np.int64) * 2**32
        + entries["place"].to_numpy()
    )
    rows, lengths = np.unique(rows, return_counts=True)
    packed = _pack_arrays(
        rows=rows, lengths=lengths, places=entries["column"], values=entries["weight"]
    )
    return pa.table(
        {"panel": entries["source"][:1], "strip": entries["strip"][:1], **packed}
    )


def _map_panels(
    panels: DataFrame, func: Callable[[int, np.ndarray], pa.RecordBatch], schema: str
) -> DataFrame:
    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (func(panel, rows) for panel, _, rows in _read_partials(batch))

    return panels.mapInArrow(map_partition, schema)


def _sum_partials(
    partials: DataFrame,
    n_columns: int,
    transform: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> DataFrame:
    """Sum partials into full panels, holding only one batch of partials in memory per task.

    Every key has an entry, so every row index occurs in some partial. Partials narrower than
    `n_columns` are added to the leading columns.
    """
    shape = (PANEL_ROWS, n_columns)

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n_rows = np.zeros(shape), 0
        for batch in batches:
            for panel, places, rows in _read_partials(batch):
                total[places, : rows.shape[1]] += transform(rows)
                n_rows = max(n_rows, places.max() + 1)
        yield _pack_partial(panel, total[:n_rows])

    return partials.groupBy("panel").applyInArrow(accumulate, PARTIAL_SCHEMA)


def _pack_partial(
    panel: int, rows: np.ndarray, places: np.ndarray | None = None
) -> pa.RecordBatch:
    packed = _pack_arrays(
        places=np.arange(len(rows)) if places is None else places, values=rows
    )
    return pa.record_batch({"panel": np.array([panel], np.int32), **packed})


def _read_partials(
    partials: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for row_index, panel in enumerate(partials["panel"].to_pylist()):
        places = _unpack_array(partials, "places", row_index)
        yield panel, places, _unpack_array(partials, "values", row_index).reshape(
            len(places), -1
        )


def _pack_arrays(**arrays: np.ndarray | pa.ChunkedArray) -> dict[str, list[bytes]]:
    return {
        name: [np.asarray(array, FIELD_DTYPES[name]).tobytes()]
        for name, array in arrays.items()
    }


def _unpack_array(
    table: pa.Table | pa.RecordBatch, name: str, row_index: int
) -> np.ndarray:
    return np.frombuffer(table[name][row_index].as_buffer(), FIELD_DTYPES[name])
