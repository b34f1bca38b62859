"""A cached, tiled sparse matrix, multiplied by shuffling dense matrices of any height to it."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.plans import tiling
from wordloom.plans.lineage import materialize
from wordloom.plans.sizing import repartition_by_keys

ROW, COLUMN = "row", "column"


class TiledMatrix:
    """Stored (row key, column key, weight) entries, packed once into tiles of whole (short) rows.

    Each multiplication shuffles one dense row per distinct key in each tile, whereas a join with
    the entries would shuffle nearly one per entry.
    """

    def __init__(self, entries: DataFrame, row_key: str, column_key: str, width: int):
        self._names = {ROW: row_key, COLUMN: column_key}
        self._width = width
        self._kinds = {
            axis: dict(entries.dtypes)[name] for axis, name in self._names.items()
        }
        self._tile = tiling.tile_of(row_key, tiling.count_tiles(entries))
        tiled_df = entries.select(self._tile, row_key, column_key, "weight")
        grouped_by_tile = repartition_by_keys(
            tiled_df.toDF("tile", ROW, COLUMN, "weight"), "tile"
        ).groupBy("tile")
        axis_fields = [
            f"{axis}_keys array<{dtype}>, {axis}_places binary"
            for axis, dtype in self._kinds.items()
        ]
        packed_df = grouped_by_tile.applyInArrow(
            _pack_tile, ", ".join(["tile int, weights binary", *axis_fields])
        )
        self._tiles = repartition_by_keys(packed_df, "tile").persist(
            StorageLevel.MEMORY_AND_DISK
        )
        column_to_tile_df = self._tiles.select(
            "tile", F.explode("column_keys").alias(column_key)
        )
        self._homes = materialize(column_to_tile_df)

    def close(self) -> None:
        """Unpersist the cached tiles."""
        self._tiles.unpersist()

    def onto_columns(self, dense: DataFrame) -> DataFrame:
        """Compute `A.T @ dense` for a dense matrix keyed by row; the result is keyed by column."""
        partial_sums_df = self._multiply(dense.select("*", self._tile), ROW, COLUMN)
        sums = F.array([F.sum(F.col("values")[i]) for i in range(self._width)])
        return materialize(
            partial_sums_df.groupBy(self._names[COLUMN]).agg(sums.alias("values"))
        )

    def onto_rows(self, dense: DataFrame) -> DataFrame:
        """Compute `A @ dense` for a dense matrix keyed by column; the result is keyed by row."""
        replicated_df = dense.join(self._homes.hint("merge"), self._names[COLUMN])
        return materialize(
            self._multiply(replicated_df, COLUMN, ROW).repartition(self._names[ROW])
        )

    def _multiply(self, dense: DataFrame, by: str, onto: str) -> DataFrame:
        keyed_df = dense.select("tile", self._names[by], "values").toDF(
            "tile", "key", "values"
        )
        dense_by_tile = repartition_by_keys(
            keyed_df.dropna(subset="key"), "tile"
        ).groupBy("tile")
        schema = f"`{self._names[onto]}` {self._kinds[onto]}, values array<double>"
        multiply_fn = partial(_multiply_tile, by, onto, self._names[onto], self._width)
        return (
            self._tiles.groupBy("tile")
            .cogroup(dense_by_tile)
            .applyInArrow(multiply_fn, schema)
        )


def _pack_tile(entries: pa.Table) -> pa.Table:
    weights = np.asarray(entries["weight"], float)
    packed = {"tile": entries["tile"][:1], "weights": [weights.tobytes()]}
    for axis in (ROW, COLUMN):
        keys, indices = tiling.number_keys(entries[axis])
        packed[f"{axis}_keys"] = pa.ListArray.from_arrays([0, len(keys)], keys)
        packed[f"{axis}_places"] = [indices.astype(np.int32).tobytes()]
    return pa.table(packed)


def _multiply_tile(
    by: str, onto: str, name: str, width: int, tile: pa.Table, dense: pa.Table
) -> pa.Table:
    def unpack_column(column: str, dtype: type) -> np.ndarray:
        return np.frombuffer(b"".join(tile[column].to_pylist()), dtype)

    dense_block = pc.list_flatten(dense["values"]).to_numpy().reshape(-1, width)
    key_to_dense_row = tiling.places_in(
        dense["key"].combine_chunks(), pc.list_flatten(tile[f"{by}_keys"])
    )
    source_indices = key_to_dense_row[unpack_column(f"{by}_places", np.int32)]
    is_matched = source_indices >= 0
    source_indices = source_indices[is_matched]
    weights = unpack_column("weights", float)[is_matched]
    target_indices = unpack_column(f"{onto}_places", np.int32)[is_matched].astype(
        np.intp
    )
    unique_targets = np.flatnonzero(np.bincount(target_indices))
    sums = np.empty((len(unique_targets), width))
    for input_column, output_column in zip(np.ascontiguousarray(dense_block.T), sums.T):
        output_column[:] = np.bincount(
            target_indices, weights * input_column[source_indices]
        )[unique_targets]
    offsets = np.arange(len(unique_targets) + 1, dtype=np.int32) * width
    keys = pc.list_flatten(tile[f"{onto}_keys"]).take(unique_targets)
    return pa.table(
        {name: keys, "values": pa.ListArray.from_arrays(offsets, sums.ravel())}
    )
