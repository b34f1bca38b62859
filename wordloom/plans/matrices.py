"""Distributed products of a large sparse matrix with tall-and-skinny dense matrices.

A sparse matrix is a DataFrame with two key columns and a `weight`. A dense matrix is a DataFrame
with a key and a fixed-width `values` array. Only width-by-width matrices are ever collected.
"""

from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.functions.arrays import let
from wordloom.plans.joins import repeated_join
from wordloom.plans.lineage import materialize
from wordloom.plans.sizing import get_broadcast_threshold, measure_bytes
from wordloom.plans.tiled_matrix import TiledMatrix

MatrixOperator = Callable[[DataFrame], DataFrame]
# Eigenvalues below this fraction of the largest are treated as rounding error.
RANK_TOLERANCE = 1e-12


@contextmanager
def multiplier(
    entries: DataFrame, by: str, onto: str, width: int, like: DataFrame
) -> Iterator[MatrixOperator]:
    """Yield a function that multiplies `entries` by a dense matrix keyed by `by`.

    The product is keyed by `onto`. `like` must be a dense matrix at least as large as any operand.
    """
    sum_exprs = ", ".join(f"sum(weight * values[{i}])" for i in range(width))
    values = F.expr(f"array({sum_exprs})").alias("values")
    with repeated_join(
        entries.select(by, onto, "weight"), [by], measure_bytes(like)
    ) as join:
        yield lambda dense_df: materialize(
            join(dense_df.select(by, "values")).groupBy(onto).agg(values)
        )


@contextmanager
def two_way_multiplier(
    entries: DataFrame, by_row: DataFrame, by_column: DataFrame, width: int
) -> Iterator[tuple[MatrixOperator, MatrixOperator]]:
    """Yield operators for `A.T @ X` and `A @ X`, where A is sparse with few entries per row.

    `by_row` and `by_column` are dense matrices representative of the two operators' inputs. Unless
    both can be broadcast, the entries are packed into tiles.
    """
    row_key = by_row.columns[0]
    column_key = by_column.columns[0]
    if max(map(measure_bytes, (by_row, by_column))) > get_broadcast_threshold(
        entries.sparkSession
    ):
        with closing(TiledMatrix(entries, row_key, column_key, width)) as tiled_matrix:
            yield tiled_matrix.onto_columns, tiled_matrix.onto_rows
    else:
        with (
            multiplier(
                entries, row_key, column_key, width, like=by_row
            ) as multiply_transposed,
            multiplier(entries, column_key, row_key, width, like=by_column) as multiply,
        ):
            yield multiply_transposed, multiply


def random_matrix(keys_df: DataFrame, width: int) -> DataFrame:
    """Generate values in [-1, 1] for each key of a one-column DataFrame, seeded only by the key."""
    key_col = keys_df.columns[0]
    values = F.transform(
        F.lit(list(range(width))), lambda i: F.xxhash64(key_col, i) / 2.0**63
    )
    return keys_df.select(key_col, values.alias("values"))


def gram(dense_df: DataFrame, width: int) -> np.ndarray:
    """Compute the Gram matrix (pairwise column dot products) of a dense matrix."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            block = _as_numpy(batch["values"], width)
            total += block.T @ block
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    partial_sums_df = dense_df.select("values").mapInArrow(
        compute_partial_gram, "cell bigint, value double"
    )
    flat_gram = np.zeros(width * width)
    for index, value in partial_sums_df.groupBy("cell").sum("value").collect():
        flat_gram[index] = value
    return flat_gram.reshape(width, width)


def map_rows(
    dense_df: DataFrame, width: int, transform_fn: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Apply a NumPy matrix function to each batch of rows of a dense matrix."""

    @F.arrow_udf("array<double>")
    def transform_batch(values: pa.Array) -> pa.Array:
        block = transform_fn(_as_numpy(values, width))
        offsets = np.arange(len(block) + 1, dtype=np.int32) * block.shape[1]
        return pa.ListArray.from_arrays(offsets, block.ravel())

    return dense_df.withColumn("values", transform_batch("values"))


def times(dense_df: DataFrame, local_matrix: np.ndarray) -> DataFrame:
    """Right-multiply a dense matrix by a small local matrix."""
    return map_rows(dense_df, len(local_matrix), lambda block: block @ local_matrix)


def compute_dominant_subspace(
    multiply: MatrixOperator,
    initial_df: DataFrame,
    width: int,
    keep: int,
    min_gain: float,
) -> DataFrame:
    """Approximate a basis for the top `keep` singular vectors of the operator `multiply`.

    Uses randomised subspace iteration (Halko, Martinsson and Tropp, 2011). It stops once the
    relative increase in the sum of the top `keep` singular values is at most `min_gain`.
    """
    initial_df = materialize(initial_df)
    basis_df = times(
        initial_df, compute_whitening_transform(gram(initial_df, width))[1]
    )
    singular_value_sum = 0.0
    while True:
        product_df = multiply(basis_df)
        eigenvalues, whitening = compute_whitening_transform(gram(product_df, width))
        previous_sum = singular_value_sum
        singular_value_sum = np.sqrt(eigenvalues[:keep]).sum()
        if singular_value_sum <= previous_sum * (1 + min_gain):
            return times(product_df, whitening[:, :keep])
        basis_df = times(product_df, whitening)


def compute_whitening_transform(
    gram_matrix: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a Gram matrix's eigenvalues, in descending order, and its whitening matrix.

    Right-multiplying the original matrix by the whitening matrix orthonormalises its columns.
    Columns for numerically negligible eigenvalues are set to zero.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
    eigenvalues = np.maximum(eigenvalues[::-1], 0)
    eigenvectors = eigenvectors[:, ::-1]
    is_significant = eigenvalues > RANK_TOLERANCE * eigenvalues[0]
    return eigenvalues, eigenvectors * is_significant / np.sqrt(
        np.where(is_significant, eigenvalues, 1)
    )


def l2_normalize(values: Column) -> Column:
    """Scale a numeric array to unit L2 norm, leaving zero vectors unchanged."""
    l2_norm = F.sqrt(F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x * x))
    divisor = F.coalesce(F.nullifzero(l2_norm), F.lit(1.0))
    return let(divisor, lambda norm: F.transform(values, lambda x: x / norm))


def _as_numpy(values: pa.Array, width: int) -> np.ndarray:
    return values.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
