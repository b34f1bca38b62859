"""Ranks, row numbers and running totals that never require a whole group in one task.

Large inputs are range-partitioned into slices of roughly equal size. Rows are numbered within
each slice, and a much smaller offsets table supplies the row count of the preceding slices.
"""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.errors import require_positive
from wordloom.plans.lineage import materialize
from wordloom.plans.sizing import get_shuffle_partitions

SLICE_COLUMN = "_slice"
SortOrder = Sequence[Column | str]


def top_k(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, k: int
) -> DataFrame:
    """Return the first `k` rows of each group with a 1-based `rank`.

    Spark applies the limit in every task before the shuffle (for k up to
    spark.sql.optimizer.windowGroupLimitThreshold), so large groups are pruned on the map side.
    """
    require_positive("k", k)
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    top_df = df.withColumn("rank", rank).filter(F.col("rank") <= k)
    return top_df.withColumn("rank", F.col("rank").cast("long"))


def desc_rounded(score_col: str, decimals: int) -> Column:
    """Sort descending by a rounded score, so floating-point summation order cannot break ties."""
    return F.floor(F.col(score_col) * 10.0**decimals + 0.5).desc()


def assign_range_slices(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Range-partition the rows and add a slice ID that is non-decreasing along `order_by`.

    The range boundaries are sampled, so the result is materialised to keep them stable.
    """
    partitioned_df = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *order_by
    )
    return materialize(partitioned_df.withColumn(SLICE_COLUMN, F.spark_partition_id()))


def compute_slice_offsets(
    sliced_df: DataFrame, group_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute `aggregates`, the row count `_rows` and offset `_rows_before` per group and slice."""
    running_window = (
        Window.partitionBy(*group_cols)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sliced_df.groupBy(*group_cols, SLICE_COLUMN)
        .agg(F.count("*").alias("_rows"), *aggregates)
        .withColumn(
            "_rows_before", F.sum("_rows").over(running_window) - F.col("_rows")
        )
    )


def number_rows_within_groups(
    sliced_df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    output_col: str,
    **sums: Column
) -> DataFrame:
    """Add a 1-based row number within each (non-null) group, and the group totals of `sums`.

    The rows must carry slice IDs from `assign_range_slices` for the same sort order, assigned
    either directly or upstream. The join and the window share one shuffle.
    """
    offsets_df = compute_slice_offsets(
        sliced_df, group_cols, *[F.sum(v).alias(k) for k, v in sums.items()]
    )
    offsets_df = offsets_df.withColumns(
        {k: F.sum(k).over(Window.partitionBy(*group_cols)) for k in sums}
    )
    slice_row_number = F.row_number().over(
        Window.partitionBy(*group_cols, SLICE_COLUMN).orderBy(*order_by)
    )
    return (
        sliced_df.join(offsets_df.hint("merge"), [*group_cols, SLICE_COLUMN])
        .withColumn(output_col, F.col("_rows_before") + slice_row_number)
        .drop(SLICE_COLUMN, "_rows", "_rows_before")
    )


def rank_all(
    df: DataFrame, order_by: SortOrder, weight: str | None = None
) -> DataFrame:
    """Add a global 1-based `rank`.

    If `weight` names a count column, also add `coverage`: the cumulative fraction of that column's
    total, up to and including the current row.
    """
    ranked_df, total = compute_running_totals(
        df, order_by, F.col(weight) if weight else F.lit(1)
    )
    coverage = F.try_divide("running_total", F.lit(total)).alias("coverage")
    return ranked_df.select(*df.columns, "rank", *([coverage] if weight else []))


def compute_running_totals(
    df: DataFrame, order_by: SortOrder, amount: Column
) -> tuple[DataFrame, int]:
    """Add a global `rank` and the `running_total` of a count; also return the grand total."""
    sliced_df = assign_range_slices(df, order_by)
    # Collects one row per slice, so the size is bounded by the number of shuffle partitions.
    slice_totals = sorted(
        sliced_df.groupBy(SLICE_COLUMN).agg(F.count("*"), F.sum(amount)).collect()
    )
    row_offsets = list(accumulate((row[1] for row in slice_totals), initial=0))
    weight_offsets = list(accumulate((row[2] for row in slice_totals), initial=0))
    offsets_table = pa.table(
        {
            SLICE_COLUMN: pa.array([row[0] for row in slice_totals], pa.int32()),
            "_rows_before": pa.array(row_offsets[:-1], pa.int64()),
            "_weight_before": pa.array(weight_offsets[:-1], pa.int64()),
        }
    )
    running_window = (
        Window.partitionBy(SLICE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets_df = sliced_df.join(
        F.broadcast(df.sparkSession.createDataFrame(offsets_table)), SLICE_COLUMN
    )
    result_df = with_offsets_df.select(
        *df.columns,
        (F.col("_rows_before") + F.row_number().over(running_window)).alias("rank"),
        (F.col("_weight_before") + F.sum(amount).over(running_window)).alias(
            "running_total"
        ),
    )
    return result_df, weight_offsets[-1]
