"""Split ordered groups of any size into bounded-size blocks, with one shuffle of their rows.

A small group is numbered and split in a single task. A large group is range-partitioned across
tasks into slices, whose bounds are sampled and whose rows are counted in advance. Only blocks that
span a slice boundary are shuffled again. The sample affects partitioning only, never the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.errors import require_positive
from wordloom.plans.joins import SAMPLE_FRACTION, SHARDS_PER_TASK
from wordloom.plans.lineage import materialize, named, collect_aggregates
from wordloom.plans.ranking import SLICE_COLUMN, compute_slice_offsets
from wordloom.plans.sizing import get_shuffle_partitions

# A task can sort and aggregate this many narrow rows in memory without spilling.
ROWS_PER_TASK = 2**20
SAMPLES_PER_SLICE = 32


def aggregate_into_blocks(
    rows: DataFrame,
    sample: DataFrame,
    group: str,
    order: Sequence[str],
    block_size: int,
    block_agg: Column,
    **sums: Column,
) -> DataFrame:
    """Return (`group`, block_no, `sums`, `block_agg`) per `block_size` ordered rows of a group.

    `block_agg` aggregates one block, while `sums` are computed over its whole (non-null) group.
    `sample` is a random SAMPLE_FRACTION of `rows`. `rows` may be scanned twice, so derive it from
    a table.
    """
    require_positive("block_size", block_size)
    sample = materialize(sample.select(group, *order))
    n_sampled = sample.count()
    min_tasks = int(n_sampled / SAMPLE_FRACTION) // ROWS_PER_TASK + 1
    n_tasks = max(get_shuffle_partitions(rows.sparkSession), min_tasks)
    target_samples = SAMPLES_PER_SLICE * SHARDS_PER_TASK * n_tasks
    bounds = _compute_slice_bounds(
        sample.sample(target_samples / max(n_sampled, target_samples), seed=1),
        group,
        order,
    )
    max_bounds = collect_aggregates(bounds, most=F.max(F.size("_bounds"))).most

    def assign_blocks(
        df: DataFrame, partition_cols: Sequence[str], row_offset: Column
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        row_index = row_offset + F.row_number().over(window) - 1
        local_sums = {
            name: F.sum(value).over(full_window) for name, value in sums.items()
        }
        indexed = df.withColumns({"_place": row_index, **local_sums})
        return indexed.withColumn("block_no", F.expr(f"_place div {block_size}"))

    def aggregate_blocks(df: DataFrame, *extra_keys: str) -> DataFrame:
        return (
            df.groupBy(group, "block_no", *sums, *extra_keys)
            .agg(block_agg)
            .drop(*extra_keys)
        )

    if not max_bounds:
        return aggregate_blocks(
            assign_blocks(rows.repartition(n_tasks, group), [group], F.lit(0))
        )

    # Filter nulls explicitly so both joins below reuse one shuffle. Otherwise Spark would infer
    # this filter for the inner join only.
    sliced = _assign_slices(
        rows.filter(F.col(group).isNotNull()), bounds, max_bounds, group, order
    )
    offsets = _offsets(sliced.filter(F.col("_bounds").isNotNull()), group, sums)
    keys = [group, SLICE_COLUMN]
    repartitioned = sliced.drop("_bounds").repartition(n_tasks, *keys)
    totals = {name: F.coalesce(f"_all_{name}", name) for name in sums}

    def assign_global_blocks(how: str) -> DataFrame:
        joined = repartitioned.join(F.broadcast(offsets), keys, how)
        return assign_blocks(joined, keys, F.zeroifnull("_rows_before")).withColumns(
            totals
        )

    block_start = F.col("block_no") * block_size - F.col("_rows_before")
    spans_slices = F.coalesce(
        (block_start < 0) | (block_start + block_size > F.col("_rows")), F.lit(False)
    )
    contained = assign_global_blocks("left").filter(~spans_slices)
    spanning = assign_global_blocks("inner").filter(spans_slices)
    return aggregate_blocks(contained, SLICE_COLUMN).unionByName(
        aggregate_blocks(spanning)
    )


def _compute_slice_bounds(
    sample: DataFrame, group: str, order: Sequence[str]
) -> DataFrame:
    """Return (`group`, _bounds) for the large groups, with a few bounds per task in total."""
    row_number = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    split_points = sample.withColumn("_place", row_number).filter(
        F.col("_place") % SAMPLES_PER_SLICE == 0
    )
    sorted_bounds = F.sort_array(F.collect_list(F.struct(*order)))
    return materialize(split_points.groupBy(group).agg(sorted_bounds.alias("_bounds")))


def _assign_slices(
    rows: DataFrame,
    bounds: DataFrame,
    max_bounds: int,
    group: str,
    order: Sequence[str],
) -> DataFrame:
    """Add each row's slice index: the number of its group's bounds below it, by binary search."""
    sliced = rows.join(F.broadcast(bounds), group, "left").withColumn(
        SLICE_COLUMN, F.lit(0)
    )
    for bit in reversed(range(max_bounds.bit_length())):
        candidate = F.col(SLICE_COLUMN) + 2**bit
        exceeds_bound = F.get("_bounds", candidate - 1) < F.struct(*order)
        sliced = sliced.withColumn(
            SLICE_COLUMN,
            F.when(exceeds_bound, candidate).otherwise(F.col(SLICE_COLUMN)),
        )
    return sliced


def _offsets(sliced: DataFrame, group: str, sums: dict[str, Column]) -> DataFrame:
    """Return the result of `compute_slice_offsets`, with each group total as `_all_<name>`."""
    slice_sums = {f"_all_{name}": F.sum(value) for name, value in sums.items()}
    group_sums = {
        name: F.sum(name).over(Window.partitionBy(group)) for name in slice_sums
    }
    return materialize(
        compute_slice_offsets(sliced, [group], *named(slice_sums)).withColumns(
            group_sums
        )
    )
