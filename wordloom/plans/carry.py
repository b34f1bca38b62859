"""Forward fill for groups that are too large for a single window partition."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.plans.lineage import materialize
from wordloom.plans.sizing import repartition_by_keys

# A block spans 2^16 positions and a region 2^16 blocks. With byte offsets as positions, no window
# partition exceeds 65,536 rows for files of up to 256 TiB.
BLOCK_BITS = 16


def forward_fill(
    df: DataFrame,
    group: str,
    position: str,
    columns: Mapping[str, str],
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Add to each row the last non-null values from the preceding rows of its group.

    `columns` maps each output column to its source column. `position` is an integer column that
    is unique within a group. Values are forward-filled within blocks of consecutive positions.
    Each block is seeded by forward-filling the blocks' last values within regions of blocks, and
    each region by forward-filling the regions' last values. The rows are shuffled once.
    """
    block_keys = [group, "_block"]
    region_keys = [group, "_region"]
    blocked = df.withColumns({name: F.col(source) for name, source in columns.items()})
    blocked = blocked.withColumn("_block", F.shiftright(position, block_bits))
    block_values = materialize(_get_last_values(blocked, block_keys, position, columns))
    block_values = block_values.withColumn(
        "_region", F.shiftright("_block", block_bits)
    )
    region_values = _get_last_values(block_values, region_keys, "_block", columns)

    region_seeds = _shift(region_values, [group], "_region", columns)
    block_seeds = _shift(block_values, region_keys, "_block", columns, region_seeds)
    filled = _shift(
        repartition_by_keys(blocked, *block_keys),
        block_keys,
        position,
        columns,
        block_seeds,
    )
    return filled.select(*df.columns, *columns)


def _get_last_values(
    df: DataFrame, keys: list[str], position: str, value_cols: Collection[str]
) -> DataFrame:
    def last_non_null(name: str) -> Column:
        return F.max_by(name, F.when(F.col(name).isNotNull(), F.col(position))).alias(
            name
        )

    return df.groupBy(*keys).agg(*map(last_non_null, value_cols))


def _shift(
    df: DataFrame,
    keys: list[str],
    position: str,
    value_cols: Collection[str],
    seeds: DataFrame | None = None,
) -> DataFrame:
    """Replace each value with the last preceding non-null one per key, falling back to `seeds`."""
    preceding = (
        Window.partitionBy(*keys)
        .orderBy(position)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    values = {
        name: F.last(name, ignorenulls=True).over(preceding) for name in value_cols
    }
    if seeds is None:
        return df.withColumns(values)
    seed_structs = seeds.select(*keys, F.struct(*value_cols).alias("_entering")).hint(
        "merge"
    )
    seeded_values = {
        name: F.coalesce(value, F.col("_entering")[name])
        for name, value in values.items()
    }
    return df.join(seed_structs, keys).withColumns(seeded_values).drop("_entering")
