"""Global ranking with a distributed least-significant-digit (LSD) radix sort.

A row's integer keys are concatenated into one wide number. Each pass is a stable counting sort on
one digit: rows are counted per (digit, block) bucket, prefix sums turn the counts into offsets,
and each row's new position is its bucket's offset plus its index within the bucket.

Blocks are ranges of current positions rather than of keys, so duplicate keys cannot cause skew:
a bucket is never larger than a block.
"""

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.errors import require_positive
from wordloom.llm.frames import nest_columns, unnest_columns
from wordloom.plans.lineage import materialize, collect_aggregates
from wordloom.plans.sizing import get_shuffle_partitions

MIN_LONG = -(2**63)
MAX_DIGIT_BITS = 16


def radix_rank(
    df: DataFrame, keys: Sequence[Column], digit_bits: int = 12, block_rows: int = 2**20
) -> DataFrame:
    """Add a 1-based `rank` in ascending order of the integer `keys`, most significant first.

    To sort a key in descending order, pass its `bitwise_not`. Rows that tie on all keys get
    consecutive ranks in unspecified order. Null keys raise ValueError. The input is read three
    times, so materialize it first.
    """
    require_positive("block_rows", block_rows)
    if not 1 <= digit_bits <= MAX_DIGIT_BITS:
        raise ValueError(
            f"digit_bits must be from 1 to {MAX_DIGIT_BITS}, not {digit_bits!r}"
        )
    key_cols = {f"key_{i}": key.cast("long") for i, key in enumerate(keys)}
    keyed_df = nest_columns(df, **key_cols)
    key_aggs = {
        name: F.struct(F.min(name), F.max(name), F.count(name)) for name in key_cols
    }
    n_rows, *key_stats = collect_aggregates(keyed_df, n_rows=F.count("*"), **key_aggs)
    if any(n_non_null < n_rows for _, _, n_non_null in key_stats):
        raise ValueError("a sort key is null")
    if not n_rows:
        return unnest_columns(keyed_df, rank=F.lit(None).cast("long"))

    n_blocks = max(
        get_shuffle_partitions(df.sparkSession), math.ceil(n_rows / block_rows)
    )
    # The first pass has no order to preserve, so any even distribution across blocks works.
    keyed_df = keyed_df.withColumn(
        "position", F.pmod(F.xxhash64(*key_cols), F.lit(n_rows))
    )
    unsigned = [
        _to_unsigned(name, low, high)
        for name, (low, high, _) in zip(key_cols, key_stats)
    ]
    for digit in _extract_digits(unsigned, digit_bits):
        keyed_df = materialize(
            counting_sort_pass(keyed_df, digit, math.ceil(n_rows / n_blocks))
        )
    return unnest_columns(keyed_df, rank=F.col("position") + 1)


def counting_sort_pass(df: DataFrame, digit: Column, block_rows: int) -> DataFrame:
    """Replace `position` with the row's 0-based index when ordered by `digit`, then `position`."""
    block = F.call_function("div", F.col("position"), F.lit(block_rows))
    bucketed_df = df.withColumns({"digit": digit, "block": block})
    counts = bucketed_df.groupBy("digit", "block").agg(F.count("*").alias("n"))
    # One row per digit value, so at most 2^MAX_DIGIT_BITS rows.
    totals = counts.groupBy("digit").agg(F.sum("n").alias("n"))
    starts = totals.select(
        "digit", _rows_before(Window.orderBy("digit")).alias("start")
    )
    offset = F.col("start") + _rows_before(Window.partitionBy("digit").orderBy("block"))
    offsets = counts.join(F.broadcast(starts), "digit").withColumn("offset", offset)
    index_in_bucket = (
        F.row_number().over(Window.partitionBy("digit", "block").orderBy("position"))
        - 1
    )
    return (
        bucketed_df.join(offsets.hint("merge"), ["digit", "block"])
        .withColumn("position", F.col("offset") + index_in_bucket)
        .select(*df.columns)
    )


def _rows_before(window: Window) -> Column:
    return F.sum("n").over(window) - F.col("n")


def _to_unsigned(name: str, low: int, high: int) -> tuple[Column, int]:
    """Return an order-preserving unsigned encoding of a key, and its bit width."""
    n_bits = (high - low).bit_length()
    return (
        F.col(name) - low if n_bits < 64 else F.col(name).bitwiseXOR(MIN_LONG)
    ), n_bits


def _extract_digits(
    keys: Sequence[tuple[Column, int]], digit_bits: int
) -> list[Column]:
    """Split the concatenated keys into digits, least significant first."""
    n_bits = sum(width for _, width in keys)
    n_digits = max(1, math.ceil(n_bits / digit_bits))
    digits = []
    for start, end in pairwise(n_bits * i // n_digits for i in range(n_digits + 1)):
        digit, key_offset = F.lit(0).cast("long"), 0
        for key, width in reversed(keys):
            low = max(start, key_offset)
            high = min(end, key_offset + width)
            if low < high:
                bits = F.shiftrightunsigned(key, low - key_offset).bitwiseAND(
                    2 ** (high - low) - 1
                )
                digit += F.shiftleft(bits, low - start)
            key_offset += width
        digits.append(digit)
    return digits
