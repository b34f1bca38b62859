"""Stripes: arrays of (successor, count) entries, one array per word.

Stripes are a format for delivering and exchanging counts. Aggregation runs on flat
(w1, w2) rows, which avoids skew regardless of how frequent w1 is.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.errors import require_positive
from wordloom.functions.arrays import pairs_at_distance, summarise_runs, tally
from wordloom.operators.lines import tokenize
from wordloom.plans.joins import with_group_totals
from wordloom.plans.lineage import materialize
from wordloom.plans.ranking import number_rows_within_groups, assign_range_slices
from wordloom.plans.sizing import validate_list_lengths

# An executor with 3 GB and two cores can aggregate and write stripes of twice this length.
MAX_STRIPE_LENGTH = 1_000_000


def stripes_per_line(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return (`keep`, w1, stripe) per line and word that starts a pair, without a shuffle."""
    pairs = pairs_at_distance(F.col("words")).cast(
        "array<struct<w1: string, w2: string>>"
    )

    def build_stripe(sorted_pairs: Column, start: Column, length: Column) -> Column:
        counted_entries = tally(
            F.slice(sorted_pairs, start + 1, length)["w2"], "w2", "n"
        )
        # Fast path: most words start only one pair in a line, so no counting is needed.
        single_entry = F.array(
            F.struct(
                sorted_pairs[start]["w2"].alias("w2"), length.cast("long").alias("n")
            )
        )
        entries = F.when(length == 1, single_entry).otherwise(counted_entries)
        return F.struct(sorted_pairs[start]["w1"].alias("w1"), entries.alias("stripe"))

    stripes = summarise_runs(
        F.sort_array(pairs), build_stripe, key=lambda pair: pair["w1"]
    )
    return tokenize(lines).select(*keep, F.inline(stripes))


def flatten_stripes(stripes: DataFrame) -> DataFrame:
    """Explode stripes into rows of w1 and the entry's fields, dropping entries with a null w2."""
    return stripes.select("w1", F.inline("stripe")).filter(F.col("w2").isNotNull())


def add_stripes(stripes: DataFrame, value: str = "n") -> DataFrame:
    """Sum each word's stripes element-wise into (w1, w2, `value`), treating null values as 0."""
    return _sum_entries(flatten_stripes(stripes), value)


def merge_stripes(
    stripes: DataFrame, value: str = "n", longest: int = MAX_STRIPE_LENGTH
) -> DataFrame:
    """Sum stripes element-wise into one per word, sorted by w2 and empty if it has no entries.

    Raises before building any array if a word has more than `longest` distinct successors.
    `merge_in_blocks` and `add_stripes` compute the same sums without this limit.
    """
    sums = _sum_entries(stripes.select("w1", F.inline_outer("stripe")), value)
    # The total input length is an upper bound on the merged length, so we can usually skip the exact count.
    input_lengths = stripes.groupBy("w1").agg(
        F.sum(F.array_size(f"stripe.{value}")).alias("length")
    )
    if not input_lengths.filter(F.col("length") > longest).isEmpty():
        sums = materialize(sums)
        alternatives = "`merge_in_blocks`, or the rows of `add_stripes` or the query `flatten_stripes`"
        validate_list_lengths(
            sums.groupBy("w1").agg(F.count("w2")), longest, alternatives
        )
    entry = F.when(F.col("w2").isNotNull(), F.struct("w2", value))
    return sums.groupBy("w1").agg(F.sort_array(F.collect_list(entry)).alias("stripe"))


def merge_in_blocks(
    stripes: DataFrame, value: str = "n", block_size: int = 1024
) -> DataFrame:
    """Return (w1, block_no, n_successors, stripe): merged stripes split into bounded-size blocks.

    Concatenating a word's blocks by block_no gives its stripe from `merge_stripes`. A word without
    entries has one empty block. No task has to hold a whole stripe, so there is no length limit.
    Each block is itself a stripe and can be merged again with later batches.
    """
    require_positive("block_size", block_size)
    sums = _sum_entries(stripes.select("w1", F.inline_outer("stripe")), value)
    sliced = assign_range_slices(sums, ["w1", F.asc_nulls_last("w2")])
    # Wrap w1 in a struct to make the join key null-safe.
    keyed = sliced.withColumn("w1", F.struct("w1"))
    is_entry = F.col("w2").isNotNull()
    numbered = number_rows_within_groups(
        keyed,
        ["w1"],
        [F.asc_nulls_last("w2")],
        "pos",
        n_successors=is_entry.cast("long"),
    )
    block_no = F.when(is_entry, F.expr(f"(pos - 1) div {block_size}")).otherwise(0)
    blocks = numbered.groupBy(F.col("w1.w1").alias("w1"), block_no.alias("block_no"))
    stripe = F.sort_array(F.collect_list(F.when(is_entry, F.struct("w2", value))))
    return blocks.agg(
        F.max("n_successors").alias("n_successors"), stripe.alias("stripe")
    )


def compute_relative_weights(stripes: DataFrame) -> DataFrame:
    """Return (w1, w2, weight, rel_weight), using only entries with a positive, finite weight."""
    weight = F.col("weight")
    # Spark orders NaN above infinity, so this also filters out NaN.
    valid_entries = flatten_stripes(stripes).filter(
        (weight > 0) & (weight < float("inf"))
    )
    with_totals = with_group_totals(
        materialize(_sum_entries(valid_entries, "weight")), ["w1"], total=F.sum(weight)
    )
    return with_totals.select(
        "w1", "w2", "weight", (weight / F.col("total")).alias("rel_weight")
    )


def _sum_entries(entries: DataFrame, value: str) -> DataFrame:
    return entries.groupBy("w1", "w2").agg(
        F.coalesce(F.sum(value), F.lit(0)).alias(value)
    )
