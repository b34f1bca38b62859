"""Collocation scores, n-gram counts and windowed word co-occurrence counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.errors import require_positive
from wordloom.functions.arrays import pairs_at_distance
from wordloom.operators.lines import tokenize
from wordloom.plans.joins import SAMPLE_FRACTION, LookupTable, lookup_join
from wordloom.plans.lineage import materialize, collect_aggregates
from wordloom.plans.sizing import get_shuffle_partitions

# Target number of n-gram start positions per task.
PLACES_PER_TASK = 2**18


def with_marginals(pairs: DataFrame, min_count: int) -> DataFrame:
    """Return pairs seen at least `min_count` times, with marginal totals computed before filtering.

    n_starting counts pairs that start with w1, n_ending counts pairs that end with w2, and n_all
    is the grand total.
    """
    pairs = materialize(pairs)
    words_by_side = pairs.select(
        F.posexplode(F.array("w1", "w2")).alias("side", "word"), "n"
    )
    totals = words_by_side.groupBy("side", "word").agg(F.sum("n").alias("total"))
    marginals = LookupTable(
        totals.filter(F.col("total") >= min_count), ["side", "word"], load="total"
    )
    frequent = pairs.filter(F.col("n") >= min_count)
    for side, (word_col, total_col) in enumerate(
        [("w1", "n_starting"), ("w2", "n_ending")]
    ):
        keyed = frequent.withColumns({"side": F.lit(side), "word": F.col(word_col)})
        frequent = (
            marginals.onto(keyed)
            .drop("side", "word")
            .withColumnRenamed("total", total_col)
        )
    return frequent.withColumn(
        "n_all", F.lit(collect_aggregates(pairs, n=F.sum("n")).n).cast("long")
    )


def score_collocations(pairs: DataFrame, min_count: int = 5) -> DataFrame:
    """Score pairs by pointwise mutual information and Dice coefficient: (w1, w2, n, pmi, dice)."""
    n = F.col("n")
    n_starting = F.col("n_starting")
    n_ending = F.col("n_ending")
    return with_marginals(pairs, min_count).select(
        "w1",
        "w2",
        "n",
        F.log2(
            n.cast("double") * F.col("n_all") / (n_starting.cast("double") * n_ending)
        ).alias("pmi"),
        (2 * n / (n_starting + n_ending)).alias("dice"),
    )


def count_cooccurrences(lines: DataFrame, reach: int = 2) -> DataFrame:
    """Return (w1, w2, n), counting how often w2 occurs within `reach` words on either side of w1."""
    require_positive("reach", reach)
    window_pairs = F.concat(
        *[pairs_at_distance(F.col("words"), d) for d in range(1, reach + 1)]
    )
    # The matrix is symmetric: count the upper triangle to halve the shuffle, then mirror it.
    upper_triangle = (
        tokenize(lines)
        .select(F.inline(window_pairs).alias("left", "right"))
        .groupBy(
            F.least("left", "right").alias("a"), F.greatest("left", "right").alias("b")
        )
        .agg(F.count("*").alias("n"))
    )
    a, b, n = F.col("a"), F.col("b"), F.col("n")
    symmetric_pairs = upper_triangle.withColumn(
        "mirrored", F.explode(F.lit([False, True]))
    )
    is_mirrored = F.col("mirrored")
    return symmetric_pairs.filter((a != b) | ~is_mirrored).select(
        F.when(is_mirrored, b).otherwise(a).alias("w1"),
        F.when(is_mirrored, a).otherwise(b).alias("w2"),
        F.when(a == b, 2 * n).otherwise(n).alias("n"),
    )


def count_ngrams(lines: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Count n-grams of the given lengths, returning (n_words, context, next_word, n).

    The context is every word except the last, joined by spaces. It is empty for unigrams.
    """
    start = F.col("place") - F.col("n_words") + 2
    context = F.concat_ws(" ", F.slice("words", start, F.col("n_words") - 1))
    return (
        tokenize(lines)
        .select("words", F.posexplode_outer("words").alias("place", "next_word"))
        .withColumn("n_words", F.explode(F.lit(list(lengths))))
        .filter(start >= 1)
        .groupBy("n_words", context.alias("context"), "next_word")
        .agg(F.count("*").alias("n"))
    )


def count_ngrams_by_head(
    lines: DataFrame, lengths: Sequence[int]
) -> tuple[DataFrame, DataFrame | None]:
    """Return the `count_ngrams` result with a `head` column, split into non-skewed and skewed heads.

    `head` is the context of the shortest n-gram at the same start position. Each position is
    shuffled once for all lengths. The first DataFrame is partitioned by head, so grouping by head
    and context needs no further shuffle. The second holds the heads that are too frequent for one
    task, or is None if there are none. Sampling affects only the split, never the counts.
    """
    min_length = min(lengths)
    word_index = F.col("place")
    head = F.slice("words", word_index + 1, min_length - 1)
    tail = F.slice("words", word_index + min_length, max(lengths) - min_length + 1)
    windows = (
        tokenize(lines)
        .select("words", F.posexplode_outer("words").alias("place", "word"))
        .filter(word_index + min_length <= F.size("words"))
        .select(
            F.concat_ws(" ", head).alias("head"), F.concat_ws(" ", tail).alias("tail")
        )
    )

    def aggregate_ngrams(df: DataFrame) -> DataFrame:
        tail_offset = F.col("n_words") - min_length
        context = F.concat_ws(
            " ", F.nullif("head", F.lit("")), F.slice("tail", 1, tail_offset)
        )
        next_word = F.get("tail", tail_offset).alias("next_word")
        return (
            df.withColumn("tail", F.split("tail", " "))
            .withColumn("n_words", F.explode(F.lit(list(lengths))))
            .filter(tail_offset < F.size("tail"))
            .groupBy("head", "n_words", context.alias("context"), next_word)
            .agg(F.count("*").alias("n"))
        )

    sample_by_head = windows.sample(SAMPLE_FRACTION, seed=0).groupBy("head")
    size_estimates = materialize(
        sample_by_head.agg((F.count("*") / SAMPLE_FRACTION).alias("load"))
    )
    is_skewed = F.col("load") > PLACES_PER_TASK
    stats = collect_aggregates(
        size_estimates, n_places=F.sum("load"), n_common=F.count_if(is_skewed)
    )
    min_partitions = int(stats.n_places or 0) // PLACES_PER_TASK
    n_partitions = max(get_shuffle_partitions(lines.sparkSession), min_partitions)
    if not stats.n_common:
        return aggregate_ngrams(windows.repartition(n_partitions, "head")), None
    # Safe to broadcast: there are no more skewed heads than partitions.
    skewed_heads = F.broadcast(size_estimates.filter(is_skewed).select("head"))
    non_skewed = windows.join(skewed_heads, "head", "anti").repartition(
        n_partitions, "head"
    )
    return aggregate_ngrams(non_skewed), aggregate_ngrams(
        windows.join(skewed_heads, "head", "semi")
    )


def find_frequent_ngrams(
    lines: DataFrame, lengths: Sequence[int] = (3, 4, 5), min_count: int = 2
) -> DataFrame:
    """Return n-grams seen at least `min_count` times, with their relative frequency per context."""
    non_skewed, skewed = count_ngrams_by_head(lines, lengths)
    is_frequent = F.col("n") >= min_count
    context_total = F.sum("n").over(Window.partitionBy("head", "context"))
    frequent = non_skewed.withColumn("continued", context_total).filter(is_frequent)
    if skewed is not None:
        frequent = frequent.unionByName(
            _with_context_totals(materialize(skewed), is_frequent)
        )
    return frequent.select(
        "n_words",
        "context",
        "next_word",
        "n",
        (F.col("n") / F.col("continued")).alias("rel_freq"),
    )


def _with_context_totals(counts: DataFrame, is_frequent: Column) -> DataFrame:
    """Return frequent n-grams with their context's total as `continued`, using a skew-aware join."""
    context_totals = (
        counts.groupBy("context")
        .agg(
            F.sum("n").alias("continued"), F.count_if(is_frequent).alias("n_recurring")
        )
        .filter(F.col("n_recurring") > 0)
    )
    joined = lookup_join(
        counts.filter(is_frequent), context_totals, ["context"], load="n_recurring"
    )
    return joined.drop("n_recurring")
