"""Bigram counts and the next-word frequencies derived from them.

A bigram is an ordered pair of consecutive words in one line, ignoring punctuation between them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.functions.arrays import pairs_at_distance
from wordloom.operators.lines import tokenize
from wordloom.plans.joins import with_group_totals
from wordloom.plans.lineage import materialize
from wordloom.plans.ranking import top_k


def extract_bigrams(lines: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Return one row (`keep_cols`, w1, w2) per bigram occurrence."""
    pairs = F.inline(pairs_at_distance(F.col("words"))).alias("w1", "w2")
    return tokenize(lines).select(*keep_cols, pairs)


def pair_counts(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return (`by`, w1, w2, n) for each distinct bigram."""
    return (
        extract_bigrams(lines, by).groupBy(*by, "w1", "w2").agg(F.count("*").alias("n"))
    )


def count_transitions(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Like `pair_counts`, plus rows with a null w2 that count how often w1 ends a line.

    Each word's rows then sum to its total count, so one pass gives unigram and bigram counts.
    """
    words = F.col("words")
    transitions = F.inline(F.arrays_zip(words, F.slice(words, 2, F.size(words)))).alias(
        "w1", "w2"
    )
    return (
        tokenize(lines)
        .select(*by, transitions)
        .groupBy(*by, "w1", "w2")
        .agg(F.count("*").alias("n"))
    )


def compute_next_word_frequencies(transitions: DataFrame) -> DataFrame:
    """Return (w1, w2, n, by_occurrences, by_successors) from transition counts.

    `by_occurrences` divides n by all occurrences of w1, including those that end a line.
    `by_successors` divides n only by those followed by another word, so it sums to 1 for each w1.
    """
    is_pair = F.col("w2").isNotNull()
    with_totals = with_group_totals(
        materialize(transitions),
        ["w1"],
        occurrences=F.sum("n"),
        followed=F.sum(F.when(is_pair, F.col("n"))),
    )
    return with_totals.filter(is_pair).select(
        "w1",
        "w2",
        "n",
        (F.col("n") / F.col("occurrences")).alias("by_occurrences"),
        (F.col("n") / F.col("followed")).alias("by_successors"),
    )


def relfreq_by_occurrences(lines: DataFrame) -> DataFrame:
    """Return (w1, w2, rel_freq), dividing each bigram count by all occurrences of w1."""
    frequencies = compute_next_word_frequencies(count_transitions(lines))
    return frequencies.select("w1", "w2", F.col("by_occurrences").alias("rel_freq"))


def relfreq_by_successors(lines: DataFrame) -> DataFrame:
    """Return (w1, w2, rel_freq), dividing each count by the total of bigrams starting with w1."""
    frequencies = compute_next_word_frequencies(pair_counts(lines))
    return frequencies.select("w1", "w2", F.col("by_successors").alias("rel_freq"))


def get_top_bigrams(lines: DataFrame, by: Sequence[str], k: int) -> DataFrame:
    """Return the `k` most frequent bigrams per group, breaking ties alphabetically."""
    return top_k(pair_counts(lines, by), by, [F.desc("n"), "w1", "w2"], k)


def get_top_successors(bigram_counts: DataFrame, k: int = 5) -> DataFrame:
    """Return each word's `k` most frequent successors, with their share of all its bigrams."""
    bigram_counts = materialize(bigram_counts)
    top_successors = top_k(bigram_counts, ["w1"], [F.desc("n"), "w2"], k)
    totals = bigram_counts.groupBy("w1").agg(F.sum("n").alias("followed"))
    return top_successors.join(totals.hint("merge"), "w1").select(
        "w1", "w2", "n", "rank", (F.col("n") / F.col("followed")).alias("rel_freq")
    )


def compute_successor_stats(transitions: DataFrame) -> DataFrame:
    """Return each word's count, line-final count, distinct neighbors and successor entropy."""
    # Explode each transition into one row per word, so one aggregation covers both directions.
    exploded = transitions.select(
        F.posexplode(F.array("w1", "w2")).alias("side", "term"),
        F.col("w2").isNotNull().alias("is_pair"),
        "n",
    ).filter(F.col("term").isNotNull())
    n = F.col("n")
    is_w1 = F.col("side") == 0
    is_pair = F.col("is_pair")
    n_successors = F.count_if(is_w1 & is_pair)
    n_bigrams = F.sum(F.when(is_w1 & is_pair, n))
    entropy = (
        F.log2(n_bigrams) - F.sum(F.when(is_w1 & is_pair, n * F.log2(n))) / n_bigrams
    )
    return exploded.groupBy("term").agg(
        F.sum(F.when(is_w1, n)).alias("n"),
        F.sum(F.when(is_pair, 0).otherwise(n)).alias("n_line_final"),
        n_successors.alias("n_successors"),
        F.count_if(~is_w1).alias("n_predecessors"),
        F.when(n_successors == 1, 0.0).otherwise(entropy).alias("entropy"),
    )
