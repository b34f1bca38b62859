"""Unigram statistics for a corpus and the collections within it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.functions.text import words
from wordloom.operators.bigrams import count_transitions
from wordloom.operators.lines import LINE_KEY
from wordloom.plans.joins import LookupTable, with_group_totals
from wordloom.plans.lineage import materialize, collect_aggregates
from wordloom.plans.ranking import desc_rounded, rank_all, top_k


def count_words(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return (`by`, term, n): the number of occurrences of each word."""
    occurrences = lines.select(*by, F.explode(words("line")).alias("term"))
    return occurrences.groupBy(*by, "term").agg(F.count("*").alias("n"))


def rank_by_frequency(counts: DataFrame) -> DataFrame:
    """Rank all words by descending count and add their cumulative coverage of the text."""
    return rank_all(counts, [F.desc("n"), "term"], weight="n")


def find_distinctive_words(
    lines: DataFrame, group: str = "corpus", k: int = 50
) -> DataFrame:
    """Return the `k` most overrepresented words in each group, ranked by log-likelihood ratio.

    Each group is compared with all other groups combined. Lines with a null group are excluded.
    """
    counts = materialize(count_words(lines.filter(F.col(group).isNotNull()), [group]))
    group_sizes = LookupTable(
        counts.groupBy(group).agg(F.sum("n").alias("size")), [group], load="size"
    )
    n_total = F.lit(collect_aggregates(group_sizes.table, n=F.sum("size")).n).cast(
        "long"
    )
    n_group = F.col("n")
    group_size = F.col("size")
    n_term = F.col("n_term")
    n_rest = n_term - n_group
    rest_size = n_total - group_size
    rate = n_term / n_total
    # Cast to decimal because the product of two counts can overflow 64 bits.
    is_overrepresented = (
        n_group.cast("decimal(19)") * rest_size
        > n_rest.cast("decimal(19)") * group_size
    )
    score = 2 * (
        n_group * F.ln(n_group / (group_size * rate))
        + F.when(n_rest > 0, n_rest * F.ln(n_rest / (rest_size * rate))).otherwise(0.0)
    )
    scored = (
        group_sizes.onto(with_group_totals(counts, ["term"], n_term=F.sum("n")))
        .filter(is_overrepresented)
        .select(group, "term", "n", score.alias("score"))
    )
    return top_k(scored, [group], [desc_rounded("score", 6), "term"], k)


def compute_corpus_stats(lines: DataFrame, group: str = "corpus") -> DataFrame:
    """Return exact per-group counts of files, rows, duplicates, words, distinct terms and pairs.

    The text is read once. Row counts come from a second scan of only the key columns.
    """
    row_stats = (
        lines.groupBy(group, *LINE_KEY)
        .agg(F.count("*").alias("copies"))
        .groupBy(group)
        .agg(
            F.count_distinct("file_id").alias("n_files"),
            F.sum("copies").alias("n_rows"),
            F.sum(F.col("copies") - 1).alias("n_repeated"),
        )
    )
    text_stats = (
        count_transitions(lines, [group])
        .groupBy(group, "w1")
        .agg(
            F.sum("n").alias("occurrences"),
            F.sum(F.when(F.col("w2").isNull(), F.col("n"))).alias("line_ends"),
            F.count("w2").alias("successors"),
        )
        .groupBy(F.col(group).alias("text_group"))
        .agg(
            F.sum("line_ends").alias("n_worded"),
            F.sum("occurrences").alias("n_words"),
            F.count("*").alias("n_terms"),
            F.count_if(F.col("occurrences") == 1).alias("n_single_terms"),
            F.sum("successors").alias("n_distinct_pairs"),
        )
    )
    text_stat_cols = ["n_words", "n_terms", "n_single_terms", "n_distinct_pairs"]
    join_condition = F.col(group).eqNullSafe(F.col("text_group"))
    return row_stats.join(text_stats, join_condition, "left").select(
        *row_stats.columns,
        (F.col("n_rows") - F.zeroifnull("n_worded")).alias("n_wordless"),
        *[F.zeroifnull(name).alias(name) for name in text_stat_cols],
    )
