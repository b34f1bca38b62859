"""Fixed-size sketches for statistics that would need a full shuffle to compute exactly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.functions.calendar import utc_day
from wordloom.functions.text import words
from wordloom.operators.lines import tokenize
from wordloom.operators.postings import compute_document_frequencies
from wordloom.plans.lineage import collect_aggregates

# Per-task sketches are first merged into this many buckets, so no single task merges them all.
MERGE_BUCKETS = 64
# 2^14 HyperLogLog registers give a standard error of 0.8% in at most 16 KB.
HLL_BITS = 14
# One counter overestimates by more than N / 10,000 with probability below 10,000 / 65,536, so the
# minimum of four does so with probability below 0.06%.
COUNT_MIN_DEPTH = 4
COUNT_MIN_WIDTH = 2**16
# A frequent-items sketch with M counters has an error of at most 3.5 N / M.
COUNTERS_PER_ERROR_UNIT = 4
QUANTILE_ACCURACY = 10_000


def build_daily_vocabulary_sketches(lines: DataFrame) -> DataFrame:
    """Return (load_day, terms, pairs): HyperLogLog sketches of words and pairs per UTC day."""
    tokens = _explode_words_and_pairs(
        lines.withColumn("load_day", utc_day("loaded_at")), ["load_day"]
    )
    return (
        tokens.groupBy("load_day", _merge_bucket())
        .agg(
            F.hll_sketch_agg("word", HLL_BITS).alias("terms"),
            F.hll_sketch_agg("pair", HLL_BITS).alias("pairs"),
        )
        .groupBy("load_day")
        .agg(
            F.hll_union_agg("terms").alias("terms"),
            F.hll_union_agg("pairs").alias("pairs"),
        )
    )


def estimate_vocabulary_growth(sketches: DataFrame) -> DataFrame:
    """Estimate the daily and cumulative counts of distinct words and pairs.

    The running union is partitioned by year, and each year is seeded with the earlier years' unions.
    """
    daily = sketches.withColumn("year", F.year("load_day"))
    max_year = collect_aggregates(daily, year=F.max("year")).year or 0
    prior_years = (
        daily.filter(F.col("year") < max_year)
        .groupBy("year")
        .agg(
            F.hll_union_agg("terms").alias("terms"),
            F.hll_union_agg("pairs").alias("pairs"),
        )
        .withColumn("year", F.explode(F.sequence(F.col("year") + 1, F.lit(max_year))))
    )
    year_window = Window.partitionBy("year").orderBy(F.asc_nulls_first("load_day"))
    running_window = year_window.rowsBetween(Window.unboundedPreceding, 0)
    estimates = daily.unionByName(prior_years, allowMissingColumns=True).select(
        "load_day",
        F.hll_sketch_estimate("terms").alias("n_terms"),
        F.hll_sketch_estimate("pairs").alias("n_pairs"),
        F.hll_sketch_estimate(F.hll_union_agg("terms").over(running_window)).alias(
            "n_terms_to_date"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("pairs").over(running_window)).alias(
            "n_pairs_to_date"
        ),
    )
    return estimates.filter(F.col("load_day").isNotNull())


def estimate_frequent_pairs(lines: DataFrame, one_in: int = 2000) -> DataFrame:
    """Return (w1, w2, n_estimate, n_total) for pairs with relative frequency >= 1 / `one_in`.

    Uses a single pass and a fixed number of counters per task. There are no false negatives, no
    pair below half the threshold is reported, and the error is under a quarter of the threshold.
    """
    n_counters = 4 * one_in * COUNTERS_PER_ERROR_UNIT
    bucket_sketches = (
        _explode_words_and_pairs(lines)
        .filter(F.col("pair").isNotNull())
        .groupBy(_merge_bucket())
        .agg(
            F.expr(f"approx_top_k_accumulate(pair, {n_counters})").alias("sketch"),
            F.count("*").alias("n"),
        )
    )
    # Group by a constant so that empty input yields no row; combining zero sketches would fail.
    merged = bucket_sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {n_counters})").alias("sketch"),
        F.sum("n").alias("n_total"),
    )
    top_pairs = merged.select(
        "n_total", F.inline(F.expr(f"approx_top_k_estimate(sketch, {2 * one_in})"))
    )
    return top_pairs.filter(F.col("count") >= 0.75 * F.col("n_total") / one_in).select(
        F.substring_index("item", " ", 1).alias("w1"),
        F.substring_index("item", " ", -1).alias("w2"),
        F.col("count").alias("n_estimate"),
        "n_total",
    )


def build_count_min_sketch(lines: DataFrame) -> DataFrame:
    """Return a count-min sketch of word counts as (counter, n). Merge sketches by summing n."""
    terms = lines.select(F.explode(words("line")).alias("term"))
    return (
        terms.select(_explode_counter_indices("term"))
        .groupBy("counter")
        .agg(F.count("*").alias("n"))
    )


def estimate_counts(sketch: DataFrame, requests: DataFrame) -> DataFrame:
    """Return (term, n_estimate) for each distinct requested term. Never underestimates."""
    query_terms = requests.filter(F.col("term").isNotNull()).select("term").distinct()
    # Safe to broadcast: the sketch has at most COUNT_MIN_DEPTH * COUNT_MIN_WIDTH rows for any corpus.
    return (
        query_terms.select("term", _explode_counter_indices("term"))
        .join(F.broadcast(sketch), "counter", "left")
        .groupBy("term")
        .agg(F.min(F.zeroifnull("n")).alias("n_estimate"))
    )


def compute_posting_length_quantiles(
    lines: DataFrame,
    group: str = "corpus",
    permilles: Sequence[int] = (500, 900, 990, 999),
) -> DataFrame:
    """Return (`group`, permille, df): approximate quantiles of posting list length per group."""
    quantiles = F.percentile_approx(
        "df", [p / 1000 for p in permilles], QUANTILE_ACCURACY
    )
    per_group = (
        compute_document_frequencies(lines, [group])
        .groupBy(group)
        .agg(quantiles.alias("lengths"))
    )
    labelled = F.arrays_zip(F.lit(list(permilles)), "lengths")
    return per_group.select(group, F.inline(labelled).alias("permille", "df"))


def _explode_words_and_pairs(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return each word with the pair it starts, if any. A line without words yields a null row."""
    tokens = F.col("words")
    bigrams = F.arrays_zip(tokens, F.slice(tokens, 2, F.size(tokens)))
    exploded = tokenize(lines).select(
        *keep, F.inline_outer(bigrams).alias("word", "next")
    )
    return exploded.select(
        *keep, "word", F.concat("word", F.lit(" "), "next").alias("pair")
    )


def _merge_bucket() -> Column:
    return F.pmod(F.spark_partition_id(), F.lit(MERGE_BUCKETS)).alias("lane")


def _explode_counter_indices(term_col: str) -> Column:
    indices = [
        F.pmod(F.xxhash64(F.lit(row), term_col), F.lit(COUNT_MIN_WIDTH))
        + row * COUNT_MIN_WIDTH
        for row in range(COUNT_MIN_DEPTH)
    ]
    return F.explode(F.array(*indices)).alias("counter")
