"""Approximate queries backed by compact sketches of the corpus."""

from pyspark.sql import DataFrame, SparkSession

from wordloom.operators import file_filters, sketches
from wordloom.operators.lines import deduplicate_lines
from wordloom.sources.filesystem import as_table
from wordloom.sources.tables import read_table, read_text_table


def approx_vocabulary_sizes(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Persist daily sketches and use them to estimate the growth in distinct words and bigrams."""
    daily_sketches = sketches.build_daily_vocabulary_sketches(
        read_text_table(spark, data_dir, "text_lines")
    )
    return sketches.estimate_vocabulary_growth(
        as_table(daily_sketches, "daily-sketches", store=store)
    )


def approx_frequent_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bigrams with a frequency of at least 1 in 2,000, without counting every bigram."""
    return sketches.estimate_frequent_pairs(
        read_text_table(spark, data_dir, "text_lines")
    )


def approx_term_counts(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Persist a fixed-size count-min sketch and use it to estimate each requested term's count."""
    sketch = sketches.build_count_min_sketch(
        read_text_table(spark, data_dir, "text_lines")
    )
    requests = read_table(spark, data_dir, "term_lookups")
    return sketches.estimate_counts(
        as_table(sketch, "count-sketch", store=store), requests
    )


def approx_posting_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate posting list length quantiles per collection, to size blocks and partitions."""
    lines = deduplicate_lines(read_table(spark, data_dir, "text_lines"))
    return sketches.compute_posting_length_quantiles(lines)


def approx_file_term_filter(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Persist a Bloom filter of each file's words and find the candidate files for each search."""
    bloom_filters = file_filters.build_bloom_filters(
        read_text_table(spark, data_dir, "text_lines")
    )
    searches = read_table(spark, data_dir, "saved_searches")
    return file_filters.find_candidate_files(
        as_table(bloom_filters, "file-filters", store=store), searches
    )
