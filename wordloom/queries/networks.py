"""Queries that analyze the word transition, collocation and title mention graphs."""

from pyspark.sql import DataFrame, SparkSession

from wordloom.operators import networks
from wordloom.operators.bigrams import pair_counts, count_transitions
from wordloom.sources.tables import read_table, read_text_table


def word_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank words by PageRank over the word transition graph."""
    return networks.compute_word_pagerank(
        count_transitions(read_text_table(spark, data_dir, "text_lines"))
    )


def most_likely_word_paths(
    spark: SparkSession, data_dir: str, start: str = "silver"
) -> DataFrame:
    """Compute the minimum hop count and best path likelihood from `start` to each other word."""
    lines = read_text_table(spark, data_dir, "text_lines")
    return networks.find_shortest_word_paths(count_transitions(lines), start)


def collocation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the graph of strong collocations."""
    return networks.find_collocation_components(
        pair_counts(read_text_table(spark, data_dir, "text_lines"))
    )


def article_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank article titles by PageRank over the title mention graph."""
    return networks.compute_title_pagerank(read_table(spark, data_dir, "articles"))
