"""Graph analysis of a corpus: the word transition graph and the title mention graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.graphs.components import connected_components
from wordloom.graphs.pagerank import pagerank
from wordloom.graphs.paths import shortest_paths
from wordloom.operators.cooccurrence import with_marginals
from wordloom.operators.keyword_reports import (
    extract_non_title_tokens,
    get_distinct_titles,
)
from wordloom.plans.joins import LookupTable, with_group_totals
from wordloom.plans.lineage import materialize


def compute_word_pagerank(transitions: DataFrame) -> DataFrame:
    """Return each word's PageRank as (term, score), weighting edges by transition count."""
    nodes, edges = _build_word_graph(transitions)
    scores = pagerank(nodes, edges.withColumnRenamed("n", "weight"))
    return scores.withColumnRenamed("node", "term")


def find_shortest_word_paths(transitions: DataFrame, source: str) -> DataFrame:
    """Return (term, min_steps, min_cost) for every word reachable from `source`.

    An edge costs -ln of its transition probability, so the cheapest path is the most likely one.
    """
    nodes, edges = _build_word_graph(transitions)
    weighted_edges = with_group_totals(edges, ["src"], followed=F.sum("n")).select(
        "src", "dst", F.ln(F.col("followed") / F.col("n")).alias("cost")
    )
    return shortest_paths(materialize(nodes), weighted_edges, source).withColumnRenamed(
        "node", "term"
    )


def find_collocation_components(
    pairs: DataFrame, min_count: int = 5, inverse_min_share: int = 20
) -> DataFrame:
    """Return (term, group_term, group_size) for the connected components of strong word pairs.

    A pair is strong if its count is at least `min_count` and at least 1 / `inverse_min_share` of
    the combined count of pairs that start with its first word and pairs that end with its second.
    """
    strong_pairs = with_marginals(pairs, min_count).filter(
        inverse_min_share * F.col("n") >= F.col("n_starting") + F.col("n_ending")
    )
    components = connected_components(
        strong_pairs.withColumnsRenamed({"w1": "src", "w2": "dst"})
    )
    with_sizes = with_group_totals(
        materialize(components), ["component"], group_size=F.count("*")
    )
    return with_sizes.select(
        F.col("node").alias("term"),
        F.col("component").alias("group_term"),
        "group_size",
    )


def compute_title_pagerank(articles: DataFrame) -> DataFrame:
    """Return each title's PageRank as (title, score), with one edge per other title it mentions."""
    title_lookup = LookupTable(
        get_distinct_titles(articles).withColumnRenamed("title", "dst"), ["dst"]
    )
    tokens = extract_non_title_tokens(articles.filter(F.col("title") != ""))
    links = title_lookup.onto(
        tokens.withColumnsRenamed({"title": "src", "piece": "dst"}), "semi"
    )
    edges = materialize(links.distinct()).withColumn("weight", F.lit(1))
    scores = pagerank(title_lookup.table.withColumnRenamed("dst", "node"), edges)
    return scores.withColumnRenamed("node", "title")


def _build_word_graph(transitions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (nodes, edges), with a node per word and an edge per word pair with its count n."""
    edges = materialize(transitions.withColumnsRenamed({"w1": "src", "w2": "dst"}))
    nodes = edges.select(F.col("src").alias("node")).distinct()
    return nodes, edges.filter(F.col("dst").isNotNull())
