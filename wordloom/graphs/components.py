"""Connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.plans.joins import LookupTable
from wordloom.sources.filesystem import as_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for each edge endpoint, ignoring self-loops and edge direction.

    Each component is labelled with its minimum node. Uses the alternating large-star/small-star
    algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): the
    iteration count grows with the logarithm of a component's size rather than its diameter.
    """
    high = F.col("high")
    low = F.col("low")
    min_neighbour = F.col("least")
    links = edges.select(
        F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")
    )
    links = as_table(links.filter(high != low).distinct(), "links")
    while True:
        # Large-star: connect each node's larger neighbours to its minimum neighbour.
        lookup = _min_neighbour_lookup(links)
        large_star = lookup.onto(
            links.select(high.alias("upper"), low.alias("high")), "left"
        )
        # Converged to stars once no node has both a larger and a smaller neighbour, or two smaller.
        if (
            large_star.filter(min_neighbour.isNotNull()).isEmpty()
            and lookup.table.filter("degree > 1").isEmpty()
        ):
            members = F.explode(F.array(high, low)).alias("node")
            return links.select(members, low.alias("component")).distinct()
        links = large_star.select(
            F.col("upper").alias("high"), F.coalesce(min_neighbour, high).alias("low")
        )

        # Small-star: connect each node and its smaller neighbours to the minimum among them.
        small_star = _min_neighbour_lookup(links).onto(links)
        new_high = F.when(low == min_neighbour, high).otherwise(low).alias("high")
        links = as_table(
            small_star.select(new_high, min_neighbour.alias("low")).distinct(), "links"
        )


def _min_neighbour_lookup(links: DataFrame) -> LookupTable:
    min_neighbours = links.groupBy("high").agg(
        F.min("low").alias("least"), F.count("*").alias("degree")
    )
    return LookupTable(min_neighbours, ["high"])
