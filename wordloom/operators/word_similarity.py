"""Distributional word similarity, measured as the cosine similarity of successor counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.plans.joins import LookupTable, lookup_join
from wordloom.plans.lineage import materialize
from wordloom.plans.ranking import desc_rounded, top_k
from wordloom.plans.sparse import SparseTargets
from wordloom.plans.tiling import TILE_ENTRIES

# Stripes with up to this many successors are scored in one task; longer ones are split across tasks.
MAX_SHORT_STRIPE_LENGTH = TILE_ENTRIES // 2
TERMS_PER_BATCH = 1000


def find_similar_words(
    pairs: DataFrame, terms: DataFrame, k: int = 10, min_count: int = 5
) -> DataFrame:
    """Return (term, similar_term, cosine, rank): each term's `k` nearest neighbours by stripe.

    Only words that start at least `min_count` pairs are considered. The search is exact. The query
    terms' stripes are joined to all others on the successor, so the cost is at most the number of
    pairs times the number of terms; there is no self-join of the whole vocabulary.
    """
    pairs = materialize(pairs)
    n = F.col("n").cast("double")
    # Assign IDs in alphabetical order: they are cheaper to group by than words and break ties the same way.
    totals = (
        pairs.groupBy("w1")
        .agg(
            F.count("*").alias("size"),
            F.sum("n").alias("total"),
            F.sum(n * n).alias("squares"),
        )
        .filter(F.col("total") >= min_count)
        .orderBy("w1")
        .withColumn("vector", F.monotonically_increasing_id())
    )
    word_lookup = LookupTable(totals, ["w1"], load="size")
    weight = (n / F.sqrt("squares")).alias("weight")
    stripes = materialize(
        word_lookup.onto_stored(pairs).select(
            "vector", F.col("w2").alias("term"), weight, "size"
        )
    )
    term_ids = word_lookup.table.select("vector", F.col("w1").alias("term"))
    query_lookup = LookupTable(
        term_ids.join(terms.select("term").distinct(), "term"), ["vector"]
    )
    query_stripes = query_lookup.onto(stripes.drop("size"), "semi").toDF(
        "other", "term", "other_weight"
    )
    targets = SparseTargets(
        query_stripes, packs=query_lookup.table.count() // TERMS_PER_BATCH + 1
    )

    is_short = F.col("size") <= MAX_SHORT_STRIPE_LENGTH
    short_scores = targets.dot(stripes.filter(is_short), keep=k)
    long_scores = targets.dot(stripes.filter(~is_short), short_vectors=False)
    top_scores = top_k(
        short_scores.union(long_scores),
        ["other"],
        [desc_rounded("dot", 8), "vector"],
        k,
    )
    neighbours = lookup_join(
        term_ids.withColumnRenamed("term", "similar_term"), top_scores, ["vector"]
    )
    return query_lookup.onto(neighbours.withColumn("vector", F.col("other"))).select(
        "term", "similar_term", F.col("dot").alias("cosine"), "rank"
    )
