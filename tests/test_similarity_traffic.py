"""Tests that similar words are pruned to the top k before cosine similarities are shuffled."""

from tests.support.compare import collect_sorted
from tests.support.traffic import shuffle_traffic
from wordloom.operators.word_similarity import find_similar_words


def test_query_stripes_are_not_shuffled_with_every_pair(spark, no_broadcast):
    pairs = spark.range(80_000).selectExpr(
        "string(id div 200) w1",
        "string(id % 200) w2",
        "pmod(xxhash64(id % 40000), 1000) + 1 n",
    )
    with shuffle_traffic(spark) as metrics:
        similar = find_similar_words(
            pairs, spark.range(400).selectExpr("string(id) term"), k=1
        )
        nearest = collect_sorted(similar, "term", "similar_term")
    assert nearest == sorted((str(n), str((n + 200) % 400)) for n in range(400))
    assert (
        0
        < metrics.n_bytes
        < 80_000 * (200 + 20 * spark.sparkContext.defaultParallelism)
    )
