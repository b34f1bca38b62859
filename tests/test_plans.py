"""Tests that the shared plan helpers match plain joins and windows, and handle skewed keys."""

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import BROADCAST_THRESHOLD_KEY
from tests.support.compare import get_physical_plan, collect_sorted
from wordloom.plans import joins, lineage, matrices, ranking, sieve, sizing
from wordloom.plans.carry import forward_fill

N_ROWS = 6000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half of the rows have key 0 and a tenth have a null key."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 10 != 1, F.col("id") % 401)
    return spark.range(N_ROWS).withColumn("key", key)


def max_partition_rows(df):
    return max(n for _, n in df.groupBy(F.spark_partition_id()).count().collect())


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_plain_join(spark, skewed, either_join, how):
    lookup = spark.range(600).select(
        (F.col("id") % 300).alias("key"), F.col("id").alias("value")
    )
    joined = joins.lookup_join(skewed, lookup, ["key"], how)
    expected = skewed.join(lookup, "key", how)
    assert joined.columns == expected.columns
    assert collect_sorted(joined) == collect_sorted(expected)


def test_lookup_join_broadcasts_only_below_size_threshold(spark, skewed):
    narrow = spark.range(10).select(F.col("id").alias("key"), F.lit("x").alias("value"))
    wide = narrow.withColumn("value", F.array(F.repeat("value", 5000)))
    spark.conf.set(BROADCAST_THRESHOLD_KEY, "20k")
    try:
        assert sizing.get_broadcast_threshold(spark) == 20 * 1024
        assert "_salt" not in get_physical_plan(
            joins.lookup_join(skewed, narrow, ["key"])
        )
        assert "_salt" in get_physical_plan(joins.lookup_join(skewed, wide, ["key"]))
    finally:
        spark.conf.unset(BROADCAST_THRESHOLD_KEY)


def test_group_totals_spread_hot_key_across_partitions(
    skewed, no_broadcast, every_task
):
    df = skewed.dropna()
    with_totals = joins.with_group_totals(df, ["key"], total=F.sum("id"))
    expected = df.select("key", "id", F.sum("id").over(Window.partitionBy("key")))
    assert collect_sorted(with_totals) == collect_sorted(expected)
    assert max_partition_rows(with_totals) < N_ROWS / 4


def test_lookup_join_detects_hot_key_by_sampling(
    spark, skewed, no_broadcast, every_task, plans
):
    joined = joins.lookup_join(skewed, spark.range(401).toDF("key"), ["key"], "left")
    assert any("Sample" in plan for plan in plans)
    assert joined.count() == N_ROWS
    assert max_partition_rows(joined) < N_ROWS / 4


def test_repeated_join_shuffles_large_side_once(spark, skewed, no_broadcast):
    lookup = spark.range(5).select(F.col("id").alias("key"), F.lit(1).alias("value"))
    with joins.repeated_join(skewed, ["key"], sizing.measure_bytes(lookup)) as join:
        assert collect_sorted(join(lookup)) == collect_sorted(
            skewed.join(lookup, "key")
        )
        plan_above_cache = get_physical_plan(join(lookup)).split("InMemoryTableScan")[0]
    assert "Exchange" not in plan_above_cache


def test_repeated_join_sizes_partitions_from_data_not_session_config(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_THRESHOLD_KEY, "-1")
    session.conf.set("spark.sql.shuffle.partitions", "500")
    df = session.range(300).selectExpr("id % 7 AS key")
    lookup = session.range(7).toDF("key")
    with joins.repeated_join(df, ["key"], sizing.measure_bytes(lookup)) as join:
        assert collect_sorted(join(lookup)) == collect_sorted(df)
        assert (
            join(lookup).rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
        )


def test_row_numbers_in_skewed_group_match_window(skewed, every_task):
    df, order = skewed.dropna(), [F.desc("id")]
    sliced = ranking.assign_range_slices(df, order)
    numbered = ranking.number_rows_within_groups(
        sliced, ["key"], order, "pos", group_size=F.lit(1)
    )
    window = Window.partitionBy("key")
    row_number = F.row_number().over(window.orderBy(*order))
    size = F.count("*").over(window)
    assert collect_sorted(numbered, "id", "pos", "group_size") == collect_sorted(
        df.select("id", row_number, size)
    )
    assert max_partition_rows(numbered.filter("pos > 0")) < N_ROWS / 3


def test_global_ranking_avoids_single_partition(spark):
    counts = spark.range(1, 501).withColumn("n", F.col("id") % 7 + 1)
    ranked = ranking.rank_all(counts, [F.desc("n"), "id"], weight="n")
    assert "SinglePartition" not in get_physical_plan(ranked)
    ranks, weights, ids, coverage = zip(
        *collect_sorted(ranked, "rank", "n", "id", "coverage")
    )
    assert list(ranks) == list(range(1, 501))
    assert list(zip(weights, ids)) == sorted(
        zip(weights, ids), key=lambda row: (-row[0], row[1])
    )
    assert coverage == pytest.approx(np.cumsum(weights) / sum(weights))


def test_top_k_limits_groups_before_shuffle(skewed):
    top_rows = ranking.top_k(skewed, ["key"], [F.desc("id")], 2)
    assert "Partial" in get_physical_plan(top_rows).split("Exchange")[-1]
    assert collect_sorted(top_rows.filter("key = 0"), "rank", "id") == [
        (1, N_ROWS - 2),
        (2, N_ROWS - 4),
    ]


@pytest.mark.parametrize("block_bits", [1, 6, 16])
def test_forward_fill_matches_window_for_any_block_size(spark, block_bits):
    df = spark.range(-300, 300).select(
        (F.col("id") % 2).alias("file"),
        (F.col("id") * F.abs("id")).alias("place"),
        F.when(F.col("id") % 97 == 0, F.col("id")).alias("mark"),
    )
    filled = forward_fill(df, "file", "place", {"seen": "mark"}, block_bits)
    preceding = (
        Window.partitionBy("file")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assert collect_sorted(filled) == collect_sorted(
        df.select("*", F.last("mark", True).over(preceding))
    )


def test_dominant_subspace_matches_top_eigenvectors(spark):
    factors = np.random.default_rng(0).normal(size=(30, 3)) * [9, 3, 1]
    matrix = factors @ factors.T
    cells = [(i, j, float(weight)) for (i, j), weight in np.ndenumerate(matrix)]
    entries = spark.createDataFrame(cells, "row long, id long, weight double")
    initial = matrices.random_matrix(spark.range(30), 5)
    with matrices.multiplier(entries, "id", "row", 5, like=initial) as multiply:
        subspace = matrices.compute_dominant_subspace(
            lambda dense: multiply(dense).toDF("id", "values"),
            initial,
            5,
            keep=2,
            min_gain=0.1,
        )
    vectors = np.array([values for _, values in collect_sorted(subspace)])
    expected = np.linalg.eigh(matrix)[1][:, [-1, -2]]
    assert np.abs(vectors.T @ expected) == pytest.approx(np.eye(2), abs=1e-6)


def make_stub_session(master):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf={}), checkpoint_dirs


def test_cluster_session_requires_checkpoint_dir():
    session, checkpoint_dirs = make_stub_session("yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        lineage.get_checkpoint_dir(session)
    session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert (
        [lineage.get_checkpoint_dir(session)] == checkpoint_dirs == ["hdfs:///shared"]
    )


def test_local_session_gets_default_checkpoint_dir():
    session, checkpoint_dirs = make_stub_session("local[2]")
    assert [lineage.get_checkpoint_dir(session)] == checkpoint_dirs


@pytest.mark.parametrize("most_words", [3, sieve.MOST_WORDS])
def test_bloom_filter_has_no_false_negatives(spark, monkeypatch, most_words):
    monkeypatch.setattr(sieve, "MOST_WORDS", most_words)
    candidates, rejected = sieve.BloomFilter(spark.range(0, 50_000, 10), ["id"]).split(
        spark.range(50_000)
    )
    assert (
        candidates.columns == ["id"] and candidates.count() + rejected.count() == 50_000
    )
    assert rejected.filter("id % 10 = 0").isEmpty()
    assert most_words == 3 or candidates.count() < 6_000
    assert "hashpartitioning" not in get_physical_plan(candidates)
