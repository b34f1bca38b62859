"""Tests that the word vector joins and eigenvector iteration limit shuffle and disk usage."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import BROADCAST_THRESHOLD_KEY
from tests.support.compare import collect_sorted
from tests.support.traffic import shuffle_traffic
from wordloom.plans import eigenvectors, lineage
from wordloom.plans.joins import LookupTable


@pytest.mark.parametrize(("how", "load"), [("inner", "count"), ("left", None)])
def test_large_lookup_join_shuffles_only_non_skewed_keys(spark, how, load):
    session = spark.newSession()
    session.conf.set(BROADCAST_THRESHOLD_KEY, "2k")
    df = session.range(50_000).selectExpr(
        "id", "nullif(if(id % 49 = 0, id, id % 5), 49) AS key"
    )
    lookup_df = lineage.materialize(
        df.filter(F.col("key") != 98).groupBy("key").count()
    )
    with shuffle_traffic(session) as traffic:
        joined = collect_sorted(
            LookupTable(lookup_df, ["key"], load).onto_stored(df, how)
        )
    assert joined == collect_sorted(df.join(lookup_df, "key", how))
    assert 0 < traffic.n_rows < 10_000


def test_eigenvector_iteration_keeps_only_latest_checkpoint(spark, monkeypatch):
    original_step = eigenvectors._PackedMatrix.step
    step_results = []

    def spy_step(*args):
        assert spark.conf.get(lineage.SHUFFLE_CLEANUP_KEY) == "true"
        step_results.append(original_step(*args))
        return step_results[-1]

    monkeypatch.setattr(eigenvectors._PackedMatrix, "step", spy_step)
    entries = spark.range(30).selectExpr(
        "id AS a", "id AS b", "pow(0.6D, id) AS weight"
    )
    _, values = zip(
        *collect_sorted(eigenvectors.compute_dominant_eigenvectors(entries, 2, 1e-3))
    )
    assert np.abs(values) == pytest.approx(np.eye(30, 2), abs=1e-2)
    checkpoints = [
        df._jdf.queryExecution().analyzed().rdd().getCheckpointFile()
        for df in step_results
    ]
    *earlier_exist, last_exists = [
        Path(uri.get().removeprefix("file:")).exists() for uri in checkpoints
    ]
    assert last_exists and earlier_exist and not any(earlier_exist)
    assert spark.conf.get(lineage.SHUFFLE_CLEANUP_KEY) == "false"
