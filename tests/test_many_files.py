"""Tests for partition sizing and memory usage when reading many small files."""

import gzip
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from tests.support import corpora
from wordloom.queries.ingestion import read_lines_with_offsets
from wordloom.sources.file_lists import FileList
from wordloom.sources.filesystem import java_class
from wordloom.sources.stored_bytes import map_files
from wordloom.sources.text_files import NumberedFiles


def test_offset_reader_limits_files_per_task(spark, tmp_path):
    n_files = 300 * spark.sparkContext.defaultParallelism
    for file_id in range(n_files):
        (tmp_path / f"{file_id}.txt").write_text("line")
    lines_df = NumberedFiles(spark, str(tmp_path), ids_from_names=True).lines()
    files_per_task = [
        n for _, n in lines_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(files_per_task) == n_files and max(files_per_task) <= 256


def test_small_compressed_files_are_coalesced_into_few_partitions(spark, tmp_path):
    n_cores = spark.sparkContext.defaultParallelism
    for file_id in range(40 * n_cores):
        (tmp_path / f"{file_id}.gz").write_bytes(gzip.compress(b"line"))
    df = map_files(FileList(spark, str(tmp_path)), ".gz", lambda _: iter(()), "n long")
    assert df.rdd.getNumPartitions() <= n_cores


def test_extracted_files_are_scanned_with_more_partitions_than_cores(spark, tmp_path):
    n_cores = spark.sparkContext.defaultParallelism
    files = [(file_id, f"{file_id}.txt", "line") for file_id in range(300 * n_cores)]
    lines_df = read_lines_with_offsets(spark, corpora.write(tmp_path, text_files=files))
    assert lines_df.rdd.getNumPartitions() > n_cores


@pytest.fixture(params=["false", "true"])
def either_cloning(spark, request):
    spark_conf = spark._jsc.sc().conf()
    spark_conf.set("spark.hadoop.cloneConf", request.param)
    yield
    final_value = spark_conf.get("spark.hadoop.cloneConf")
    spark_conf.remove("spark.hadoop.cloneConf")
    assert final_value == request.param


def get_used_heap_bytes(spark):
    runtime = spark._jvm.Runtime.getRuntime()
    runtime.gc()
    return runtime.totalMemory() - runtime.freeMemory()


def test_task_retains_bounded_heap_per_file_read(spark, tmp_path, either_cloning):
    files = [(file_id, f"{file_id}.txt", "line") for file_id in range(3000)]
    first_broadcast_id = spark._jsc.broadcast(0).id()
    lines_df = read_lines_with_offsets(spark, corpora.write(tmp_path, text_files=files))
    # Evict the cached blocks so that a local task deserialises the broadcasts as an executor would.
    block_manager = java_class(spark, "spark.SparkEnv").get().blockManager()
    for broadcast_id in range(first_broadcast_id, spark._jsc.broadcast(0).id()):
        block_manager.removeBlock(
            java_class(spark, "spark.storage.BroadcastBlockId")(broadcast_id, ""), False
        )
    read_marker = tmp_path / "read"
    measured_marker = tmp_path / "measured"

    def block_until_measured(batches):
        yield from batches
        read_marker.touch()
        while not measured_marker.exists():
            time.sleep(0.05)

    baseline_bytes = get_used_heap_bytes(spark)
    with ThreadPoolExecutor() as pool:
        count_future = pool.submit(
            lines_df.coalesce(1).mapInArrow(block_until_measured, lines_df.schema).count
        )
        try:
            while not (read_marker.exists() or count_future.done()):
                time.sleep(0.05)
            retained_bytes = get_used_heap_bytes(spark) - baseline_bytes
        finally:
            measured_marker.touch()
    assert count_future.result() == len(files)
    assert retained_bytes / len(files) < 50_000
