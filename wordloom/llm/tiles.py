"""Tiled search over a sharded vector index.

A tile pairs one index shard with one query block, both of bounded size, and is processed in a
single function call. Rows are hash-partitioned by id, so duplicate vectors do not cause skew.
"""

import math
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wordloom.errors import require_positive
from wordloom.plans.ranking import top_k
from wordloom.plans.sizing import repartition_by_keys

# Takes an index shard and a query block, and returns (ids, scores) per query, in block order.
TileSearch = Callable[[pa.Table, pa.Table], Iterable[tuple[np.ndarray, np.ndarray]]]
# Query blocks smaller than this do not justify the cost of loading a shard.
MIN_BLOCK_SIZE = 1024


def filter_finite_vectors(df: DataFrame) -> DataFrame:
    """Return (vec_id, vector) for rows with a non-null id and only finite `embedding` values."""
    is_valid = F.col("vec_id").isNotNull() & F.forall(
        "embedding", lambda x: F.abs(x) < math.inf
    )
    vec_id = F.col("vec_id").cast("long").alias("vec_id")
    return df.where(is_valid).select(vec_id, F.col("embedding").alias("vector"))


def assign_partitions(
    vectors: DataFrame, partition_col: str, n_partitions: int
) -> DataFrame:
    """Deduplicate by id, keeping the minimum vector, and add its shard or block as `partition_col`."""
    partition_id = (
        F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions))
        .cast("int")
        .alias(partition_col)
    )
    return (
        vectors.groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
        .select(partition_id, "*")
    )


def count_partitions(n_rows: int, rows_per_partition: int) -> int:
    """Return the number of shards or blocks needed for `n_rows`, with a minimum of one."""
    require_positive("the number of rows in a shard or block", rows_per_partition)
    return max(1, math.ceil(n_rows / rows_per_partition))


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to a matrix with one row each, truncated or zero-padded to `width`."""
    values = pc.list_flatten(vectors).to_numpy()
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(width, lengths.max(initial=0))), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def search_tiles(
    index: DataFrame,
    n_shards: int,
    queries: DataFrame,
    queries_per_block: int,
    search_fn: TileSearch,
    score_type: str,
    k: int,
) -> DataFrame:
    """Return each query's top `k` results across all shards as (query_id, rank, vec_id, score)."""
    require_positive("k", k)
    schema = StructType.fromDDL(f"query_id bigint, vec_id bigint, score {score_type}")
    arrow_schema = to_arrow_schema(schema)

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not shard.num_rows or not block.num_rows:
            return arrow_schema.empty_table()
        ids, scores = zip(*search_fn(shard, block))
        query_ids = np.repeat(
            block["vec_id"].to_numpy(), [len(neighbor_ids) for neighbor_ids in ids]
        )
        return pa.table(
            [query_ids, np.concatenate(ids), np.concatenate(scores)],
            schema=arrow_schema,
        )

    # The index is replicated per block, so use the largest blocks that still keep all cores busy.
    blocks_to_fill_cores = (
        index.sparkSession.sparkContext.defaultParallelism // n_shards
    )
    n_queries = queries.count()
    n_blocks = max(
        count_partitions(n_queries, queries_per_block),
        min(count_partitions(n_queries, MIN_BLOCK_SIZE), blocks_to_fill_cores),
    )
    shards = index.withColumn("block", _explode_partition_ids(n_blocks))
    blocks = assign_partitions(queries, "block", n_blocks).withColumn(
        "shard", _explode_partition_ids(n_shards)
    )
    tile_keys = ("shard", "block")
    tiles = (
        repartition_by_keys(shards, *tile_keys)
        .groupBy(*tile_keys)
        .cogroup(repartition_by_keys(blocks, *tile_keys).groupBy(*tile_keys))
    )
    top_results = top_k(
        tiles.applyInArrow(search_tile, schema),
        ["query_id"],
        [F.desc("score"), "vec_id"],
        k,
    )
    return top_results.select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))
