"""Tables hash-partitioned by their leading key into a fixed number of sorted partitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wordloom.errors import InvalidStoreError, require_positive
from wordloom.plans.joins import LookupTable
from wordloom.plans.ranking import SLICE_COLUMN, compute_slice_offsets
from wordloom.sources import filesystem

PARTITION_COLUMN = "part_no"
LAYOUT_FILE = "_layout.json"
DATA_FILES_GLOB = f"{PARTITION_COLUMN}=*/part-*"
# Maximum number of lookup keys to push down as a scan filter; larger sets rely on the join alone.
PUSHED_KEYS = 4096


class SortedParts:
    """A Parquet table with one directory per partition, whose files are sorted when read in order.

    A partition can have any number of files, so even a single partition is written by the whole
    cluster, and a hot key with a third of the rows is split across tasks like any other range.
    """

    def __init__(self, spark: SparkSession, path: str):
        """Open a stored table, raising if it does not exist or has missing files."""
        filesystem.require_complete(spark, path)
        layout = filesystem.read_json(spark, f"{path}/{LAYOUT_FILE}")
        if (
            filesystem.count_glob_matches(spark, f"{path}/{DATA_FILES_GLOB}")
            != layout["n_files"]
        ):
            raise InvalidStoreError(
                f"{path} is incomplete: expected {layout['n_files']} files"
            )
        self.parts: int = layout["parts"]
        self.key: str = layout["key"]
        self.schema = StructType.fromJson(layout["schema"])
        read_schema = StructType(list(self.schema)).add(PARTITION_COLUMN, "integer")
        self._stored = spark.read.schema(read_schema).parquet(path)

    @classmethod
    def write(
        cls,
        rows: DataFrame,
        path: str,
        parts: int,
        key: str,
        then_by: Sequence[str] = (),
        **options: str,
    ) -> "SortedParts":
        """Write the rows to `parts` partitions by hash of `key`, sorted by `key` and `then_by`.

        The input is evaluated twice, first to sample its keys, so materialize it if it is
        expensive to compute. `options` are passed to the Parquet writer.
        """
        spark = rows.sparkSession
        writer = sort_by_partition(rows, parts, [key], then_by).write.options(**options)
        with filesystem.publishing(spark, path) as staging_dir:
            # With one file per task and partition, the task number in the name orders the files.
            writer.option("maxRecordsPerFile", 0).partitionBy(PARTITION_COLUMN).parquet(
                staging_dir
            )
            for partition_id in range(parts):
                filesystem.make_folder(
                    spark, f"{staging_dir}/{PARTITION_COLUMN}={partition_id}"
                )
            layout = {
                "parts": parts,
                "key": key,
                "n_files": filesystem.count_glob_matches(
                    spark, f"{staging_dir}/{DATA_FILES_GLOB}"
                ),
                "schema": rows.schema.jsonValue(),
            }
            filesystem.write_json(spark, f"{staging_dir}/{LAYOUT_FILE}", layout)
        return cls(spark, path)

    def rows(self) -> DataFrame:
        """Return all rows with their original columns."""
        return self._stored.drop(PARTITION_COLUMN)

    def rows_for(self, keys: Sequence) -> DataFrame:
        """Return the rows for a few keys, using partition pruning and row group skipping."""
        key_type = self.schema[self.key].dataType
        filtered_df = self._stored.filter(F.col(self.key).isin(*keys))
        if len(keys) < self.parts:
            partition_ids = [
                get_partition_id([F.lit(key).cast(key_type)], self.parts)
                for key in keys
            ]
            filtered_df = filtered_df.filter(
                F.col(PARTITION_COLUMN).isin(*partition_ids)
            )
        return filtered_df.drop(PARTITION_COLUMN)

    def pruned_to(self, lookup: LookupTable) -> DataFrame:
        """Return the rows to join with `lookup`, filtered to its keys if there are few enough."""
        key_rows = lookup.table.select(self.key).distinct().take(PUSHED_KEYS + 1)
        return (
            self.rows_for([key for (key,) in key_rows])
            if len(key_rows) <= PUSHED_KEYS
            else self.rows()
        )

    def numbered(
        self, group_col: str, output_col: str, beside: DataFrame | None = None
    ) -> DataFrame:
        """Return all rows with `part_no` and a 1-based row number within each partition or key.

        Rows are numbered in stored order. `beside` is an optional DataFrame with one row per value
        of `group_col`, which is joined in the same pass.
        """
        task_id = F.substring_index(
            F.substr("_metadata.file_name", F.lit(len("part-") + 1)), "-", 1
        )
        indexed_df = self._stored.select(
            "*",
            task_id.cast("int").alias(SLICE_COLUMN),
            F.col("_metadata.row_index").alias("_index"),
        )
        offsets = compute_slice_offsets(
            indexed_df, [group_col], F.min("_index").alias("_first")
        )
        offsets = offsets.select(
            group_col,
            SLICE_COLUMN,
            "_rows",
            F.expr("_rows_before - _first + 1 AS _shift"),
        )
        extra_cols = []
        if beside is not None:
            offsets = offsets.join(beside.hint("merge"), group_col)
            extra_cols = beside.drop(group_col).columns
        joined_df = LookupTable(
            offsets, [group_col, SLICE_COLUMN], load="_rows"
        ).onto_stored(indexed_df)
        row_number = F.col("_index") + F.col("_shift")
        return joined_df.select(
            PARTITION_COLUMN,
            row_number.alias(output_col),
            *self.schema.names,
            *extra_cols,
        )


def sort_by_partition(
    rows: DataFrame, parts: int, keys: Sequence[str], then_by: Sequence[str] = ()
) -> DataFrame:
    """Add `part_no`, then range-partition evenly and sort by `part_no`, `keys` and `then_by`."""
    require_positive("parts", parts)
    sort_cols = [PARTITION_COLUMN, *keys, *then_by]
    # Use the source partition ID as a tiebreaker, so even identical rows can span several ranges.
    tagged_df = rows.withColumns(
        {
            PARTITION_COLUMN: get_partition_id(keys, parts),
            "_origin": F.spark_partition_id(),
        }
    )
    return (
        tagged_df.repartitionByRange(*sort_cols, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*sort_cols)
    )


def write_text_parts(
    rows: DataFrame,
    record: Column,
    output_dir: str,
    parts: int,
    keys: Sequence[str],
    then_by: Sequence[str] = (),
    line_sep: str = "\n",
) -> list[str]:
    """Write `record` for each row to exactly `parts` sorted partitions, by hash of `keys`.

    Returns the paths of the partition directories: `part-00000`, `part-00001` and so on. A
    partition's text is its files concatenated in order, so any number of tasks can write it.
    """
    spark = rows.sparkSession
    writer = (
        sort_by_partition(rows, parts, keys, then_by)
        .select(PARTITION_COLUMN, record.alias("record"))
        .write
    )
    writer.option("maxRecordsPerFile", 0).partitionBy(PARTITION_COLUMN).text(
        output_dir, lineSep=line_sep
    )
    paths = [f"{output_dir}/part-{partition_id:05d}" for partition_id in range(parts)]
    for partition_id, path in enumerate(paths):
        filesystem.make_folder(spark, f"{output_dir}/{PARTITION_COLUMN}={partition_id}")
        filesystem.rename(
            spark, f"{output_dir}/{PARTITION_COLUMN}={partition_id}", path
        )
    return paths


def get_partition_id(keys: Sequence[Column | str], parts: int) -> Column:
    """Return the hash partition ID for the given keys."""
    return F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int")
