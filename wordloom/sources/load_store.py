"""Incrementally loaded Parquet tables, with each load applied atomically and exactly once."""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wordloom.errors import InvalidStoreError
from wordloom.sources.filesystem import list_matching_names, publishing

LOAD_NAME_PATTERN = r"[A-Za-z0-9_.-]+"
FAN_IN = 4
LARGEST_MERGE = 256


@dataclass(frozen=True)
class Table:
    """The definition of one table in a `LoadStore`.

    `merge` aggregates the rows of any range of consecutive loads, for example by summing counts;
    without it, rows are simply appended. A `replaced` table is written in full by every load, and
    only its latest snapshot is read.
    """

    schema: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    sort_by: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    replaced: bool = False

    def write(self, rows: DataFrame, path: str) -> None:
        """Write rows as Parquet with the table's partitioning and sort order."""
        sort_cols = [*self.partition_by, *self.sort_by]
        if self.partition_by:
            rows = rows.repartitionByRange(*sort_cols)
        if sort_cols:
            rows = rows.sortWithinPartitions(*sort_cols)
        rows.write.partitionBy(*self.partition_by).parquet(path)


class LoadStore:
    """A directory with one subdirectory per load, holding that load's rows for every table.

    A load is committed by a single rename, so readers never see a partial load, and the
    subdirectory name records that it has been applied. Every 4th load is compacted with the
    previous 3, every 16th with the previous 15, and so on up to LARGEST_MERGE. Readers therefore
    open few subdirectories, while a row is rewritten at most four times and no load rewrites a
    long history. Concurrent writers are not supported.

    The optional `purge` callback receives the tables being compacted, and returns them without
    the rows made obsolete by rows in another table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tables: Mapping[str, Table],
        purge: Callable[[Mapping[str, DataFrame]], Mapping[str, DataFrame]] = dict,
    ):
        self.spark = spark
        self.path = path
        self.tables = tables
        self._purge = purge
        self._known: tuple[str, ...] = ()

    def applied_loads(self) -> list[str]:
        """Return the names of the applied loads, oldest first."""
        return [_parse_load_name(folder) for folder in self._folders()]

    def apply(
        self, load_name: str, build_changes: Callable[[], Mapping[str, DataFrame]]
    ) -> bool:
        """Commit the rows that `build_changes` returns for each table as a new load.

        Returns True if the load was committed, or False if it had already been applied.
        """
        if not re.fullmatch(LOAD_NAME_PATTERN, load_name):
            raise ValueError(
                f"a load's name may hold only letters, digits and _.-, not {load_name!r}"
            )
        folders = self._folders()
        if load_name in map(_parse_load_name, folders):
            return False
        load_number = len(folders) + 1
        folders_to_compact = _select_covering_folders(
            folders, after=load_number - _count_covered_loads(load_number)
        )
        changes = build_changes()
        table_dfs = {
            name: changes[name].select(*StructType.fromDDL(table.schema).names)
            for name, table in self.tables.items()
        }
        if folders_to_compact:
            table_dfs = self._purge(
                {
                    name: self._absorb(name, table_dfs[name], folders_to_compact)
                    for name in table_dfs
                }
            )
        with publishing(
            self.spark, f"{self.path}/{_format_load_prefix(load_number)}{load_name}"
        ) as staging_dir:
            for name, table in self.tables.items():
                table.write(table_dfs[name], f"{staging_dir}/table={name}")
        return True

    def read(self, name: str) -> DataFrame:
        """Read a table as of the latest committed load."""
        return self._as_of(name, self._folders())

    def read_together(self, *names: str) -> list[DataFrame]:
        """Read several tables from one consistent snapshot, even during a concurrent write."""
        folders = self._folders()
        return [self._as_of(name, folders) for name in names]

    def superseded_paths(self) -> list[str]:
        """Return the paths superseded by compaction, safe to delete once older readers finish."""
        folders = self._folders()
        superseded = sorted(set(folders) - set(_select_covering_folders(folders)))
        return [
            f"{self.path}/{folder}/table={name}"
            for folder in superseded
            for name in self.tables
        ]

    def _folders(self) -> list[str]:
        """List load directories in order. Cached ones never change, so only new ones are listed."""
        folders = list(self._known) or list_matching_names(
            self.spark, f"{self.path}/load=*"
        )
        while new_folders := list_matching_names(
            self.spark, f"{self.path}/{_format_load_prefix(len(folders) + 1)}*"
        ):
            folders += new_folders
        if not all(
            name.startswith(_format_load_prefix(load_number))
            for load_number, name in enumerate(folders, 1)
        ):
            raise InvalidStoreError(
                f"the loads in {self.path} are not numbered 1, 2, 3, ..."
            )
        self._known = tuple(folders)
        return folders

    def _absorb(self, name: str, rows: DataFrame, folders: Sequence[str]) -> DataFrame:
        table = self.tables[name]
        if table.replaced:
            return rows
        combined_df = rows.unionByName(self._scan(name, folders))
        return table.merge(combined_df) if table.merge else combined_df

    def _as_of(self, name: str, folders: Sequence[str]) -> DataFrame:
        table = self.tables[name]
        active_folders = (
            folders[-1:] if table.replaced else _select_covering_folders(folders)
        )
        rows = self._scan(name, active_folders)
        return table.merge(rows) if table.merge and len(active_folders) > 1 else rows

    def _scan(self, name: str, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromDDL(self.tables[name].schema)
        if not folders:
            null_cols = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(1).filter(F.lit(False)).select(*null_cols)
        paths = [f"{self.path}/{folder}/table={name}" for folder in folders]
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*schema.names)


def sum_by_key(keys: Sequence[str], count_col: str) -> Callable[[DataFrame], DataFrame]:
    """Return a `Table.merge` function that sums `count_col` by key and drops zero totals."""

    def merge(rows: DataFrame) -> DataFrame:
        return (
            rows.groupBy(*keys)
            .agg(F.sum(count_col).alias(count_col))
            .filter(F.col(count_col) != 0)
        )

    return merge


def _format_load_prefix(load_number: int) -> str:
    return f"load={load_number:010d}_"


def _parse_load_name(folder: str) -> str:
    return folder.partition("_")[2]


def _count_covered_loads(load_number: int) -> int:
    """Return how many loads this load's directory covers: itself plus those compacted into it."""
    n_loads = 1
    while n_loads < LARGEST_MERGE and load_number % (n_loads * FAN_IN) == 0:
        n_loads *= FAN_IN
    return n_loads


def _select_covering_folders(folders: Sequence[str], after: int = 0) -> list[str]:
    """Return the fewest directories that cover each load numbered above `after` exactly once."""
    selected, load_number = [], len(folders)
    while load_number > after:
        selected.append(folders[load_number - 1])
        load_number -= _count_covered_loads(load_number)
    return selected
