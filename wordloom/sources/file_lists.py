"""Input file listings as DataFrames. Only root paths are handled in Python, never listed files."""

import re
from collections.abc import Sequence
from functools import cache, partial
from pathlib import PurePosixPath

from pyspark.errors import AnalysisException, IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.plans.lineage import materialize, collect_aggregates
from wordloom.plans.ranking import rank_all
from wordloom.sources import filesystem

# Fail the job on an unreadable file, regardless of the session config.
STRICT_READ_OPTIONS = {
    "recursiveFileLookup": True,
    "ignoreCorruptFiles": False,
    "ignoreMissingFiles": False,
}
# Zstandard files are supported even without the native library that Hadoop needs for them.
ZSTANDARD_SUFFIX = ".zst"
# Matches the hidden paths that Spark skips when listing a directory.
HIDDEN_PATH_PATTERN = r"/(\.|_[^/=]*(/|$))"
GLOB_CHAR_PATTERN = re.compile(r"[\\*?\[{]")
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class FileList:
    """A deduplicated, recursive listing of non-hidden files for files, directories or globs.

    `source` reads the files in the given format, `paths` is a DataFrame of (path, suffix), and
    `codecs` lists the suffixes that can be decompressed. Raises if a root path matches nothing.
    """

    def __init__(
        self,
        spark: SparkSession,
        roots: str | Sequence[str],
        source_format: str = "text",
    ):
        self.spark = spark
        self.roots = [roots] if isinstance(roots, str) else list(roots)
        if not self.roots:
            raise ValueError("expected at least one input path")
        try:
            self.source = self.open(source_format)
            self._format = source_format
        except (AnalysisException, IllegalArgumentException):
            for root in self.roots:
                filesystem.require_input(spark, root)
            raise
        self.hadoop_codecs = filesystem.get_codec_suffixes(spark)
        self.codecs = sorted({*self.hadoop_codecs, ZSTANDARD_SUFFIX})
        paths_df = filesystem.list_input_files(self.source).select(
            decode_path("path").alias("path")
        )
        self.paths = paths_df.withColumn("suffix", get_suffix("path"))

    def open(self, source_format: str, **options: str | int) -> DataFrame:
        """Load all files in a single scan."""
        roots = list(dict.fromkeys(self.roots))
        conf = self.spark.conf
        # Unless the session sets the listing parallelism, Spark would launch one task per path.
        if is_unset := conf.get(LISTING_PARALLELISM_KEY, None) is None:
            conf.set(
                LISTING_PARALLELISM_KEY, self.spark.sparkContext.defaultParallelism
            )
        try:
            return self.spark.read.load(
                roots, source_format, **STRICT_READ_OPTIONS, **options
            )
        finally:
            if is_unset:
                conf.unset(LISTING_PARALLELISM_KEY)

    def non_empty(self) -> DataFrame:
        """Return (path, length) for non-empty files without reading their contents."""
        return self._listing().select("path", "length")

    def described(self) -> DataFrame:
        """Return (path, suffix, length, modified) for all files.

        Spark scans skip empty files, so their `modified` is null.
        """
        metadata_df = self._listing().selectExpr(
            "path", "length", "modificationTime AS modified"
        )
        return self.paths.join(metadata_df.hint("merge"), "path", "left").fillna(
            0, "length"
        )

    def may_repeat(self) -> bool:
        """Return whether multiple roots could match the same file, based only on their paths."""
        if len(self.roots) == 1 or any(map(GLOB_CHAR_PATTERN.search, self.roots)):
            return len(self.roots) > 1
        qualify = cache(partial(filesystem.qualified, self.spark))
        root_paths = set()
        for root in self.roots:
            parent, slash, name = root.rpartition("/")
            if name == ".." or parent.endswith("/"):
                root_paths.add(PurePosixPath(qualify(root)))
            else:
                root_paths.add(PurePosixPath(qualify(parent + slash or "."), name))
        return len(root_paths) < len(self.roots) or any(
            root_paths & set(p.parents) for p in root_paths
        )

    def times_listed(self) -> DataFrame:
        """Return (path, times), where `times` is the number of roots that include the file."""
        segments = F.split("path", "/")
        relative_path = F.substr("path", F.length("root") + 1)
        prefixes = F.transform(
            segments,
            lambda _, depth: F.array_join(F.slice(segments, 1, depth + 1), "/"),
        )
        candidates_df = self.paths.withColumn("root", F.explode(prefixes)).filter(
            ~relative_path.rlike(HIDDEN_PATH_PATTERN)
        )
        matches_df = filesystem.list_glob_matches(self.spark, self.roots)
        roots_df = matches_df.select(F.rtrim("path", F.lit("/")).alias("root"))
        return (
            candidates_df.join(roots_df, "root")
            .groupBy("path")
            .agg(F.count("*").alias("times"))
        )

    def _listing(self) -> DataFrame:
        listing_df = (
            self.source if self._format == "binaryFile" else self.open("binaryFile")
        )
        return listing_df.drop("content").coalesce(
            self.spark.sparkContext.defaultParallelism
        )


def decode_path(uri: Column | str) -> Column:
    """Convert a file URI to Hadoop's path format: percent-decoded, with no empty authority."""
    unescaped = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    return F.replace(unescaped, F.lit(":///"), F.lit(":/"))


def get_suffix(path: Column | str) -> Column:
    """Extract the file extension, including the dot, or an empty string if there is none."""
    return F.regexp_extract(path, r"\.[^./]*$", 0)


def assign_file_ids(files_df: DataFrame, ids_from_names: bool = False) -> DataFrame:
    """Add `file_id`: sequential from 1 by path, or parsed from a name like `42.txt` or `id=42`."""
    if not ids_from_names:
        return materialize(
            rank_all(files_df, ["path"]).withColumnRenamed("rank", "file_id")
        )
    stem = F.substring_index(F.substring_index("path", "/", -1), ".", 1)
    file_id = F.substring_index(stem, "=", -1).try_cast("long")
    with_ids_df = materialize(files_df.withColumn("file_id", file_id))
    counts = collect_aggregates(
        with_ids_df, files=F.count("*"), ids=F.count_distinct("file_id")
    )
    if counts.files != counts.ids:
        raise ValueError(
            "to take ids from names, every file needs a number of its own as its name"
        )
    return with_ids_df


def assign_file_ids_by_folder(
    part_files_df: DataFrame, ids_from_names: bool = False
) -> DataFrame:
    """Treat each directory's files as parts of one logical file, ordered by name length, then name.

    Adds the directory's `file_id`, from `assign_file_ids`, and each part's byte offset, `start`.
    """
    with_folder_df = part_files_df.withColumn(
        "folder", F.regexp_replace("path", "/[^/]*$", "")
    )
    folder_ids_df = assign_file_ids(
        with_folder_df.select(F.col("folder").alias("path")).distinct(), ids_from_names
    )
    cumulative_window = Window.partitionBy("folder").orderBy(F.length("path"), "path")
    return materialize(
        with_folder_df.join(folder_ids_df.withColumnRenamed("path", "folder"), "folder")
        .withColumn("start", F.sum("length").over(cumulative_window) - F.col("length"))
        .drop("folder")
    )
