"""Read and write UTF-8 text files, plain or compressed, with CRLF, CR or LF line endings.

All reads go through Hadoop, using the session's file system settings and codecs. Compressed files
are fully validated first, and a file that is corrupt or has no codec raises an error naming it.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wordloom.errors import require_positive
from wordloom.plans.joins import LookupTable
from wordloom.plans.lineage import collect_aggregates
from wordloom.sources import file_lists
from wordloom.sources.file_checks import require_valid_files
from wordloom.sources.file_lists import ZSTANDARD_SUFFIX, FileList
from wordloom.sources.filesystem import (
    StoredSize,
    get_codec_suffixes,
    publishing,
    qualified,
)
from wordloom.sources.hadoop_records import BZIP2_SUFFIX, read_offset_lines
from wordloom.sources.zstandard_lines import read_zstandard_lines

SPLIT_BYTES = 64 * 2**20
# Opening a small file takes longer than reading it, so tasks are sized by file count and bytes.
FILES_PER_TASK = 256
NUMBERED_LINE_SCHEMA = "file_id bigint, byte_offset bigint, line string"
# Escapes used in chunked files for characters that a reader would treat as a line ending or BOM.
CHUNK_ESCAPES = {"\x1b": "\x1be", "\n": "\x1bn", "\r": "\x1br", "\ufeff": "\x1bb"}
# Maps Hadoop URI schemes to their Arrow equivalents where the two differ.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read files, directories or glob patterns as one (path, line) row per line.

    All paths are read in a single scan, and each file is read only once. If several paths match
    the same file, its lines are repeated once per match.
    """
    files = FileList(spark, paths)
    require_valid_files(files)
    path = file_lists.decode_path("_metadata.file_path").alias("path")
    lines = files.source.select(path, F.col("value").alias("line"))
    if not files.may_repeat():
        return lines
    duplicate_files = LookupTable(
        files.times_listed().filter(F.col("times") > 1), ["path"]
    )
    if not duplicate_files.n_bytes:
        return lines
    repeated_lines = F.array_repeat("line", F.coalesce("times", F.lit(1)).cast("int"))
    return duplicate_files.onto(lines, "left").select(
        "path", F.explode(repeated_lines).alias("line")
    )


class NumberedFiles:
    """A reader for the text files at a path that reports the byte offset of every line.

    `table` holds the path, length and file_id of each non-empty file. IDs are assigned in path
    order unless `ids_from_names` is set. With `in_pieces`, each directory holds one logical file
    as uncompressed chunks split at line boundaries, as written by `write_chunked_files`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ids_from_names: bool = False,
        in_pieces: bool = False,
    ):
        self._files = files = FileList(spark, path, "binaryFile")
        require_valid_files(files)
        self._spark = spark
        self._root = qualified(spark, path)
        self._in_pieces = in_pieces
        if in_pieces:
            self.table = file_lists.assign_file_ids_by_folder(
                files.non_empty(), ids_from_names
            )
        else:
            files_with_ids = file_lists.assign_file_ids(
                files.non_empty(), ids_from_names
            )
            self.table = files_with_ids.withColumn("start", F.lit(0).cast("long"))

        path_segments = F.split("path", "/")
        root_depth = self._root.rstrip("/").count("/")
        hidden = F.transform(
            path_segments, lambda segment, depth: F.when(segment.rlike("^[_.]"), depth)
        )
        suffix = file_lists.get_suffix("path")
        splittable_suffixes = set(get_codec_suffixes(spark, only_splittable=True)) - {
            BZIP2_SUFFIX
        }
        needs_arrow = suffix.isin({ZSTANDARD_SUFFIX} - set(files.hadoop_codecs))
        self._extent = stats = collect_aggregates(
            self.table,
            n_files=F.count("*"),
            stored_bytes=F.sum("length"),
            n_bytes=F.sum(F.when(~needs_arrow, F.col("length"))),
            needs_arrow=F.bool_or(needs_arrow),
            levels=F.greatest(F.min(F.size(path_segments)) - 1 - root_depth, F.lit(0)),
            compressed=F.max(F.when(suffix.isin(files.codecs), F.col("path"))),
            least_split=F.max(
                F.when(suffix.isin(splittable_suffixes), F.col("length")).otherwise(0)
            ),
            hidden=F.max(
                F.struct(F.zeroifnull(F.array_max(hidden)).alias("depth"), "path")
            ),
        )
        min_depth = stats.levels
        compressed_path = stats.compressed
        hidden = stats.hidden
        if in_pieces and compressed_path:
            raise ValueError(
                f"pieces must be plain text, which {compressed_path} is not"
            )
        if hidden and hidden.depth >= root_depth + bool(min_depth):
            raise ValueError(
                f"{hidden.path} lies below a name that Hadoop's reader passes over"
            )

    def lines(self, split_bytes: int = SPLIT_BYTES) -> DataFrame:
        """Return one (file_id, byte_offset, line) row per line, with offsets in decompressed bytes.

        Uses Hadoop's line reader, because Spark's text source does not expose line offsets. An
        uncompressed file of any size is split across tasks. A BOM is stripped from a file's first
        line, but still counts towards the offsets of later lines.
        """
        require_positive("split_bytes", split_bytes)
        scans = [self._scan(split_bytes)] if self._extent.n_bytes else []
        if self._extent.needs_arrow:
            scans.append(read_zstandard_lines(self._files))
        if not scans:
            return self._spark.createDataFrame([], NUMBERED_LINE_SCHEMA)
        lines_df = reduce(DataFrame.unionByName, scans)
        joined_df = LookupTable(self.table, ["path"], load="length").onto(lines_df)
        byte_offset = F.col("start") + F.col("byte_offset")
        line = F.col("line")
        if self._in_pieces:
            for character, escape in reversed(CHUNK_ESCAPES.items()):
                line = F.replace(line, F.lit(escape), F.lit(character))
        return joined_df.select(
            "file_id", byte_offset.alias("byte_offset"), line.alias("line")
        )

    def _scan(self, split_bytes: int) -> DataFrame:
        spark, stats = self._spark, self._extent
        # Hadoop expands a glob much faster than it lists a local directory recursively.
        pattern = self._root.rstrip("/") + "/[!_.]*" * stats.levels
        file_name = F.input_file_name()
        path = F.when(file_name != "", file_name).otherwise(
            F.raise_error("a line has lost its file")
        )
        min_tasks = stats.n_bytes // split_bytes + math.ceil(
            stats.n_files / FILES_PER_TASK
        )
        n_tasks = max(spark.sparkContext.defaultParallelism, min_tasks)
        # Any file that uses a custom splittable codec must fit in one split, or Hadoop would cut it.
        effective_split_bytes = max(split_bytes, stats.least_split)
        # A glob cannot exclude files at every depth, so Arrow's files are read raw and filtered out.
        raw_suffix = ZSTANDARD_SUFFIX if stats.needs_arrow else None
        input_size = StoredSize(stats.n_files, stats.stored_bytes)
        scan = read_offset_lines(
            spark, pattern, effective_split_bytes, input_size, raw_suffix
        )
        scan = scan.withColumn("path", path)
        if raw_suffix:
            scan = scan.filter(~F.col("path").endswith(raw_suffix))
        return scan.coalesce(n_tasks)


def write_lines(rows: DataFrame, path: str, folders: Sequence[str] = ()) -> None:
    """Export the `line` column so that every row is read back as exactly one line.

    Nulls become empty lines. Characters that a reader would treat as a line ending or BOM are
    replaced with tabs. `folders` lists the columns to partition the output by.
    """
    line = F.regexp_replace(F.coalesce("line", F.lit("")), r"[\r\n]|\A\x{FEFF}", "\t")
    output_df = rows.select(*folders, line.alias("line"))
    if folders:
        # Rebalance so that Spark coalesces small partitions and splits large ones.
        output_df = output_df.hint("rebalance", *folders)
    with publishing(rows.sparkSession, path) as staging_dir:
        output_df.write.partitionBy(*folders).text(staging_dir)


def write_chunked_files(lines: DataFrame, path: str) -> None:
    """Export lines as one directory per `file_id`, with chunks ordered by `byte_offset`.

    This lets multiple tasks write a file of any size. Every line round-trips unchanged, except
    that nulls become empty lines.
    """
    sort_cols = ("file_id", "byte_offset")
    line = F.coalesce("line", F.lit(""))
    for character, escape in CHUNK_ESCAPES.items():
        line = F.replace(line, F.lit(character), F.lit(escape))
    sorted_df = lines.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    with publishing(lines.sparkSession, path) as staging_dir:
        sorted_df.select("file_id", line.alias("line")).write.partitionBy(
            "file_id"
        ).text(staging_dir)


def write_files(files: DataFrame, path: str, suffix: Column | str = "txt") -> None:
    """Export each `body`, byte for byte, as the file `<file_id>.<suffix>`.

    Spark has no writer for this, so tasks write directly through Arrow's file systems.
    """
    spark = files.sparkSession
    with publishing(spark, path) as staging_dir:
        staging_uri = qualified(spark, staging_dir)

        def write_partition(rows: Iterator[Row]) -> None:
            filesystem, output_dir = _resolve_arrow_path(staging_uri)
            filesystem.create_dir(output_dir)
            for file_name, body in rows:
                # Idempotent: a retried task writes the same bytes to the same file name.
                with filesystem.open_output_stream(
                    f"{output_dir}/{file_name}", compression=None
                ) as stream:
                    stream.write(body or b"")

        file_name = F.concat_ws(".", "file_id", F.lit(suffix))
        files.select(file_name, F.col("body").cast("binary")).foreachPartition(
            write_partition
        )


def _resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified Hadoop path."""
    scheme, _, rest = path.partition(":")
    authority = ""
    if rest.startswith("//"):
        authority, _, rest = rest[2:].partition("/")
    uri = f"{ARROW_SCHEMES.get(scheme, scheme)}://{authority}/{quote(rest.lstrip('/'))}"
    return fs.FileSystem.from_uri(uri)
