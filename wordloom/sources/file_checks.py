"""Distributed integrity check for compressed files.

Hadoop's readers silently treat a truncated Snappy or bzip2 file, or plain text with such a suffix,
as a shorter file. This check streams each file's raw bytes through a strict decoder instead.

The check costs an extra read of the files. To avoid repeating it in every job, save the report with
`verify_files` and set the VERIFIED_FILES_KEY config to its path. Later checks are then incremental
and only read new files.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.errors import CorruptFileError
from wordloom.plans.lineage import materialize
from wordloom.sources import compression, filesystem
from wordloom.sources.file_lists import FileList
from wordloom.sources.stored_bytes import as_stream, map_files

VERIFIED_FILES_KEY = "spark.wordloom.verifiedFiles"
OK = "ok"
DAMAGED = "damaged"
UNCHECKED = "unchecked"
# Suffixes of compressed files and archives. Without a codec, such a file would be misread as text.
COMPRESSED_SUFFIXES = (
    ".7z .br .bz2 .deflate .gz .gzip .lz .lz4 .lzma .lzo .rar .snappy .tgz .xz .z .zip .zst .zstd"
).split()
UNSUPPORTED_CODEC_REASON = "is compressed in a way that the session cannot decode"
MAX_REPORTED_FILES = 20
FILE_VERSION_COLUMNS = ["path", "length", "modified"]
CHECK_RESULT_SCHEMA = "n_bytes long, reason string"
FILE_RESULT_SCHEMA = f"path string, {CHECK_RESULT_SCHEMA}"


def check_files(files: FileList, previous_report_path: str | None = None) -> DataFrame:
    """Return (path, format, length, modified, status, n_bytes, reason) per file, even if empty.

    `format` is the suffix of a compressed file, or "plain" otherwise. A file that is not complete
    and valid for its format is marked damaged, with a `reason`. `n_bytes` is the decompressed size
    of a valid file. Files that use a custom codec installed on the cluster are marked unchecked.

    Files marked ok in the report at `previous_report_path` stay ok if their length and modification
    time are unchanged. For each format, only files within the modification time range of the
    unverified files are opened.
    """
    spark, suffix = files.spark, F.col("suffix")
    found_suffixes = _get_compressed_suffixes(files)
    readers = compression.get_size_readers(
        partial(filesystem.codec_buffer_bytes, spark)
    )
    readers = {
        s: reader
        for s, reader in readers.items()
        if s in found_suffixes and s in files.codecs
    }
    if previous_report_path:
        metadata_df = _with_known_sizes(files.described(), previous_report_path)
        filters = _build_unverified_filters(metadata_df.filter(suffix.isin(*readers)))
    else:
        metadata_df = files.described().withColumn(
            "known_bytes", F.lit(None).cast("long")
        )
        filters = dict.fromkeys(readers, F.lit(True))
    scans = [
        _check_compressed_files(files, ext, readers[ext], predicate)
        for ext, predicate in filters.items()
    ]
    results_df = (
        reduce(DataFrame.union, scans)
        if scans
        else spark.createDataFrame([], FILE_RESULT_SCHEMA)
    )

    # The scans return no row for files that are empty or consist of one oversized record.
    fallback_reason = F.when(
        suffix.isin([s for s in found_suffixes if s not in files.codecs]),
        UNSUPPORTED_CODEC_REASON,
    )
    for ext, reader in readers.items():
        empty_reason, non_empty_reason = (
            _check_stream(reader, ext, as_stream(iter(()), n))[1] for n in (0, 1)
        )
        reason_by_length = F.when(F.col("length") > 0, non_empty_reason).otherwise(
            empty_reason
        )
        fallback_reason = fallback_reason.when(suffix == ext, reason_by_length)

    is_plain = ~suffix.isin(found_suffixes)
    reason = F.when(F.col("n_bytes").isNull(), F.coalesce("reason", fallback_reason))
    status = F.when(reason.isNotNull(), DAMAGED).when(
        is_plain | suffix.isin(*readers), OK
    )
    joined_df = metadata_df.join(results_df.hint("merge"), "path", "left")
    verified_size = F.when(
        F.col("reason").isNull() & suffix.isin(*readers), F.col("known_bytes")
    )
    return joined_df.withColumn("n_bytes", F.coalesce("n_bytes", verified_size)).select(
        "path",
        F.when(is_plain, "plain").otherwise(F.substr(suffix, F.lit(2))).alias("format"),
        "length",
        "modified",
        F.coalesce(status, F.lit(UNCHECKED)).alias("status"),
        F.when(status == OK, F.coalesce("n_bytes", "length")).alias("n_bytes"),
        reason.alias("reason"),
    )


def require_valid_files(files: FileList) -> None:
    """Raise CorruptFileError listing the corrupt files, if there are any.

    Skips uncompressed files and those already verified by the report set in VERIFIED_FILES_KEY.
    """
    if _get_compressed_suffixes(files):
        raise_if_corrupt(
            materialize(
                check_files(files, files.spark.conf.get(VERIFIED_FILES_KEY, None))
            )
        )


def raise_if_corrupt(report_df: DataFrame) -> None:
    """Raise CorruptFileError if a materialized `check_files` report lists any corrupt file."""
    corrupt_df = report_df.filter(F.col("status") == DAMAGED)
    if n_corrupt := corrupt_df.count():
        reported_files = corrupt_df.orderBy("path").take(MAX_REPORTED_FILES)
        lines = [f"{file.path} {file.reason}" for file in reported_files]
        if n_corrupt > len(reported_files):
            lines.append(
                f"and {n_corrupt - len(reported_files)} more files are damaged"
            )
        raise CorruptFileError("\n".join(lines))


def _get_compressed_suffixes(files: FileList) -> Sequence[str]:
    suffix = F.col("suffix")
    is_compressed = F.lower(suffix).isin(COMPRESSED_SUFFIXES) | suffix.isin(
        files.codecs
    )
    suffixes_df = files.paths.filter(is_compressed).select(suffix).distinct()
    return sorted(ext for (ext,) in suffixes_df.collect())


def _with_known_sizes(metadata_df: DataFrame, report_path: str) -> DataFrame:
    """Add `known_bytes`, the decompressed size of files the report verified, if unchanged since."""
    spark = metadata_df.sparkSession
    filesystem.require_complete(spark, report_path)
    verified_df = spark.read.parquet(report_path).filter(F.col("status") == OK)
    sizes_df = verified_df.select(
        *FILE_VERSION_COLUMNS, F.col("n_bytes").alias("known_bytes")
    )
    return materialize(
        metadata_df.join(sizes_df.hint("merge"), FILE_VERSION_COLUMNS, "left")
    )


def _build_unverified_filters(metadata_df: DataFrame) -> dict[str, Column]:
    """Build a modification time filter for file pruning, for each suffix with unverified files."""
    unverified_df = metadata_df.filter(
        F.col("known_bytes").isNull() & (F.col("length") > 0)
    )
    mtime, file_mtime = map(
        F.unix_micros, ("modified", "_metadata.file_modification_time")
    )
    time_ranges = (
        unverified_df.groupBy("suffix").agg(F.min(mtime), F.max(mtime)).collect()
    )
    return {
        suffix: file_mtime.between(start, end) for suffix, start, end in time_ranges
    }


def _check_compressed_files(
    files: FileList, suffix: str, size_reader: compression.SizeReader, predicate: Column
) -> DataFrame:
    def check_file(stream: BinaryIO) -> Iterator[pa.RecordBatch]:
        n_bytes, reason = _check_stream(size_reader, suffix, stream)
        schema = pa.schema({"n_bytes": pa.int64(), "reason": pa.string()})
        yield pa.record_batch([[n_bytes], [reason]], schema=schema)

    return map_files(files, suffix, check_file, CHECK_RESULT_SCHEMA, predicate)


def _check_stream(
    size_reader: compression.SizeReader, suffix: str, stream: BinaryIO
) -> tuple[int | None, str | None]:
    """Return (decompressed size, None), or (None, reason) if decompression fails."""
    try:
        return size_reader(stream), None
    except compression.DECOMPRESSION_ERRORS as error:
        return None, f"is not a complete {suffix} file: {error}"
