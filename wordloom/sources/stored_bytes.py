"""Stream the raw bytes of each compressed file to the task that reads it.

Tasks get the bytes from Spark's text source with the codec disabled. A file of any size, on any
file system available to the session, is therefore read in bounded memory and without a shuffle.
"""

import io
from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from wordloom.plans.sizing import coalesce_by_size
from wordloom.sources import filesystem
from wordloom.sources.file_lists import FileList, decode_path

# Raw bytes are read as LF-delimited records. No compressor emits this many bytes without an LF.
LONGEST_RECORD = 2**26
# Per-file overhead used when coalescing. Spark counts each file as at least 4 MB, and would
# otherwise start a Python task for every few small files.
HEADER_BYTES = 2**15


def map_files(
    files: FileList,
    suffix: str,
    read_fn: Callable[[BinaryIO], Iterator[pa.RecordBatch]],
    schema: str,
    file_filter: Column | str = "true",
) -> DataFrame:
    """Apply `read_fn` to each non-empty file with `suffix`, returning `path` plus `schema` columns.

    Files are not split, so each is read sequentially by one task. `file_filter` is a predicate on
    `_metadata` that selects the files to read.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (path, length), chunks in groupby(_pieces(batches), itemgetter(0)):
            for batch in read_fn(as_stream(map(itemgetter(1), chunks), length)):
                yield batch.add_column(0, "path", pa.repeat(path, len(batch)))

    options = {
        **filesystem.get_raw_read_options(files.spark, suffix),
        "pathGlobFilter": f"*{suffix}",
        "lineSep": "\n",
        "mapreduce.input.linerecordreader.line.maxlength": LONGEST_RECORD,
    }
    source_df = files.open("text", **options)
    filtered_df = source_df.filter(file_filter)
    records = filtered_df.selectExpr(
        "_metadata.file_path", "_metadata.file_size", "binary(value) record"
    )
    n_files, n_bytes = filesystem.get_input_size(source_df)
    records = coalesce_by_size(records, n_bytes + n_files * HEADER_BYTES)
    result_df = records.mapInArrow(read_partition, f"path string, {schema}")
    return result_df.withColumn("path", decode_path("path"))


def as_stream(pieces: Iterator[bytes], length: int) -> BinaryIO:
    """Stream the first `length` bytes of `pieces`, whose trailing LF may not be in the file."""
    return io.BufferedReader(_RawByteStream(pieces, length))


def _pieces(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], bytes]]:
    """Yield ((path, length), bytes) per batch and file, appending an LF to every record."""
    for batch in batches:
        run_ends = pc.run_end_encode(batch["file_path"]).run_ends.to_pylist()
        for start, end in pairwise([0, *run_ends]):
            file_key = (
                batch["file_path"][start].as_py(),
                batch["file_size"][start].as_py(),
            )
            yield file_key, b"\n".join([*batch["record"][start:end].to_pylist(), b""])


class _RawByteStream(io.RawIOBase):
    def __init__(self, pieces: Iterator[bytes], length: int):
        self._pieces = pieces
        self._missing = length
        self._piece = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if self._missing and not self._piece:
            self._piece = memoryview(next(self._pieces, b""))
            if not self._piece:
                # The input ended early: the text source skips a BOM and oversized records.
                raise ValueError("it holds bytes that no compressor writes")
        n_bytes = min(len(buffer), len(self._piece), self._missing)
        buffer[:n_bytes] = self._piece[:n_bytes]
        self._piece, self._missing = self._piece[n_bytes:], self._missing - n_bytes
        return n_bytes
