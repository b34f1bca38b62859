"""Read lines and their byte offsets from Zstandard files when Hadoop has no codec for them.

Spark's text source can read these files, but exposes neither line offsets nor line terminators.
Here, tasks decompress them with Arrow and produce the same rows as Hadoop's line reader would.
"""

import io
from codecs import BOM_UTF8
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.sources.file_lists import ZSTANDARD_SUFFIX, FileList
from wordloom.sources.stored_bytes import map_files

# The file path is added to every row, so a batch of empty lines can grow far beyond this size.
BATCH_BYTES = 2**18


def read_zstandard_lines(files: FileList) -> DataFrame:
    """Read the Zstandard files in `files` as (path, byte_offset, line). One task reads each file."""
    raw_lines = map_files(
        files, ZSTANDARD_SUFFIX, _iter_line_batches, "byte_offset long, ended binary"
    )
    has_bom = (F.col("byte_offset") == 0) & (
        F.substring("ended", 1, 3) == F.lit(BOM_UTF8)
    )
    without_bom = F.when(has_bom, F.substr("ended", F.lit(4))).otherwise(F.col("ended"))
    line = F.rtrim(F.make_valid_utf8(without_bom.cast("string")), F.lit("\r\n"))
    return raw_lines.filter(F.length(without_bom) > 0).select(
        "path", "byte_offset", line.alias("line")
    )


def _iter_line_batches(stream: BinaryIO) -> Iterator[pa.RecordBatch]:
    """Yield batches of byte offsets and raw lines, each including its CRLF, CR or LF."""
    # Latin-1 maps each byte to one character, so line lengths equal byte counts.
    reader = io.TextIOWrapper(
        pa.CompressedInputStream(stream, "zstd"), "latin-1", newline=""
    )
    batch_offset = 0
    while lines := reader.readlines(BATCH_BYTES):
        offsets = np.cumsum([0, *map(len, lines)])
        buffers = pa.array(offsets, pa.int32()).buffers()
        data_buffer = pa.py_buffer("".join(lines).encode("latin-1"))
        raw_lines = pa.Array.from_buffers(
            pa.binary(), len(lines), [*buffers, data_buffer]
        )
        yield pa.record_batch(
            {"byte_offset": batch_offset + offsets[:-1], "ended": raw_lines}
        )
        batch_offset += offsets[-1]
