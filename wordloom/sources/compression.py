"""Validate that a byte stream is a complete compressed file and compute its decompressed size.

Decompression is delegated to zlib, bz2 and Arrow. Only one buffer is held in memory at a time.
"""

import bz2
import zlib
from bisect import bisect_left
from collections.abc import Callable
from functools import partial
from typing import BinaryIO

import pyarrow as pa

BUFFER_BYTES = 2**20
GZIP_WBITS = 16 + zlib.MAX_WBITS
# Raised by the size readers when the input is truncated or invalid for its format.
DECOMPRESSION_ERRORS = (EOFError, OSError, ValueError, zlib.error)

SizeReader = Callable[[BinaryIO], int]


def get_size_readers(get_chunk_limit: Callable[[str], int]) -> dict[str, SizeReader]:
    """Map each suffix to a function that reads a whole file and returns its decompressed size.

    `get_chunk_limit` takes a block codec name and returns the largest chunk its readers accept.
    """
    return {
        ".gz": partial(_multi_member_size, partial(zlib.decompressobj, GZIP_WBITS)),
        ".deflate": partial(_multi_member_size, zlib.decompressobj),
        ".bz2": partial(_multi_member_size, bz2.BZ2Decompressor),
        ".snappy": partial(
            _hadoop_blocks_size, _snappy_chunk_size, get_chunk_limit("snappy")
        ),
        ".lz4": partial(_hadoop_blocks_size, _lz4_chunk_size, get_chunk_limit("lz4")),
        ".zst": _zstandard_size,
    }


def _multi_member_size(new_decoder: Callable, stream: BinaryIO) -> int:
    """Return the decompressed size of a stream of one or more concatenated members.

    Each member has its own header, end-of-stream marker and checksum.
    """
    n_bytes, data = 0, b""
    while True:
        decoder = new_decoder()
        while not decoder.eof:
            decompressed = decoder.decompress(data, BUFFER_BYTES)
            n_bytes += len(decompressed)
            # zlib returns unconsumed input to the caller, while bz2 buffers it internally.
            data = getattr(decoder, "unconsumed_tail", b"")
            if not (
                decompressed
                or data
                or decoder.eof
                or (data := stream.read(BUFFER_BYTES))
            ):
                raise EOFError("it ends before its end mark")
        if not (data := decoder.unused_data or stream.read(BUFFER_BYTES)):
            return n_bytes


def _hadoop_blocks_size(
    chunk_length: Callable[[bytes, int], int], limit: int, stream: BinaryIO
) -> int:
    """Return the decompressed size of a stream in Hadoop's block compression format.

    Each block starts with its decompressed size, followed by length-prefixed compressed chunks.
    """
    n_bytes, seen_empty_block = 0, False
    while first_byte := stream.read(1):
        remaining = int.from_bytes(first_byte + _read_exactly(stream, 3))
        if remaining and seen_empty_block:
            raise ValueError("it goes on after an empty block, at which readers stop")
        n_bytes = n_bytes + remaining
        seen_empty_block = not remaining
        while remaining:
            compressed_size = int.from_bytes(_read_exactly(stream, 4))
            if not 0 < compressed_size <= limit:
                raise ValueError(
                    f"a chunk claims {compressed_size} bytes, and readers take 1 to {limit}"
                )
            remaining -= chunk_length(
                _read_exactly(stream, compressed_size), min(remaining, limit)
            )
    return n_bytes


def _snappy_chunk_size(chunk: bytes, most: int) -> int:
    length = 0
    for i, byte in enumerate(chunk[:5]):
        length |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            break
    if length > most:
        raise ValueError(f"a chunk holds {length} bytes where at most {most} fit")
    pa.decompress(chunk, length, "snappy")
    return length


def _lz4_chunk_size(chunk: bytes, most: int) -> int:
    """Return the decompressed size of a raw LZ4 chunk.

    The chunk does not store its size, so binary search for the smallest buffer that fits it.
    """

    def fits_in_buffer(buffer_size: int) -> bool:
        try:
            pa.decompress(chunk, buffer_size, "lz4_raw")
        except OSError:
            return False
        return True

    pa.decompress(chunk, most, "lz4_raw")
    return (
        bisect_left(range(most), True, key=fits_in_buffer)
        if fits_in_buffer(most - 1)
        else most
    )


def _zstandard_size(stream: BinaryIO) -> int:
    if not stream.peek(1):
        raise EOFError("it has no frame")
    with pa.CompressedInputStream(stream, "zstd") as decompressed:
        return sum(map(len, iter(partial(decompressed.read, BUFFER_BYTES), b"")))


def _read_exactly(stream: BinaryIO, n_bytes: int) -> bytes:
    data = stream.read(n_bytes)
    if len(data) < n_bytes:
        raise EOFError("it ends within a block")
    return data
