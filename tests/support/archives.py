"""Helpers that build and corrupt synthetic compressed files in Hadoop's formats."""

import bz2
import gzip
import random
import zlib
from functools import partial

import pyarrow as pa

from tests.support.corpora import word


def framed(
    codec: str, data: bytes, block_bytes: int = 50_000, chunk_bytes: int = 20_000
) -> bytes:
    parts = []
    for block in _cut(data, block_bytes):
        parts.append(len(block).to_bytes(4))
        for chunk in _cut(block, chunk_bytes):
            compressed = pa.compress(chunk, codec, asbytes=True)
            parts += [len(compressed).to_bytes(4), compressed]
    return b"".join(parts)


COMPRESSORS = {
    ".gz": gzip.compress,
    ".bz2": partial(bz2.compress, compresslevel=1),
    ".deflate": zlib.compress,
    ".snappy": partial(framed, "snappy"),
    ".lz4": partial(framed, "lz4_raw"),
    ".zst": partial(pa.compress, codec="zstd", asbytes=True),
}
# Each function takes the original text and its compressed bytes, and returns a corrupt file.
CORRUPTIONS = {
    "halved": lambda text, compressed: compressed[: len(compressed) // 2],
    "last-byte-lost": lambda text, compressed: compressed[:-1],
    "not-compressed": lambda text, compressed: text,
    "other-codec": lambda text, compressed: pa.compress(text, "brotli", asbytes=True),
    "text-appended": lambda text, compressed: compressed + b"and more\n",
    "marked": lambda text, compressed: "\ufeff".encode() + compressed,
    "only-a-mark": lambda text, compressed: "\ufeff".encode(),
}


def generate_text(n_lines: int) -> bytes:
    rng = random.Random(n_lines)
    return "".join(
        f"the {word(rng.randrange(26**4))}\n" for _ in range(n_lines)
    ).encode()


def _cut(data: bytes, chunk_size: int) -> list[bytes]:
    return [
        data[start : start + chunk_size] for start in range(0, len(data), chunk_size)
    ]
