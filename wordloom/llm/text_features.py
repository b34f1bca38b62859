"""Hashed binary text features: words, word prefixes and style statistics."""

import operator
import string

import numpy as np
import xxhash

SYMBOLS = np.frombuffer(string.punctuation.encode(), np.uint8)
SYMBOLS_TO_SPACES = bytes.maketrans(SYMBOLS.tobytes(), b" " * len(SYMBOLS))
# Prefixes of 4 to 8 bytes let a word's inflections and compounds share learned weights.
PREFIX_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(4, 9)], np.uint64)
# Each style statistic emits one feature for every threshold it reaches.
STYLE_BIN_EDGES = np.array([0.01, 0.03, 0.1, 0.2, 0.35, 0.5, 0.7, 0.9])
# Fibonacci hashing multiplier: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def extract_hashed_features(text: str, hash_bits: int) -> np.ndarray:
    """Return sorted, distinct feature indices below 2^`hash_bits` for the full text; empty if blank."""
    data = text.encode()
    tokens = data.split()
    if not tokens:
        return np.empty(0, np.int32)
    words = list(set(text.lower().encode().translate(SYMBOLS_TO_SPACES).split()))
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    prefixes = np.array(words, "S8").view("<u8")[:, None] & PREFIX_MASKS
    style_bins = np.flatnonzero(
        _extract_style_features(data, tokens, len(words))[:, None] >= STYLE_BIN_EDGES
    ).astype(np.uint64)
    hashes = np.concatenate(
        [word_hashes, prefixes.ravel(), ~style_bins]
    ) * HASH_MULTIPLIER >> (64 - hash_bits)
    features = np.sort(hashes.astype(np.int32))
    return features[np.append(True, features[1:] != features[:-1])]


def _extract_style_features(
    data: bytes, tokens: list[bytes], n_distinct_words: int
) -> np.ndarray:
    """Compute uppercase, digit, symbol and newline ratios, brevity, repetition and per-symbol rates."""
    byte_counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    ratios = [
        byte_counts[ord("A") : ord("Z") + 1].sum() / len(data),
        byte_counts[ord("0") : ord("9") + 1].sum() / len(data),
        byte_counts[SYMBOLS].sum() / len(data),
        byte_counts[ord("\n")] / len(tokens),
        len(tokens) / len(data),
        1 / len(tokens),
        1 - n_distinct_words / len(tokens),
        sum(map(operator.eq, tokens, tokens[1:])) / len(tokens),
    ]
    return np.concatenate([ratios, byte_counts[SYMBOLS] / len(tokens)])
