"""A bounded-size Bloom filter for pruning non-matching rows before a shuffle join."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.plans.lineage import materialize
from wordloom.plans.sizing import FIELD_BYTES, coalesce_by_size

# Maximum filter size in 64-bit words, which bounds the broadcast regardless of data size.
MOST_WORDS = 2**20
KEYS_PER_WORD, BITS_PER_KEY = 5, 4


class BloomFilter:
    """Identifies, without a shuffle, rows whose keys are definitely absent from a stored table.

    False positives are possible and become more frequent beyond ten million keys. An exact join
    must follow, so a saturated filter affects performance but never correctness.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        n_words = min(MOST_WORDS, table.count() // KEYS_PER_WORD + 1)
        key_hash = F.xxhash64(*keys)
        bit_masks = [
            _bit_mask(key_hash, hash_index) for hash_index in range(BITS_PER_KEY)
        ]
        self._word = F.shiftrightunsigned(key_hash, 6 * BITS_PER_KEY) % n_words
        self._mask = reduce(lambda mask, bit: mask.bitwiseOR(bit), bit_masks)
        grouped_by_word = table.groupBy(self._word.alias("_word"))
        bitset_df = materialize(
            grouped_by_word.agg(F.bit_or(self._mask).alias("_bits"))
        )
        self._words = coalesce_by_size(bitset_df, 2 * FIELD_BYTES * n_words)

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches.

        The key columns must have the same types as those of the table.
        """
        probed_df = rows.join(
            F.broadcast(self._words), self._word == F.col("_word"), "left"
        )
        might_match = F.zeroifnull("_bits").bitwiseAND(self._mask) == self._mask
        return tuple(
            probed_df.filter(condition).drop("_word", "_bits")
            for condition in (might_match, ~might_match)
        )

    def passing(self, rows: DataFrame) -> DataFrame:
        """Return the rows that might match."""
        return self.split(rows)[0]


def _bit_mask(key_hash: Column, hash_index: int) -> Column:
    bit_position = (
        F.shiftrightunsigned(key_hash, 6 * hash_index).bitwiseAND(63).cast("int")
    )
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_position)
