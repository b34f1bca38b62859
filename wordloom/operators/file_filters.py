"""Per-file Bloom filters of words, used to skip files during a search.

Each filter is a set of 64-bit blocks stored as rows, and each word sets a few bits in one block.
Filter sizes scale with the file in powers of two, so a word maps to the same block number in all
files of a size class. A search can therefore read just those blocks with an equi-join.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.functions.text import words
from wordloom.operators.search import parse_searches
from wordloom.plans.joins import lookup_join, with_group_totals
from wordloom.plans.lineage import materialize, collect_aggregates

# Averaging at most 4 words per block at 6 bits each gives a false positive rate of about 0.4%.
WORDS_PER_BLOCK = 4
BITS_PER_WORD = 6


def build_bloom_filters(lines: DataFrame) -> DataFrame:
    """Build a Bloom filter of 2^size_class blocks per file: (file_id, size_class, block, bits)."""
    file_terms = materialize(
        lines.select("file_id", F.explode(words("line")).alias("term")).distinct()
    )
    size_class = F.ceil(F.log2(F.ceil(F.count("*") / WORDS_PER_BLOCK))).cast("int")
    return (
        with_group_totals(file_terms, ["file_id"], size_class=size_class)
        .groupBy("file_id", "size_class", _block().alias("block"))
        .agg(F.bit_or(_mask()).alias("bits"))
    )


def find_candidate_files(filters: DataFrame, searches: DataFrame) -> DataFrame:
    """Return (search_id, file_id) for files with all `wanted` words, plus a few false positives."""
    max_size_class = (
        collect_aggregates(filters, size_class=F.max("size_class")).size_class or 0
    )
    probes = (
        parse_searches(searches)
        .select(
            "search_id",
            F.size("wanted").alias("n_wanted"),
            F.explode("wanted").alias("term"),
        )
        .withColumn(
            "size_class", F.explode(F.sequence(F.lit(0), F.lit(max_size_class)))
        )
        .withColumn("block", _block())
    )
    return (
        lookup_join(filters, probes, ["size_class", "block"])
        .filter(F.bitwise_not("bits").bitwiseAND(_mask()) == 0)
        .groupBy("search_id", "file_id")
        .agg((F.count("*") == F.max("n_wanted")).alias("has_all"))
        .filter("has_all")
        .drop("has_all")
    )


def _block() -> Column:
    return F.pmod(F.xxhash64("term"), _power_of_two(F.col("size_class")))


def _mask() -> Column:
    # Salt the hash with file_id, or a collision with common words is a false positive in every file.
    digest = F.xxhash64("term", "file_id")
    bits = [
        _power_of_two(F.shiftright(digest, 6 * i).bitwiseAND(63))
        for i in range(BITS_PER_WORD)
    ]
    return reduce(Column.bitwiseOR, bits)


def _power_of_two(exponent: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), exponent.cast("int"))
