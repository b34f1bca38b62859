"""An inverted index stored as Hadoop SequenceFiles, for cluster jobs that do not read Parquet.

Keys and values are Text. The key is the term, and the value is one block of its postings:

    df TAB block number TAB doc:tf doc:tf ...

A long posting list is split into several records, so that no record exceeds a reader's memory.
Records are written and read inside the JVM. Blocks are hash-partitioned by term and block number,
so a long list is spread across all partitions and a lookup can compute which ones to open.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.errors import require_positive
from wordloom.plans.joins import LookupTable
from wordloom.plans.lineage import materialize
from wordloom.sources import filesystem
from wordloom.sources.hadoop_records import read_sequence_files, save_as_sequence_files
from wordloom.sources.manifests import validate_manifest, write_manifest
from wordloom.sources.sorted_parts import get_partition_id

BLOCK_KEY = ["term", "block_no"]


def write_index_sequence_files(
    blocks: DataFrame, path: str, parts: int, compression: str | None = None
) -> None:
    """Write blocks (term, df, block_no, postings of (doc, tf)) as `parts` files sorted by term.

    All of a term's blocks except the last must be the same length. `compression` names a codec
    available in the session, such as "snappy" or "deflate".
    """
    require_positive("parts", parts)
    postings = F.transform("postings", lambda p: F.concat_ws(":", p["doc"], p["tf"]))
    value = F.concat_ws("\t", "df", "block_no", F.array_join(postings, " "))
    records = (
        blocks.select("term", F.col("block_no").cast("long"), value.alias("value"))
        .repartitionById(parts, get_partition_id(BLOCK_KEY, parts))
        .sortWithinPartitions(*BLOCK_KEY)
        .select("term", "value")
    )
    spark = blocks.sparkSession
    with filesystem.publishing(spark, path) as staging_dir:
        save_as_sequence_files(records, staging_dir, compression)
        write_manifest(spark, staging_dir, parts=parts)


def read_index_sequence_files(spark: SparkSession, path: str) -> DataFrame:
    """Read all partitions as typed blocks (term, df, block_no, postings).

    Raises if the files do not match their manifest. Output from other jobs needs no manifest.
    """
    validate_manifest(spark, path)
    return _read_blocks(spark, filesystem.qualified(spark, path))


def read_requested_blocks(requests: DataFrame, path: str) -> DataFrame:
    """Read the blocks for a table of terms of any size. Null and unknown terms return no rows.

    Only partitions that can contain the blocks are read, each at most once: first those with each
    term's first block, which determines its block count, and then those with the remaining blocks.
    Without a manifest that records the partition count, all partitions are read.
    """
    spark = requests.sparkSession
    terms = requests.select("term").dropna().distinct()
    parts = validate_manifest(spark, path).get("parts")
    index_dir = filesystem.qualified(spark, path)
    term_lookup = LookupTable(terms, ["term"])

    def collect_partition_ids(block_keys: DataFrame) -> set[int]:
        return {
            partition_id
            for (partition_id,) in block_keys.select(get_partition_id(BLOCK_KEY, parts))
            .distinct()
            .collect()
        }

    def read_matching_blocks(pattern: str) -> DataFrame:
        # Nothing downstream needs a term's blocks co-located, so Spark can split a skewed term.
        return materialize(term_lookup.onto_even(_read_blocks(spark, pattern), "semi"))

    if not parts:
        return read_matching_blocks(index_dir)
    initial_partitions = collect_partition_ids(
        term_lookup.table.withColumn("block_no", F.lit(0).cast("long"))
    ) or {0}
    initial_blocks = read_matching_blocks(
        _build_parts_glob(index_dir, initial_partitions)
    )
    block_no = F.explode(F.expr("sequence(0L, (df - 1) div size(postings))"))
    all_block_keys = initial_blocks.filter(F.col("block_no") == 0).select(
        "term", block_no.alias("block_no")
    )
    remaining_partitions = (
        collect_partition_ids(all_block_keys) - initial_partitions
        if len(initial_partitions) < parts
        else None
    )
    return (
        initial_blocks.union(
            read_matching_blocks(_build_parts_glob(index_dir, remaining_partitions))
        )
        if remaining_partitions
        else initial_blocks
    )


def _build_parts_glob(index_dir: str, parts: set[int]) -> str:
    return (
        index_dir
        + "/part-{"
        + ",".join(f"{partition_id:05d}" for partition_id in sorted(parts))
        + "}"
    )


def _read_blocks(spark: SparkSession, pattern: str) -> DataFrame:
    records = read_sequence_files(spark, pattern).toDF("term", "value")
    doc_freq, block_no, raw_postings = (F.col("fields")[i] for i in range(3))
    postings = F.transform(
        F.split(raw_postings, " "),
        lambda posting: F.struct(
            F.substring_index(posting, ":", 1).cast("long").alias("doc"),
            F.substring_index(posting, ":", -1).cast("long").alias("tf"),
        ),
    )
    return records.select("term", F.split("value", "\t").alias("fields")).select(
        "term",
        doc_freq.cast("long").alias("df"),
        block_no.cast("long").alias("block_no"),
        postings.alias("postings"),
    )
