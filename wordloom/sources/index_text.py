"""Text export of an inverted index over named documents, with one line per term.

A line is a sequence of tab-terminated JSON objects. Each object holds one block of the term's
postings, and all but the most frequent terms have a single block:

    {"term":"fox","df":2,"n_docs":2,"first_pos":1,"postings":[{"doc_name":"10","tf":1},...]}

JSON escapes tabs and line breaks, so any document name round-trips. Because the tab is the record
delimiter, Spark writes and reads a long line block by block and never holds all of it in memory.
Each partition is a directory whose files are concatenated in order, so even a single line can be
split across many tasks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.sources import filesystem
from wordloom.sources.manifests import validate_manifest, write_manifest
from wordloom.sources.sorted_parts import get_partition_id, write_text_parts

BLOCK = (
    "term string, df bigint, n_docs bigint, first_pos bigint,"
    " postings array<struct<doc_name: string, tf: bigint>>"
)
SIDE_TABLES_FOLDER = "_side"
# The last file in a partition, holding the newline that terminates its last line.
TRAILER_FILE = "part-end.txt"


def write_index_text(
    blocks: DataFrame, path: str, parts: int, **side_tables: DataFrame
) -> None:
    """Write posting blocks to `parts` partitions, each sorted by term.

    Side tables are written as Parquet under `_side`, which text readers ignore.
    """
    spark = blocks.sparkSession
    blocks = filesystem.as_table(blocks, "blocks")
    first_terms = dict(
        blocks.groupBy(get_partition_id(["term"], parts)).agg(F.min("term")).collect()
    )
    needs_newline = (F.col("first_pos") == 1) & ~F.col("term").isin(
        *first_terms.values()
    )
    block_json = F.to_json(F.struct("term", "df", "n_docs", "first_pos", "postings"))
    record = F.concat(F.when(needs_newline, "\n").otherwise(""), block_json)
    with filesystem.publishing(spark, path) as staging_dir:
        partition_dirs = write_text_parts(
            blocks, record, staging_dir, parts, ["term"], ["first_pos"], "\t"
        )
        for partition_id in first_terms:
            filesystem.write_small_file(
                spark, f"{partition_dirs[partition_id]}/{TRAILER_FILE}", "\n"
            )
        for name, table in side_tables.items():
            table.write.parquet(f"{staging_dir}/{SIDE_TABLES_FOLDER}/{name}")
        write_manifest(spark, staging_dir)


def read_index_text(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported index as rows of (term, df, n_docs, pos, doc_name, tf)."""
    validate_manifest(spark, path)
    parsed_block = F.from_json("value", BLOCK, {"mode": "FAILFAST"})
    records = spark.read.text(path, lineSep="\t", recursiveFileLookup=True)
    blocks = records.filter(F.col("value") != "\n").select(
        F.inline(F.array(parsed_block))
    )
    return blocks.select(
        "*", F.posexplode_outer("postings").alias("i", "posting")
    ).select(
        "term",
        "df",
        "n_docs",
        (F.col("first_pos") + F.col("i")).alias("pos"),
        "posting.*",
    )
