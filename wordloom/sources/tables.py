"""Schemas and readers for the corpus Parquet tables, each stored as `<folder>/<name>.parquet`."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from wordloom.sources.filesystem import count_row_groups, get_stored_size

SCHEMAS = {
    "text_lines": (
        "file_id bigint, byte_offset bigint, line string, corpus string,"
        " written_at timestamp, loaded_at timestamp"
    ),
    "text_files": "file_id bigint, file_name string, body string",
    "section_lines": "file_id bigint, byte_offset bigint, line string, loaded_at timestamp",
    "dump_lines": "shard_id bigint, line_no bigint, line string, loaded_at timestamp",
    "articles": "article_id bigint, title string, text string, topic string, created_at timestamp",
    "article_edits": (
        "edit_id bigint, article_id bigint, is_removal boolean, title string, text string,"
        " edited_at timestamp, loaded_at timestamp"
    ),
    "stripe_batches": (
        "batch_id bigint, w1 string, stripe array<struct<w2: string, n: bigint, weight: double>>"
    ),
    "term_lookups": "lookup_id bigint, term string, asked_at timestamp, loaded_at timestamp",
    "keyword_lists": "list_name string, pos int, keyword string",
    "saved_searches": "search_id bigint, wanted string, unwanted string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}

# Below this size, tokenising in a single task is faster than repartitioning.
SPREAD_FROM_BYTES = 2**20


def get_table_path(folder: str, name: str) -> str:
    """Return the path of a table in the corpus directory."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(folder, name))


def read_text_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with enough parallelism for tokenising, which costs far more than the scan."""
    return ensure_parallelism(
        read_table(spark, folder, name), get_table_path(folder, name)
    )


def ensure_parallelism(rows: DataFrame, path: str) -> DataFrame:
    """Repartition the rows of the Parquet table at `path` if needed to use all cores.

    Each row group is read by one task, so a table with fewer row groups than cores is
    repartitioned. A large table has enough row groups and is returned unchanged.
    """
    spark = rows.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    n_files, n_bytes = get_stored_size(spark, path)
    if n_files >= n_cores or n_bytes < SPREAD_FROM_BYTES:
        return rows
    n_row_groups = sum(
        count_row_groups(spark, unquote(file)) for file in rows.inputFiles()
    )
    return rows if n_row_groups >= n_cores else rows.repartition(n_cores)
