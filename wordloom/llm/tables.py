"""Schemas and readers for the training corpus tables, stored as `<folder>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from wordloom.sources import tables

SCHEMAS = {
    "documents": tables.SCHEMAS["documents"],
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(tables.get_table_path(folder, name))


def read_text_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with enough parallelism for text processing that costs far more than the scan."""
    return tables.ensure_parallelism(
        read_table(spark, folder, name), tables.get_table_path(folder, name)
    )
