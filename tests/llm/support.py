"""Helpers for building small training corpora. All text is synthetic test data."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support.corpora import TABLE_COLUMNS, LONG, TEXT, word
from wordloom.sources.tables import get_table_path

TABLE_SCHEMAS = {
    "documents": TABLE_COLUMNS["documents"],
    "labels": {"doc_id": LONG, "quality": pa.int32(), "toxic": pa.int32()},
    "pages": {"page_id": LONG, "url": TEXT, "html": TEXT},
    "embeddings": {
        "vec_id": LONG,
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    },
    "benchmark": {"item_id": LONG, "text": TEXT},
    "conversations": {"conv_id": LONG, "turn": LONG, "role": TEXT, "text": TEXT},
}
VOCABULARY = [word(7 * n) for n in range(1400)]
# Names that collide with the operators' internal columns, plus one that needs quoting.
EXTRA_COLUMNS = (
    "carried",
    "computed",
    "_route",
    "_salt",
    "rank",
    "pack",
    "word",
    "n_pages",
    "odd.name",
)
PYTHON_UDF_PATTERN = "Python|Pandas|Arrow"


def write_corpus(corpus_dir: Path, **tables: list[tuple]) -> str:
    """Write every table as Parquet, empty unless provided. Rows may omit trailing columns."""
    for name, columns in TABLE_SCHEMAS.items():
        records = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            get_table_path(corpus_dir, name),
        )
    return str(corpus_dir)


def query_duckdb(sql: str, corpus_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(get_table_path(corpus_dir, name)).create_view(name)
        return sorted(connection.sql(sql).fetchall())


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def prose(rng: random.Random, n_words: int) -> str:
    return " ".join(rng.choices(VOCABULARY, k=n_words)).capitalize() + "."


def with_extra_columns(df: DataFrame, *additional_names: str) -> DataFrame:
    """Add columns that hold their own names, plus a map column, which Spark cannot hash or sort."""
    extra_columns = [
        F.lit(name).alias(name) for name in (*EXTRA_COLUMNS, *additional_names)
    ]
    return df.select(
        "*", *extra_columns, F.create_map(F.lit("a"), F.lit(1)).alias("settings")
    )


def assert_extra_columns_preserved(rows: list) -> None:
    assert rows and all(row[name] == name for row in rows for name in EXTRA_COLUMNS)
    assert all(row.settings == {"a": 1} for row in rows)
