"""Helpers for comparing tables regardless of row order."""

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from wordloom.sources.tables import SCHEMAS, get_table_path


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted ascending with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def get_physical_plan(df: DataFrame) -> str:
    """Return Spark's initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_matches_sql(result: pa.Table, sql: str, corpus_dir: str) -> None:
    """Assert that column names, types and rows match DuckDB's result, with a float tolerance."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(get_table_path(corpus_dir, name)).create_view(name)
        actual = conn.from_arrow(result)
        expected = conn.sql(sql)
        assert (actual.columns, actual.types) == (expected.columns, expected.types)
        actual_rows = _split_float_values(actual.fetchall())
        expected_rows = _split_float_values(expected.fetchall())
    assert [exact for exact, _ in actual_rows] == [exact for exact, _ in expected_rows]
    assert [x for _, floats in actual_rows for x in floats] == pytest.approx(
        [x for _, floats in expected_rows for x in floats], rel=1e-9, abs=1e-11
    )


def _split_float_values(rows: list[tuple]) -> list[tuple[str, list[float]]]:
    return sorted(
        (
            repr([value for value in row if not isinstance(value, float)]),
            [value for value in row if isinstance(value, float)],
        )
        for row in rows
    )
