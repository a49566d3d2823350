"""Compare a query's result with what DuckDB computes from its SQL statement."""

import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

# Equal JSON can be written in several ways, and these columns promise none in particular.
JSON_COLUMNS = {"raw_response"}


def connect_duckdb(export: Path) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with a view of each of the export's tables."""
    connection = duckdb.connect()
    connection.sql("SET timezone = 'UTC'")
    for table in export.glob("*.parquet"):
        connection.read_parquet(
            str(table / "*.parquet" if table.is_dir() else table)
        ).create_view(table.stem)
    return connection


def assert_matches_sql(result: DataFrame, export: Path, sql: str) -> None:
    """Column names, types and rows must be equal, in any row order. Doubles may differ by rounding."""
    actual = result.toArrow()
    expected = connect_duckdb(export).sql(sql).to_arrow_table()
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    exact_first = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    order = [(field.name, "ascending") for field in exact_first]
    actual = actual.sort_by(order)
    expected = expected.sort_by(order)
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        for index, pair in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist(), strict=True)
        ):
            assert _values_match(name, *pair), (
                name,
                actual.slice(index, 1).to_pylist(),
                expected.slice(index, 1).to_pylist(),
            )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _values_match(column: str, actual: object, expected: object) -> bool:
    if column in JSON_COLUMNS:
        return json.loads(actual) == json.loads(expected)
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9)
    return actual == expected
