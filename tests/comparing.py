"""Helpers for comparing query results with their reference SQL in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from trackpulse.plans.expected import expected_sql
from trackpulse.schemas import TABLE_SCHEMAS


def run_sql(sql: str, data_dir) -> pa.Table:
    """Run a SQL query in DuckDB against the tables in a data directory."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection.sql(sql).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows, comparing float columns last so rounding errors do not affect the order."""
    sort_indices = sorted(
        range(table.num_columns), key=lambda i: pa.types.is_floating(table[i].type)
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices]
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _normalized_type_names(table: pa.Table) -> list[str]:
    dtypes = table.schema.types
    return [
        "timestamp" if pa.types.is_timestamp(dtype) else str(dtype) for dtype in dtypes
    ]


def assert_same_rows(got: pa.Table, wanted: pa.Table) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order."""
    assert got.column_names == wanted.column_names
    assert _normalized_type_names(got) == _normalized_type_names(wanted)
    for actual_row, expected_row in zip(_sorted_rows(got), _sorted_rows(wanted)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, wanted {expected_row}"
    assert (
        got.num_rows == wanted.num_rows
    ), f"got {got.num_rows} rows, wanted {wanted.num_rows}"


def assert_matches_sql(df, query_name: str, data_dir) -> None:
    """Assert that a DataFrame matches the named reference query's result on the same tables."""
    assert_same_rows(df.toArrow(), run_sql(expected_sql(query_name), data_dir))
