"""Helpers for comparing Spark results with DuckDB query results over the same data directory."""

from collections.abc import Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

INPUT_TABLES = (
    "raw_readings",
    "metric_messages",
    "fleet_servers",
    "panel_selections",
    "refresh_attempts",
)


def run_sql(
    sql: str, data_dir: Path | str, tables: Sequence[str] = INPUT_TABLES
) -> pa.Table:
    """Run a DuckDB query with the Parquet files or directories in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for name in tables:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return _cast_timestamps_to_utc(connection.sql(sql).to_arrow_table())


def _cast_timestamps_to_utc(table: pa.Table) -> pa.Table:
    types = [
        pa.timestamp("us", "UTC") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort rows by all columns, with floating-point columns last because they are subject to rounding error."""
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return _cast_timestamps_to_utc(table).sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and allowing for floating-point rounding error."""
    actual, expected = (
        _sort_rows(rows.toArrow() if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    assert actual.schema == expected.schema, f"{actual.schema}\n!=\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert (
                actual_col.is_null() == expected_col.is_null()
            ), f"other nulls in {name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        elif actual_col != expected_col:
            assert (
                actual_col.to_pylist() == expected_col.to_pylist()
            ), f"other values in {name}"
