"""Helpers for comparing Spark results with DuckDB reference results."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_in_duckdb(folder: str, sql: str, **overrides: pa.Table) -> pa.Table:
    """Run SQL against the Parquet tables in a folder, optionally overriding tables by name."""
    with duckdb.connect(config={"threads": 4}) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            if path.stem not in overrides:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        for name, table in overrides.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    sort_columns = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    return table.sort_by([(name, "ascending") for name in sort_columns])


def assert_same_rows(
    result: DataFrame | pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that columns, types and rows match, ignoring row order. ``tolerance`` applies only to floats."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for field in actual.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {field.name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                tolerance,
                tolerance,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            row_idx = next(
                row_idx
                for row_idx in range(len(actual_col))
                if actual_col[row_idx] != expected_col[row_idx]
            )
            mismatched_rows = (
                actual.slice(row_idx, 1).to_pylist(),
                expected.slice(row_idx, 1).to_pylist(),
            )
            raise AssertionError(
                f"{field.name} differs: {mismatched_rows[0]} instead of {mismatched_rows[1]}"
            )
