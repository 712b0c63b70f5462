"""Test helpers for running SQL in DuckDB and comparing tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'")
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-8
) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order.

    Floating-point values may differ by `tolerance`, relative to the scale of their column.
    """
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ], f"{actual.schema.types} != {expected.schema.types}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=lambda name: name in float_columns)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, _ in sort_keys:
        if name in float_columns:
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"nulls differ in {name}"
            expected_values = expected[name].drop_null().to_numpy()
            scale = (
                max(np.median(np.abs(expected_values)), 1e-3)
                if len(expected_values)
                else 0.0
            )
            actual_values = actual[name].drop_null().to_numpy()
            np.testing.assert_allclose(
                actual_values,
                expected_values,
                tolerance,
                tolerance * scale,
                equal_nan=False,
                err_msg=name,
            )
        else:
            pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
            mismatches = [pair for pair in pairs if pair[0] != pair[1]]
            assert (
                not mismatches
            ), f"{name} differs in {len(mismatches)} rows, first {mismatches[0]}"
