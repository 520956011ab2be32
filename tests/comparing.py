"""Helpers for comparing a job's output with the result of its reference SQL query."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing doubles with a tolerance."""
    assert actual.column_names == expected.column_names
    assert [_format_type(t) for t in actual.schema.types] == [
        _format_type(t) for t in expected.schema.types
    ]
    assert actual.num_rows == expected.num_rows

    exact_cols = [
        field.name
        for field in actual.schema
        if "double" not in _format_type(field.type)
    ]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in exact_cols])
        for table in (actual, expected)
    )
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if name in exact_cols:
            assert actual_col.equals(
                expected_col
            ), f"{name}: {_describe_first_mismatch(actual_col, expected_col)}"
            continue
        if pa.types.is_list(actual_col.type):
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        assert actual_col.is_null().equals(expected_col.is_null()), name
        np.testing.assert_allclose(
            actual_col.to_numpy(),
            expected_col.to_numpy(),
            rtol=1e-9,
            atol=1e-12,
            err_msg=name,
        )


def _format_type(data_type: pa.DataType) -> str:
    return (
        f"list<{data_type.value_type}>"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _describe_first_mismatch(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> str:
    return next(
        f"{a!r} instead of {b!r}"
        for a, b in zip(actual.to_pylist(), expected.to_pylist())
        if a != b
    )
