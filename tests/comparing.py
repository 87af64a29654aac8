"""Helpers for comparing a job's output with expected rows."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from acclaim.sources.tables import SCHEMAS


def run_duckdb_query(sql: str, input_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `input_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if (path := Path(input_dir, f"{name}.parquet")).exists():
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order.

    Floating-point columns are compared with a tolerance. Rows are sorted by the other non-nested columns.
    """
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    exact_cols = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in exact_cols
        if not pa.types.is_nested(actual[name].type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if not pa.types.is_nested(actual[name].type):
            assert actual[name].type == expected[name].type, name
        if name in exact_cols:
            pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
            assert [pair for pair in pairs if pair[0] != pair[1]][:3] == [], name
        else:
            assert actual[name].is_null() == expected[name].is_null(), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-12, err_msg=name
            )
