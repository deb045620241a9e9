"""Helpers for comparing a job's output with the result of its reference SQL query."""

import duckdb
import numpy as np
import pyarrow as pa

from txlake.sources.tables import SCHEMAS


def open_duckdb_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    return connection


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    fields = [
        (f.name, pa.timestamp("us", "UTC") if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    table = table.cast(pa.schema(fields))
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same schema and rows, ignoring row order and comparing floats approximately."""
    actual = _sort_for_comparison(actual)
    expected = _sort_for_comparison(expected)
    assert actual.schema == expected.schema, f"{actual.schema}\n!=\n{expected.schema}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for field in actual.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-12,
                equal_nan=True,
            )
            matches &= (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        elif actual_col.equals(expected_col):
            continue
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ]
            )
        diff_indices = np.flatnonzero(~matches)[:2]
        assert (
            matches.all()
        ), f"{field.name}: {actual.take(diff_indices).to_pylist()} != {expected.take(diff_indices).to_pylist()}"
