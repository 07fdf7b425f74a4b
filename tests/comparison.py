"""Helpers for comparing Spark results against reference SQL run in DuckDB."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from costline.queries.catalog import load_sql_definition


def get_expected_result(name: str, data_dir: str | Path) -> pa.Table:
    """Return the expected result of the named query for the tables in ``data_dir``."""
    return run_reference_sql(load_sql_definition(name), data_dir)


def run_reference_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(files)).create_view(table_path.stem)
        return connection.sql(statement).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first so that floating-point error cannot reorder rows."""
    columns = sorted(table.schema, key=lambda column: pa.types.is_floating(column.type))
    return table.sort_by([(column.name, "ascending") for column in columns])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point error."""
    actual, expected = (
        _sort_table(data.toArrow() if isinstance(data, DataFrame) else data)
        for data in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for column in actual.schema:
        actual_col = actual[column.name]
        expected_col = expected[column.name]
        if pa.types.is_floating(column.type):
            assert pc.is_null(actual_col).equals(
                pc.is_null(expected_col)
            ), f"nulls of {column.name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-12, atol=1e-9, err_msg=column.name
            )
        elif not actual_col.equals(expected_col):
            pairs = zip(actual_col.to_pylist(), expected_col.to_pylist(), strict=True)
            mismatches = [(left, right) for left, right in pairs if left != right]
            raise AssertionError(
                f"{column.name}: {len(mismatches)} differ, first {mismatches[0]}"
            )
