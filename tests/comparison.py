"""Helpers for running a job's reference SQL in DuckDB and comparing results row by row."""

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickyield.schemas import SOURCES


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the source tables in ``data_dir``."""
    with duckdb.connect(
        config={"memory_limit": "3GB", "temp_directory": ""}
    ) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SOURCES:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(sql))


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, absolute: float = 0.0
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Floats are compared with a relative tolerance of 1e-9 and an absolute tolerance of ``absolute``.
    """
    left = _to_sorted_table(actual)
    right = _to_sorted_table(expected)
    assert [(field.name, field.type) for field in left.schema] == [
        (field.name, field.type) for field in right.schema
    ]
    assert (
        left.num_rows == right.num_rows
    ), f"{left.num_rows} rows instead of {right.num_rows}"
    for name in left.column_names:
        left_col, right_col = left[name], right[name]
        if pa.types.is_floating(left_col.type):
            assert left_col.is_null().equals(
                right_col.is_null()
            ), f"{name} is null on other rows"
            np.testing.assert_allclose(
                left_col.to_numpy(),
                right_col.to_numpy(),
                rtol=1e-9,
                atol=absolute,
                err_msg=name,
            )
        elif not left_col.equals(right_col):
            row = next(
                index
                for index in range(len(left_col))
                if left_col[index] != right_col[index]
            )
            raise AssertionError(
                f"{name}: {left.slice(row, 1).to_pylist()} != {right.slice(row, 1).to_pylist()}"
            )


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    utc_fields = [
        (f.name, pa.timestamp("us", "UTC") if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.cast(pa.schema(utc_fields)).sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )
