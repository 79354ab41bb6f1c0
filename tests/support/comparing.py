"""Helpers for comparing Spark results with DuckDB results computed from the same tables."""

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kerbflow.schemas import TABLE_SCHEMAS
from kerbflow.sql_specs import build_spec_sql


def run_sql(data_dir: str, query: str, *spec_names: str) -> pa.Table:
    """Run a DuckDB query over ``data_dir``, with the named SQL specs registered as views."""
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        for name in spec_names:
            conn.sql(build_spec_sql(name)).create_view(name)
        return conn.sql(query).to_arrow_table()


def run_reference_query(data_dir: str, spec_name: str) -> pa.Table:
    """Run the named SQL spec in DuckDB and return its result."""
    return run_sql(data_dir, build_spec_sql(spec_name))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls last and timestamps in UTC."""
    table = _to_sorted_table(result)
    return list(zip(*[column.to_pylist() for column in table.columns]))


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding."""
    actual, expected = _to_sorted_table(actual), _to_sorted_table(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows in place of {len(expected)}"
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{name} has other nulls"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                i for i in range(len(actual_col)) if actual_col[i] != expected_col[i]
            )
            mismatched_rows = [
                table.slice(mismatch_index, 1).to_pylist()
                for table in (actual, expected)
            ]
            raise AssertionError("Got {}\nin place of {}".format(*mismatched_rows))


def _to_sorted_table(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    utc_timestamp_type = pa.timestamp("us", "UTC")
    schema = pa.schema(
        (
            field.name,
            utc_timestamp_type if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    )
    sort_fields = sorted(schema, key=lambda field: pa.types.is_floating(field.type))
    return table.cast(schema).sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )
