"""Helpers for comparing result tables regardless of row order."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view of the same name."""
    with duckdb.connect() as connection:
        # Parquet statistics exclude NaN, so DuckDB's optimizer would wrongly infer that the data has no NaNs.
        connection.execute("SET disabled_optimizers = 'statistics_propagation'")
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')"
            )
        return connection.sql(sql).to_arrow_table()


def _sort_canonically(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-10,
) -> None:
    """Assert that column names, types, nulls and values match, allowing floating-point error up to ``tolerance``."""
    actual = _sort_canonically(actual)
    expected = _sort_canonically(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                rtol=tolerance,
                atol=tolerance,
                err_msg=name,
            )
        else:
            assert actual[name].equals(expected[name]), name
