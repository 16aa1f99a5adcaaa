"""Compare a Spark result with the result of an equivalent DuckDB SQL query."""

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gaugeflow.sources.datasets import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in an in-process DuckDB database, with each input table registered as a view."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that the schema and rows match, ignoring row order, and return the row count."""
    actual = _canonicalise(df.toArrow())
    expected = _canonicalise(run_sql(sql, data_dir))
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for name, data_type in zip(actual.schema.names, actual.schema.types, strict=True):
        if pa.types.is_floating(data_type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-9, 1e-12, err_msg=name
            )
        else:
            assert actual[name].equals(expected[name]), name
    return actual.num_rows


def _canonicalise(table: pa.Table) -> pa.Table:
    types = {
        field.name: (
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type
        )
        for field in table.schema
    }
    sort_columns = sorted(types, key=lambda name: pa.types.is_floating(types[name]))
    return table.cast(pa.schema(types)).sort_by(
        [(name, "ascending") for name in sort_columns]
    )
