"""Helpers for running queries on a folder of tables and comparing results in any row order."""

from collections import Counter

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from spokeflow.plans.catalog import get_all_queries, build_equivalent_sql
from spokeflow.schemas import TABLE_SCHEMAS
from spokeflow.sources.tables import read_table


class CachedQueryRunner:
    """Run queries against a folder of input tables, caching each Spark result."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._results: dict[str, pa.Table] = {}

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def raw(self, name: str) -> list[dict]:
        """Read an input table's rows without Spark."""
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    def result(self, query: str) -> pa.Table:
        if query not in self._results:
            self._results[query] = get_all_queries()[query](
                self.spark, self.folder
            ).toArrow()
        return self._results[query]

    def result_frame(self, query: str) -> pd.DataFrame:
        return sort_by_key(self.result(query).to_pandas())

    def sql(self, name: str) -> pa.Table:
        """Run a query's equivalent SQL, or a shared statement, in DuckDB."""
        with connect_duckdb(self.folder) as connection:
            return connection.sql(build_equivalent_sql(name)).to_arrow_table()

    def sql_frame(self, name: str) -> pd.DataFrame:
        return sort_by_key(self.sql(name).to_pandas())


def connect_duckdb(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect(config={"threads": 2})
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{tables_dir}/{name}.parquet").create_view(name)
    return connection


def assert_same_table(actual: pa.Table, expected: pa.Table, atol: float = 1e-9) -> None:
    """Assert that column names, types and rows match, comparing floats within a tolerance."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_cols = [f.name for f in actual.schema if pa.types.is_floating(f.type)]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_cols.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_cols:
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"nulls of {name}"
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-9, atol, err_msg=name
            )
        else:
            pairs = zip(
                actual[name].to_pylist(), expected[name].to_pylist(), strict=True
            )
            assert not [pair for pair in pairs if pair[0] != pair[1]][:5], name


def sort_by_key(df: pd.DataFrame) -> pd.DataFrame:
    """Sort prepared rides by the key columns that are present."""
    key_cols = [
        name
        for name in ("ride_id", "station_row", "start_row", "end_row")
        if name in df
    ]
    return df.sort_values(key_cols, ignore_index=True)


def to_row_multiset(table: pa.Table | DataFrame) -> Counter:
    """Return a table's rows as a multiset."""
    arrow_table = table if isinstance(table, pa.Table) else table.toArrow()
    return Counter(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    )
