"""Helpers for comparing Spark results with DuckDB queries over the same Parquet tables."""

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run `sql` in DuckDB, with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding errors."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
        for index, (actual_value, expected_value) in enumerate(pairs):
            assert _values_match(actual_value, expected_value), (
                f"{name}: {actual.slice(index, 1).to_pylist()} "
                f"is not {expected.slice(index, 1).to_pylist()}"
            )


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that `result_df` matches the result of `sql` over the tables in `data_dir`."""
    assert_same_table(result_df.toArrow(), run_sql(data_dir, sql))


def assert_query_matches_sql(
    spark: SparkSession, query: Callable[..., DataFrame], sql: str, *data_dirs: str
) -> None:
    """Assert that `query` matches `sql` on each dataset, running concurrently to use idle cores."""

    def check_dataset(data_dir: str) -> None:
        try:
            assert_matches_sql(query(spark, data_dir), data_dir, sql)
        except Exception as error:
            error.add_note(f"on the tables in {data_dir}")
            raise

    with ThreadPoolExecutor(len(data_dirs)) as pool:
        list(pool.map(check_dataset, data_dirs))


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
