"""Test helpers for comparing results, injecting job failures, and querying the test tables with DuckDB."""

import atexit
import math
from functools import cache
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from mediatally.sources.storage import Folder


@cache
def database(folder):
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


atexit.register(database.cache_clear)


def fetch_sql_rows(folder, query):
    return database(folder).execute(query).fetchall()


def collect_rows(df):
    return list(zip(*(column.to_pylist() for column in _to_arrow_table(df).columns)))


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order. Doubles use a tolerance because summation order affects rounding."""
    actual, expected = (
        sorted(_to_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for found, wanted in zip(actual, expected):
        assert found == wanted or (
            len(found) == len(wanted) and all(map(_is_close, found, wanted))
        ), (found, wanted)


def assert_matches_sql(df, folder, query):
    table = _to_arrow_table(df)
    result = database(folder).execute(query)
    assert table.column_names == [column[0] for column in result.description]
    expected = result.fetchall()
    assert expected, "an empty result proves nothing"
    assert_same_rows(table, expected)


def evaluate(spark, column_fn, values, schema="x string"):
    """Apply a column function to each value or tuple of values and return the results in input order."""
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    df = spark.createDataFrame(rows, schema)
    return [row[0] for row in df.select(column_fn(*df.columns)).collect()]


def with_failing_task(df):
    """Return the DataFrame with a filter that raises an error when its last partition is processed."""
    last_partition_id = df.rdd.getNumPartitions() - 1
    return df.filter(
        f"assert_true(spark_partition_id() < {last_partition_id}, 'stopped midway') IS NULL"
    )


def fail_before_commit(commit_number):
    """Return a patch that fails the nth and all later table updates after the data is written, before the commit."""
    commit_counter = count(1)
    original_publish = Folder.publish_json

    def publish_or_fail(*args):
        if next(commit_counter) >= commit_number:
            raise InterruptedError
        original_publish(*args)

    return patch.object(Folder, "publish_json", publish_or_fail)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _to_arrow_table(data):
    return data.toArrow() if isinstance(data, DataFrame) else data


def _to_rows(rows):
    return (
        collect_rows(rows)
        if isinstance(rows, DataFrame | pa.Table)
        else [tuple(row) for row in rows]
    )


def _sort_key(row):
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        float(f"{round(value, 7):.7g}") for value in row if isinstance(value, float)
    ]


def _is_close(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
