"""Access tables by name, from a directory of Parquet datasets, the catalog, or caller-supplied SQL."""

from collections.abc import Mapping
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_NOT_FOUND_ERRORS = ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND")


def read_source(spark: SparkSession, source: str) -> DataFrame:
    """Read ``source`` as a Parquet path if it contains a ``/``, otherwise as a catalog table or view."""
    try:
        return spark.read.parquet(source) if "/" in source else spark.table(source)
    except AnalysisException as error:
        if error.getCondition() in _NOT_FOUND_ERRORS:
            raise FileNotFoundError(f"the source {source} does not exist") from error
        raise


def table_path(base_dir: str, name: str) -> str:
    """Return the path of the named table under ``base_dir``."""
    return f"{base_dir}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the named table from ``base_dir``."""
    return read_source(spark, table_path(base_dir, name))


def register_temp_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace a session-scoped temp view and return it as a DataFrame."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def run_sql(
    spark: SparkSession, statement: str, tables: Mapping[str, DataFrame], **params: Any
) -> DataFrame:
    """Register the tables as temp views and run the statement, binding ``params`` to its ``:name`` markers."""
    for name, df in tables.items():
        register_temp_view(df, name)
    return spark.sql(statement, args=params)
