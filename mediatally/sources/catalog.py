"""Catalog tables and views that other sessions can access by name.

Spark's built-in catalog is shared by all sessions of an application and needs no server; with a metastore, entries
outlive the application. Tables are external: the caller chooses their location, and dropping one never deletes data.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from mediatally.schema import SchemaError, literal, quote_names
from mediatally.session import input_bytes, num_tasks_for_bytes


@dataclass(frozen=True)
class Buckets:
    """Hash bucketing spec that lets later aggregations and joins on the bucket keys avoid a shuffle.

    Each bucket is read by one task, so choose keys with little skew, such as campaign and day together. Tables that
    are joined should use the same bucket count.
    """

    keys: Sequence[str]
    count: int

    @classmethod
    def sized_for(cls, keys: Sequence[str], *dfs: DataFrame) -> "Buckets":
        """Return a spec with one bucket per task needed for the largest input, capped at Spark's bucket limit."""
        spark = dfs[0].sparkSession
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        return cls(
            keys,
            min(num_tasks_for_bytes(spark, max(map(input_bytes, dfs))), max_buckets),
        )


@dataclass(frozen=True)
class CatalogTable:
    """An external Parquet table under ``folder``, named like ``database.table``. Supports one writer at a time."""

    spark: SparkSession
    name: str
    folder: str
    buckets: Buckets | None = None

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(quote_table_name(self.name))

    def read(self) -> DataFrame:
        """Refresh the table and return its current rows."""
        return refresh_and_read(self.spark, self.name)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table by writing to a new versioned folder and swapping it in once the write completes."""
        self._require_external()
        version = uuid.uuid4().hex[:12]
        writer = self._arranged(df).write
        staging_table = quote_table_name(f"{self.name}_{version}")
        if self.buckets:
            writer = writer.bucketBy(self.buckets.count, *self.buckets.keys).sortBy(
                *self.buckets.keys
            )
        writer.saveAsTable(
            staging_table, "parquet", path=f"{self.folder}/version-{version}"
        )
        self.forget()
        self.spark.sql(
            f"ALTER TABLE {staging_table} RENAME TO {quote_table_name(self.name)}"
        )

    def adopt(self) -> None:
        """Register the folder's existing Parquet files as the table, without copying them."""
        self.forget()
        self.spark.catalog.createTable(
            quote_table_name(self.name), self.folder, "parquet"
        )

    def append(self, df: DataFrame) -> None:
        """Append rows that match the table's schema, in any column order. Existing data is not moved or rewritten."""
        target_df = self.spark.table(quote_table_name(self.name))
        if sorted(df.dtypes) != sorted(target_df.dtypes):
            raise SchemaError(
                f"rows of {df.schema.simpleString()} do not fit the table {self.name}"
            )
        self._arranged(df.select(*quote_names(target_df.columns))).write.insertInto(
            quote_table_name(self.name)
        )

    def stage(self, load: Callable[[], DataFrame], refresh: bool = False) -> DataFrame:
        """Materialize an expensive source on first use or on ``refresh``, then read the stored copy."""
        if refresh or not self.exists():
            self.replace(load())
        return self.read()

    def forget(self) -> None:
        """Drop the table from the catalog, keeping its data files."""
        self._require_external()
        self.spark.sql(f"DROP TABLE IF EXISTS {quote_table_name(self.name)}")

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Repartition to one task per bucket; otherwise every task would write a file to every bucket."""
        return (
            df.repartition(self.buckets.count, *quote_names(self.buckets.keys))
            if self.buckets
            else df
        )

    def _require_external(self) -> None:
        if (
            self.exists()
            and self.spark.catalog.getTable(quote_table_name(self.name)).tableType
            != "EXTERNAL"
        ):
            raise ValueError(
                f"{self.name} is a view or a managed table, whose content would be lost with its name"
            )


def quote_table_name(name: str) -> str:
    """Quote each part of a name such as ``database.table`` as a SQL identifier."""
    return ".".join(quote_names(name.split(".")))


def create_database(spark: SparkSession, name: str, folder: str) -> None:
    """Create a database located in ``folder`` if it does not already exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_table_name(name)} LOCATION {literal(folder)}"
    )


def create_catalog_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a view over catalog tables, visible to all sessions. The query runs on every read."""
    spark.sql(f"CREATE OR REPLACE VIEW {quote_table_name(name)} AS {query}")


def refresh_and_read(spark: SparkSession, name: str) -> DataFrame:
    """Refresh and read a table or view. Otherwise the session's cached file listing hides files added by others."""
    # Refreshing a view re-lists its tables' folders, but would miss a table whose location has changed.
    spark._jsparkSession.sessionState().catalog().invalidateAllCachedTables()
    spark.catalog.refreshTable(quote_table_name(name))
    return spark.table(quote_table_name(name))
