"""Ad platform feed jobs: unify channels, publish a shared view, upsert restatements and track changes."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mediatally.operators.aggregate import sum_by
from mediatally.operators.changes import bucket_digests, diff_by_key
from mediatally.operators.feeds import (
    AD_DAY_KEYS,
    Feed,
    FeedMapping,
    campaign_spend,
    conform_all,
    latest_fetches,
    aggregate_feeds,
    build_unified_sql,
)
from mediatally.operators.rows import all_not_null
from mediatally.session import materialize, run_concurrently
from mediatally.sources.catalog import (
    CatalogTable,
    create_database,
    quote_table_name,
    create_catalog_view,
)
from mediatally.sources.reports import Report
from mediatally.sources.stored import VersionedTable, stage
from mediatally.sources.tables import register_temp_view, read_source


def unify_feeds(
    spark: SparkSession,
    sources: Mapping[str, FeedMapping],
    condition: Column,
    output_folder: str,
) -> Report:
    """Conform the sources to a common schema, filter them, and write ``detail`` and daily ``campaign_spend``."""
    conformed_df = conform_all(
        [(read_source(spark, source), mapping) for source, mapping in sources.items()]
    )
    report = Report.start(spark, output_folder, "channels")
    detail_df = report.write("detail", aggregate_feeds(conformed_df.filter(condition)))
    report.write("campaign_spend", campaign_spend(detail_df))
    return report.finish()


class ChannelCatalog:
    """Manages raw feeds as catalog tables, with a unified view available to all sessions.

    The view is not materialized, so it reflects later loads without being republished. A session that has already
    read it must use ``refresh_and_read`` or run ``REFRESH TABLE`` to see the new data.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        folder: str,
        mappings: Mapping[str, FeedMapping],
    ) -> None:
        create_database(spark, database, folder)
        self.tables = {
            name: CatalogTable(spark, f"{database}.{name}", f"{folder}/{name}")
            for name in mappings
        }
        self._spark = spark
        self._database = database
        self._mappings = mappings

    def start(self, feeds: Mapping[str, DataFrame]) -> None:
        """Create or replace each named table as an empty table with its feed's schema."""
        run_concurrently(
            self._spark,
            [
                partial(self.tables[name].replace, df.limit(0))
                for name, df in feeds.items()
            ],
        )

    def load(self, feeds: Mapping[str, DataFrame]) -> None:
        """Append rows to the named tables as is, including duplicates and restatements."""
        run_concurrently(
            self._spark,
            [partial(self.tables[name].append, df) for name, df in feeds.items()],
        )

    def publish(self, view: str, condition: str = "true") -> str:
        """Create or replace the unified view, filtered by a SQL condition, and return its qualified name."""
        feeds = {
            quote_table_name(table.name): (table.read(), self._mappings[name])
            for name, table in self.tables.items()
        }
        create_catalog_view(
            self._spark, f"{self._database}.{view}", build_unified_sql(feeds, condition)
        )
        return f"{self._database}.{view}"


class RestatedFeeds:
    """Maintains one row per feed, day and ad by upserting the latest fetch.

    Precedence depends on ``fetched_at`` rather than merge order, so batches can be replayed or merged in any order.
    """

    def __init__(
        self, spark: SparkSession, folder: str, measures: Sequence[str]
    ) -> None:
        self.table = VersionedTable(spark, f"{folder}/ad_days", "report_date")
        self.keyless = VersionedTable(spark, f"{folder}/keyless", "fetched_on")
        """Distinct rows quarantined because their date or ad key is null."""
        self._measures = measures

    def merge(self, feeds: Sequence[Feed]) -> None:
        """Upsert a batch of complete fetches, dropping exact duplicates and rewriting only the affected weeks."""
        self.table.merge(self._sum_fetches(feeds), latest_fetches)

    def merge_by_month(self, feeds: Sequence[Feed]) -> None:
        """Backfill a long history with one merge per calendar month of ``fetched_at``."""
        fetches_df = self._sum_fetches(feeds)
        fetch_month = F.trunc(F.col("fetched_at").cast("date"), "month")
        month_starts = sorted(
            row[0] for row in fetches_df.select(fetch_month).distinct().collect()
        )
        for batch_df in [
            fetches_df.filter(fetch_month == month_start)
            for month_start in month_starts
        ] or [fetches_df]:
            self.table.merge(batch_df, latest_fetches)

    def _sum_fetches(self, feeds: Sequence[Feed]) -> DataFrame:
        """Quarantine rows with null keys and aggregate the rest by key and fetch time."""
        deduped_df = conform_all(
            [(df.distinct(), mapping) for df, mapping in feeds], keep=["fetched_at"]
        )
        fetches_df = sum_by(
            deduped_df.filter(all_not_null(AD_DAY_KEYS)),
            [*AD_DAY_KEYS, "fetched_at"],
            self._measures,
        )
        null_key_df = deduped_df.filter(~all_not_null(AD_DAY_KEYS)).withColumn(
            "fetched_on", F.col("fetched_at").cast("date")
        )
        tasks = [
            lambda: materialize(fetches_df),
            lambda: self.keyless.merge(null_key_df, lambda df: df.distinct()),
        ]
        return run_concurrently(self.table.spark, tasks)[0]


class TrackedView:
    """Tracks changes to a named view by diffing it against a persisted snapshot."""

    def __init__(
        self, spark: SparkSession, name: str, keys: Sequence[str], snapshot_path: str
    ) -> None:
        self._name = name
        self._keys = keys
        self._snapshot = VersionedTable(spark, snapshot_path)
        self._digest_path = f"{snapshot_path}/digests"

    def publish(self, df: DataFrame) -> None:
        """Create or replace the temporary view."""
        register_temp_view(df, self._name)

    def take_snapshot(self) -> None:
        """Persist the view's current contents as the snapshot."""
        self._snapshot.replace(self._snapshot.spark.table(self._name))

    def changes(self) -> DataFrame:
        """Return the deletes and inserts between the last snapshot and the view's current contents.

        Digests are computed once per snapshot and reused in later comparisons.
        """
        spark = self._snapshot.spark
        snapshot_df = self._snapshot.read()
        path = f"{self._digest_path}/{self._snapshot.version}"
        compute_digests = partial(bucket_digests, snapshot_df, self._keys)
        tasks = [
            partial(stage, spark, path, compute_digests),
            partial(materialize, spark.table(self._name)),
        ]
        digests_df, current_df = run_concurrently(spark, tasks)
        return diff_by_key(
            snapshot_df, current_df, self._keys, earlier_digests=digests_df
        )
