"""Queries that conform the two ad platform feeds to a common schema."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediatally.facts import FactSpec
from mediatally.functions.dates import utc_literal
from mediatally.operators.aggregate import sum_by, build_sum_exprs
from mediatally.operators.feeds import (
    is_international,
    is_international_sql,
    campaign_spend,
    conform_all,
)
from mediatally.operators.freshness import series_health
from mediatally.operators.rows import split_rows, stack
from mediatally.plans.channels import (
    ChannelCatalog,
    RestatedFeeds,
    TrackedView,
    unify_feeds,
)
from mediatally.queries.agency import (
    BUSINESS_LINE,
    DATABASE,
    FEED_MAPPINGS,
    HOME_COUNTRY,
    VIDEO_MEASURES,
    load_feeds,
)
from mediatally.session import new_scratch_path
from mediatally.sources.catalog import refresh_and_read
from mediatally.sources.tables import register_temp_view, read_table

MID_JANUARY_CUTOFF = dt.datetime(2025, 1, 15)


def unify_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Run the channel job on one business line's international rows and return the detail table with CTR."""
    sources = {f"raw_{table}": mapping for table, mapping in FEED_MAPPINGS.items()}
    for view_name, table in zip(sources, FEED_MAPPINGS):
        register_temp_view(read_table(spark, folder, table), view_name)
    report = unify_feeds(
        spark,
        sources,
        is_international(BUSINESS_LINE, HOME_COUNTRY),
        new_scratch_path(spark, "channels"),
    )
    return report.read("detail")


def publish_channel_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Load both feeds into catalog tables in two batches, publishing a unified view after the first.

    Returns per-campaign totals after each load, read by a separate session that knows only the view name.
    """
    output_dir = new_scratch_path(spark, "channel_catalog")
    before_cutoff = F.col("fetched_at") < utc_literal(MID_JANUARY_CUTOFF)
    batches_by_feed = {
        name: split_rows(read_table(spark, folder, name), before_cutoff)
        for name in FEED_MAPPINGS
    }
    first_batch, second_batch = (
        {name: batches[i] for name, batches in batches_by_feed.items()} for i in (0, 1)
    )
    catalog = ChannelCatalog(spark, DATABASE, output_dir, FEED_MAPPINGS)
    reader_session = spark.newSession()

    def snapshot_campaign_totals(load_number: int) -> DataFrame:
        view_df = refresh_and_read(reader_session, view_name)
        path = f"{output_dir}/seen_after_load_{load_number}"
        by_campaign = view_df.groupBy(
            F.lit(load_number).alias("load_number"),
            "platform",
            "country",
            "campaign_name",
        )
        coverage_exprs = F.count("*").alias("view_rows"), F.max("report_date").alias(
            "max_date"
        )
        by_campaign.agg(
            *coverage_exprs,
            *build_sum_exprs(view_df, ["impressions", "clicks", "net_spend"]),
        ).write.parquet(path)
        return spark.read.parquet(path)

    catalog.start(first_batch)
    catalog.load(first_batch)
    view_name = catalog.publish(
        "unified_channels", is_international_sql(BUSINESS_LINE, HOME_COUNTRY)
    )
    first_snapshot_df = snapshot_campaign_totals(1)
    catalog.load(second_batch)
    return stack([first_snapshot_df, snapshot_campaign_totals(2)])


def channel_campaign_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Sum one business line's daily international spend by country and campaign across both platforms."""
    return campaign_spend(
        conform_feeds(spark, folder).filter(
            is_international(BUSINESS_LINE, HOME_COUNTRY)
        )
    )


def conform_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Return all rows of both feeds, conformed to the common column names and types."""
    return conform_all(load_feeds(spark, folder))


def channel_view_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row-level changes to a published network feed summary since its mid-January snapshot."""
    feed_df = read_table(spark, folder, "network_feed")
    keys = ["startdate", "country", "campaign_groupname"]
    before_cutoff_df = feed_df.filter(
        F.col("fetched_at") < utc_literal(MID_JANUARY_CUTOFF)
    )
    view = TrackedView(
        spark, "network_summary", keys, new_scratch_path(spark, "network_summary")
    )
    view.publish(sum_by(before_cutoff_df, keys, ["impressions", "clicks"]))
    view.take_snapshot()
    view.publish(sum_by(feed_df, keys, ["impressions", "clicks"]))
    return view.changes()


def upsert_restated_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the fetched rows in monthly batches and return the stored table of daily metrics per ad."""
    restated_feeds = RestatedFeeds(
        spark,
        new_scratch_path(spark, "restated"),
        ["impressions", "clicks", "net_spend"],
    )
    restated_feeds.merge_by_month(load_feeds(spark, folder))
    return restated_feeds.table.read()


def unified_feed_health(spark: SparkSession, folder: str) -> DataFrame:
    """Report date coverage, lag and the number of invalid days per platform and campaign."""
    spec = FactSpec("report_date", ("platform", "campaign_name"), VIDEO_MEASURES)
    return series_health(conform_feeds(spark, folder), spec)
