"""Standalone examples of each read and write operation. Write examples read their output back and return it."""

import datetime as dt
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from mediatally.operators.aggregate import sum_by
from mediatally.operators.campaign import clean_ad_performance, clean_web_analytics
from mediatally.operators.mail import decode_attachments
from mediatally.operators.rows import all_not_null
from mediatally.plans.intake import land_files
from mediatally.queries.agency import (
    BASIC_FACTS,
    DATABASE,
    PLATFORM,
    RUN_DATE,
    ad_facts,
    catalog_table,
    load_dictionaries,
)
from mediatally.session import run_concurrently, new_scratch_path
from mediatally.sources import delimited
from mediatally.sources.catalog import Buckets, create_catalog_view
from mediatally.sources.facts import TableFacts
from mediatally.sources.reports import Report
from mediatally.sources.stored import stage
from mediatally.sources.tables import read_source, read_table, run_sql, table_path


def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read a full table by its catalog name."""
    table = catalog_table(spark, "raw_social_feed", table_path(folder, "social_feed"))
    table.adopt()
    return read_source(spark, table.name)


def scan_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Run a parameterized SQL query that sums one business line's spend by source and ad format."""
    query = """SELECT source, ad_format, count(*) AS row_count, sum(net_spend) AS net_spend
        FROM daily_delivery WHERE business_line = :line GROUP BY ALL"""
    return run_sql(
        spark, query, {"daily_delivery": ad_facts(spark, folder)}, line="GCA"
    )


def create_view(spark: SparkSession, folder: str) -> DataFrame:
    """Create a summary view in the catalog, visible to all sessions, and read it by name."""
    facts_table = catalog_table(spark, "ad_facts", table_path(folder, "ad_facts"))
    view_name = f"{DATABASE}.clicks_by_line"
    facts_table.adopt()
    create_catalog_view(
        spark,
        view_name,
        f"SELECT business_line, source, sum(clicks) AS clicks FROM {facts_table.name} GROUP BY ALL",
    )
    return read_source(spark, view_name)


def extract_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract facts for an explicit date range, which overrides the trailing window."""
    source = TableFacts(
        table_path(folder, "ad_facts"),
        first=dt.date(2024, 11, 1),
        last=dt.date(2025, 1, 15),
    )
    return source.extract(spark, BASIC_FACTS.by(*PLATFORM), RUN_DATE).facts


def stage_table(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the web analytics table and return the staged copy."""
    return stage(
        spark,
        new_scratch_path(spark, "staging"),
        lambda: read_table(spark, folder, "web_analytics"),
    )


def staged_ad_days(spark: SparkSession, folder: str) -> DataFrame:
    """Join spend and site visits per ad and day, using cleaned tables staged with identical bucketing.

    Bucketing lets both aggregations and the join run without a shuffle, here and in later jobs on the staged tables.
    """
    join_keys = ["report_date", "ad_name"]
    dictionaries = load_dictionaries(spark, folder)
    ads_df = read_table(spark, folder, "ad_performance")
    visits_df = read_table(spark, folder, "web_analytics")
    buckets = Buckets.sized_for(join_keys, ads_df, visits_df)

    def stage_and_aggregate(
        table_name: str, clean_fn: Callable[[], DataFrame], measures: list[str]
    ) -> DataFrame:
        table = catalog_table(
            spark, table_name, new_scratch_path(spark, table_name), buckets
        )
        return sum_by(
            table.stage(
                lambda: clean_fn().filter(all_not_null(join_keys)), refresh=True
            ),
            join_keys,
            measures,
        )

    staging_actions = [
        partial(
            stage_and_aggregate,
            "clean_performance",
            partial(clean_ad_performance, ads_df, dictionaries),
            ["mediabudget", "clicks"],
        ),
        partial(
            stage_and_aggregate,
            "clean_web",
            partial(clean_web_analytics, visits_df, dictionaries),
            ["sessions", "turnover"],
        ),
    ]
    spend_df, sessions_df = run_concurrently(spark, staging_actions)
    return spend_df.join(sessions_df, join_keys, "full")


def write_delimited(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ad performance table as semicolon-delimited text without a header, then read it back."""
    df = read_table(spark, folder, "ad_performance")
    path = new_scratch_path(spark, "performance_csv")
    delimited.write_delimited(df, path, separator=";", header=False)
    return delimited.read_delimited(spark, path, df.schema, separator=";", header=False)


def write_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write a report of daily totals with one table per dimension and return its table listing."""
    facts_df = ad_facts(spark, folder)
    tables = {
        f"by_{dimension}": sum_by(
            facts_df, ["report_date", dimension], BASIC_FACTS.measures.names
        )
        for dimension in PLATFORM
    }
    return (
        Report.start(spark, new_scratch_path(spark, "reports"), "daily_sums")
        .write_all(tables)
        .finish()
        .contents()
    )


def write_blobs(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the mail attachments and save each one as a separate file."""
    files_df = decode_attachments(
        read_table(spark, folder, "mail_attachments").filter(
            "content_bytes IS NOT NULL"
        )
    )
    return land_files(files_df, new_scratch_path(spark, "attachments")).saved
