"""Queries that extract daily facts from tables and files, and incrementally refresh a stored extract."""

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediatally.facts import FactSpec
from mediatally.functions.dates import utc_literal
from mediatally.layouts import DELIVERY_EXPORT, PERFORMANCE_SHEET, Sheet
from mediatally.operators.mail import decode_attachments
from mediatally.plans import intake
from mediatally.plans.exploration import export_sorted_metrics
from mediatally.plans.reload import reload_window
from mediatally.queries.agency import (
    BASIC_FACTS,
    BASIC_MEASURES,
    CAMPAIGN,
    FACTS,
    PLATFORM,
    RUN_DATE,
    ad_facts,
    drop_folder,
    load_attachments,
)
from mediatally.session import new_scratch_path
from mediatally.sources.facts import CsvFacts, TableFacts
from mediatally.sources.stored import store
from mediatally.sources.tables import read_table, run_sql, table_path

_FORMAT_EXTRACT = """
    SELECT report_date, source, country, channel, platform, ad_format, objective,
        sum(net_spend) AS net_spend, sum(impressions) AS impressions, sum(clicks) AS clicks,
        sum(conversions) AS conversions, sum(video_starts) AS video_starts, sum(video_25) AS video_25,
        sum(video_50) AS video_50, sum(video_75) AS video_75, sum(video_100) AS video_100
    FROM daily_delivery
    WHERE report_date BETWEEN :first_day AND :last_day
    GROUP BY ALL
"""


def extract_trailing_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract facts for the 90 days before the run date, aggregated by date and all dimensions."""
    return (
        TableFacts(table_path(folder, "ad_facts"), days=90)
        .extract(spark, FACTS, RUN_DATE)
        .facts
    )


def extract_facts_by_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Extract December's facts by ad format and objective, using a SQL query with typed date parameters."""
    tables = {"daily_delivery": ad_facts(spark, folder)}
    return run_sql(
        spark,
        _FORMAT_EXTRACT,
        tables,
        first_day=dt.date(2024, 12, 1),
        last_day=dt.date(2024, 12, 31),
    )


def load_csv_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Land the emailed delivery exports and aggregate them into daily facts, quarantining rejected files and rows."""
    output_dir = new_scratch_path(spark, "delivery")
    landing = intake.land_files(
        load_attachments(spark, folder, "delivery", ".csv"), output_dir
    )
    extract = CsvFacts(landing.folder, DELIVERY_EXPORT).extract(
        spark, BASIC_FACTS.by("source", *CAMPAIGN), RUN_DATE
    )
    store(extract.also_set_aside(landing.unusable).set_aside, f"{output_dir}/set_aside")
    return extract.facts


def load_mixed_fact_files(spark: SparkSession, folder: str) -> DataFrame:
    """Land all emailed files in one folder and aggregate the CSV exports and workbooks into daily facts per platform.

    Rows are counted per file format. Unrecognised files and invalid rows are quarantined with a rejection reason.
    """
    output_dir = new_scratch_path(spark, "drop_folder")
    measures = replace(BASIC_MEASURES, custom=("csv_rows", "workbook_rows"))
    spec = FactSpec("report_date", ("country", "platform"), measures)
    extract = drop_folder(spark, folder, output_dir).extract(spark, spec, RUN_DATE)
    store(extract.set_aside, f"{output_dir}/set_aside")
    return extract.facts


def ingest_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Read seven selected columns from the performance sheet of each emailed workbook."""
    selected_columns = (
        "report_date",
        "market",
        "ad_name",
        "static_video",
        "impressions",
        "mediabudget",
        "watched_50",
    )
    sheet = Sheet(
        [field for field in PERFORMANCE_SHEET.layout if field.name in selected_columns],
        PERFORMANCE_SHEET.name,
    )
    attachments_df = read_table(spark, folder, "mail_attachments")
    workbooks_df = decode_attachments(
        attachments_df.filter(F.col("file_name").rlike(r"(?i)\.xlsx\z"))
    )
    output_dir = new_scratch_path(spark, "workbooks")
    (performance_df,), skipped_df = intake.ingest_workbooks(
        spark, workbooks_df, [sheet], output_dir
    )
    store(skipped_df, f"{output_dir}/skipped")
    return performance_df.drop("message_id", "file_name")


def trailing_window_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Run three weekly reloads of a trailing 30-day window and return the stored extract.

    Each reload includes only rows loaded before noon UTC on its run date.
    """
    facts_df = ad_facts(spark, folder)
    path = new_scratch_path(spark, "daily_extract")
    for weeks_ago in (2, 1, 0):
        run_date = RUN_DATE - dt.timedelta(weeks=weeks_ago)
        available_df = facts_df.filter(
            F.col("loaded_at") < utc_literal(dt.datetime.combine(run_date, dt.time(12)))
        )
        table = reload_window(
            available_df, BASIC_FACTS.by("source", *PLATFORM), run_date, 30, path
        )
    return table.read()


def sorted_fact_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export daily campaign spend, impressions and clicks in long format, sorted and numbered in report order."""
    report = export_sorted_metrics(
        ad_facts(spark, folder),
        BASIC_FACTS.by(*CAMPAIGN),
        new_scratch_path(spark, "export"),
    )
    return report.read("metrics")
