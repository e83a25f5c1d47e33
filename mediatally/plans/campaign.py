"""Campaign job: stage, clean and blend ad performance with web analytics."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediatally.layouts import (
    AD_KEYS,
    AD_MEASURES,
    PERFORMANCE_SHEET,
    WEB_COLUMNS,
    WEB_SHEET,
)
from mediatally.operators.campaign import (
    DEFAULT_RULES,
    CampaignRules,
    audit_country_codes,
    blend,
    clean_ad_performance,
    clean_web_analytics,
    undated_visits,
)
from mediatally.operators.lookup import Dictionaries
from mediatally.operators.rows import stack
from mediatally.plans.intake import LandingZone, ingest_workbooks
from mediatally.schema import require_columns
from mediatally.session import run_concurrently
from mediatally.sources.delimited import write_delimited
from mediatally.sources.facts import DelimitedFacts
from mediatally.sources.reports import Report
from mediatally.sources.stored import stage
from mediatally.sources.tables import read_source

_log = logging.getLogger(__name__)


def blend_tables(
    spark: SparkSession,
    ad_source: str,
    web_source: str,
    dictionaries: Dictionaries,
    output_folder: str,
    rules: CampaignRules = DEFAULT_RULES,
    refresh: bool = False,
) -> Report:
    """Blend the ad and web sources, each a Parquet path or table name. Both are staged on first use or on refresh."""

    def stage_source(name: str, source: str, columns: tuple[str, ...]) -> DataFrame:
        def load() -> DataFrame:
            df = read_source(spark, source)
            require_columns(df, columns, f"the source {source}")
            return df.select(*columns)

        return stage(spark, f"{output_folder}/staging/{name}", load, refresh)

    load_tasks = [
        lambda: stage_source("ad_performance", ad_source, AD_KEYS + AD_MEASURES),
        lambda: stage_source("web_analytics", web_source, WEB_COLUMNS),
    ]
    ads, visits = run_concurrently(spark, load_tasks)
    return _write_blend(
        Report.start(spark, output_folder, "campaign"), ads, visits, dictionaries, rules
    ).finish()


def blend_workbooks(
    spark: SparkSession,
    workbooks: LandingZone | DataFrame | str,
    dictionaries: Dictionaries,
    output_folder: str,
    rules: CampaignRules = DEFAULT_RULES,
    refresh: bool = False,
) -> Report:
    """Blend the ad and web sheets of all campaign workbooks, listing unusable files in ``skipped_workbooks``."""
    sheets = [PERFORMANCE_SHEET, WEB_SHEET]
    source, landing_failures = (
        (workbooks.folder, [workbooks.unusable])
        if isinstance(workbooks, LandingZone)
        else (workbooks, [])
    )
    (ads, visits), skipped_df = ingest_workbooks(
        spark, source, sheets, f"{output_folder}/staging", refresh
    )
    report = Report.start(spark, output_folder, "campaign")
    report.write("skipped_workbooks", stack([skipped_df, *landing_failures]))
    return _write_blend(report, ads, visits, dictionaries, rules).finish()


def report_country_errors(
    report: Report, raw_visits: DataFrame, dictionaries: Dictionaries
) -> DataFrame:
    """Write ``country_code_errors`` and log the error count."""
    errors_df = report.write(
        "country_code_errors", audit_country_codes(raw_visits, dictionaries)
    )
    _log.info(
        "%d distinct country code errors, listed in %s", errors_df.count(), report.path
    )
    return errors_df


def export_blend(
    blended_df: DataFrame, path: str, date_pattern: str = "dd/MM/yy"
) -> DelimitedFacts:
    """Write the blended data as CSV for spreadsheet users and return it as a source for data quality checks."""
    formatted_df = blended_df.withColumn(
        "report_date", F.date_format("report_date", date_pattern)
    )
    write_delimited(formatted_df, path)
    return DelimitedFacts(path, formatted_df.schema.toDDL(), date_pattern)


def _write_blend(
    report: Report,
    ads: DataFrame,
    visits: DataFrame,
    dictionaries: Dictionaries,
    rules: CampaignRules,
) -> Report:
    """Write ``clean_performance``, ``clean_web`` and the audit tables, then ``blend`` the persisted clean tables."""
    write_tasks = [
        lambda: report.write(
            "clean_performance", clean_ad_performance(ads, dictionaries, rules)
        ),
        lambda: report.write(
            "clean_web", clean_web_analytics(visits, dictionaries, rules)
        ),
        lambda: report.write("undated_web", undated_visits(visits)),
        lambda: report_country_errors(report, visits, dictionaries),
    ]
    clean_ads, clean_visits, *_ = run_concurrently(report.spark, write_tasks)
    report.write("blend", blend(clean_ads, clean_visits, rules.fold_case))
    return report
