"""Queries that clean and blend a campaign's ad performance and web analytics data."""

from pyspark.sql import DataFrame, SparkSession

from mediatally.operators import campaign
from mediatally.plans.campaign import (
    blend_tables,
    blend_workbooks,
    report_country_errors,
)
from mediatally.plans.delivery import compute_export_totals
from mediatally.plans.intake import land_files
from mediatally.queries.agency import load_dictionaries, load_attachments
from mediatally.session import materialize_all, new_scratch_path
from mediatally.sources.reports import Report
from mediatally.sources.stored import store
from mediatally.sources.tables import read_table, table_path


def campaign_blend_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the end-to-end campaign job on the two source tables and read back the blended table."""
    source_paths = table_path(folder, "ad_performance"), table_path(
        folder, "web_analytics"
    )
    return blend_tables(
        spark,
        *source_paths,
        load_dictionaries(spark, folder),
        new_scratch_path(spark, "campaign"),
    ).read("blend")


def campaign_workbooks_to_blend(spark: SparkSession, folder: str) -> DataFrame:
    """Run the end-to-end campaign job on the emailed campaign workbooks and read back the blended table."""
    output_folder = new_scratch_path(spark, "campaign")
    landing = land_files(
        load_attachments(spark, folder, "campaign_data", ".xlsx"), output_folder
    )
    return blend_workbooks(
        spark, landing, load_dictionaries(spark, folder), output_folder
    ).read("blend")


def blend_campaign(spark: SparkSession, folder: str) -> DataFrame:
    """Blend ad performance with web analytics, without staging or writing a report."""
    return campaign.blend(*materialize_all(*_load_clean_tables(spark, folder)))


def export_report_spreadsheets(spark: SparkSession, folder: str) -> DataFrame:
    """Export the blended and cleaned tables as workbooks and CSV, and return column totals read back from the exports."""
    ads, visits = materialize_all(*_load_clean_tables(spark, folder))
    blended = campaign.blend(ads, visits)
    sheets = {
        "Final Merged Data": blended,
        "Performance Data (Clean)": ads,
        "GA Data (Clean)": visits,
    }
    report = Report.start(
        spark, new_scratch_path(spark, "campaign"), "campaign"
    ).write_all(sheets)
    return compute_export_totals(report.export(rows_per_workbook=5_000).finish())


def clean_web_analytics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned site visits. Rows with unparseable dates are written to a separate location."""
    raw_visits = read_table(spark, folder, "web_analytics")
    store(
        campaign.undated_visits(raw_visits), new_scratch_path(spark, "undated_visits")
    )
    return campaign.clean_web_analytics(raw_visits, load_dictionaries(spark, folder))


def clean_ad_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned ad performance data."""
    return campaign.clean_ad_performance(
        read_table(spark, folder, "ad_performance"), load_dictionaries(spark, folder)
    )


def decode_ad_names(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each distinct ad name into its attributes."""
    ad_names = (
        read_table(spark, folder, "ad_performance")
        .select("ad_name")
        .filter("ad_name IS NOT NULL")
        .distinct()
    )
    return campaign.decode_ad_names(ad_names, load_dictionaries(spark, folder))


def audit_country_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Report and return the countries whose supplied code does not match the dictionary, and log their count."""
    report = Report.start(spark, new_scratch_path(spark, "campaign"), "country_audit")
    errors = report_country_errors(
        report,
        read_table(spark, folder, "web_analytics"),
        load_dictionaries(spark, folder),
    )
    report.finish()
    return errors


def country_code_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Run the country code audit without writing a report."""
    return campaign.audit_country_codes(
        read_table(spark, folder, "web_analytics"), load_dictionaries(spark, folder)
    )


def blend_match_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the blend's match rate and how much join fan-out inflates impressions and sessions."""
    return campaign.audit_blend(*_load_clean_tables(spark, folder))


def creative_attribute_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute spend, click-through rate and return on spend by ad attribute."""
    return campaign.creative_attribute_kpis(clean_ad_performance(spark, folder))


def weekly_cost_per_session(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cost per session for each ad and week."""
    return campaign.weekly_cost_per_session(*_load_clean_tables(spark, folder))


def _load_clean_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    dictionaries = load_dictionaries(spark, folder)
    return (
        campaign.clean_ad_performance(
            read_table(spark, folder, "ad_performance"), dictionaries
        ),
        campaign.clean_web_analytics(
            read_table(spark, folder, "web_analytics"), dictionaries
        ),
    )
