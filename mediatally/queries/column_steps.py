"""Example queries that apply each column function used by the jobs in isolation, alongside its input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediatally.functions import dates, draws, media, numbers, text
from mediatally.operators.campaign import DEFAULT_RULES
from mediatally.operators.feeds import click_rate_percent
from mediatally.operators.profiling import NULL_LABEL
from mediatally.queries.agency import (
    ALL_MEASURES,
    RUN_DATE,
    VIDEO_STEPS,
    ad_facts,
    load_dictionaries,
)
from mediatally.sources.tables import read_table


def parse_format_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Strictly parse each visit date, format it with a two-digit year, and parse the result back."""
    visits_df = _read_visits(spark, folder).select(
        "date_text", dates.parse_date("date_text", "yyyyMMdd").alias("report_date")
    )
    formatted_df = visits_df.withColumn(
        "short_text", F.date_format("report_date", "dd/MM/yy")
    )
    return formatted_df.withColumn(
        "read_again", dates.parse_date("short_text", "dd/MM/yy")
    )


def week_label(spark: SparkSession, folder: str) -> DataFrame:
    """Label each ad row's week using both the calendar year and the ISO year."""
    label_exprs = {
        "week": dates.week_label("report_date"),
        "iso_week": dates.week_label("report_date", iso_year=True),
    }
    return _read_ads(spark, folder).select("report_date").withColumns(label_exprs)


def last_week_end(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Saturday before each ad row's report date."""
    return _read_ads(spark, folder).select(
        "report_date", dates.previous_weekday("report_date", "Sat").alias("week_end")
    )


def flag_recent(spark: SparkSession, folder: str) -> DataFrame:
    """Flag ad rows dated no earlier than one week before the run date."""
    return _read_ads(spark, folder).select(
        "report_date", dates.flag_recent("report_date", RUN_DATE).alias("recent")
    )


def normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Strip trailing underscores from campaign names, title-case phases and lowercase ad names."""
    return _read_ads(spark, folder).select(
        text.strip_trailing("campaign_name", "_").alias("campaign_name"),
        text.title_case("phase").alias("phase"),
        F.lower("ad_name").alias("ad_name"),
    )


def recode_values(spark: SparkSession, folder: str) -> DataFrame:
    """Correct known invalid market codes in the ad rows."""
    return _read_ads(spark, folder).select(
        "market", text.recode("market", DEFAULT_RULES.market_fixes).alias("recoded")
    )


def split_once(spark: SparkSession, folder: str) -> DataFrame:
    """Split each visit's keyword on the first underscore."""
    split_exprs = {
        "prefix": text.substring_before("keyword", "_"),
        "ad_name": text.substring_after("keyword", "_"),
    }
    return _read_visits(spark, folder).select("keyword").withColumns(split_exprs)


def classify_substring(spark: SparkSession, folder: str) -> DataFrame:
    """Derive each visit's platform by substring matching on ``source_medium``."""
    platform = text.classify_substring("source_medium", DEFAULT_RULES.web_platforms)
    return _read_visits(spark, folder).select(
        "source_medium", platform.alias("platform")
    )


def map_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Map each ad row's target group to a label using the keyword dictionary."""
    target_groups_df = _read_ads(spark, folder).select("target_group")
    return load_dictionaries(spark, folder).map_keywords(
        target_groups_df, "target_group", {"label": "target_group"}
    )


def bucket_members(spark: SparkSession, folder: str) -> DataFrame:
    """Map each ad row's market to its country group."""
    return _read_ads(spark, folder).select(
        "market", DEFAULT_RULES.final_country().alias("final_country")
    )


def fill_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Fill nulls with a placeholder label, zero or a fallback column."""
    facts_df = ad_facts(spark, folder).fillna(
        {"audience": NULL_LABEL, "conversions": 0}
    )
    return facts_df.select(
        "audience",
        "conversions",
        F.coalesce("placement_name", "campaign_name").alias("placement_name"),
    )


def finite_or_null(spark: SparkSession, folder: str) -> DataFrame:
    """Replace NaN and infinite costs in the network feed with null."""
    feed_df = read_table(spark, folder, "network_feed")
    return feed_df.select(
        "startdate",
        "creativeid",
        numbers.finite_or_null("costinlocalcurrency").alias("cost"),
    )


def media_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute all eight media KPIs for each fact row."""
    kpi_exprs = media.media_kpis(ALL_MEASURES)
    return (
        ad_facts(spark, folder)
        .withColumns(kpi_exprs)
        .select("report_date", "placement_name", *kpi_exprs)
    )


def ratio_percent(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the click-through rate of each network feed row as a percentage."""
    return read_table(spark, folder, "network_feed").select(
        "impressions", "clicks", click_rate_percent()
    )


def validate_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Return each fact row's funnel metrics with any rule violations."""
    violations = media.funnel_rule_violations(ALL_MEASURES).alias("validation")
    return ad_facts(spark, folder).select(
        "impressions", "clicks", "conversions", *VIDEO_STEPS, violations
    )


def seeded_jitter(spark: SparkSession, folder: str) -> DataFrame:
    """Apply deterministic jitter of up to 20% to each plan's budget."""
    jittered_spend = draws.jitter("total_spend", 1, "budget", ["plan_id"], (0.8, 1.2))
    return read_table(spark, folder, "media_plans").select(
        "plan_id", "total_spend", jittered_spend.alias("varied_spend")
    )


def cap_score(spark: SparkSession, folder: str) -> DataFrame:
    """Replace base scores of 0.7 or higher with 0.69."""
    scores_df = read_table(spark, folder, "media_plans").select(
        "plan_id", F.inline("base_scores")
    )
    return scores_df.withColumn(
        "capped", numbers.cap_score("score", limit=0.7, replacement=0.69)
    )


def _read_ads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ad_performance")


def _read_visits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "web_analytics")
