"""Individual data quality checks and full QA reports on the daily facts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediatally.facts import FactSpec, Measures
from mediatally.layouts import DELIVERY_EXPORT, PERFORMANCE_SHEET
from mediatally.operators import (
    anomalies,
    baselines,
    freshness,
    periods,
    profiling,
    variation,
)
from mediatally.operators.aggregate import extract_facts
from mediatally.operators.levels import aggregate_by_bucket, aggregate_by_level
from mediatally.operators.rows import DateWindow
from mediatally.plans.campaign import export_blend
from mediatally.plans.intake import LandedFacts, land_files
from mediatally.plans.qa import QaProfile, quarantine_rows, run_qa
from mediatally.queries import agency
from mediatally.queries.agency import (
    BASIC_FACTS,
    CAMPAIGN,
    CHANNEL,
    FACTS,
    LEVELS,
    PLATFORM,
    RUN_DATE,
    ad_facts,
)
from mediatally.queries.campaign import blend_campaign
from mediatally.session import new_scratch_path
from mediatally.sources.facts import CsvFacts, TableFacts, WorkbookFacts
from mediatally.sources.tables import table_path


def qa_report_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Run the QA pipeline on 60 days of warehouse facts and return the outliers."""
    profile = QaProfile(
        name="reach_qa",
        source=TableFacts(table_path(folder, "ad_facts"), days=60),
        facts=FactSpec("report_date", agency.DIMENSIONS, agency.REACH_MEASURES),
        levels=LEVELS,
        freshness_by=["source"],
        frequencies_of=["audience", "objective"],
    )
    return run_qa(spark, profile, RUN_DATE, new_scratch_path(spark, "qa")).read(
        "outliers"
    )


def qa_report_conversions(spark: SparkSession, folder: str) -> DataFrame:
    """Run the QA pipeline on 30 days of a conversion-tracking account, export the extract and return the outliers."""
    profile = QaProfile(
        name="conversion_qa",
        source=TableFacts(table_path(folder, "ad_facts"), days=30),
        facts=FactSpec(
            "report_date",
            ("source", *PLATFORM, "ad_format", "objective"),
            agency.CONVERSION_MEASURES,
        ),
        levels={"Channel": CHANNEL, "Platform": PLATFORM},
        freshness_by=["source", "platform"],
        frequencies_of=["ad_format", "objective"],
        export_extract="beside",
    )
    return run_qa(spark, profile, RUN_DATE, new_scratch_path(spark, "qa")).read(
        "outliers"
    )


def qa_report_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Run the QA pipeline on delivery exports received as CSV attachments and return the outliers."""
    output_path = new_scratch_path(spark, "qa")
    landing = land_files(
        agency.load_attachments(spark, folder, "delivery", ".csv"), output_path
    )
    profile = QaProfile(
        name="delivery_qa",
        source=LandedFacts(
            landing, CsvFacts(landing.folder, DELIVERY_EXPORT, date_pattern="d/M/yyyy")
        ),
        facts=BASIC_FACTS.by("source", *CAMPAIGN),
        levels=LEVELS,
        freshness_by=["source"],
        frequencies_of=["platform", "campaign_name"],
    )
    return run_qa(spark, profile, RUN_DATE, output_path).read("outliers")


def qa_report_from_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Run the QA pipeline on the performance sheets of emailed campaign workbooks and return the scores per market."""
    output_path = new_scratch_path(spark, "qa")
    landing = land_files(
        agency.load_attachments(spark, folder, "campaign_data", ".xlsx"), output_path
    )
    measures = Measures(spend="mediabudget", impressions="impressions", clicks="clicks")
    profile = QaProfile(
        name="workbook_qa",
        source=LandedFacts(
            landing,
            WorkbookFacts(
                landing.folder, PERFORMANCE_SHEET.layout, PERFORMANCE_SHEET.name
            ),
        ),
        facts=FactSpec("report_date", ("market", "platform"), measures),
        levels={"Market": ["market"]},
        freshness_by=["platform"],
    )
    return run_qa(spark, profile, RUN_DATE, output_path).read("scores_Market")


def qa_report_from_drop_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Run the QA pipeline on the union of all emailed CSV exports and workbooks and return the scores per country."""
    output_path = new_scratch_path(spark, "qa")
    profile = QaProfile(
        name="drop_folder_qa",
        source=agency.drop_folder(spark, folder, output_path),
        facts=BASIC_FACTS.by("country", "platform"),
        levels={"Market": ["country"]},
        freshness_by=["platform"],
    )
    return run_qa(spark, profile, RUN_DATE, output_path).read("scores_Market")


def qa_blended_campaign(spark: SparkSession, folder: str) -> DataFrame:
    """Export the blended campaign data as CSV, run the QA pipeline on the export and return the outliers."""
    output_path = new_scratch_path(spark, "qa")
    measures = Measures(
        spend="mediabudget",
        impressions="impressions",
        clicks="clicks",
        revenue="revenue",
        video_views="video_views",
        video_50="watched_50",
        video_100="watched_100",
        custom=["engagement"],
    )
    phase_cols = ("final_country", "phase")
    profile = QaProfile(
        name="blend_qa",
        source=export_blend(blend_campaign(spark, folder), f"{output_path}/blend_csv"),
        facts=FactSpec(
            "report_date",
            ("platform", *phase_cols, "campaign_name", "ad_name"),
            measures,
        ),
        levels={
            "Phase": phase_cols,
            "Campaign": (*phase_cols, "campaign_name"),
            "Ad": (*phase_cols, "campaign_name", "ad_name"),
        },
        freshness_by=["platform"],
        scoring=variation.ScoringConfig(kpis=("ctr", "cpm", "cpc", "cpv")),
        export_extract="inside",
    )
    return run_qa(spark, profile, RUN_DATE, output_path).read("outliers")


def qa_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Run all checks, including period comparisons, on 90 days of all measures and return the report's table list."""
    profile = QaProfile(
        name="full_qa",
        source=TableFacts(table_path(folder, "ad_facts")),
        facts=FACTS,
        levels=LEVELS,
        freshness_by=["source"],
        frequencies_of=["audience", "objective"],
        compare_days=(1, 7, 30),
        export_extract="inside",
    )
    return run_qa(spark, profile, RUN_DATE, new_scratch_path(spark, "qa")).contents()


def check_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Check data freshness per source and platform over the last 30 days."""
    recent_df = ad_facts(spark, folder).filter(
        DateWindow.trailing(RUN_DATE, 30).contains("report_date")
    )
    return freshness.check_freshness(
        recent_df, "report_date", ["source", "platform"], RUN_DATE
    )


def validate_funnel_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Split the raw facts into valid and quarantined rows and return the quarantined rows."""
    report = quarantine_rows(
        ad_facts(spark, folder), FACTS.measures, new_scratch_path(spark, "funnels")
    )
    return report.read("quarantine").select(
        "report_date",
        "source",
        *CAMPAIGN,
        "placement_name",
        "impressions",
        "clicks",
        "conversions",
        *agency.VIDEO_STEPS,
        "loaded_at",
        "validation",
    )


def score_variation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute z-scores for each daily measure and ratio per country and channel, relative to its own history."""
    return variation.score_days(ad_facts(spark, folder), FACTS.by(*CHANNEL), RUN_DATE)


def variation_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Compute z-scores for daily and weekly spend, impressions and clicks at every aggregation level."""
    buckets_df = aggregate_by_bucket(
        ad_facts(spark, folder), BASIC_FACTS, LEVELS, [1, 7]
    )
    return variation.score_buckets(buckets_df, BASIC_FACTS.measures, LEVELS, RUN_DATE)


def outlier_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily and weekly outliers for all measures, ratios and aggregation levels over the full history."""
    buckets_df = aggregate_by_bucket(ad_facts(spark, folder), FACTS, LEVELS, [1, 7])
    return variation.outliers(
        variation.score_buckets(buckets_df, FACTS.measures, LEVELS, RUN_DATE)
    )


def invalid_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily campaign totals that violate a funnel rule."""
    return variation.invalid_days(
        ad_facts(spark, folder), FACTS.by(*CAMPAIGN), RUN_DATE
    )


def invalid_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the seven-day campaign totals that violate a funnel rule."""
    levels = {"Campaign": CAMPAIGN}
    buckets_df = aggregate_by_bucket(ad_facts(spark, folder), FACTS, levels, [7])
    return variation.invalid_finest_buckets(
        buckets_df, FACTS.measures, levels, 7, RUN_DATE
    )


def period_change(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the latest seven complete days with the previous seven, per platform."""
    changes_df = periods.period_change(
        _read_complete_days(spark, folder), FACTS, {"Platform": PLATFORM}, [7]
    )
    return changes_df.drop("breakdown", "period_days")


def period_change_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the latest 1, 7 and 30 complete days with the previous period at every aggregation level."""
    return periods.period_change(
        _read_complete_days(spark, folder), BASIC_FACTS, LEVELS, [1, 7, 30]
    )


def frequency_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count the occurrences of each audience and objective in the 60-day extract, least frequent first."""
    extract_df = extract_facts(
        ad_facts(spark, folder), FACTS, DateWindow.trailing(RUN_DATE, 60)
    )
    return profiling.frequency_profile(
        extract_df, "report_date", ["audience", "objective"]
    )


def level_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily sums and ratios at four aggregation levels that do not form a single hierarchy."""
    return aggregate_by_level(
        ad_facts(spark, folder),
        FACTS,
        {**LEVELS, "Objective": ("platform", "objective")},
    )


def interval_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Sum each campaign's measures in seven-day buckets, counting back from the latest date."""
    return aggregate_by_bucket(
        ad_facts(spark, folder), FACTS, {"Campaign": CAMPAIGN}, [7]
    ).drop("breakdown", "date_interval")


def series_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean and standard deviation of the daily totals per campaign and measure."""
    return variation.series_statistics(ad_facts(spark, folder), FACTS.by(*CAMPAIGN))


def outlier_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three campaigns contributing to each daily spend outlier per country and channel."""
    contributors_df = anomalies.explain_outliers(
        ad_facts(spark, folder), "report_date", CHANNEL, "campaign_name", "net_spend"
    )
    return contributors_df.withColumnRenamed("part_value", "campaign_spend")


def peel_masked_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Iteratively detect each campaign's daily spend outliers, including those masked by a larger outlier."""
    return anomalies.detect_outliers_iteratively(
        ad_facts(spark, folder), "report_date", CAMPAIGN, "net_spend"
    )


def forecast_expected_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Return actual impressions per platform for the last 14 days alongside a forecast based on earlier days."""
    horizon = DateWindow.trailing(RUN_DATE, 14)
    return baselines.forecast_days(
        ad_facts(spark, folder), "report_date", PLATFORM, "impressions", horizon
    )


def _read_complete_days(spark: SparkSession, folder: str) -> DataFrame:
    return ad_facts(spark, folder).filter(F.col("report_date") < RUN_DATE)
