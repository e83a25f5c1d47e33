"""Budget plan queries: dimension grids, projected results, reporting date ranges and pacing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediatally.functions.dates import parse_date
from mediatally.operators import allocation, baselines
from mediatally.operators.date_ranges import resolve_ranges, split_ranges
from mediatally.plans.budget import export_dashboard
from mediatally.plans.reload import backfill_chunks
from mediatally.queries.agency import BASIC_FACTS, CHANNEL, RUN_DATE, ad_facts
from mediatally.session import new_scratch_path
from mediatally.sources.tables import read_table

SEED = 1


def plan_dashboard_export(spark: SparkSession, folder: str) -> DataFrame:
    """Run the end-to-end plan job and read back the weekly performance grid."""
    return export_dashboard(
        _plans(spark, folder), SEED, new_scratch_path(spark, "plans")
    ).read("performance")


def build_plan_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the weekly performance grid without writing a report."""
    return allocation.simulate_plan(
        _plans(spark, folder), allocation.VariationConfig(SEED)
    )


def plan_score_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Return each plan's brand scores by country and week."""
    return allocation.build_score_panel(
        _plans(spark, folder), allocation.VariationConfig(SEED)
    )


def unvaried_score_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Return the score panel without random variation, as the baseline for the simulated panel."""
    return allocation.build_score_panel(
        _plans(spark, folder), allocation.VariationConfig(rates=(1, 1))
    )


def allocate_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate each budget across its dimension grid and weeks, without random variation."""
    return allocation.allocate_budget(_plans(spark, folder))


def plan_dimension_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Cartesian product of each plan's dimension members, with their shares."""
    return allocation.build_dimension_grid(_plans(spark, folder))


def market_product_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Return each plan's dimension grid for market and product only."""
    return allocation.build_dimension_grid(_plans(spark, folder), ["market", "product"])


def plan_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per plan and week, with the week number and date."""
    return allocation.expand_weeks(_plans(spark, folder)).select(
        "plan_id", "week", "week_date"
    )


def derive_plan_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Project funnel metrics from each plan's spend by country and channel."""
    return allocation.build_planned_funnel(_plans(spark, folder))


def varied_plan_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate each plan's funnel metrics by country and channel, randomly varying each rate and the market share."""
    return allocation.simulate_funnel(
        _plans(spark, folder), allocation.VariationConfig(SEED)
    )


def plan_pacing(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each planned campaign's budget with its actual spend by week."""
    return allocation.pacing(_plans(spark, folder), ad_facts(spark, folder))


def fit_channel_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Fit funnel rates to actual delivery data by country and channel."""
    return baselines.fit_channel_rates(ad_facts(spark, folder), CHANNEL)


def funnel_at_fitted_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Project funnel metrics for a spend of 1,000 in each country and channel, using the fitted rates."""
    rates = fit_channel_rates(spark, folder).withColumn("spend", F.lit(1000.0))
    return allocation.derive_funnel(rates, F.col("conversion_rate")).drop(
        "training_rows", "conversion_rate"
    )


def resolve_date_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each plan's reporting range, deriving missing bounds from its period length and the run date."""
    plans = _plans(spark, folder).fillna({"period_days": 30, "exclude_days": 1})
    ranges = resolve_ranges(
        plans,
        "report_from",
        "report_to",
        RUN_DATE,
        F.col("period_days"),
        F.col("exclude_days"),
    )
    return ranges.select(
        "plan_id",
        "status",
        "range_start",
        "range_end",
        "day_diff",
        "month_diff",
        "year_diff",
        F.date_format("range_start", "dd/MM/yyyy").alias("start_text"),
        F.date_format("range_end", "dd/MM/yyyy").alias("end_text"),
    )


def default_date_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each plan's reporting range using the defaults: 30 days, ending the day before the run date."""
    ranges = resolve_ranges(_plans(spark, folder), "report_from", "report_to", RUN_DATE)
    return ranges.select("plan_id", "status", "range_start", "range_end", "day_diff")


def weekly_request_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Split the default reporting ranges into seven-day chunks, with ``yyyyMMdd`` dates for a reporting API."""
    chunks = split_ranges(
        default_date_ranges(spark, folder), "range_start", "range_end", 7
    )
    formatted_bounds = (
        F.date_format(bound, "yyyyMMdd").alias(bound)
        for bound in ("chunk_start", "chunk_end")
    )
    return chunks.select("plan_id", "chunk_number", *formatted_bounds)


def split_date_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Split each plan's reporting range into chunks, both forward from the start and backward from the end."""
    plans = _plans(spark, folder)
    forward = _split_plan_ranges(plans, backward=False).withColumn(
        "direction", F.lit("forward")
    )
    chunks = forward.union(
        _split_plan_ranges(plans, backward=True).withColumn(
            "direction", F.lit("backward")
        )
    )
    return chunks.select(
        "plan_id", "direction", "chunk_number", "chunk_start", "chunk_end", "day_count"
    )


def chunked_campaign_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill each plan's campaign delivery totals per chunk of its reporting range and return the stored table."""
    chunks = _split_plan_ranges(_plans(spark, folder), backward=False).select(
        "plan_id", "campaign_id", "chunk_start", "chunk_end"
    )
    spec = BASIC_FACTS.by("campaign_id")
    return backfill_chunks(
        chunks, ad_facts(spark, folder), spec, new_scratch_path(spark, "backfill")
    ).read()


def _plans(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "media_plans")


def _split_plan_ranges(plans: DataFrame, backward: bool) -> DataFrame:
    ranges = plans.withColumns(
        {name: parse_date(name) for name in ("report_from", "report_to")}
    )
    return split_ranges(
        ranges, "report_from", "report_to", F.coalesce("chunk_days", F.lit(1)), backward
    )
