"""Exact and approximate data profiling queries on the daily facts."""

from pyspark.sql import DataFrame, SparkSession

from mediatally.functions.dates import week_start
from mediatally.operators import correlation, profiling, sketches
from mediatally.operators.rows import all_not_null
from mediatally.plans.exploration import explore
from mediatally.queries.agency import ALL_MEASURES, BASIC_MEASURES, DIMENSIONS, ad_facts
from mediatally.session import new_scratch_path


def exploration_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write an exploratory analysis report on the facts and return exact summary statistics for each measure."""
    report = explore(
        ad_facts(spark, folder),
        ALL_MEASURES.names,
        ["channel"],
        new_scratch_path(spark, "explore"),
    )
    return report.read("summary")


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows per value of each dimension, most frequent first."""
    return profiling.value_counts(ad_facts(spark, folder), DIMENSIONS)


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the pairwise correlations of all measures."""
    return correlation.correlation_matrix(ad_facts(spark, folder), ALL_MEASURES.names)


def scatter_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic sample of 1,000 rows per channel for scatter plots of spend, impressions and clicks."""
    plot_cols = ["report_date", "campaign_name", *BASIC_MEASURES.names]
    eligible_df = (
        ad_facts(spark, folder)
        .filter(all_not_null(["channel", *BASIC_MEASURES.names]))
        .select("channel", *plot_cols)
    )
    sample_df = profiling.sample_groups(
        eligible_df, "channel", size=1_000, seed=1, count_name="channel_rows"
    )
    return sample_df.select("channel", "channel_rows", *plot_cols)


def approx_measure_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quartiles of each measure per channel."""
    return sketches.approximate_quartiles(
        ad_facts(spark, folder), ["channel"], ALL_MEASURES.names
    )


def approx_dimension_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct counts of campaigns, placements, audiences and objectives per source and week."""
    valid_df = ad_facts(spark, folder).filter(all_not_null(["report_date", "source"]))
    weekly_df = valid_df.withColumn("week_start", week_start("report_date", "Sun"))
    dimension_cols = ["campaign_name", "placement_name", "audience", "objective"]
    return sketches.approximate_cardinality(
        weekly_df, ["source", "week_start"], dimension_cols
    )


def approx_frequent_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return each dimension's values with a frequency of at least 1%, with approximate counts."""
    return sketches.approximate_frequent_values(
        ad_facts(spark, folder), DIMENSIONS, min_share=0.01
    )
