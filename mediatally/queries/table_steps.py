"""Standalone examples of the table operators used by the jobs."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediatally.functions.dates import parse_utc_timestamp, utc_literal
from mediatally.functions.media import has_nonnegative_total
from mediatally.functions.text import contains_all
from mediatally.layouts import AD_KEYS, WEB_COLUMNS, WEB_MEASURES
from mediatally.operators import aggregate, levels, profiling, rows, variation
from mediatally.operators.campaign import blend_source_label
from mediatally.operators.changes import diff_rows
from mediatally.operators.feeds import conform_feed
from mediatally.operators.freshness import days_behind
from mediatally.operators.joins import full_outer_join, join_null_safe
from mediatally.operators.ranking import list_order_key, number_rows, top_n_per_group
from mediatally.operators.records import flatten_structs
from mediatally.operators.rows import DateWindow, all_not_null, stack
from mediatally.queries.agency import (
    BASIC_FACTS,
    FACTS,
    FEED_MAPPINGS,
    RUN_DATE,
    ad_facts,
    load_dictionaries,
)
from mediatally.session import materialize_all
from mediatally.sources.tables import read_table

_SOURCE_FACTS = BASIC_FACTS.by("source")


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Drop and rename web analytics columns, and add a literal column."""
    visits_df = read_table(spark, folder, "web_analytics").drop(
        "country", "source_medium"
    )
    return visits_df.withColumnRenamed("country_short", "market").withColumn(
        "target_group", F.lit("engager+lal")
    )


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Conform the social feed to the common feed schema."""
    return conform_feed(
        read_table(spark, folder, "social_feed"), FEED_MAPPINGS["social_feed"]
    ).drop("feed", "lost_values")


def flatten_nested(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the sender and body structs of the mail messages."""
    return flatten_structs(
        read_table(spark, folder, "mail_messages").drop("to_recipients")
    )


def filter_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Filter facts to one business line, excluding one country. Rows with a null in either column are dropped."""
    return (
        ad_facts(spark, folder)
        .filter("business_line = 'GCA' AND country != 'US'")
        .select(*BASIC_FACTS.columns)
    )


def filter_trailing_days(spark: SparkSession, folder: str) -> DataFrame:
    """Filter facts to the 30 days before the run date."""
    window = DateWindow.trailing(RUN_DATE, 30)
    return (
        ad_facts(spark, folder)
        .filter(window.contains("report_date"))
        .select(*BASIC_FACTS.columns)
    )


def filter_date_between(spark: SparkSession, folder: str) -> DataFrame:
    """Filter facts to December 2024."""
    window = DateWindow(dt.date(2024, 12, 1), dt.date(2024, 12, 31))
    return (
        ad_facts(spark, folder)
        .filter(window.contains("report_date"))
        .select(*BASIC_FACTS.columns)
    )


def filter_nonnegative_total(spark: SparkSession, folder: str) -> DataFrame:
    """Filter out credits, i.e. fact rows whose measures sum to a negative value."""
    return (
        ad_facts(spark, folder)
        .filter(has_nonnegative_total(FACTS.measures))
        .select(*BASIC_FACTS.columns)
    )


def filter_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Return messages whose subject contains both keywords, ignoring case."""
    has_keywords = contains_all("subject", ["delivery", "report"], ignore_case=True)
    return (
        read_table(spark, folder, "mail_messages")
        .filter(has_keywords)
        .select("message_id", "subject")
    )


def drop_null_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Drop web analytics rows that contain nulls."""
    return read_table(spark, folder, "web_analytics").filter(all_not_null(WEB_COLUMNS))


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Remove exact duplicate rows from the web analytics table."""
    return read_table(spark, folder, "web_analytics").distinct()


def split_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Split facts into video and other delivery and count rows per source. A null predicate does not drop the row."""
    splits = zip(
        ("video", "other"),
        rows.split_rows(ad_facts(spark, folder), F.col("video_views") > 0),
    )
    return stack(
        split_df.groupBy(F.lit(label).alias("side"), "source").count()
        for label, split_df in splits
    )


def join_full_outer(spark: SparkSession, folder: str) -> DataFrame:
    """Full outer join spend per market and platform with sessions per market. Null markets match each other."""
    spend_df = aggregate.sum_by(
        read_table(spark, folder, "ad_performance"),
        ["market", "platform"],
        ["mediabudget"],
    )
    visits_df = read_table(spark, folder, "web_analytics").withColumnRenamed(
        "country_short", "market"
    )
    return full_outer_join(
        *materialize_all(
            spend_df, aggregate.sum_by(visits_df, ["market"], ["sessions"])
        ),
        ["market"]
    )


def join_provenance(spark: SparkSession, folder: str) -> DataFrame:
    """Label each market code by whether it appears in ad performance, web analytics or both."""
    ads_df = (
        read_table(spark, folder, "ad_performance")
        .selectExpr("market", "true AS has_ad")
        .distinct()
    )
    visits_df = read_table(spark, folder, "web_analytics").selectExpr(
        "country_short AS market", "true AS has_visits"
    )
    joined_df = join_null_safe(ads_df, visits_df.distinct(), ["market"], "full")
    return joined_df.select(
        "market",
        blend_source_label(F.col("has_ad"), F.col("has_visits")).alias("source"),
    )


def join_left(spark: SparkSession, folder: str) -> DataFrame:
    """Add the campaign's total spend to each fact row."""
    facts_df = ad_facts(spark, folder).select(
        "report_date", "campaign_name", "net_spend"
    )
    return aggregate.with_group_total(
        facts_df, ["campaign_name"], "net_spend", "campaign_spend"
    )


def lookup_join(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the market code for each visit row in the country dictionary."""
    visits_df = read_table(spark, folder, "web_analytics").select("country", "sessions")
    return load_dictionaries(spark, folder).look_up(
        visits_df, "country", "country", "market"
    )


def group_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Sum all ad performance measures by market and phase."""
    group_keys = ["market", "phase"]
    return aggregate.sum_by(
        read_table(spark, folder, "ad_performance").drop(
            *set(AD_KEYS).difference(group_keys)
        ),
        group_keys,
    )


def aggregate_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily totals by source and by audience in a single scan, without ratios."""
    return levels.aggregate_by_level(
        ad_facts(spark, folder),
        BASIC_FACTS,
        {"Source": ["source"], "Audience": ["audience"]},
        [],
    )


def assign_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each fact row to the seven-day bucket that contains its date."""
    bucketed_df = levels.assign_buckets(
        ad_facts(spark, folder), BASIC_FACTS, {"Source": ["source"]}, [7]
    )
    return bucketed_df.select(
        "report_date", "source", "net_spend", "min_date", "max_date"
    )


def interval_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Sum each source's measures in 14-day and 30-day buckets."""
    return levels.aggregate_by_bucket(
        ad_facts(spark, folder), BASIC_FACTS, {"Source": ["source"]}, [14, 30]
    )


def date_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first and last date of each campaign."""
    return aggregate.date_coverage(
        ad_facts(spark, folder), "report_date", ["campaign_name"]
    )


def days_behind_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many days each campaign's last date lags the latest date across all campaigns."""
    coverage_df = date_coverage(spark, folder)
    return coverage_df.withColumn("days_behind", days_behind(coverage_df))


def group_mean_std(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean and standard deviation of each source's daily spend, impressions and clicks."""
    return variation.series_statistics(ad_facts(spark, folder), _SOURCE_FACTS)


def zscore(spark: SparkSession, folder: str) -> DataFrame:
    """Compute z-scores for each source's daily clicks, with an outlier threshold of 2 and no validation."""
    daily_df = aggregate.daily_sums(ad_facts(spark, folder), _SOURCE_FACTS)
    return variation.compute_z_scores(
        daily_df, ["source"], _SOURCE_FACTS.keys, ["clicks"], threshold=2
    )


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact summary statistics for the web analytics measures."""
    return profiling.describe_numeric(
        read_table(spark, folder, "web_analytics"), WEB_MEASURES
    )


def unpivot_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot conversions and video views into one row per non-null value."""
    return aggregate.unpivot_metrics(
        ad_facts(spark, folder), _SOURCE_FACTS.keys, ["conversions", "video_views"]
    )


def normalize_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each ad row's share of its market's spend."""
    spend_df = read_table(spark, folder, "ad_performance").select(
        "market", "ad_name", "mediabudget"
    )
    return aggregate.with_share(spend_df, ["market"], "mediabudget")


def sequence_number(spark: SparkSession, folder: str) -> DataFrame:
    """Number each campaign's media plans by start date."""
    plans_df = read_table(spark, folder, "media_plans").select(
        "campaign_id", "start_date", "plan_id"
    )
    return number_rows(
        plans_df, ["campaign_id"], [F.asc_nulls_last("start_date"), "plan_id"]
    )


def sort_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rank campaigns in report order: listed channels first, in list order, then by descending spend."""
    spend_df = aggregate.sum_by(
        ad_facts(spark, folder), ["channel", "campaign_name"], ["net_spend"]
    )
    tiebreakers = map(F.asc_nulls_last, ("channel", "campaign_name"))
    return number_rows(
        spend_df,
        [],
        [
            list_order_key("channel", ["Search", "Paid Social"]),
            F.desc("net_spend"),
            *tiebreakers,
        ],
    )


def page_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the second page of messages, newest first, with a page size of 100."""
    return (
        _read_dated_messages(spark, folder)
        .orderBy(F.desc("received_at"), "message_id")
        .offset(100)
        .limit(100)
    )


def latest_k(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five latest messages in each mail folder."""
    return top_n_per_group(
        _read_dated_messages(spark, folder),
        ["folder_id"],
        [F.desc("received_at"), "message_id"],
        5,
    )


def union_all(spark: SparkSession, folder: str) -> DataFrame:
    """Union the engagements from both feeds by column position."""
    network_df = read_table(spark, folder, "network_feed").select(
        "startdate", "country", "totalengagements"
    )
    return network_df.union(
        read_table(spark, folder, "social_feed").select(
            "date_start", "country", "post_engagement"
        )
    )


def union_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Union the video counts from both feeds by column name, filling missing columns with nulls."""
    network_df = read_table(spark, folder, "network_feed").select(
        "country", "channel", "videoviews"
    )
    return stack(
        [
            network_df,
            read_table(spark, folder, "social_feed").select(
                "video_plays", "channel", "country"
            ),
        ]
    )


def table_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Diff the daily totals per source before and after the last week's loads, comparing full rows without a key."""
    facts_df = ad_facts(spark, folder)
    previous_df = facts_df.filter(
        F.col("loaded_at") < utc_literal(dt.datetime(2025, 1, 22))
    )
    snapshots = (
        aggregate.sum_by(df, _SOURCE_FACTS.keys, ["clicks"])
        for df in (previous_df, facts_df)
    )
    return diff_rows(*materialize_all(*snapshots))


def _read_dated_messages(spark: SparkSession, folder: str) -> DataFrame:
    messages_df = read_table(spark, folder, "mail_messages")
    received_at = parse_utc_timestamp("received_time").alias("received_at")
    return messages_df.select("message_id", "folder_id", received_at).distinct()
