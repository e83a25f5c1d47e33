"""Examples that replay historical data through each streaming job in micro-batches and return its final table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from mediatally.operators.feeds import is_international
from mediatally.operators.mail import MessageSearch
from mediatally.queries import agency
from mediatally.queries.agency import (
    BASIC_FACTS,
    CAMPAIGN,
    FACTS,
    FEED_MAPPINGS,
    PLATFORM,
    RUN_DATE,
)
from mediatally.session import run_concurrently, new_scratch_path
from mediatally.sources.tables import table_path
from mediatally.streaming.attachments import AttachmentIngestion
from mediatally.streaming.campaign import ChannelTotals, WebSessions
from mediatally.streaming.facts import (
    DailyFacts,
    FreshnessMonitor,
    InvalidDays,
    OutlierRefresh,
)
from mediatally.streaming.runner import StreamJob, replay_as_stream

_NUM_BATCHES = 3

# Explicit stream schemas, limited to the source columns that each job reads.
_DELIVERY_SCHEMA = """report_date date, country string, channel string, platform string,
    net_spend decimal(18,2), impressions bigint, clicks bigint"""
_FUNNEL_SCHEMA = """conversions bigint, revenue decimal(18,2), video_views bigint, video_starts bigint, video_25 bigint,
    video_50 bigint, video_75 bigint, video_100 bigint, gross_spend decimal(18,2), engagements bigint"""
_LOAD_METADATA_SCHEMA = "source string, loaded_at timestamp_ntz"
_NETWORK_FEED_SCHEMA = """startdate date, country string, campaign_groupname string, campaign_groupid bigint,
    campaignname string, campaignid bigint, creativeid bigint, creativename string, impressions bigint, clicks bigint,
    accountcurrency string, costinlocalcurrency double, videoviews bigint, videostarts bigint,
    videofirstquartilecompletions bigint, videomidpointcompletions bigint, videothirdquartilecompletions bigint,
    videocompletions bigint, totalengagements bigint, channel string, channel_name string, business_line string"""
_SOCIAL_FEED_SCHEMA = """date_start date, country string, campaign_name string, campaign_id string, adset_name string,
    adset_id string, ad_id string, ad_name string, impressions string, inline_link_clicks string,
    account_currency string, spend string, video_plays bigint, video_p25_watched bigint, video_p50_watched bigint,
    video_p75_watched bigint, video_p100_watched bigint, post_engagement bigint, channel string, channel_name string,
    business_line string"""
_VISITS_SCHEMA = """source_medium string, ad_content string, keyword string, date_text string, country string,
    sessions bigint, session_quality double, new_customers bigint, bounces bigint, add_to_cart bigint,
    sales_local double, turnover double, country_short string"""
_MESSAGES_SCHEMA = (
    "message_id string, received_time string, has_attachments boolean, subject string"
)
_ATTACHMENTS_SCHEMA = (
    "attachment_id string, message_id string, file_name string, content_bytes string"
)


def stream_daily_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate daily totals by source and campaign, updating them as late rows arrive."""
    job = DailyFacts(
        spark,
        new_scratch_path(spark, "daily_facts"),
        BASIC_FACTS.by("source", *CAMPAIGN),
    )
    _replay_history(
        job,
        folder,
        ad_facts=f"{_DELIVERY_SCHEMA}, campaign_name string, {_LOAD_METADATA_SCHEMA}",
    )
    return job.totals.read()


def stream_freshness_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date coverage, late row count and freshness status of each source."""
    job = FreshnessMonitor(
        spark,
        new_scratch_path(spark, "freshness"),
        "report_date",
        ["source"],
        lambda: RUN_DATE,
    )
    _replay_history(job, folder, ad_facts=f"report_date date, {_LOAD_METADATA_SCHEMA}")
    return job.status.read().drop("days_behind")


def stream_invalid_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the campaign days that still fail funnel validation after all rows are processed."""
    job = InvalidDays(
        spark, new_scratch_path(spark, "invalid_days"), FACTS.by(*CAMPAIGN)
    )
    _replay_history(
        job,
        folder,
        ad_facts=f"{_DELIVERY_SCHEMA}, campaign_name string, {_FUNNEL_SCHEMA}",
    )
    funnel_cols = ("impressions", "clicks", "conversions", *agency.VIDEO_STEPS)
    return job.invalid.read().select(
        "report_date", *CAMPAIGN, *funnel_cols, "validation"
    )


def stream_outlier_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily outliers for each platform after all rows are processed."""
    job = OutlierRefresh(
        spark, new_scratch_path(spark, "outliers"), BASIC_FACTS.by(*PLATFORM)
    )
    _replay_history(job, folder, ad_facts=_DELIVERY_SCHEMA)
    return job.outliers.read()


def stream_unify_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate daily campaign totals across both feeds for one business line's international markets."""
    row_filter = is_international(agency.BUSINESS_LINE, agency.HOME_COUNTRY)
    job = ChannelTotals(
        spark,
        new_scratch_path(spark, "channel_totals"),
        list(FEED_MAPPINGS.values()),
        row_filter,
    )
    _replay_history(
        job, folder, network_feed=_NETWORK_FEED_SCHEMA, social_feed=_SOCIAL_FEED_SCHEMA
    )
    return job.totals.read()


def stream_web_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate deduplicated site visits into daily totals by market and platform."""
    job = WebSessions(
        spark,
        new_scratch_path(spark, "web_sessions"),
        agency.load_dictionaries(spark, folder),
    )
    _replay_history(job, folder, web_analytics=_VISITS_SCHEMA)
    return job.totals.read()


def stream_attachment_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the CSV attachments of all delivery report emails, saving each file once."""
    search = MessageSearch(has_attachments=True, subject=["delivery", "report"])
    job = AttachmentIngestion(
        spark, new_scratch_path(spark, "attachment_intake"), search, [".csv"]
    )
    _replay_history(
        job,
        folder,
        mail_messages=_MESSAGES_SCHEMA,
        mail_attachments=_ATTACHMENTS_SCHEMA,
    )
    return job.saved.read().drop("saved_path")


def _replay_history(job: StreamJob, folder: str, **schemas: str) -> None:
    def create_stream(table_name: str) -> DataFrame:
        history_df = job.spark.read.schema(schemas[table_name]).parquet(
            table_path(folder, table_name)
        )
        return replay_as_stream(
            history_df, f"{job.folder}/arrivals/{table_name}", _NUM_BATCHES
        )

    job.catch_up(
        *run_concurrently(
            job.spark, [partial(create_stream, table_name) for table_name in schemas]
        )
    )
