"""Shared configuration for the predefined queries: the run date and the schemas of the agency's tables."""

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediatally.facts import FactSpec, Measures
from mediatally.layouts import DELIVERY_EXPORT, PERFORMANCE_SHEET, Field
from mediatally.operators.feeds import Feed, FeedMapping
from mediatally.operators.lookup import Dictionaries
from mediatally.operators.mail import decode_attachments
from mediatally.operators.pages import CardLayout, Selector
from mediatally.plans.intake import LandedFacts, land_fact_files
from mediatally.session import new_scratch_path
from mediatally.sources.catalog import Buckets, CatalogTable, create_database
from mediatally.sources.facts import MixedFacts
from mediatally.sources.tables import read_table

RUN_DATE = dt.date(2025, 1, 29)
DATABASE = "mediatally_examples"
"""The catalog database for the tables and views that the queries create."""

CHANNEL = ("country", "channel")
PLATFORM = (*CHANNEL, "platform")
CAMPAIGN = (*PLATFORM, "campaign_name")
DIMENSIONS = ("source", *CAMPAIGN, "placement_name", "audience", "objective")
LEVELS = {"Channel": CHANNEL, "Platform": PLATFORM, "Campaign": CAMPAIGN}

VIDEO_STEPS = ("video_starts", "video_25", "video_50", "video_75", "video_100")
BASIC_MEASURES = Measures(spend="net_spend", impressions="impressions", clicks="clicks")
VIDEO_MEASURES = replace(BASIC_MEASURES, **{step: step for step in VIDEO_STEPS})
CONVERSION_MEASURES = replace(VIDEO_MEASURES, conversions="conversions")
REACH_MEASURES = replace(
    VIDEO_MEASURES, video_views="video_views", custom=("gross_spend", "engagements")
)
ALL_MEASURES = replace(REACH_MEASURES, conversions="conversions", revenue="revenue")

FACTS = FactSpec("report_date", DIMENSIONS, ALL_MEASURES)
BASIC_FACTS = FactSpec("report_date", DIMENSIONS, BASIC_MEASURES)

# For each feed table, the mapping from canonical column names to source column names.
FEED_MAPPINGS = {
    "network_feed": FeedMapping(
        "network",
        {
            "report_date": "startdate",
            "campaign_name": "campaign_groupname",
            "campaign_id": "campaign_groupid",
            "placement_name": "campaignname",
            "placement_id": "campaignid",
            "ad_id": "creativeid",
            "ad_name": "creativename",
            "currency": "accountcurrency",
            "platform": "channel_name",
            "net_spend": "costinlocalcurrency",
            "video_views": "videoviews",
            "video_starts": "videostarts",
            "video_25": "videofirstquartilecompletions",
            "video_50": "videomidpointcompletions",
            "video_75": "videothirdquartilecompletions",
            "video_100": "videocompletions",
            "engagements": "totalengagements",
        },
    ),
    "social_feed": FeedMapping(
        "social",
        {
            "report_date": "date_start",
            "placement_name": "adset_name",
            "placement_id": "adset_id",
            "currency": "account_currency",
            "platform": "channel_name",
            "clicks": "inline_link_clicks",
            "net_spend": "spend",
            "video_views": "video_plays",
            "video_starts": "video_plays",
            "video_25": "video_p25_watched",
            "video_50": "video_p50_watched",
            "video_75": "video_p75_watched",
            "video_100": "video_p100_watched",
            "engagements": "post_engagement",
        },
    ),
}
BUSINESS_LINE, HOME_COUNTRY = "GCA", "US"

# Columns common to a campaign workbook's performance sheet and the delivery exports, mapped to the export column names.
WORKBOOK_DELIVERY = (
    Field("Date", "report_date", "date"),
    Field("Market", "country"),
    Field("Platform", "platform"),
    Field("Mediabudget", "net_spend", "double"),
    Field("Impressions", "impressions", "bigint"),
    Field("Clicks", "clicks", "bigint"),
)

DIRECT_LINK_PREFIX = "https://drive.example.com/"

RESULT_CARDS = CardLayout(
    Selector("div", "class", "tile result-card wide"),
    texts={"title": Selector("h3", "class", "tile-title")},
    attributes={
        "link": Selector("a", "href"),
        "image_src": Selector("img", "src"),
        "alt_text": Selector("img", "alt"),
    },
)


def ad_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the daily delivery fact table."""
    return read_table(spark, folder, "ad_facts")


def load_dictionaries(spark: SparkSession, folder: str) -> Dictionaries:
    """Load the manually maintained country and keyword mapping rules."""
    return Dictionaries(read_table(spark, folder, "mapping_rules"))


def load_feeds(spark: SparkSession, folder: str) -> list[Feed]:
    """Load each platform feed with its column mapping."""
    return [
        (read_table(spark, folder, table), mapping)
        for table, mapping in FEED_MAPPINGS.items()
    ]


def load_attachments(
    spark: SparkSession, folder: str, prefix: str, suffix: str
) -> DataFrame:
    """Load and decode the attachments whose file names have the given prefix and suffix."""
    file_name = F.col("file_name")
    attachments = read_table(spark, folder, "mail_attachments")
    return decode_attachments(
        attachments.filter(file_name.startswith(prefix) & file_name.endswith(suffix))
    )


def drop_folder(spark: SparkSession, folder: str, output_folder: str) -> LandedFacts:
    """Write all email attachments to a landing folder and return a delivery fact source over its CSVs and workbooks."""
    attachments = read_table(spark, folder, "mail_attachments").filter(
        "content_bytes IS NOT NULL"
    )
    landing = land_fact_files(decode_attachments(attachments), output_folder)
    return LandedFacts(
        landing,
        MixedFacts(
            landing.folder, DELIVERY_EXPORT, WORKBOOK_DELIVERY, PERFORMANCE_SHEET.name
        ),
    )


def catalog_table(
    spark: SparkSession, name: str, folder: str, buckets: Buckets | None = None
) -> CatalogTable:
    """Return a ``CatalogTable`` in ``DATABASE``, creating the database if needed."""
    create_database(spark, DATABASE, new_scratch_path(spark, DATABASE))
    return CatalogTable(spark, f"{DATABASE}.{name}", folder, buckets)
