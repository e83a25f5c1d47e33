"""Input file schemas, mapping each source header to a column name and data type."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

DIGITS = "digits"
"""Field type for strings that a spreadsheet may have coerced to numbers, such as ``20250129``."""


class Field(NamedTuple):
    """A column of an input file: its source header, target name and data type."""

    header: str
    name: str
    type: str = "string"


Layout = Sequence[Field]


@dataclass(frozen=True)
class Sheet:
    """A worksheet to read, defaulting to the first. Each field maps to the leftmost matching header in row 1."""

    layout: Layout
    name: str | None = None
    headers_required: bool = True
    """If true, a missing header invalidates the whole workbook. Otherwise the column is filled with nulls."""


# CSV delivery exports. Spend keeps sub-cent precision until after aggregation.
DELIVERY_EXPORT = (
    Field("Date", "report_date", "date"),
    Field("Source", "source"),
    Field("Country", "country"),
    Field("Channel", "channel"),
    Field("Platform", "platform"),
    Field("Campaign Name", "campaign_name"),
    Field("Net Spend", "net_spend", "decimal(38,12)"),
    Field("Impressions", "impressions", "bigint"),
    Field("Clicks", "clicks", "bigint"),
)

# First sheet of a budget overview workbook.
BUDGET_SHEET = Sheet(
    (
        Field("Week", "week", "date"),
        Field("Market", "market"),
        Field("Channel", "channel"),
        Field("Campaign", "campaign"),
        Field("Budget", "budget", "double"),
        Field("Spent", "spent", "double"),
    ),
    headers_required=False,
)

# Web analytics sheet of a campaign workbook.
WEB_SHEET = Sheet(
    (
        Field("Source / Medium", "source_medium"),
        Field("Ad Content", "ad_content"),
        Field("Keyword", "keyword"),
        Field("Date", "date_text", DIGITS),
        Field("Country", "country"),
        Field("Sessions", "sessions", "bigint"),
        Field("Session Quality", "session_quality", "double"),
        Field("New Customers", "new_customers", "bigint"),
        Field("Bounces", "bounces", "bigint"),
        Field("Add to Cart", "add_to_cart", "bigint"),
        Field("Sales (LC Brutto)", "sales_local", "double"),
        Field("Turnover (Brutto)", "turnover", "double"),
        Field("Country Short", "country_short"),
    ),
    "Campaign GA Data",
)

# Ad performance sheet of a campaign workbook.
PERFORMANCE_SHEET = Sheet(
    (
        Field("Date", "report_date", "date"),
        Field("Market", "market"),
        Field("Platform", "platform"),
        Field("Ident-Thema", "ident_thema"),
        Field("Phase", "phase"),
        Field("Campaign Name", "campaign_name"),
        Field("Gender", "gender"),
        Field("Target_Group", "target_group"),
        Field("Ad Name", "ad_name"),
        Field("Ad Format", "ad_format"),
        Field("Static/Video", "static_video"),
        Field("ImpressionsVideo", "impressions_video", "bigint"),
        Field("Impressions", "impressions", "bigint"),
        Field("Mediabudget Video", "mediabudget_video", "double"),
        Field("Mediabudget", "mediabudget", "double"),
        Field("Clicks", "clicks", "bigint"),
        Field("Video Views (all)", "video_views", "bigint"),
        Field("50% Watched", "watched_50", "bigint"),
        Field("100% Watched", "watched_100", "bigint"),
        Field("Page Likes", "page_likes", "bigint"),
        Field("Post Likes", "post_likes", "bigint"),
        Field("Post Comments", "post_comments", "bigint"),
        Field("Post Shares", "post_shares", "bigint"),
        Field("Post Saves", "post_saves", "bigint"),
        Field("Link Clicks", "link_clicks", "bigint"),
        Field("Page View", "page_views", "bigint"),
        Field("ATC", "atc", "bigint"),
        Field("Order", "order_count", "bigint"),
        Field("Revenue", "revenue", "double"),
        Field("Engagement", "engagement", "bigint"),
        Field("Post Reactions", "post_reactions", "bigint"),
    ),
    "Campaign Performance Data",
)

_NUMERIC_TYPES = ("bigint", "double")

WEB_COLUMNS = tuple(field.name for field in WEB_SHEET.layout)
WEB_MEASURES = tuple(
    field.name for field in WEB_SHEET.layout if field.type in _NUMERIC_TYPES
)
AD_KEYS = tuple(
    field.name for field in PERFORMANCE_SHEET.layout if field.type not in _NUMERIC_TYPES
)
AD_MEASURES = tuple(
    field.name for field in PERFORMANCE_SHEET.layout if field.type in _NUMERIC_TYPES
)
