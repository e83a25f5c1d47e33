"""DuckDB reference SQL for the channel queries."""

import re

from mediatally.queries.common_sql import (
    VIDEO_FUNNEL_VIOLATION,
    VIDEO_STEPS,
    all_not_null,
    safe_divide,
    sums,
    coalesced_sums,
)

_KEYS = """report_date, country, campaign_name, campaign_id, placement_name, placement_id, ad_id, ad_name, currency,
    channel, platform, business_line"""
_MEASURES = [
    "impressions",
    "clicks",
    "net_spend",
    "video_views",
    *VIDEO_STEPS,
    "engagements",
]


def _parse_bigint(column: str) -> str:
    return f"IF(regexp_full_match({column}, ' *-?[0-9]+ *'), TRY_CAST({column} AS BIGINT), NULL)"


def _conformed_feeds_sql(set_quantifier: str = "ALL") -> str:
    return f"""
    SELECT 'network' AS feed, startdate AS report_date, country, campaign_groupname AS campaign_name,
        campaign_groupid AS campaign_id, campaignname AS placement_name, campaignid AS placement_id,
        creativeid::VARCHAR AS ad_id, creativename AS ad_name, accountcurrency AS currency, channel,
        channel_name AS platform, business_line, impressions, clicks,
        IF(isfinite(costinlocalcurrency), costinlocalcurrency, NULL) AS net_spend, videoviews AS video_views,
        videostarts AS video_starts, videofirstquartilecompletions AS video_25, videomidpointcompletions AS video_50,
        videothirdquartilecompletions AS video_75, videocompletions AS video_100, totalengagements AS engagements,
        IF(NOT isfinite(costinlocalcurrency), 1, 0) AS lost_values, fetched_at
    FROM (SELECT {set_quantifier} * FROM network_feed)
    UNION ALL
    SELECT 'social', date_start, country, campaign_name, {_parse_bigint("campaign_id")} AS a, adset_name,
        {_parse_bigint("adset_id")} AS b, ad_id, ad_name, account_currency, channel, channel_name, business_line,
        {_parse_bigint("impressions")} AS c, {_parse_bigint("inline_link_clicks")} AS d,
        IF(regexp_full_match(spend, ' *-?[0-9]+([.][0-9]+)? *'), TRY_CAST(spend AS DOUBLE), NULL) AS e,
        video_plays, video_plays, video_p25_watched, video_p50_watched, video_p75_watched, video_p100_watched,
        post_engagement,
        (list_count([campaign_id, adset_id, impressions, inline_link_clicks, spend])
            - list_count([a, b, c, d, e]))::INT,
        fetched_at
    FROM (SELECT {set_quantifier} * FROM social_feed)"""


CONFORMED_FEEDS = f"SELECT * EXCLUDE (fetched_at) FROM ({_conformed_feeds_sql()})"

INTERNATIONAL_ROWS = (
    f"FROM ({CONFORMED_FEEDS}) WHERE business_line = 'GCA' AND country <> 'US'"
)

UNIFIED_CHANNELS = f"""
SELECT *, {safe_divide("100 * clicks", "impressions")} AS ctr_pct
FROM (SELECT {_KEYS}, {sums(_MEASURES)} {INTERNATIONAL_ROWS} GROUP BY feed, {_KEYS})"""

_EARLY_CHANNELS = re.sub(
    "(network|social)_feed",
    r"\g<0> WHERE fetched_at < TIMESTAMP '2025-01-15'",
    UNIFIED_CHANNELS,
)
CAMPAIGNS_AFTER_LOADS = f"""
SELECT load_number, platform, country, campaign_name, count(*) AS view_rows, max(report_date) AS max_date,
    {sums(_MEASURES[:3])}
FROM (SELECT 1 AS load_number, * FROM ({_EARLY_CHANNELS}) UNION ALL SELECT 2, * FROM ({UNIFIED_CHANNELS}))
GROUP BY ALL"""

CAMPAIGN_SPEND = f"SELECT report_date, country, campaign_name, sum(net_spend) AS spend {INTERNATIONAL_ROWS} GROUP BY ALL"

_SUMMARY = f"SELECT startdate, country, campaign_groupname, {sums(_MEASURES[:2])} FROM network_feed"
SUMMARY_CHANGES = f"""
WITH earlier AS ({_SUMMARY} WHERE fetched_at < TIMESTAMP '2025-01-15' GROUP BY ALL), later AS ({_SUMMARY} GROUP BY ALL)
SELECT action, count(*) OVER (PARTITION BY startdate, country, campaign_groupname) = 2 AS is_update, * EXCLUDE (action)
FROM (SELECT 'DELETE' AS action, * FROM (FROM earlier EXCEPT FROM later)
    UNION ALL SELECT 'INSERT', * FROM (FROM later EXCEPT FROM earlier))"""

LATEST_FETCHES = f"""
SELECT feed, report_date, ad_id, fetched_at, {sums(_MEASURES[:3])} FROM (
    FROM ({_conformed_feeds_sql("DISTINCT")}) WHERE {all_not_null("report_date, ad_id")}
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY feed, report_date, ad_id))
GROUP BY ALL"""

FEED_HEALTH = f"""
WITH days AS (
    SELECT platform, campaign_name, report_date, {coalesced_sums(_MEASURES)} FROM ({CONFORMED_FEEDS})
    WHERE {all_not_null("platform, campaign_name, report_date")} GROUP BY ALL)
SELECT platform, campaign_name, min(report_date) AS min_date, max(report_date) AS max_date,
    count(*)::INT AS active_days, (max_date - min_date + 1 - active_days)::INT AS gap_days,
    (max(max(report_date)) OVER () - max_date)::INT AS days_behind,
    count(*) FILTER (clicks > impressions OR {VIDEO_FUNNEL_VIOLATION})::INT AS invalid_days
FROM days GROUP BY platform, campaign_name"""
