"""DuckDB SQL reference queries for the table operator examples."""

from mediatally.queries.campaign_sql import (
    AD_MEASURES,
    COMPLETE_VISITS,
    COUNTRY_CODE,
    WEB_MEASURES,
)
from mediatally.queries.channels_sql import CONFORMED_FEEDS
from mediatally.queries.common_sql import (
    BASIC_MEASURES,
    DIMENSIONS,
    MEASURES,
    expand_levels,
    format_each,
    unpivot_metrics,
    sums,
    coalesced_sums,
)
from mediatally.queries.mail_sql import (
    DELIVERY_REPORT,
    DEDUPLICATED_MESSAGES,
    FLAT_MESSAGES,
)
from mediatally.queries.profiling_sql import summary
from mediatally.queries.quality_sql import buckets, daily_statistics_sql

_FACTS = (
    f"SELECT report_date, {DIMENSIONS}, net_spend, impressions, clicks FROM ad_facts"
)
_MESSAGES = f"SELECT message_id, folder_id, received_at FROM ({DEDUPLICATED_MESSAGES})"
_DAILY_CLICKS = f"SELECT report_date, source, {sums(['clicks'])} FROM ad_facts"

PROJECTED_VISITS = """
SELECT * EXCLUDE (country, source_medium) RENAME (country_short AS market), 'engager+lal' AS target_group
FROM web_analytics"""

CONFORMED_SOCIAL_FEED = f"SELECT * EXCLUDE (feed, lost_values) FROM ({CONFORMED_FEEDS}) WHERE feed = 'social'"

FLAT_SENDERS_AND_BODIES = f"SELECT * EXCLUDE (to_recipients) FROM ({FLAT_MESSAGES})"

NON_US_FACTS = f"{_FACTS} WHERE business_line = 'GCA' AND country <> 'US'"

TRAILING_FACTS = f"{_FACTS} WHERE DATE '2025-01-29' - report_date BETWEEN 1 AND 30"

DECEMBER_FACTS = f"{_FACTS} WHERE strftime(report_date, '%Y-%m') = '2024-12'"

FACTS_WITHOUT_CREDITS = (
    f"{_FACTS} WHERE {format_each('coalesce({0}, 0)', MEASURES, ' + ')} >= 0"
)

DELIVERY_SUBJECTS = (
    f"SELECT message_id, subject FROM mail_messages WHERE {DELIVERY_REPORT}"
)

VISITS_WITHOUT_NULLS = f"SELECT * {COMPLETE_VISITS}"

DISTINCT_VISITS = "SELECT DISTINCT * FROM web_analytics"

VIDEO_SPLIT = """
SELECT IF(video_views > 0, 'video', 'other') AS side, source, count(*) AS count FROM ad_facts GROUP BY ALL"""

SPEND_WITH_SESSIONS = """
SELECT coalesce(market, country_short) AS market, platform, mediabudget, sessions
FROM (SELECT market, platform, sum(mediabudget) AS mediabudget FROM ad_performance GROUP BY ALL)
FULL JOIN (SELECT country_short, sum(sessions)::BIGINT AS sessions FROM web_analytics GROUP BY ALL)
    ON market IS NOT DISTINCT FROM country_short"""

MARKET_PROVENANCE = """
SELECT market, IF(count(*) = 2, 'Combined', min(side)) AS source
FROM (SELECT market, 'Performance Only' AS side FROM ad_performance
    UNION SELECT country_short, 'GA Only' FROM web_analytics)
GROUP BY market"""

FACTS_WITH_CAMPAIGN_SPEND = """
SELECT report_date, campaign_name, net_spend, sum(net_spend) OVER (PARTITION BY campaign_name) AS campaign_spend
FROM ad_facts"""

VISIT_MARKETS = f"SELECT country, sessions, {COUNTRY_CODE} AS market FROM web_analytics"

MARKET_PHASE_SUMS = (
    f"SELECT market, phase, {sums(AD_MEASURES)} FROM ad_performance GROUP BY ALL"
)

SOURCE_AND_AUDIENCE_SUMS = f"""
SELECT breakdown, report_date, source, audience, {coalesced_sums(BASIC_MEASURES)}
FROM ({expand_levels("ad_facts", {"Source": "source", "Audience": "audience"}, BASIC_MEASURES)}) GROUP BY ALL"""

FACTS_WITH_WEEK_BOUNDS = f"""
SELECT report_date, source, net_spend, min_date, max_date
FROM ad_facts JOIN ({buckets("ad_facts", {"Source": "source"}, [7], ["clicks"])}) USING (source)
WHERE report_date BETWEEN min_date AND max_date"""

SOURCE_BUCKETS = buckets("ad_facts", {"Source": "source"}, [14, 30], BASIC_MEASURES)

CAMPAIGN_DATES = """
SELECT campaign_name, min(report_date) AS min_date, max(report_date) AS max_date FROM ad_facts GROUP BY ALL"""

CAMPAIGN_LAG = f"SELECT *, (max(max_date) OVER () - max_date)::INT AS days_behind FROM ({CAMPAIGN_DATES})"

SOURCE_STATISTICS = daily_statistics_sql("source", BASIC_MEASURES)

CLICK_SCORES = """
SELECT report_date, source, 'clicks' AS value_name, avg(value) OVER series AS mean,
    stddev_samp(value) OVER series AS std, value, (value - mean) / nullif(std, 0) AS z_score,
    IF(abs(z_score) > 2 + 1e-9, '!', '') AS outlier
FROM (SELECT report_date, source, coalesce(sum(clicks), 0)::DOUBLE AS value FROM ad_facts
    WHERE report_date IS NOT NULL AND source IS NOT NULL GROUP BY ALL)
WINDOW series AS (PARTITION BY source)"""

VISIT_SUMMARY = summary("web_analytics", WEB_MEASURES)

LONG_FACTS = f"""
FROM (SELECT report_date, source, {unpivot_metrics(["conversions", "video_views"])} FROM ad_facts)
WHERE value IS NOT NULL"""

MARKET_SHARES = """
SELECT market, ad_name, mediabudget, mediabudget / nullif(sum(mediabudget) OVER (PARTITION BY market), 0) AS share
FROM ad_performance"""

NUMBERED_PLANS = """
SELECT campaign_id, start_date, plan_id,
    row_number() OVER (PARTITION BY campaign_id ORDER BY start_date, plan_id) AS position
FROM media_plans"""

RANKED_CAMPAIGNS = """
SELECT *, row_number() OVER (ORDER BY CASE channel WHEN 'Search' THEN 1 WHEN 'Paid Social' THEN 2 END, net_spend DESC,
    channel, campaign_name) AS position
FROM (SELECT channel, campaign_name, sum(net_spend) AS net_spend FROM ad_facts GROUP BY ALL)"""

SECOND_PAGE = f"{_MESSAGES} ORDER BY received_at DESC, message_id LIMIT 100 OFFSET 100"

LATEST_PER_FOLDER = f"""
SELECT *, row_number() OVER (PARTITION BY folder_id ORDER BY received_at DESC, message_id)::INT AS position
FROM ({_MESSAGES}) QUALIFY position <= 5"""

APPENDED_ENGAGEMENTS = """
SELECT startdate, country, totalengagements FROM network_feed
UNION ALL SELECT date_start, country, post_engagement FROM social_feed"""

APPENDED_VIDEO_COUNTS = """
SELECT country, channel, videoviews FROM network_feed
UNION ALL BY NAME SELECT video_plays, channel, country FROM social_feed"""

DAILY_CLICK_CHANGES = f"""
WITH earlier AS ({_DAILY_CLICKS} WHERE loaded_at < '2025-01-22' GROUP BY ALL), later AS ({_DAILY_CLICKS} GROUP BY ALL)
SELECT *, count(*) AS copies FROM (
    SELECT 'DELETE' AS action, * FROM (FROM earlier EXCEPT ALL FROM later)
    UNION ALL SELECT 'INSERT', * FROM (FROM later EXCEPT ALL FROM earlier))
GROUP BY ALL"""
