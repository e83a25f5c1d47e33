"""DuckDB SQL reference queries that compute each streaming job's expected final output from the full tables."""

from mediatally.queries.campaign_sql import (
    COMPLETE_VISITS,
    COUNTRY_CODE,
    VISIT_DATE,
    WEB_PLATFORM,
)
from mediatally.queries.channels_sql import INTERNATIONAL_ROWS
from mediatally.queries.common_sql import (
    BASIC_MEASURES,
    CAMPAIGN,
    PLATFORM,
    safe_divide,
    sums,
)
from mediatally.queries.mail_sql import (
    CONTENT_DIGEST,
    DELIVERY_REPORT,
    DEDUPLICATED_MESSAGES,
    VALID_BASE64,
)
from mediatally.queries.quality_sql import (
    FRESHNESS_STATUS,
    INVALID_CAMPAIGN_DAYS,
    LEVEL_SCORES,
)

DAILY_TOTALS = f"""
SELECT report_date, source, {CAMPAIGN}, count(*) AS row_count, {sums(BASIC_MEASURES)}, max(loaded_at) AS last_loaded_at
FROM ad_facts WHERE report_date IS NOT NULL GROUP BY ALL"""

SOURCE_STATUS = f"""
WITH coverage AS (
    SELECT source, min(report_date) AS min_date, max(report_date) AS max_date,
        count(*) FILTER (loaded_at::DATE - report_date > 1) AS late_rows
    FROM ad_facts WHERE source IS NOT NULL AND report_date IS NOT NULL GROUP BY ALL)
SELECT * EXCLUDE (days_behind) FROM (SELECT *, {FRESHNESS_STATUS} FROM coverage)"""

INVALID_DAYS = f"""
SELECT * EXCLUDE (recent, net_spend, revenue, video_views, gross_spend, engagements) FROM ({INVALID_CAMPAIGN_DAYS})"""

PLATFORM_OUTLIERS = f"""
SELECT max_date AS report_date, {PLATFORM}, value_name, mean, std, value, z_score FROM ({LEVEL_SCORES})
WHERE breakdown = 'Platform' AND date_interval = 1 AND outlier = '!'"""

CHANNEL_TOTALS = f"""
SELECT *, {safe_divide("100 * clicks", "impressions")} AS ctr_pct FROM (
    SELECT report_date, country, platform, campaign_name, {sums(["impressions", "clicks", "net_spend"])}
    {INTERNATIONAL_ROWS} GROUP BY ALL)"""

VISIT_TOTALS = f"""
SELECT report_date, market, {WEB_PLATFORM} AS platform, count(*) AS row_count,
    {sums(["sessions", "new_customers", "bounces", "add_to_cart", "turnover"])}
FROM (SELECT DISTINCT *, {VISIT_DATE} AS report_date, {COUNTRY_CODE} AS market {COMPLETE_VISITS})
WHERE report_date IS NOT NULL GROUP BY ALL"""

REPORT_FILES = f"""
SELECT attachment_id, message_id, received_time, subject, file_name, {CONTENT_DIGEST}
FROM ({DEDUPLICATED_MESSAGES}) JOIN mail_attachments USING (message_id)
WHERE has_attachments AND {DELIVERY_REPORT} AND contains(file_name, '.csv') AND {VALID_BASE64}"""
