"""DuckDB SQL reference queries for the read and write examples."""

from mediatally.queries.campaign_sql import CLEAN_PERFORMANCE, CLEAN_VISITS
from mediatally.queries.common_sql import BASIC_MEASURES, PLATFORM, format_each, sums
from mediatally.queries.mail_sql import CONTENT_DIGEST, SAVED_PATH, VALID_BASE64

SOCIAL_FEED = "SELECT * FROM social_feed"

WEB_ANALYTICS = "SELECT * FROM web_analytics"

AD_PERFORMANCE = "SELECT * FROM ad_performance"

SPEND_BY_FORMAT = """
SELECT source, ad_format, count(*) AS row_count, sum(net_spend) AS net_spend FROM ad_facts
WHERE business_line = 'GCA' GROUP BY ALL"""

CLICKS_BY_LINE = (
    f"SELECT business_line, source, {sums(['clicks'])} FROM ad_facts GROUP BY ALL"
)

DATED_EXTRACT = f"""
SELECT report_date, {PLATFORM}, {sums(BASIC_MEASURES)} FROM ad_facts
WHERE report_date BETWEEN DATE '2024-11-01' AND DATE '2025-01-15' GROUP BY ALL"""

AD_DAYS = f"""
WITH spend AS (SELECT report_date, ad_name, {sums(["mediabudget", "clicks"])} FROM ({CLEAN_PERFORMANCE}) GROUP BY ALL),
visits AS (SELECT report_date, ad_name, {sums(["sessions", "turnover"])} FROM ({CLEAN_VISITS}) GROUP BY ALL)
FROM spend FULL JOIN visits USING (report_date, ad_name) WHERE report_date IS NOT NULL"""

REPORT_CONTENTS = format_each(
    """SELECT 'by_{0}' AS table_name, 'fresh' AS origin, count(*) AS row_count
    FROM (SELECT DISTINCT report_date, {0} FROM ad_facts)""",
    PLATFORM,
    " UNION ALL ",
)

SAVED_FILES = f"""
SELECT attachment_id, message_id, file_name, {SAVED_PATH} AS saved_path, {CONTENT_DIGEST}
FROM mail_attachments WHERE {VALID_BASE64}"""
