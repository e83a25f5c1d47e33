"""Expected results of the extract queries, as DuckDB SQL."""

from mediatally.queries.common_sql import (
    BASIC_MEASURES,
    CAMPAIGN,
    CONVERSION_MEASURES,
    DIMENSIONS,
    MEASURES,
    PLATFORM,
    all_not_null,
    unpivot_metrics,
    sums,
)
from mediatally.queries.mail_sql import VALID_BASE64

TRAILING_EXTRACT = f"""
SELECT report_date, {DIMENSIONS}, {sums(MEASURES)} FROM ad_facts
WHERE report_date BETWEEN DATE '2024-10-31' AND DATE '2025-01-28' GROUP BY ALL"""

DECEMBER_EXTRACT = f"""
SELECT report_date, source, {PLATFORM}, ad_format, objective, {sums(CONVERSION_MEASURES)} FROM ad_facts
WHERE report_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31' GROUP BY ALL"""

RELOADED_EXTRACT = f"""
WITH seen AS (
    SELECT *, CASE WHEN report_date BETWEEN DATE '2024-12-30' AND DATE '2025-01-28' THEN DATE '2025-01-29'
        WHEN report_date BETWEEN DATE '2024-12-23' AND DATE '2025-01-21' THEN DATE '2025-01-22'
        WHEN report_date BETWEEN DATE '2024-12-16' AND DATE '2025-01-14' THEN DATE '2025-01-15' END AS run_date
    FROM ad_facts)
SELECT report_date, source, {PLATFORM}, {sums(BASIC_MEASURES)}, run_date FROM seen
WHERE loaded_at < run_date + INTERVAL 12 HOUR GROUP BY ALL"""

SORTED_METRICS = f"""
WITH days AS (SELECT report_date, {CAMPAIGN}, {sums(BASIC_MEASURES)} FROM ad_facts GROUP BY ALL)
SELECT row_number() OVER (ORDER BY list_position({BASIC_MEASURES}, value_name), report_date DESC NULLS LAST,
    {CAMPAIGN}) AS position, value_name, report_date, {CAMPAIGN}, value
FROM (SELECT *, {unpivot_metrics(BASIC_MEASURES)} FROM days) WHERE value IS NOT NULL"""

_HEADERS = [
    "Date",
    "Source",
    "Country",
    "Channel",
    "Platform",
    "Campaign Name",
    "Net Spend",
    "Impressions",
    "Clicks",
]
_CSV_COLUMN_EXPRS = ", ".join(
    f"fields[list_position(header, '{name}')] AS {name.lower().replace(' ', '_')}"
    for name in _HEADERS
)

DELIVERY_FILE_FACTS = rf"""
WITH files AS (
    SELECT attachment_id, ltrim(try(decode(from_base64(content_bytes))), chr(65279)) AS text,
        regexp_extract_all(text, '(?:"[^"]*"|[^"\r\n])+') AS records
    FROM mail_attachments WHERE file_name LIKE 'delivery%.csv' AND {VALID_BASE64}),
records AS (SELECT attachment_id, generate_subscripts(records, 1) AS number, unnest(records) AS record FROM files),
split AS MATERIALIZED (
    SELECT attachment_id, number, [nullif(IF(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(',' || record, ',((?:"[^"]*"|[^",])*)', 1)] AS fields
    FROM records),
cells AS (
    SELECT {_CSV_COLUMN_EXPRS}
    FROM split JOIN (SELECT attachment_id, fields AS header FROM split WHERE number = 1) USING (attachment_id)
    WHERE number > 1 AND len(fields) = len(header) AND list_has_all(header, {_HEADERS})),
readable AS MATERIALIZED (
    SELECT *, try_strptime(date, '%d/%m/%Y')::DATE AS report_date FROM cells
    WHERE regexp_full_match(date, '\d+/\d+/\d\d\d\d')
        AND regexp_full_match(concat(net_spend, ' ', impressions, ' ', clicks), '(-?\d+(\.\d+)?)? (-?\d+)? (-?\d+)?'))
SELECT report_date, source, {CAMPAIGN}, coalesce(sum(net_spend::DECIMAL(38, 12)), 0)::DECIMAL(28, 2) AS net_spend,
    coalesce(sum(impressions::BIGINT), 0)::BIGINT AS impressions, coalesce(sum(clicks::BIGINT), 0)::BIGINT AS clicks
FROM readable WHERE {all_not_null(f"report_date, source, {CAMPAIGN}")} GROUP BY ALL"""
