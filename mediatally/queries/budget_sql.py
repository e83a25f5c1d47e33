"""DuckDB SQL reference implementations of the budget queries that use no random variation."""

from mediatally.queries.common_sql import (
    BASIC_MEASURES,
    safe_divide,
    format_each,
    coalesced_sums,
)

_DIMENSION_LISTS = {
    "country": "countries",
    "channel": "channels",
    "category": "categories",
    "market": "markets",
    "product": "products",
}
_MEMBER_CTES = ", ".join(
    f"""{name}_members AS (
        SELECT plan_id, entry AS {name}_entry, entry.label AS {name},
            entry.weight / sum(entry.weight) OVER (PARTITION BY plan_id) AS {name}_share
        FROM (SELECT plan_id, unnest({array_column}) AS entry FROM media_plans)
        WHERE entry.label IS NOT NULL AND entry.weight > 0)"""
    for name, array_column in _DIMENSION_LISTS.items()
)


def _date(expr: str) -> str:
    return f"IF(regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'), TRY_CAST({expr} AS DATE), NULL)"


def _slope(y: str, x: str) -> str:
    return (
        "("
        + safe_divide(
            f"sum({x}::DOUBLE * {y})",
            f"sum({x}::DOUBLE * {x}) FILTER ({y} IS NOT NULL)",
        )
        + ")"
    )


PLAN_WEEKS = """
SELECT plan_id, week, start_date + 7 * (week - 1) AS week_date
FROM (SELECT *, unnest(range(1, weeks + 1))::INT AS week FROM media_plans WHERE start_date IS NOT NULL)"""

DIMENSION_GRID = f"""
WITH {_MEMBER_CTES}
SELECT plan_id, {", ".join(_DIMENSION_LISTS)}, {format_each("{0}_share", list(_DIMENSION_LISTS))},
    {format_each("{0}_share", list(_DIMENSION_LISTS), " * ")} AS cell_share
FROM media_plans {format_each("JOIN {0}_members USING (plan_id)", list(_DIMENSION_LISTS), " ")}"""

ALLOCATED_BUDGET = f"""
SELECT plan_id, {", ".join(_DIMENSION_LISTS)}, week, week_date, total_spend * country_share / weeks AS country_week_spend,
    total_spend * cell_share / weeks AS spend
FROM media_plans JOIN ({DIMENSION_GRID}) USING (plan_id) JOIN ({PLAN_WEEKS}) USING (plan_id)
WHERE total_spend IS NOT NULL"""

PLANNED_FUNNEL = f"""
WITH {_MEMBER_CTES}
SELECT plan_id, country, channel, total_spend * country_share * channel_share AS spend,
    {safe_divide("spend", "channel_entry.cpc")} AS clicks, {safe_divide("100 * clicks", "channel_entry.ctr")} AS impressions,
    clicks * channel_entry.engagement_rate / 100 AS engagements, 0.03 * clicks AS conversions,
    impressions * channel_entry.vcr AS completed_views, spend * roas AS revenue
FROM media_plans JOIN country_members USING (plan_id) JOIN channel_members USING (plan_id)
WHERE total_spend IS NOT NULL"""

PACING = f"""
WITH planned AS (
    SELECT campaign_id, week_date - dayofweek(week_date)::INT AS week_start, sum(total_spend / weeks) AS budget
    FROM media_plans JOIN ({PLAN_WEEKS}) USING (plan_id)
    WHERE campaign_id IS NOT NULL AND total_spend IS NOT NULL GROUP BY ALL),
actual AS (
    SELECT campaign_id, report_date - dayofweek(report_date)::INT AS week_start, sum(net_spend) AS spent FROM ad_facts
    WHERE report_date IS NOT NULL AND campaign_id IN (SELECT campaign_id FROM planned) GROUP BY ALL)
SELECT *, {safe_divide("actual_to_date", "planned_to_date")} AS pacing FROM (
    SELECT campaign_id, week_start, coalesce(budget, 0) AS planned_spend, coalesce(spent, 0) AS actual_spend,
        sum(planned_spend) OVER so_far AS planned_to_date, sum(actual_spend) OVER so_far AS actual_to_date
    FROM planned FULL JOIN actual USING (campaign_id, week_start)
    WINDOW so_far AS (PARTITION BY campaign_id ORDER BY week_start))"""

CHANNEL_RATES = f"""
SELECT country, channel, count(*) AS training_rows, {safe_divide("1", _slope("clicks", "net_spend"))} AS cpc,
    100 * {_slope("clicks", "impressions")} AS ctr, 100 * {_slope("engagements", "clicks")} AS engagement_rate,
    {_slope("conversions", "clicks")} AS conversion_rate, {_slope("video_100", "impressions")} AS vcr,
    {_slope("revenue", "net_spend")} AS roas
FROM ad_facts
WHERE country IS NOT NULL AND channel IS NOT NULL AND net_spend > 0 AND impressions > 0
    AND clicks BETWEEN 0 AND impressions
GROUP BY ALL"""

RESOLVED_RANGES = f"""
WITH given AS (
    SELECT plan_id, {_date("report_from")} AS a, {_date("report_to")} AS b, coalesce(period_days, 30) - 1 AS reach,
        DATE '2025-01-29' - coalesce(exclude_days, 1) AS default_end
    FROM media_plans
    WHERE (coalesce(report_from, '') = '' OR a IS NOT NULL) AND (coalesce(report_to, '') = '' OR b IS NOT NULL)),
completed AS (
    SELECT plan_id, coalesce(b, a + reach, default_end) AS range_end, coalesce(a, range_end - reach) AS range_start
    FROM given)
SELECT plan_id, IF(range_end IS NULL, 'unreadable', IF(range_end < range_start, 'reversed', 'ok')) AS status,
    range_start, range_end, (range_end - range_start)::INT AS day_diff,
    IF(status = 'ok', date_diff('month', range_start, range_end) - (day(range_end) < day(range_start))::INT, NULL)::INT
        AS month_diff,
    month_diff // 12 AS year_diff, strftime(range_start, '%d/%m/%Y') AS start_text,
    strftime(range_end, '%d/%m/%Y') AS end_text
FROM media_plans LEFT JOIN completed USING (plan_id)"""

RANGE_CHUNKS = f"""
WITH ranges AS (
    SELECT plan_id, {_date("report_from")} AS a, {_date("report_to")} AS b, coalesce(chunk_days, 1) AS n,
        unnest(['forward', 'backward']) AS direction
    FROM media_plans),
days AS (SELECT *, a + unnest(range(b - a + 1))::INT AS day FROM ranges WHERE n >= 1)
SELECT plan_id, direction, (IF(direction = 'forward', day - a, b - day) // n + 1)::INT AS chunk_number,
    min(day) AS chunk_start, max(day) AS chunk_end, count(*)::INT AS day_count
FROM days GROUP BY ALL"""

CHUNK_DELIVERY = f"""
SELECT plan_id, plans.campaign_id, chunk_start, chunk_end, count(report_date) AS fact_rows, {coalesced_sums(BASIC_MEASURES)}
FROM ({RANGE_CHUNKS}) JOIN media_plans AS plans USING (plan_id)
LEFT JOIN ad_facts ON ad_facts.campaign_id = plans.campaign_id AND report_date BETWEEN chunk_start AND chunk_end
WHERE direction = 'forward' GROUP BY ALL"""

DEFAULT_RANGES = f"""
SELECT plan_id, status, range_start, range_end, day_diff
FROM ({RESOLVED_RANGES.replace("period_days", "NULL").replace("exclude_days", "NULL")})"""

WEEKLY_REQUESTS = f"""
SELECT plan_id, skipped // 7 + 1 AS chunk_number, strftime(range_start + skipped, '%Y%m%d') AS chunk_start,
    strftime(least(range_start + skipped + 6, range_end), '%Y%m%d') AS chunk_end
FROM (SELECT *, unnest(range(0, day_diff + 1, 7))::INT AS skipped FROM ({DEFAULT_RANGES}))"""

MARKET_PRODUCT_GRID = f"""
WITH {_MEMBER_CTES}
SELECT plan_id, market, product, market_share, product_share, market_share * product_share AS cell_share
FROM market_members JOIN product_members USING (plan_id)"""

UNVARIED_SCORES = f"""
WITH {_MEMBER_CTES}, scores AS (SELECT plan_id, unnest(base_scores) AS base FROM media_plans)
SELECT plan_id, country, base.metric, week, week_date, base.score AS base_score,
    IF(base.score >= 1, 0.99, base.score) AS score
FROM country_members JOIN scores USING (plan_id) JOIN ({PLAN_WEEKS}) USING (plan_id) WHERE base.metric IS NOT NULL"""

FUNNEL_AT_FITTED_RATES = f"""
SELECT country, channel, 1000::DOUBLE AS spend, {safe_divide("spend", "cpc")} AS clicks,
    {safe_divide("100 * clicks", "ctr")} AS impressions, clicks * engagement_rate / 100 AS engagements,
    clicks * conversion_rate AS conversions, impressions * vcr AS completed_views, spend * roas AS revenue
FROM ({CHANNEL_RATES})"""
