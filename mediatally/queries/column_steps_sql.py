"""DuckDB reference SQL for the column function examples."""

from mediatally.queries.campaign_sql import (
    FINAL_COUNTRY,
    VISIT_DATE,
    WEB_PLATFORM,
    keyword_label,
    title_case,
)
from mediatally.queries.common_sql import (
    ALL_RATIOS,
    FUNNEL_VIOLATIONS,
    CONVERSION_MEASURES,
    safe_divide,
    named,
)

VISIT_DATES = f"""
SELECT date_text, {VISIT_DATE} AS report_date, strftime(report_date, '%d/%m/%y') AS short_text,
    strptime(short_text, '%d/%m/%y')::DATE AS read_again
FROM web_analytics"""

WEEK_LABELS = """
SELECT report_date, year(report_date) || '/KW' || week(report_date) AS week,
    isoyear(report_date) || '/KW' || week(report_date) AS iso_week
FROM ad_performance"""

WEEK_ENDS = "SELECT report_date, report_date - dayofweek(report_date)::INT - 1 AS week_end FROM ad_performance"

RECENT_FLAGS = "SELECT report_date, IF(report_date >= DATE '2025-01-22', '!', '') AS recent FROM ad_performance"

NORMALISED_LABELS = f"""
SELECT rtrim(campaign_name, '_') AS campaign_name, {title_case("phase")} AS phase, lower(ad_name) AS ad_name
FROM ad_performance"""

RECODED_MARKETS = (
    "SELECT market, IF(market = 'SL', 'SI', market) AS recoded FROM ad_performance"
)

KEYWORD_HALVES = """
SELECT keyword, split_part(keyword, '_', 1) AS prefix, keyword[length(prefix) + 2:] AS ad_name FROM web_analytics"""

VISIT_PLATFORMS = f"SELECT source_medium, {WEB_PLATFORM} AS platform FROM web_analytics"

TARGET_GROUP_LABELS = f"""
SELECT target_group, IF(target_group IS NULL, NULL, {keyword_label("target_group", "target_group")}) AS label
FROM ad_performance"""

COUNTRY_GROUPS = f"SELECT market, {FINAL_COUNTRY} AS final_country FROM ad_performance"

FILLED_FACTS = """
SELECT coalesce(audience, '* NULL *') AS audience, coalesce(conversions, 0) AS conversions,
    coalesce(placement_name, campaign_name) AS placement_name
FROM ad_facts"""

FINITE_COSTS = """
SELECT startdate, creativeid, IF(isfinite(costinlocalcurrency), costinlocalcurrency, NULL) AS cost FROM network_feed"""

ROW_RATIOS = f"SELECT report_date, placement_name, {named(ALL_RATIOS)} FROM ad_facts"

CLICK_RATES = f"SELECT impressions, clicks, {safe_divide('100 * clicks', 'impressions')} AS ctr_pct FROM network_feed"

ROW_VALIDATIONS = f"SELECT {', '.join(CONVERSION_MEASURES[1:])}, {FUNNEL_VIOLATIONS} AS validation FROM ad_facts"

CAPPED_SCORES = """
SELECT *, IF(score >= 0.7, 0.69, score) AS capped
FROM (SELECT plan_id, unnest(base_scores, recursive := true) FROM media_plans)"""
