"""Expected results of the data quality queries, as DuckDB SQL."""

from mediatally.queries.campaign_sql import BLEND
from mediatally.queries.common_sql import (
    ALL_RATIOS,
    BASIC_MEASURES,
    BASIC_RATIOS,
    FUNNEL_VIOLATIONS,
    CAMPAIGN,
    CHANNEL,
    CONVERSION_MEASURES,
    DIMENSIONS,
    LEVELS,
    MEASURES,
    PLATFORM,
    VIDEO_FUNNEL_VIOLATION,
    all_not_null,
    expand_levels,
    unpivot_metrics,
    named,
    ratios,
    sums,
    coalesced_sums,
)

_ANY_RULE_VIOLATED = (
    f"clicks > impressions OR conversions > clicks OR {VIDEO_FUNNEL_VIOLATION}"
)
_RECENT_FLAG = "IF(max_date >= DATE '2025-01-22', '!', '') AS recent"


def _facts_since_sql(start_date: str) -> str:
    return f"(FROM ad_facts WHERE report_date BETWEEN DATE '{start_date}' AND DATE '2025-01-28')"


def buckets(
    table: str, levels: dict[str, str], interval_days: list[int], measures: list[str]
) -> str:
    """Build SQL that sums the measures per level and date bucket. The last level must include all dimensions."""
    return f"""
    WITH stacked AS ({expand_levels(table, levels, measures)}),
    spans AS (SELECT breakdown, min(report_date) AS earliest, max(report_date) AS latest FROM stacked GROUP BY ALL),
    numbered AS (
        SELECT *, unnest(range(greatest(1, (latest - earliest + 1) // date_interval)))::INT AS bucket_number
        FROM (SELECT *, unnest({interval_days}) AS date_interval FROM spans)),
    cut AS (SELECT *, latest - bucket_number * date_interval AS max_date, max_date - date_interval + 1 AS min_date
        FROM numbered)
    SELECT breakdown, date_interval, bucket_number, min_date, max_date, {list(levels.values())[-1]},
        {coalesced_sums(measures)}
    FROM stacked JOIN cut USING (breakdown) WHERE report_date BETWEEN min_date AND max_date GROUP BY ALL"""


def daily_statistics_sql(dimensions: str, measures: list[str]) -> str:
    """Build SQL that computes the count, mean and standard deviation of each measure's daily sums."""
    return f"""
    WITH days AS (
        SELECT report_date, {dimensions}, {sums(measures)} FROM ad_facts
        WHERE {all_not_null("report_date, " + dimensions)} GROUP BY ALL)
    SELECT {dimensions}, value_name, count(*) AS day_count, avg(value) AS mean,
        IF(stddev_samp(value) <= 1e-12 * abs(avg(value)), 0, stddev_samp(value)) AS std
    FROM (SELECT *, {unpivot_metrics(measures)} FROM days) WHERE value IS NOT NULL GROUP BY ALL"""


def _scores(
    table: str,
    levels: dict[str, str],
    interval_days: list[int],
    measures: list[str],
    ratio_exprs: dict[str, str],
    invalid_condition: str,
) -> str:
    dimensions = list(levels.values())[-1]
    return f"""
    WITH points AS (
        SELECT *, {unpivot_metrics(measures, ratio_exprs)} FROM ({buckets(table, levels, interval_days, measures)})
        WHERE {" + ".join(measures)} >= 0 AND NOT ({invalid_condition})),
    spreads AS (
        SELECT *, avg(value) OVER series AS mean, stddev_samp(value) OVER series AS spread
        FROM points WHERE value IS NOT NULL
        WINDOW series AS (PARTITION BY breakdown, date_interval, {dimensions}, value_name))
    SELECT breakdown, {_RECENT_FLAG}, date_interval, min_date, max_date, {dimensions}, value_name, mean,
        IF(spread <= 1e-12 * abs(mean), 0, spread) AS std, value, (value - mean) / nullif(std, 0) AS z_score,
        IF(abs(z_score) > 3 + 1e-9, '!', '') AS outlier
    FROM spreads"""


def _filter_outliers_sql(scores_query: str) -> str:
    return f"SELECT * EXCLUDE (outlier) FROM ({scores_query}) WHERE outlier = '!'"


def _to_daily_sql(bucketed_query: str) -> str:
    return f"SELECT * EXCLUDE (breakdown, date_interval, min_date) RENAME (max_date AS report_date) FROM ({bucketed_query})"


def _invalid_periods_sql(period_days: int) -> str:
    return f"""
    SELECT {_RECENT_FLAG}, * EXCLUDE (bucket_number), {FUNNEL_VIOLATIONS} AS validation
    FROM ({buckets("ad_facts", {"Campaign": CAMPAIGN}, [period_days], MEASURES)})
    WHERE {" + ".join(MEASURES)} >= 0 AND ({_ANY_RULE_VIOLATED})"""


def _period_changes_sql(
    levels: dict[str, str],
    interval_days: list[int],
    measures: list[str],
    ratio_exprs: dict[str, str],
) -> str:
    dimensions = list(levels.values())[-1]
    return f"""
    WITH stacked AS ({expand_levels(_facts_since_sql("0001-01-01"), levels, measures)}),
    aged AS (
        SELECT *, unnest({interval_days}) AS period_days
        FROM (SELECT *, max(report_date) OVER (PARTITION BY breakdown) AS latest FROM stacked)),
    periods AS (
        SELECT breakdown, period_days, latest, (latest - report_date) // period_days AS back, {dimensions},
            {coalesced_sums(measures)}
        FROM aged GROUP BY ALL),
    compared AS (
        SELECT breakdown, period_days,
            IF(period_days = 1, '', (latest - period_days + 1) || ' to ') || latest AS date_range,
            {dimensions}, value_name,
            coalesce(sum(value) FILTER (back = 0), 0) AS value,
            coalesce(sum(value) FILTER (back = 1), 0) AS value_comparison
        FROM (SELECT *, {unpivot_metrics(measures, ratio_exprs)} FROM periods) GROUP BY ALL)
    SELECT *, value / nullif(value_comparison, 0) - 1 AS value_pct
    FROM compared WHERE value <> 0 OR value_comparison <> 0"""


_REACH_MEASURES = [name for name in MEASURES if name not in ("conversions", "revenue")]
_REACH_RULE_VIOLATED = f"clicks > impressions OR {VIDEO_FUNNEL_VIOLATION}"
REACH_OUTLIERS = _filter_outliers_sql(
    _scores(
        _facts_since_sql("2024-11-30"),
        LEVELS,
        [1, 7],
        _REACH_MEASURES,
        ratios("ctr cpm cpc cpv"),
        _REACH_RULE_VIOLATED,
    )
)

_CHANNEL_PLATFORM_LEVELS = {"Channel": CHANNEL, "Platform": PLATFORM}
CONVERSION_OUTLIERS = _filter_outliers_sql(
    _scores(
        _facts_since_sql("2024-12-30"),
        _CHANNEL_PLATFORM_LEVELS,
        [1, 7],
        CONVERSION_MEASURES,
        ratios("ctr cvr cpm cpc cpa"),
        _ANY_RULE_VIOLATED,
    )
)

BLEND_OUTLIERS = _filter_outliers_sql(
    _scores(
        f"(FROM ({BLEND}) WHERE platform <> '' AND phase <> '' AND campaign_name <> '' AND ad_name <> '')",
        {
            "Phase": "final_country, phase",
            "Campaign": "final_country, phase, campaign_name",
            "Ad": "final_country, phase, campaign_name, ad_name",
        },
        [1, 7],
        "mediabudget impressions clicks revenue video_views watched_50 watched_100 engagement".split(),
        ratios("ctr cpm cpc cpv", spend="mediabudget"),
        "clicks > impressions",
    )
)

ALL_OUTLIERS = _filter_outliers_sql(
    _scores("ad_facts", LEVELS, [1, 7], MEASURES, ALL_RATIOS, _ANY_RULE_VIOLATED)
)

CHANNEL_SCORES = _to_daily_sql(
    _scores(
        "ad_facts", {"Channel": CHANNEL}, [1], MEASURES, ALL_RATIOS, _ANY_RULE_VIOLATED
    )
)

LEVEL_SCORES = _scores(
    "ad_facts", LEVELS, [1, 7], BASIC_MEASURES, BASIC_RATIOS, "clicks > impressions"
)

COUNTRY_SCORES = _scores(
    "ad_facts",
    {"Market": "country"},
    [1, 7],
    BASIC_MEASURES,
    BASIC_RATIOS,
    "clicks > impressions",
)

# ad_performance represents the union of the performance sheets, whose extract drops rows with any null key.
MARKET_SCORES = _scores(
    "(FROM ad_performance WHERE platform IS NOT NULL)",
    {"Market": "market"},
    [1, 7],
    ["mediabudget", "impressions", "clicks"],
    ratios("ctr cpm cpc", spend="mediabudget"),
    "clicks > impressions",
)

INVALID_CAMPAIGN_DAYS = _to_daily_sql(_invalid_periods_sql(1))

INVALID_CAMPAIGN_WEEKS = (
    f"SELECT * EXCLUDE (breakdown) FROM ({_invalid_periods_sql(7)})"
)

WEEK_ON_WEEK = f"""
SELECT * EXCLUDE (breakdown, period_days) FROM ({_period_changes_sql({"Platform": PLATFORM}, [7], MEASURES, ALL_RATIOS)})"""

LEVEL_CHANGES = _period_changes_sql(LEVELS, [1, 7, 30], BASIC_MEASURES, BASIC_RATIOS)

CAMPAIGN_WEEKS = f"""
SELECT * EXCLUDE (breakdown, date_interval) FROM ({buckets("ad_facts", {"Campaign": CAMPAIGN}, [7], MEASURES)})"""

FRESHNESS_STATUS = """
    (max(max_date) OVER () - max_date)::INT AS days_behind,
    CASE WHEN max_date >= DATE '2025-01-28' THEN 'updated'
        WHEN max_date >= DATE '2025-01-25' THEN 'updated to last Sat'
        ELSE '* missing ' || (DATE '2025-01-25' - max_date) || ' days' END AS vs_last_week_end,
    IF(days_behind = 0, 'updated', '* missing ' || days_behind || ' days') AS vs_max_date"""

FRESHNESS = f"""
SELECT *, {FRESHNESS_STATUS} FROM (
    SELECT source, platform, min(report_date) AS min_date, max(report_date) AS max_date
    FROM {_facts_since_sql("2024-12-30")} WHERE {all_not_null("source, platform")} GROUP BY ALL)"""

QUARANTINE = f"""
SELECT report_date, source, {CAMPAIGN}, placement_name, {", ".join(CONVERSION_MEASURES[1:])}, loaded_at,
    {FUNNEL_VIOLATIONS} AS validation
FROM ad_facts WHERE {_ANY_RULE_VIOLATED}"""

FREQUENCIES = f"""
WITH labels AS (
    SELECT report_date, unnest(['audience', 'objective']) AS variable_name,
        unnest([coalesce(audience, '* NULL *'), coalesce(objective, '* NULL *')]) AS variable_value
    FROM (SELECT DISTINCT report_date, {DIMENSIONS} FROM {_facts_since_sql("2024-11-30")}))
SELECT *, (max_date - min_date + 1)::INT AS day_span,
    row_number() OVER (PARTITION BY variable_name ORDER BY row_count, variable_value)::INT AS position
FROM (SELECT variable_name, variable_value, count(*) AS row_count, min(report_date) AS min_date,
    max(report_date) AS max_date FROM labels GROUP BY ALL)"""

LEVEL_KPIS = f"""
SELECT *, {named(ALL_RATIOS)} FROM (
    SELECT breakdown, report_date, {CAMPAIGN}, objective, {coalesced_sums(MEASURES)}
    FROM ({expand_levels("ad_facts", LEVELS | {"Objective": "platform, objective"}, MEASURES)}) GROUP BY ALL)"""

SERIES_STATISTICS = daily_statistics_sql(CAMPAIGN, MEASURES)

OUTLIER_CAMPAIGNS = f"""
WITH spends AS (
    SELECT report_date, {CHANNEL}, campaign_name, coalesce(sum(net_spend), 0) AS spend FROM ad_facts
    WHERE {all_not_null("report_date, " + CHANNEL)} GROUP BY ALL),
days AS (
    SELECT report_date, {CHANNEL}, count(*) OVER series AS n,
        (total - avg(total) OVER series) / nullif(stddev_samp(total) OVER series, 0) AS z_score
    FROM (SELECT report_date, {CHANNEL}, sum(spend)::DOUBLE AS total FROM spends GROUP BY ALL)
    WINDOW series AS (PARTITION BY {CHANNEL})),
parts AS (
    SELECT days.report_date, {CHANNEL}, z_score, n, campaign_name, sum(spend) AS total,
        coalesce(sum(spend) FILTER (spends.report_date = days.report_date), 0) AS campaign_spend
    FROM days JOIN spends USING ({CHANNEL}) WHERE abs(z_score) > 3 + 1e-9 GROUP BY ALL)
SELECT report_date, {CHANNEL}, z_score,
    row_number() OVER (PARTITION BY report_date, {CHANNEL}
        ORDER BY sign(z_score) * (campaign_spend * n - total) DESC, campaign_name NULLS LAST)::INT AS position,
    campaign_name, campaign_spend, (campaign_spend * n - total)::DOUBLE / n AS deviation
FROM parts QUALIFY position <= 3"""

ITERATIVE_OUTLIERS = f"""
WITH RECURSIVE passes AS (
    SELECT {CAMPAIGN}, report_date, 0 AS round_number, 0::DOUBLE AS mean, 0::DOUBLE AS std,
        coalesce(sum(net_spend), 0)::DOUBLE AS value, false AS removed, true AS goes_on
    FROM ad_facts WHERE {all_not_null("report_date, " + CAMPAIGN)} GROUP BY {CAMPAIGN}, report_date
    UNION ALL
    SELECT *, bool_or(removed) OVER (PARTITION BY {CAMPAIGN}) FROM (
        SELECT {CAMPAIGN}, report_date, round_number + 1, avg(value) OVER series AS m,
            stddev_samp(value) OVER series AS s, value,
            coalesce(s > 1e-12 * abs(m) AND abs(value - m) / s > 3 + 1e-9, false) AS removed
        FROM passes WHERE goes_on AND NOT passes.removed WINDOW series AS (PARTITION BY {CAMPAIGN})))
SELECT * EXCLUDE (removed, goes_on), (value - mean) / std AS z_score FROM passes WHERE removed"""
