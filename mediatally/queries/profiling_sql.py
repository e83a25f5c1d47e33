"""Expected results of the exact profiling queries, as DuckDB SQL."""

from mediatally.queries.common_sql import (
    DIMENSIONS,
    MEASURES,
    format_each,
    unpivot_metrics,
)


def summary(table: str, columns: list[str] | str) -> str:
    """Build SQL that computes summary statistics for each column."""
    template = f"""SELECT '{{0}}' AS column_name, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS std,
        min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
        quantile_cont(x, 0.75) AS p75, max(x) AS max_value
    FROM (SELECT {{0}}::DOUBLE AS x FROM {table})"""
    return format_each(template, columns, " UNION ALL ")


MEASURE_SUMMARY = summary("ad_facts", MEASURES)

VALUE_COUNTS = format_each(
    """SELECT '{0}' AS column_name, {0} AS column_value, count(*) AS row_count,
        row_number() OVER (ORDER BY count(*) DESC, {0}) AS position
    FROM ad_facts WHERE {0} IS NOT NULL GROUP BY {0}""",
    DIMENSIONS,
    " UNION ALL ",
)

# The extra all-null row does not affect the aggregates; it ensures every pair is returned even for an empty table.
CORRELATIONS = f"""
WITH facts AS (FROM ad_facts UNION ALL BY NAME SELECT NULL AS clicks),
firsts AS (
    SELECT * RENAME (value_name AS column_x, value AS x) FROM (SELECT *, {unpivot_metrics(MEASURES)} FROM facts))
SELECT column_x, value_name AS column_y, regr_count(x, value)::BIGINT AS pair_count,
    IF(isfinite(corr(x, value)), round_even(corr(x, value), 2) + 0, NULL) AS correlation
FROM (SELECT column_x, x, {unpivot_metrics(MEASURES)} FROM firsts) GROUP BY ALL"""
