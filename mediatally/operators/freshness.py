"""Check feeds for stale data, date gaps and days that violate funnel rules."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mediatally.facts import FactSpec
from mediatally.functions.dates import day_span, previous_weekday
from mediatally.functions.media import funnel_rule_violations
from mediatally.operators.aggregate import daily_sums, date_coverage
from mediatally.operators.rows import all_not_null
from mediatally.schema import quote_names


def days_behind(coverage: DataFrame) -> Column:
    """Return the number of days between a group's ``max_date`` and the latest ``max_date`` across all groups.

    The subquery selects the entire freshest row so that it reuses the main query's shuffle instead of rescanning.
    """
    latest_date = coverage.agg(F.max_by(F.struct("*"), "max_date")["max_date"])
    return F.datediff(latest_date.scalar(), "max_date")


def freshness_status(
    coverage: DataFrame, run_date: dt.date, week_ends_on: str = "Sat"
) -> DataFrame:
    """Compare each group's ``max_date`` with the last week-ending date and with the freshest group."""
    max_date = F.col("max_date")
    week_end = previous_weekday(F.lit(run_date), week_ends_on)
    week_end_status = (
        F.when(max_date >= run_date - dt.timedelta(1), "updated")
        .when(max_date >= week_end, f"updated to last {week_ends_on}")
        .otherwise(_missing_days_label(F.datediff(week_end, max_date)))
    )
    lag_status = F.when(F.col("days_behind") == 0, "updated").otherwise(
        _missing_days_label(F.col("days_behind"))
    )
    return coverage.withColumn("days_behind", days_behind(coverage)).withColumns(
        {"vs_last_week_end": week_end_status, "vs_max_date": lag_status}
    )


def check_freshness(
    facts: DataFrame,
    date_col: str,
    keys: Sequence[str],
    run_date: dt.date,
    week_ends_on: str = "Sat",
) -> DataFrame:
    """Return the date coverage and freshness status of each group. Rows with a null date or key are ignored."""
    return freshness_status(
        date_coverage(facts.filter(all_not_null([date_col, *keys])), date_col, keys),
        run_date,
        week_ends_on,
    )


def series_health(facts: DataFrame, spec: FactSpec) -> DataFrame:
    """Report the date range, active days, gap days, lag and days with funnel violations per dimension tuple."""
    coverage = date_coverage(
        daily_sums(facts, spec),
        spec.date,
        spec.dimensions,
        F.count("*").cast("int").alias("active_days"),
        F.count_if(funnel_rule_violations(spec.measures) != "")
        .cast("int")
        .alias("invalid_days"),
    )
    return coverage.select(
        *quote_names(spec.dimensions),
        "min_date",
        "max_date",
        "active_days",
        (day_span("min_date", "max_date") - F.col("active_days")).alias("gap_days"),
        days_behind(coverage).alias("days_behind"),
        "invalid_days",
    )


def _missing_days_label(days: Column) -> Column:
    return F.concat(F.lit("* missing "), days.cast("string"), F.lit(" days"))
