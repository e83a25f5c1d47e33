"""Funnel validation and z-score outlier detection for aggregated facts.

Each series is aggregated to one row per day or bucket before window functions are applied, so window partition size
is bounded by the date range rather than by a campaign's raw row count.
"""

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mediatally.facts import (
    FactSpec,
    Levels,
    Measures,
    get_deepest_level,
    get_level_dimensions,
)
from mediatally.functions.dates import flag_recent
from mediatally.functions.media import (
    KPIS,
    funnel_rule_violations,
    has_nonnegative_total,
    media_kpis,
)
from mediatally.operators.aggregate import (
    daily_sums,
    sum_by,
    summarize_columns,
    unpivot_structs,
)
from mediatally.operators.ranking import Order, list_order_key
from mediatally.operators.rows import all_not_null
from mediatally.schema import cast_columns, column, quote_names

SCORE_COLUMNS = ("value_name", "mean", "std", "value", "z_score", "outlier")

# Keep floating-point error from giving a constant series a nonzero stddev or pushing a z-score over the threshold.
RELATIVE_TOLERANCE = 1e-12
THRESHOLD_MARGIN = 1e-9


@dataclass(frozen=True)
class ScoringConfig:
    """Settings for z-score outlier detection.

    Each value is included in its own baseline, so the z-score in a series of n values cannot exceed
    ``(n - 1) / sqrt(n)``. A threshold of 3 therefore requires at least 11 values.
    """

    threshold: float = 3.0
    recent_days: int = 7
    kpis: Sequence[str] | None = None
    """KPIs to score in addition to the measures. Defaults to all KPIs that can be derived from the measures."""


DEFAULT_SCORING = ScoringConfig()


def denoised_std(mean: Column | str, std: Column | str) -> Column:
    """Return the standard deviation, or 0 if it is within floating-point tolerance relative to the mean."""
    return F.when(
        column(std) <= F.abs(column(mean)) * RELATIVE_TOLERANCE, 0.0
    ).otherwise(column(std))


def validate_sums(sums: DataFrame, measures: Measures) -> DataFrame:
    """Drop rows with a negative total and add a ``validation`` column listing funnel rule violations."""
    return sums.filter(has_nonnegative_total(measures)).withColumn(
        "validation", funnel_rule_violations(measures)
    )


def invalid_sums(sums: DataFrame, measures: Measures) -> DataFrame:
    """Return the aggregated rows that violate a funnel rule, with the violations in ``validation``."""
    return validate_sums(sums, measures).filter("validation != ''")


def compute_z_scores(
    df: DataFrame,
    series_keys: Sequence[str],
    keep: Sequence[str],
    metrics: Sequence[str],
    threshold: float = 3.0,
) -> DataFrame:
    """Compute z-scores within each series, returning one row per input row and non-null metric.

    The window is applied before unpivoting, so each row is shuffled and sorted once rather than once per metric.
    """
    window = (
        f"OVER (PARTITION BY {', '.join(quote_names(series_keys))})"
        if series_keys
        else "OVER ()"
    )
    stats_exprs = [
        f"named_struct('mean', avg({name}) {window}, 'std', stddev_samp({name}) {window}, 'value', {name}) AS {name}"
        for name in quote_names(metrics)
    ]
    wide_df = cast_columns(df, metrics, "double").selectExpr(
        *quote_names(keep), *stats_exprs
    )
    return (
        unpivot_structs(wide_df, keep, metrics, "value_name")
        .filter("value IS NOT NULL")
        .withColumn("std", denoised_std("mean", "std"))
        .withColumn("z_score", F.expr("try_divide(value - mean, std)"))
        .withColumn(
            "outlier",
            F.when(F.abs("z_score") > threshold + THRESHOLD_MARGIN, "!").otherwise(""),
        )
    )


def score_sums(
    sums: DataFrame,
    series_keys: Sequence[str],
    keep: Sequence[str],
    measures: Measures,
    scoring: ScoringConfig = DEFAULT_SCORING,
) -> DataFrame:
    """Score measures and KPIs, excluding credits (negative totals) and funnel violations from output and baselines."""
    kpi_columns = media_kpis(measures, scoring.kpis)
    valid_df = (
        validate_sums(sums, measures).filter("validation = ''").withColumns(kpi_columns)
    )
    return compute_z_scores(
        valid_df, series_keys, keep, [*measures.names, *kpi_columns], scoring.threshold
    )


def score_days(
    facts: DataFrame,
    spec: FactSpec,
    run_date: dt.date,
    scoring: ScoringConfig = DEFAULT_SCORING,
) -> DataFrame:
    """Score the daily totals of each dimension combination against that combination's history."""
    scored_df = score_sums(
        daily_sums(facts, spec), spec.dimensions, spec.keys, spec.measures, scoring
    )
    return scored_df.select(
        flag_recent(spec.date, run_date, scoring.recent_days).alias("recent"), "*"
    )


def invalid_days(
    facts: DataFrame, spec: FactSpec, run_date: dt.date, recent_days: int = 7
) -> DataFrame:
    """Return the daily totals per dimension combination that violate a funnel rule."""
    invalid_df = invalid_sums(daily_sums(facts, spec), spec.measures)
    return invalid_df.select(
        flag_recent(spec.date, run_date, recent_days).alias("recent"), "*"
    )


def score_buckets(
    buckets: DataFrame,
    measures: Measures,
    levels: Levels,
    run_date: dt.date,
    scoring: ScoringConfig = DEFAULT_SCORING,
) -> DataFrame:
    """Score ``aggregate_by_bucket`` output at the given levels, with separate series per level and bucket length."""
    dimensions = get_level_dimensions(levels)
    bucket_keys = ["date_interval", "min_date", "max_date", *dimensions]
    filtered_df = buckets.filter(F.col("breakdown").isin(*levels))
    scored_df = score_sums(
        filtered_df,
        ["breakdown", "date_interval", *dimensions],
        ["breakdown", *bucket_keys],
        measures,
        scoring,
    )
    recent_flag = flag_recent("max_date", run_date, scoring.recent_days).alias("recent")
    return scored_df.select(
        "breakdown", recent_flag, *quote_names(bucket_keys), *SCORE_COLUMNS
    )


def report_order(measures: Measures, levels: Levels) -> Order:
    """Return sort keys for scored buckets: level (as listed), bucket length, metric (as listed), date descending."""
    level_key = list_order_key("breakdown", list(levels))
    metric_key = list_order_key("value_name", [*measures.names, *KPIS])
    return [level_key, "date_interval", metric_key, F.desc("max_date")]


def sort_by_report_order(
    scored_df: DataFrame, measures: Measures, levels: Levels
) -> DataFrame:
    """Sort scored buckets by ``report_order``."""
    return scored_df.orderBy(*report_order(measures, levels))


def outliers(scored_df: DataFrame) -> DataFrame:
    """Return the rows flagged as outliers, dropping the flag column."""
    return scored_df.filter("outlier = '!'").drop("outlier")


def invalid_finest_buckets(
    buckets: DataFrame,
    measures: Measures,
    levels: Levels,
    length: int,
    run_date: dt.date,
    recent_days: int = 7,
) -> DataFrame:
    """Return the ``aggregate_by_bucket`` rows at the deepest level and given length that violate a funnel rule."""
    level = get_deepest_level(levels)
    finest_df = buckets.filter(
        (F.col("breakdown") == level) & (F.col("date_interval") == length)
    )
    return invalid_sums(finest_df, measures).select(
        flag_recent("max_date", run_date, recent_days).alias("recent"),
        *quote_names(
            [
                "date_interval",
                "min_date",
                "max_date",
                *levels[level],
                *measures.names,
                "validation",
            ]
        ),
    )


def series_statistics(facts: DataFrame, spec: FactSpec) -> DataFrame:
    """Compute each measure's day count, mean and stddev per dimension combination, ignoring days with no value."""
    daily_df = sum_by(
        facts.filter(all_not_null(spec.keys)), spec.keys, spec.measures.names
    )
    statistics = {
        "day_count": "count({0})",
        "mean": "avg(double({0}))",
        "std": "stddev_samp({0})",
    }
    summary_df = summarize_columns(
        daily_df, spec.dimensions, spec.measures.names, statistics, "value_name"
    )
    return summary_df.filter("day_count > 0").withColumn(
        "std", denoised_std("mean", "std")
    )
