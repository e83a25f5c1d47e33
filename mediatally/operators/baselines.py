"""Baseline rates and forecasts fitted to historical delivery data."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mediatally.functions.numbers import ratio
from mediatally.operators.aggregate import sum_by
from mediatally.operators.rows import DateWindow, all_not_null
from mediatally.schema import column, quote, quote_names

# Lower bound on the weekday factor, which prevents division by zero in the weekday adjustment.
_MIN_WEEKDAY_FACTOR = 0.05


def fit_channel_rates(facts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit channel rates as least-squares slopes through the origin, in the units used by plans.

    Only rows with positive spend, positive impressions and clicks between 0 and impressions are used for training.
    """
    is_valid = F.expr(
        "net_spend > 0 AND impressions > 0 AND clicks BETWEEN 0 AND impressions"
    )
    agg_exprs = {
        "training_rows": F.count("*"),
        "cpc": ratio(F.lit(1), _slope("clicks", "net_spend")),
        "ctr": 100 * _slope("clicks", "impressions"),
        "engagement_rate": 100 * _slope("engagements", "clicks"),
        "conversion_rate": _slope("conversions", "clicks"),
        "vcr": _slope("video_100", "impressions"),
        "roas": _slope("revenue", "net_spend"),
    }
    training_df = facts_df.filter(all_not_null(keys) & is_valid)
    return training_df.groupBy(*quote_names(keys)).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )


def forecast_days(
    facts_df: DataFrame,
    date_col: str,
    series_keys: Sequence[str],
    measure: str,
    horizon: DateWindow,
    min_training_days: int = 14,
    level_days: int = 3,
) -> DataFrame:
    """Forecast the ``expected`` value of each series for each day of the horizon, training only on days before it.

    The model is a recent level times a weekday factor. Both are medians, so they are robust to a single spike. For
    comparison, the result also includes the ``actual`` sum (null for days without rows) and the ``training_mean``.
    """
    quoted_keys = quote_names(series_keys)
    day = column(date_col)
    valid_df = facts_df.filter(
        all_not_null([date_col, *series_keys]) & (day <= horizon.last)
    )
    # The grain is one row per series and day from here on; all windows and the final aggregation reuse this shuffle.
    daily_df = sum_by(
        valid_df, [date_col, *series_keys], [measure], nulls_as_zero=True
    ).repartition(*quoted_keys)
    daily_df = daily_df.withColumn(
        "_seen", F.when(day < horizon.first, column(measure))
    )
    recency_rank = F.row_number().over(
        Window.partitionBy(*quoted_keys).orderBy(F.isnull("_seen"), day.desc())
    )
    models_df = (
        _with_weekday_factors(daily_df, date_col, series_keys, horizon.first)
        .withColumn("_recency", recency_rank)
        .groupBy(*quoted_keys)
        .agg(
            F.expr("count(_seen) AS _training_days"),
            F.expr("try_divide(double(sum(_seen)), count(_seen)) AS training_mean"),
            F.expr(
                f"median(IF(_recency <= {level_days:d}, _seen / _factor, NULL)) AS _level"
            ),
            F.expr(
                "map_from_entries(collect_set(struct(_weekday, _factor))) AS _factors"
            ),
            F.expr(
                f"collect_list(IF(_seen IS NULL, struct({quote(date_col)}, {quote(measure)}), NULL)) AS _actuals"
            ),
        )
    )
    trained_df = models_df.filter(F.col("_training_days") >= min_training_days)
    return trained_df.withColumn(date_col, F.explode(F.lit(horizon.days))).select(
        *quoted_keys,
        day,
        "training_mean",
        F.expr(
            f"greatest(_level * coalesce(_factors[dayofweek({quote(date_col)})], 1), 0D) AS expected"
        ),
        F.map_from_entries("_actuals")[day].alias("actual"),
    )


def _with_weekday_factors(
    daily_df: DataFrame, date_col: str, series_keys: Sequence[str], cutoff: dt.date
) -> DataFrame:
    """Add a seasonality ``_factor`` per series and weekday: the median ratio of that day's value to its week's median.

    A neutral ratio of 1 is included in the median, so it is robust to a spike even with only two weeks of history.
    """
    week_window = Window.partitionBy(*quote_names(series_keys), "_week")
    weekday_window = Window.partitionBy(*quote_names(series_keys), "_weekday")
    calendar_cols = {
        "_week": F.ceil(F.datediff(F.lit(cutoff), column(date_col)) / 7),
        "_weekday": F.dayofweek(column(date_col)),
    }
    ratios_df = daily_df.withColumns(calendar_cols).withColumn(
        "_relative", ratio("_seen", F.median("_seen").over(week_window))
    )
    sorted_ratios_df = ratios_df.withColumn(
        "_votes",
        F.sort_array(
            F.array_append(F.collect_list("_relative").over(weekday_window), 1.0)
        ),
    )
    median = F.expr("(_votes[(size(_votes) - 1) >> 1] + _votes[size(_votes) >> 1]) / 2")
    return sorted_ratios_df.withColumn(
        "_factor", F.greatest(median, F.lit(_MIN_WEEKDAY_FACTOR))
    )


def _slope(y: str, x: str) -> Column:
    return F.expr(
        f"try_divide(sum(double({x}) * {y}), sum(nvl2({y}, double({x}) * {x}, NULL)))"
    )
