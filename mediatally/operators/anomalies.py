"""Outlier analysis: attribute outliers to their top contributors and detect outliers masked by larger ones."""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediatally.batches import expand_rows
from mediatally.operators.aggregate import sum_by
from mediatally.operators.joins import splittable
from mediatally.operators.ranking import top_n_per_group
from mediatally.operators.rows import all_not_null
from mediatally.operators.variation import (
    RELATIVE_TOLERANCE,
    THRESHOLD_MARGIN,
    compute_z_scores,
)
from mediatally.schema import column, quote, quote_names


def explain_outliers(
    facts_df: DataFrame,
    date_col: str,
    series_keys: Sequence[str],
    segment_col: str,
    measure: str,
    threshold: float = 3.0,
    top_n: int = 3,
) -> DataFrame:
    """Return the ``top_n`` segments per outlier day, ranked by deviation from their mean in the outlier's direction.

    A segment's daily mean is computed over all days of the series. A segment with no rows on the outlier day gets a
    ``part_value`` of 0, so a drop can be attributed to a campaign that stopped.
    """
    quoted_date = quote(date_col)
    quoted_measure = quote(measure)
    quoted_keys = quote_names(series_keys)
    segment_daily_df = sum_by(
        facts_df.filter(all_not_null([date_col, *series_keys])),
        [date_col, *series_keys, segment_col],
        [measure],
        nulls_as_zero=True,
    )
    scored_df = compute_z_scores(
        sum_by(segment_daily_df, [date_col, *series_keys], [measure]),
        series_keys,
        [date_col, *series_keys],
        [measure],
        threshold,
    )
    # Both collect_list results below are bounded to one entry per calendar day.
    outliers_df = scored_df.groupBy(*quoted_keys).agg(
        F.count("*").alias("_days"),
        F.expr(
            f"collect_list(IF(outlier = '!', struct({quoted_date}, z_score), NULL)) AS _unusual"
        ),
    )
    segments_df = segment_daily_df.groupBy(*quoted_keys, quote(segment_col)).agg(
        F.sum(quoted_measure).alias("_total"),
        F.expr(
            f"map_from_entries(collect_list(struct({quoted_date}, {quoted_measure}))) AS _by_day"
        ),
    )
    candidates_df = (
        segments_df.join(
            splittable(outliers_df.filter("size(_unusual) > 0")), list(series_keys)
        )
        .select("*", F.inline("_unusual"))
        .withColumn("part_value", F.expr(f"coalesce(_by_day[{quoted_date}], 0)"))
        # _excess is the deviation times the day count. Ranking on it avoids a division, so ties compare exactly.
        .withColumn("_excess", F.expr("part_value * _days - _total"))
        .selectExpr(
            quoted_date,
            *quoted_keys,
            "z_score",
            quote(segment_col),
            "part_value",
            "_excess",
            "double(_excess) / _days AS deviation",
        )
    )
    order_by = [
        F.expr("IF(z_score > 0, -_excess, _excess)"),
        column(segment_col).asc_nulls_last(),
    ]
    ranked_df = top_n_per_group(
        candidates_df, [date_col, *series_keys], order_by, top_n
    )
    return ranked_df.select(
        quoted_date,
        *quoted_keys,
        "z_score",
        "position",
        quote(segment_col),
        "part_value",
        "deviation",
    )


def detect_outliers_iteratively(
    facts_df: DataFrame,
    date_col: str,
    series_keys: Sequence[str],
    measure: str,
    threshold: float = 3.0,
) -> DataFrame:
    """Repeatedly remove flagged days and recompute each series' z-scores until no outliers remain.

    A large outlier inflates the standard deviation and masks smaller ones. Each flagged day is returned with the
    ``round_number``, mean and standard deviation of the iteration that detected it. A series has at most one value per
    calendar day, so it is processed in memory to avoid a shuffle per iteration. Only series with at least one outlier
    are sent from the JVM to Python.
    """
    z_limit = threshold + THRESHOLD_MARGIN

    def sigma_clip(epoch_days: list[int], daily_values: list[float]) -> Iterator[tuple]:
        days = np.array(epoch_days)
        values = np.array(daily_values)
        round_number = 0
        while len(values) > 1:
            round_number = round_number + 1
            mean = values.mean()
            std = values.std(ddof=1)
            if (
                std <= RELATIVE_TOLERANCE * abs(mean)
                or not (is_outlier := np.abs(values - mean) / std > z_limit).any()
            ):
                return
            for day, value in zip(
                days[is_outlier].tolist(), values[is_outlier].tolist()
            ):
                yield day, round_number, mean, std, value, (value - mean) / std
            days = days[~is_outlier]
            values = values[~is_outlier]

    daily_df = sum_by(
        facts_df.filter(all_not_null([date_col, *series_keys])),
        [date_col, *series_keys],
        [measure],
        nulls_as_zero=True,
    )
    points_df = daily_df.selectExpr(
        *quote_names(series_keys),
        f"unix_date({quote(date_col)}) AS _day",
        f"double({quote(measure)}) AS _value",
    )
    series_df = points_df.groupBy(*quote_names(series_keys)).agg(
        F.expr("sort_array(collect_list(struct(_day, _value))) AS _points"),
        F.expr(
            "try_divide(greatest(max(_value) - avg(_value), avg(_value) - min(_value)), stddev(_value)) AS _worst"
        ),
    )
    candidates_df = series_df.filter(F.col("_worst") > threshold).select(
        *quote_names(series_keys), "_points._day", "_points._value"
    )
    outlier_schema = "_day int, round_number int, mean double, std double, value double, z_score double"
    return expand_rows(
        candidates_df, series_keys, ["_day", "_value"], sigma_clip, outlier_schema
    ).select(
        *quote_names(series_keys),
        F.date_from_unix_date("_day").alias(date_col),
        "round_number",
        "mean",
        "std",
        "value",
        "z_score",
    )
