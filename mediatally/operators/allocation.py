"""Allocate budget plans across dimensions and weeks.

Each plan is one row with arrays of weighted dimension members. The grid is built by exploding those arrays, so no join
is needed. Rows are repartitioned between explodes to avoid skew when a plan has far more cells than the others.
"""

import operator
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mediatally.functions.dates import week_start
from mediatally.functions.draws import jitter, uniform
from mediatally.functions.numbers import cap_score, ratio
from mediatally.operators.aggregate import sum_by
from mediatally.operators.rows import all_not_null, stack
from mediatally.schema import quote
from mediatally.session import repartition_by_size

# Maps each grid dimension to the plan's array column that holds its members.
WEIGHT_LISTS = {
    "country": "countries",
    "channel": "channels",
    "category": "categories",
    "market": "markets",
    "product": "products",
}
_CHANNEL_RATE_COLUMNS = ("cpc", "ctr", "engagement_rate", "vcr")
_COUNTRY_WEEK_KEYS = ("plan_id", "country.label", "week")
_INNER_DIMENSIONS = ("channel", "category", "market", "product")
_CELL_BYTES = 64
_HAS_SCHEDULE_SQL = "start_date IS NOT NULL AND weeks >= 1"


@dataclass(frozen=True)
class VariationConfig:
    """Random seed and factor ranges used to simulate delivery from a plan."""

    seed: int = 1
    shares: tuple[float, float] = (0.8, 1.2)
    rates: tuple[float, float] = (0.5, 1.5)
    conversion_rate: tuple[float, float] = (0.01, 0.05)


def normalize_weights(array_col: str) -> Column:
    """Keep the array entries with a label and a positive weight, and add each one's ``share`` of their total weight."""
    valid_entries_sql = f"filter({quote(array_col)}, entry -> entry.label IS NOT NULL AND entry.weight > 0)"
    return F.aggregate(
        F.expr(f"{valid_entries_sql}.weight"),
        F.lit(0.0),
        operator.add,
        lambda total: F.transform(
            F.expr(valid_entries_sql),
            lambda entry: entry.withField("share", entry["weight"] / total),
        ),
    )


def expand_weeks(plans_df: DataFrame) -> DataFrame:
    """Explode each row into ``week`` 1 to ``weeks`` and add ``week_date``. Rows without a schedule are dropped."""
    weekly_df = plans_df.filter(_HAS_SCHEDULE_SQL).withColumn(
        "week", F.expr("explode(sequence(1, weeks))")
    )
    return weekly_df.withColumn(
        "week_date", F.expr("date_add(start_date, 7 * (week - 1))")
    )


def build_dimension_grid(
    plans_df: DataFrame, dimensions: Sequence[str] = tuple(WEIGHT_LISTS)
) -> DataFrame:
    """Return every combination of each plan's dimension members, with their shares and the product of those shares."""
    outer_dim, *inner_dims = dimensions
    outer_df = _members(_normalise_weights(plans_df), [outer_dim])
    cells_df = _members(
        _repartition_for_explode(
            outer_df,
            ["plan_id", f"{outer_dim}.label"],
            map(WEIGHT_LISTS.get, inner_dims),
        ),
        inner_dims,
    )
    share_exprs = [f"{name}.share AS {name}_share" for name in dimensions]
    return cells_df.selectExpr(
        "plan_id",
        *_label_exprs(dimensions),
        *share_exprs,
        f"{_share_product_expr(dimensions)} AS cell_share",
    )


def allocate_budget(plans_df: DataFrame) -> DataFrame:
    """Allocate each budget evenly across weeks and by share across the grid. Spend sums to the plan's total."""
    country_weeks_df = expand_weeks(
        _members(_normalise_weights(_filter_budgeted_plans(plans_df)), ["country"])
    )
    country_weeks_df = country_weeks_df.withColumn(
        "country_week_spend", F.expr("total_spend * country.share / weeks")
    )
    return _members(
        _repartition_for_explode(
            country_weeks_df,
            _COUNTRY_WEEK_KEYS,
            map(WEIGHT_LISTS.get, _INNER_DIMENSIONS),
        ),
        _INNER_DIMENSIONS,
    ).selectExpr(
        "plan_id",
        *_label_exprs(WEIGHT_LISTS),
        "week",
        "week_date",
        "country_week_spend",
        f"country_week_spend * {_share_product_expr(_INNER_DIMENSIONS)} AS spend",
    )


def derive_funnel(df: DataFrame, conversion_rate: Column | float) -> DataFrame:
    """Derive funnel metrics from ``spend``, ``cpc``, ``vcr``, ``roas``, ``ctr`` (%) and ``engagement_rate`` (%)."""
    clicks = ratio("spend", "cpc")
    impressions = ratio(clicks, "ctr", 100)
    return df.withColumns(
        {
            "clicks": clicks,
            "impressions": impressions,
            "engagements": clicks * F.col("engagement_rate") / 100,
            "conversions": clicks * conversion_rate,
            "completed_views": impressions * F.col("vcr"),
            "revenue": F.col("spend") * F.col("roas"),
        }
    ).drop(*_CHANNEL_RATE_COLUMNS, "roas")


def build_planned_funnel(
    plans_df: DataFrame, conversion_rate: float = 0.03
) -> DataFrame:
    """Return the expected funnel metrics per plan, country and channel at the planned rates."""
    dimensions = ["country", "channel"]
    cells_df = _members(
        _normalise_weights(_filter_budgeted_plans(plans_df)), dimensions
    ).selectExpr(
        "plan_id",
        *_label_exprs(dimensions),
        f"total_spend * {_share_product_expr(dimensions)} AS spend",
        *(f"channel.{rate}" for rate in _CHANNEL_RATE_COLUMNS),
        "roas",
    )
    return derive_funnel(cells_df, conversion_rate)


def simulate_funnel(plans_df: DataFrame, variation: VariationConfig) -> DataFrame:
    """Like ``build_planned_funnel``, but with jittered rates and share of market, and one sampled conversion rate."""
    dimensions = ["country", "channel"]
    cells_df = _members(
        _normalise_weights(_filter_budgeted_plans(plans_df)), dimensions
    ).selectExpr(
        "*",
        f"total_spend * {_share_product_expr(dimensions)} AS spend",
        "xxhash64(plan_id, country.label) AS _cell",
    )
    return _apply_rate_variation(
        cells_df, ["plan_id", *_label_exprs(dimensions)], variation
    )


def simulate_plan(plans_df: DataFrame, variation: VariationConfig) -> DataFrame:
    """Simulate the full weekly grid with jittered phasing, channel mix and rates, preserving each plan's total spend."""
    cells_df = _vary_channel_mix(
        _members(
            _phase_weekly_spend(plans_df, variation), ["category", "market", "product"]
        ),
        variation,
    )
    spend = F.expr(
        f"_week_spend * {_share_product_expr(['category', 'market', 'product'])} * _channel_share"
    )
    label_exprs = ["plan_id", *_label_exprs(WEIGHT_LISTS), "week", "week_date"]
    return _apply_rate_variation(
        cells_df.withColumn("spend", spend), label_exprs, variation
    ).select(
        "plan_id",
        *WEIGHT_LISTS,
        "week",
        "week_date",
        "spend",
        "impressions",
        "clicks",
        "engagements",
        "conversions",
        "completed_views",
        "revenue",
        "som",
    )


def build_score_panel(plans_df: DataFrame, variation: VariationConfig) -> DataFrame:
    """Return each plan's base scores per country and week, with a jittered ``score`` capped below 1."""
    country_weeks_df = expand_weeks(_members(_normalise_weights(plans_df), ["country"]))
    scores_df = _repartition_for_explode(
        country_weeks_df, _COUNTRY_WEEK_KEYS, ["base_scores"]
    ).selectExpr(
        "plan_id",
        "country.label AS country",
        "week",
        "week_date",
        "inline(base_scores)",
    )
    keys = ["plan_id", "country", "metric", "week"]
    jittered_score = cap_score(
        jitter("score", variation.seed, "score", keys, variation.rates)
    )
    valid_df = scores_df.filter("metric IS NOT NULL")
    return valid_df.select(
        *keys,
        "week_date",
        F.col("score").alias("base_score"),
        jittered_score.alias("score"),
    )


def pacing(
    plans_df: DataFrame, facts_df: DataFrame, week_starts_on: str = "Sun"
) -> DataFrame:
    """Compare planned and actual spend for each planned campaign, weekly and cumulatively.

    Both inputs are unioned and aggregated by campaign and week in one shuffle, so each fact is counted once even when
    a campaign has several plans.
    """
    planned_df = expand_weeks(
        _filter_budgeted_plans(plans_df).filter("campaign_id IS NOT NULL")
    ).select(
        "campaign_id",
        week_start("week_date", week_starts_on).alias("week_start"),
        F.expr("total_spend / weeks AS planned_spend"),
        F.lit(1).alias("_plans"),
    )
    actual_df = facts_df.filter(all_not_null(["campaign_id", "report_date"])).select(
        "campaign_id",
        week_start("report_date", week_starts_on).alias("week_start"),
        F.expr("net_spend AS actual_spend"),
    )
    weekly_df = sum_by(
        stack([planned_df, actual_df]),
        ["campaign_id", "week_start"],
        nulls_as_zero=True,
    )
    campaign_window = Window.partitionBy("campaign_id")
    cumulative_window = campaign_window.orderBy("week_start")
    totals = {
        "planned_to_date": F.sum("planned_spend").over(cumulative_window),
        "actual_to_date": F.sum("actual_spend")
        .over(cumulative_window)
        .cast(weekly_df.schema["actual_spend"].dataType),
        "_plans": F.sum("_plans").over(campaign_window),
    }
    cumulative_df = weekly_df.withColumns(totals).filter("_plans > 0").drop("_plans")
    return cumulative_df.withColumn(
        "pacing", ratio("actual_to_date", "planned_to_date")
    )


def _phase_weekly_spend(plans_df: DataFrame, variation: VariationConfig) -> DataFrame:
    """Return one row per plan, country and week, with a randomly weighted ``_week_spend``."""

    def sample_week_weight(week: Column) -> Column:
        return uniform(
            variation.seed,
            "phasing",
            ["plan_id", F.col("country.label"), week],
            variation.shares,
        )

    total_weight = F.aggregate(
        F.expr("sequence(1, weeks)"),
        F.lit(0.0),
        lambda acc, week: acc + sample_week_weight(week),
    )
    countries_df = _members(
        _normalise_weights(_filter_budgeted_plans(plans_df).filter(_HAS_SCHEDULE_SQL)),
        ["country"],
    )
    weekly_df = expand_weeks(countries_df.withColumn("_all_weeks", total_weight))
    spend = F.expr("total_spend * country.share / _all_weeks") * sample_week_weight(
        F.col("week")
    )
    return _repartition_for_explode(
        weekly_df.withColumn("_week_spend", spend),
        _COUNTRY_WEEK_KEYS,
        map(WEIGHT_LISTS.get, _INNER_DIMENSIONS),
    )


def _vary_channel_mix(cells_df: DataFrame, variation: VariationConfig) -> DataFrame:
    """Explode each cell by channel and add a ``_channel_share`` that is jittered per cell."""

    def jitter_share(channel: Column) -> Column:
        return jitter(
            channel["share"],
            variation.seed,
            "mix",
            ["_cell", channel["label"]],
            variation.shares,
        )

    cell_hash_sql = "xxhash64(plan_id, country.label, category.label, market.label, product.label, week)"
    return (
        cells_df.withColumn("_cell", F.expr(cell_hash_sql))
        .withColumn(
            "_all_channels",
            F.aggregate(
                "channels", F.lit(0.0), lambda acc, channel: acc + jitter_share(channel)
            ),
        )
        .withColumn("channel", F.explode("channels"))
        .withColumn(
            "_channel_share", jitter_share(F.col("channel")) / F.col("_all_channels")
        )
    )


def _repartition_for_explode(
    df: DataFrame, keys: Sequence[str], array_cols: Iterable[str]
) -> DataFrame:
    """Repartition by ``keys`` based on the estimated data size after exploding ``array_cols``."""
    cell_count_sql = " * ".join(["1d", *(f"size({name})" for name in array_cols)])
    return repartition_by_size(
        df,
        *keys,
        size=(df.selectExpr(f"sum({cell_count_sql})").first()[0] or 0) * _CELL_BYTES,
    )


def _apply_rate_variation(
    cells_df: DataFrame, label_exprs: Sequence[str], variation: VariationConfig
) -> DataFrame:
    """Return labels, ``spend`` and funnel metrics, jittering each rate independently per ``_cell`` and channel."""
    rate_cols = {
        **{rate: f"channel.{rate}" for rate in _CHANNEL_RATE_COLUMNS},
        "roas": "roas",
        "som": "som",
    }
    jitter_keys = ["_cell", F.col("channel.label")]
    jittered_df = cells_df.select(
        *map(F.expr, label_exprs),
        "spend",
        *(
            jitter(
                F.col(rate), variation.seed, name, jitter_keys, variation.rates
            ).alias(name)
            for name, rate in rate_cols.items()
        ),
    )
    return derive_funnel(
        jittered_df,
        uniform(variation.seed, "conversion rate", [], variation.conversion_rate),
    )


def _filter_budgeted_plans(plans_df: DataFrame) -> DataFrame:
    return plans_df.filter("total_spend IS NOT NULL")


def _normalise_weights(plans_df: DataFrame) -> DataFrame:
    return plans_df.withColumns(
        {name: normalize_weights(name) for name in WEIGHT_LISTS.values()}
    )


def _members(df: DataFrame, dimensions: Iterable[str]) -> DataFrame:
    for dimension in dimensions:
        df = df.withColumn(dimension, F.explode(WEIGHT_LISTS[dimension]))
    return df


def _label_exprs(dimensions: Iterable[str]) -> list[str]:
    return [f"{name}.label AS {name}" for name in dimensions]


def _share_product_expr(dimensions: Iterable[str]) -> str:
    return " * ".join(f"{name}.share" for name in dimensions)
