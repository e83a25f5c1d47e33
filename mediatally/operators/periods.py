"""Period-over-period comparisons of the most recent days."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediatally.facts import FactSpec, Levels, get_level_dimensions
from mediatally.functions.media import media_kpis
from mediatally.operators.aggregate import sum_by, summarize_columns
from mediatally.operators.levels import level_date_bounds, expand_levels
from mediatally.schema import column, quote_names


def period_change(
    facts: DataFrame,
    spec: FactSpec,
    levels: Levels,
    period_lengths: Sequence[int],
    kpis: Sequence[str] | None = None,
) -> DataFrame:
    """Compare each measure and ratio for the period ending on a level's latest date with the previous period.

    ``value`` holds the current period and ``value_comparison`` the previous one. Missing values count as 0, and rows
    that are 0 in both periods are dropped. ``value_pct`` is the relative change, or null if the previous value is 0.
    """
    if not period_lengths or min(period_lengths) < 1:
        raise ValueError(
            f"periods must be at least one day long, not {list(period_lengths)}"
        )
    dimensions = get_level_dimensions(levels)
    keys = ["breakdown", "period_days", "_last", *dimensions]
    ratios = media_kpis(spec.measures, kpis)
    period_facts = _assign_periods(facts, spec, levels, period_lengths)
    period_totals = sum_by(
        period_facts, [*keys, "_current"], spec.measures.names, nulls_as_zero=True
    ).withColumns(ratios)
    period_exprs = {
        "value": "coalesce(max(IF(_current, double({0}), NULL)), 0)",
        "value_comparison": "coalesce(max(IF(_current, NULL, double({0}))), 0)",
    }
    comparison = summarize_columns(
        period_totals, keys, [*spec.measures.names, *ratios], period_exprs, "value_name"
    )
    end_date = F.col("_last")
    days = F.col("period_days")
    date_range = F.concat_ws(
        " to ",
        F.when(days > 1, F.date_sub(end_date, days - 1)).cast("string"),
        end_date.cast("string"),
    )
    return comparison.filter("value != 0 OR value_comparison != 0").select(
        "breakdown",
        "period_days",
        date_range.alias("date_range"),
        *quote_names(dimensions),
        "value_name",
        *period_exprs,
        (F.try_divide("value", "value_comparison") - 1).alias("value_pct"),
    )


def _assign_periods(
    facts: DataFrame, spec: FactSpec, levels: Levels, period_lengths: Sequence[int]
) -> DataFrame:
    """Return each level's facts that fall in the current or previous period, for each period length."""
    bounds = level_date_bounds(facts, spec.date, levels)
    min_end_date = F.array_min(F.map_values(bounds)["last"])
    recent_facts = facts.filter(
        column(spec.date) > F.date_sub(min_end_date, 2 * max(period_lengths))
    )
    return (
        expand_levels(recent_facts, spec, levels)
        .withColumn("_last", bounds[F.col("breakdown")]["last"])
        .withColumn("period_days", F.explode(F.lit(sorted(set(period_lengths)))))
        .withColumn("_age", F.datediff("_last", column(spec.date)))
        .filter("_age < 2 * period_days")
        .withColumn("_current", F.expr("_age < period_days"))
    )
