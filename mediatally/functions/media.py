"""Media KPIs and funnel rules. Each applies only if all the measure roles it requires are mapped to columns."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from mediatally.facts import Measures
from mediatally.functions.numbers import ratio
from mediatally.schema import quote

# KPI name -> (numerator role, denominator role, scale), in report order.
KPIS = {
    "ctr": ("clicks", "impressions", 1),
    "cvr": ("conversions", "clicks", 1),
    "cpm": ("spend", "impressions", 1000),
    "cpc": ("spend", "clicks", 1),
    "cpa": ("spend", "conversions", 1),
    "cpv": ("spend", "video_views", 1),
    "roas": ("revenue", "spend", 1),
    "aov": ("revenue", "conversions", 1),
}


def media_kpis(
    measures: Measures, include: Sequence[str] | None = None
) -> dict[str, Column]:
    """Return the KPIs computable from ``measures`` as a dict for ``withColumns``, optionally limited to ``include``."""
    if unknown := [name for name in include or () if name not in KPIS]:
        raise ValueError(f"unknown ratios {unknown}; choose from {list(KPIS)}")
    kpis = {}
    for name, (numerator_role, denominator_role, scale) in KPIS.items():
        numerator = getattr(measures, numerator_role)
        denominator = getattr(measures, denominator_role)
        if numerator and denominator and (include is None or name in include):
            kpis[name] = ratio(numerator, denominator, scale)
    return kpis


def funnel_rule_violations(measures: Measures) -> Column:
    """Return the funnel rules that a row violates, separated by ``;``. Comparisons with null are not violations."""
    funnels = {
        "CLICKS>IMPRESSIONS": (measures.impressions, measures.clicks),
        "CONVERSIONS>CLICKS": (measures.clicks, measures.conversions),
        "VIDEO NOT IN ORDER": measures.video_steps,
    }
    violations = [
        F.when(_any_step_increases(steps), rule)
        for rule, steps in funnels.items()
        if all(steps)
    ]
    return F.concat_ws(";", *violations)


def has_nonnegative_total(measures: Measures) -> Column:
    """Check that a row's measures sum to at least 0, treating nulls as 0. Negative totals are credits, not delivery."""
    return F.expr(
        " + ".join(f"coalesce({quote(name)}, 0)" for name in measures.names) + " >= 0"
    )


def _any_step_increases(steps: Sequence[str]) -> Column:
    return F.expr(
        " OR ".join(
            f"{quote(later)} > {quote(earlier)}" for earlier, later in pairwise(steps)
        )
    )
