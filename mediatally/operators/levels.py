"""Aggregate facts at multiple levels of detail and date bucket lengths in a single pass."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mediatally.facts import FactSpec, Levels, get_level_dimensions
from mediatally.functions.media import media_kpis
from mediatally.functions.text import case_when
from mediatally.operators.aggregate import sum_by
from mediatally.operators.rows import all_not_null
from mediatally.schema import column, quote_names, require_columns

BUCKET_KEYS = ("date_interval", "bucket_number", "min_date", "max_date")


def expand_levels(facts: DataFrame, spec: FactSpec, levels: Levels) -> DataFrame:
    """Replicate each dated fact for every level whose dimensions are non-null, with the level name in ``breakdown``.

    Dimensions outside a row's level are set to null. With multiple levels, the facts are pre-aggregated to the finest
    grain required, so only the aggregated rows are replicated.
    """
    spec = spec.by(*get_level_dimensions(levels))
    require_columns(facts, spec.columns, "the fact table")
    dated_facts = facts.filter(all_not_null([spec.date])).select(
        *quote_names(spec.columns)
    )
    if len(levels) > 1:
        dated_facts = sum_by(dated_facts, spec.keys)
    level = F.col("breakdown")
    has_dimensions = case_when(
        (
            (level == name, all_not_null(dimensions))
            for name, dimensions in levels.items()
        ),
        None,
    )
    masked_dimensions = {
        dimension: F.when(
            level.isin([name for name in levels if dimension in levels[name]]),
            column(dimension),
        )
        for dimension in spec.dimensions
    }
    return (
        dated_facts.select(F.explode(F.lit(list(levels))).alias("breakdown"), "*")
        .filter(has_dimensions)
        .withColumns(masked_dimensions)
    )


def aggregate_by_level(
    facts: DataFrame, spec: FactSpec, levels: Levels, kpis: Sequence[str] | None = None
) -> DataFrame:
    """Compute daily totals at every level and derive ratio KPIs from them. ``kpis`` defaults to all available KPIs."""
    keys = ["breakdown", spec.date, *get_level_dimensions(levels)]
    totals = sum_by(expand_levels(facts, spec, levels), keys, nulls_as_zero=True)
    return totals.withColumns(media_kpis(spec.measures, kpis))


def level_date_bounds(facts: DataFrame, date_col: str, levels: Levels) -> Column:
    """Return a map from each level to its ``first`` and ``last`` date, computed once as a scalar subquery."""
    entries = []
    for name, dimensions in levels.items():
        level_date = F.when(all_not_null(dimensions), column(date_col))
        entries += [
            F.lit(name),
            F.struct(F.min(level_date).alias("first"), F.max(level_date).alias("last")),
        ]
    return facts.agg(F.create_map(*entries)).scalar()


def assign_buckets(
    facts: DataFrame, spec: FactSpec, levels: Levels, lengths: Sequence[int]
) -> DataFrame:
    """Assign each row from ``expand_levels`` to one bucket per length, counting back from the level's latest date.

    The oldest bucket is dropped if the level's history only partly covers it, unless it is the only bucket. Buckets
    are computed with date arithmetic to avoid a range join.
    """
    if not lengths or min(lengths) < 1:
        raise ValueError(
            f"bucket lengths must be at least one day, not {list(lengths)}"
        )
    bounds = level_date_bounds(facts, spec.date, levels)[F.col("breakdown")]
    length = F.col("date_interval")
    return (
        expand_levels(facts, spec, levels)
        .withColumn("_bounds", bounds)
        .withColumn("date_interval", F.explode(F.lit(sorted(set(lengths)))))
        .withColumn(
            "bucket_number",
            (F.datediff("_bounds.last", column(spec.date)) / length).cast("int"),
        )
        .withColumn(
            "max_date", F.date_sub("_bounds.last", F.col("bucket_number") * length)
        )
        .withColumn("min_date", F.date_sub("max_date", length - 1))
        .filter("bucket_number = 0 OR min_date >= _bounds.first")
        .drop("_bounds")
    )


def aggregate_by_bucket(
    facts: DataFrame, spec: FactSpec, levels: Levels, lengths: Sequence[int]
) -> DataFrame:
    """Sum the measures by level, bucket and the level's dimensions, treating nulls as 0."""
    keys = ["breakdown", *BUCKET_KEYS, *get_level_dimensions(levels)]
    return sum_by(
        assign_buckets(facts, spec, levels, lengths),
        keys,
        spec.measures.names,
        nulls_as_zero=True,
    )
