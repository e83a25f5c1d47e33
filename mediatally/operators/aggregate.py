"""Aggregation and reshaping. Every aggregate here uses map-side partial aggregation, so hot keys add no extra cost."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from mediatally.facts import FactSpec
from mediatally.functions.numbers import ratio
from mediatally.operators.joins import join_null_safe, splittable
from mediatally.operators.rows import DateWindow, all_not_null
from mediatally.schema import cast_columns, quote, quote_names, require_columns

# Spark adds ten digits of decimal precision with every sum. At or above this precision, a sum is cast back to its input
# type, so that re-aggregated sums still match the schema of the table that stores the original sums.
_WIDE_PRECISION = 28


def build_sum_exprs(
    df: DataFrame, measures: Sequence[str], nulls_as_zero: bool = False
) -> list[Column]:
    """Build a sum expression for each measure, aliased to the measure's name."""
    expressions = []
    for name in measures:
        data_type = df.schema[name].dataType
        sum_sql = (
            f"coalesce(sum({quote(name)}), 0)"
            if nulls_as_zero
            else f"sum({quote(name)})"
        )
        if (
            isinstance(data_type, DecimalType)
            and data_type.precision >= _WIDE_PRECISION
        ):
            sum_sql = f"CAST({sum_sql} AS {data_type.simpleString()})"
        expressions.append(F.expr(f"{sum_sql} AS {quote(name)}"))
    return expressions


def sum_by(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str] | None = None,
    nulls_as_zero: bool = False,
) -> DataFrame:
    """Group by the keys and sum the measures, by default all non-key columns. Null keys are grouped like any other.

    A measure that is null for an entire group stays null unless ``nulls_as_zero`` is set.
    """
    if measures is None:
        measures = [name for name in df.columns if name not in keys]
    return df.groupBy(*quote_names(keys)).agg(
        *build_sum_exprs(df, measures, nulls_as_zero)
    )


def extract_facts(facts: DataFrame, spec: FactSpec, window: DateWindow) -> DataFrame:
    """Sum the facts in a date window by date and dimensions, keeping null keys and null sums as a warehouse would."""
    require_columns(facts, spec.columns, "the fact table")
    return sum_by(
        facts.filter(window.contains(spec.date)), spec.keys, spec.measures.names
    )


def daily_sums(facts: DataFrame, spec: FactSpec) -> DataFrame:
    """Sum facts by date and dimensions for the checks, dropping rows with null keys and replacing null sums with 0."""
    require_columns(facts, spec.columns, "the fact table")
    return sum_by(
        facts.filter(all_not_null(spec.keys)),
        spec.keys,
        spec.measures.names,
        nulls_as_zero=True,
    )


def date_coverage(
    df: DataFrame, date_col: str, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return each group's first and last date as ``min_date`` and ``max_date``, plus any extra aggregates."""
    bounds = F.min(quote(date_col)).alias("min_date"), F.max(quote(date_col)).alias(
        "max_date"
    )
    return df.groupBy(*quote_names(keys)).agg(*bounds, *extra_aggs)


def unpivot_as(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    data_type: str,
    name_col: str,
    value_col: str,
) -> DataFrame:
    """Cast ``columns`` to ``data_type`` and unpivot them into one row per input row and column. Nulls are kept."""
    return cast_columns(df, columns, data_type).unpivot(
        quote_names(keys), quote_names(columns), name_col, value_col
    )


def unpivot_metrics(
    df: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Unpivot metric columns into ``value_name`` and ``value`` rows, dropping null values."""
    return unpivot_as(df, keys, metrics, "double", "value_name", "value").filter(
        "value IS NOT NULL"
    )


def unpivot_structs(
    df: DataFrame, keys: Sequence[str], struct_cols: Sequence[str], name_col: str
) -> DataFrame:
    """Unpivot struct columns into one row per input row and column, with the column's name and the struct's fields.

    The built-in ``unpivot`` would apply the first struct's nullability to all of them, turning the others' nulls into
    zeros.
    """
    exploded = df.select(
        *quote_names(keys),
        F.posexplode(F.array(*quote_names(struct_cols))).alias("_at", "_struct"),
    )
    return exploded.select(
        *quote_names(keys),
        F.lit(list(struct_cols))[F.col("_at")].alias(name_col),
        "_struct.*",
    )


def summarize_columns(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    statistics: Mapping[str, str],
    name_col: str,
) -> DataFrame:
    """Compute the same statistics for each column, returning one row per group and column, labelled in ``name_col``.

    Each statistic is a SQL aggregate expression with ``{0}`` as the column placeholder. Only the aggregated results are
    unpivoted, not the input rows.
    """
    sql_template = (
        "named_struct("
        + ", ".join(f"'{label}', {sql}" for label, sql in statistics.items())
        + ") AS {0}"
    )
    wide_df = df.groupBy(*quote_names(keys)).agg(
        *(F.expr(sql_template.format(name)) for name in quote_names(columns))
    )
    return unpivot_structs(wide_df, keys, columns, name_col)


def with_group_total(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add each group's sum to its rows. Uses a join because a window function would put a whole group in one task."""
    totals = df.groupBy(*quote_names(keys)).agg(
        F.sum(quote(value_col)).alias(output_col)
    )
    return join_null_safe(df, splittable(totals), keys, "left")


def with_share(
    df: DataFrame, keys: Sequence[str], weight_col: str, output_col: str = "share"
) -> DataFrame:
    """Normalize a weight to sum to 1 within each group. The share is null where the group's weights sum to 0."""
    return with_group_total(df, keys, weight_col, output_col).withColumn(
        output_col, ratio(weight_col, output_col)
    )


def latest_by(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by`` values."""
    non_key_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(
        F.struct(*quote_names(non_key_cols)), F.struct(*quote_names(order_by))
    ).alias("_latest")
    return (
        df.groupBy(*quote_names(keys))
        .agg(latest)
        .select(*quote_names(keys), "_latest.*")
        .select(*quote_names(df.columns))
    )
