"""Approximate profiling in a single scan. Only fixed-size sketches are shuffled, never the raw values."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediatally.operators.aggregate import summarize_columns, unpivot_as
from mediatally.operators.profiling import QUARTILES
from mediatally.schema import quote_names


def approximate_quartiles(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], accuracy: int = 1_000
) -> DataFrame:
    """Compute approximate quartiles and the exact count, min and max per group and column with non-null values.

    The relative rank error of the quartiles is at most ``1 / accuracy``.
    """
    statistics = {
        "value_count": "count({0})",
        "min_value": "double(min({0}))",
        "max_value": "double(max({0}))",
        "quartiles": f"percentile_approx(double({{0}}), array{tuple(QUARTILES.values())}, {accuracy:d})",
    }
    summary = summarize_columns(df, keys, columns, statistics, "column_name").filter(
        "value_count > 0"
    )
    quartile_exprs = (
        f"quartiles[{index}] AS {name}" for index, name in enumerate(QUARTILES)
    )
    return summary.selectExpr(
        *quote_names(keys),
        "column_name",
        "value_count",
        "min_value",
        *quartile_exprs,
        "max_value",
    )


def approximate_cardinality(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], bits: int = 14
) -> DataFrame:
    """Compute exact row and null counts and an approximate distinct count per group and column.

    The estimate is exact up to ``2 ** bits`` distinct values. Beyond that its standard error is ``2 ** (-bits / 2)``,
    and it depends only on the set of values, not on their frequency or order.
    """
    statistics = {
        "row_count": "count(*)",
        "null_count": "count_if({0} IS NULL)",
        # Hash the values first because the sketch ignores empty strings.
        "distinct_estimate": f"theta_sketch_estimate(theta_sketch_agg(nvl2({{0}}, xxhash64({{0}}), NULL), {bits:d}))",
    }
    return summarize_columns(df, keys, columns, statistics, "variable_name")


def approximate_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Return the values that make up at least ``min_share`` of a column's non-null rows, with estimated counts.

    The count error is under a tenth of that share regardless of row order, so no qualifying value is missed and no
    value below half that share is reported.
    """
    values = unpivot_as(df, [], columns, "string", "column_name", "_value").filter(
        "_value IS NOT NULL"
    )
    top_k_expr = (
        f"approx_top_k(_value, {math.ceil(2 / min_share)}, {math.ceil(35 / min_share)})"
    )
    return (
        values.groupBy("column_name")
        .agg(F.expr(f"{top_k_expr} AS _top"), F.count("*").alias("column_rows"))
        .selectExpr(
            "column_name",
            "inline(_top) AS (column_value, count_estimate)",
            "column_rows",
        )
        .filter(F.col("count_estimate") >= F.col("column_rows") * (0.75 * min_share))
    )
