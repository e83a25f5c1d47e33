"""Exact table profiling: value counts, summary statistics and samples for charts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mediatally.functions.dates import day_span
from mediatally.functions.draws import uniform
from mediatally.operators.aggregate import date_coverage, unpivot_as
from mediatally.operators.joins import join_null_safe
from mediatally.operators.ranking import number_rows, add_running_total, top_n_per_group
from mediatally.schema import quote, quote_names

NULL_LABEL = "* NULL *"
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the occurrences of each non-null value in each column; ``position`` 1 is the most frequent."""
    values = unpivot_as(
        df, [], columns, "string", "column_name", "column_value"
    ).filter("column_value IS NOT NULL")
    counts = values.groupBy("column_name", "column_value").agg(
        F.count("*").alias("row_count")
    )
    return number_rows(counts, ["column_name"], [F.desc("row_count"), "column_value"])


def frequency_profile(
    df: DataFrame,
    date_col: str,
    columns: Sequence[str],
    null_label: str | None = NULL_LABEL,
) -> DataFrame:
    """Return the row count and date range of each value in each column, ranked rarest first to expose typos.

    Nulls are counted under ``null_label``, or as a separate null value if the label is ``None``.
    """
    keys = ["variable_name", "variable_value"]
    value_or_label = F.coalesce("variable_value", F.lit(null_label))
    values = unpivot_as(df, [date_col], columns, "string", *keys).withColumn(
        "variable_value", value_or_label
    )
    counts = date_coverage(values, date_col, keys, F.count("*").alias("row_count"))
    return number_rows(
        counts, ["variable_name"], ["row_count", "variable_value"]
    ).select(
        *keys,
        "row_count",
        "min_date",
        "max_date",
        day_span("min_date", "max_date").alias("day_span"),
        F.col("position").cast("int"),
    )


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's count, mean, sample standard deviation, min, max and exact quartiles.

    All statistics are derived from value counts computed in one scan. Quartiles are linearly interpolated from a
    distributed running total of those counts, because ``percentile`` would collect all values of a column in one task.
    """
    values = unpivot_as(df, [], columns, "double", "column_name", "value").filter(
        "value IS NOT NULL"
    )
    counts = values.groupBy("column_name", "value").agg(F.count("*").alias("_rows"))
    cumulative_counts = add_running_total(
        counts, ["column_name"], ["value"], "_rows", "_up_to"
    )
    totals = cumulative_counts.groupBy("column_name").agg(
        F.expr("sum(_rows) AS value_count"),
        F.expr("sum(_rows * value) / sum(_rows) AS mean"),
    )
    sum_of_squares = (
        "IF(min(value) = max(value), 0, sum(_rows * (value - mean) * (value - mean)))"
    )
    summary = (
        cumulative_counts.join(
            F.broadcast(totals), "column_name"
        )  # Safe to broadcast: one row per profiled column
        .groupBy("column_name", "value_count", "mean")
        .agg(
            F.expr(f"sqrt(try_divide({sum_of_squares}, value_count - 1)) AS std"),
            F.min("value").alias("min_value"),
            *(
                _quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            ),
            F.max("value").alias("max_value"),
        )
    )
    column_names_df = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(columns))).alias("column_name")
    )
    return column_names_df.join(summary, "column_name", "left").fillna(
        {"value_count": 0}
    )


def _quantile(probability: float) -> Column:
    rank = f"({probability}D * (value_count - 1))"
    lower, upper = (
        F.expr(f"min(IF(_up_to > {round_fn}({rank}), value, NULL))")
        for round_fn in ("floor", "ceil")
    )
    return lower + (upper - lower) * F.expr(f"{rank} % 1")


def sample_groups(
    df: DataFrame, group_col: str, size: int, seed: int, count_name: str = "group_rows"
) -> DataFrame:
    """Sample ``size`` rows from each group uniformly without replacement, and add the group's row count.

    A row's random sort key depends only on its content and the seed, never on row order. Duplicate rows are collapsed
    to a count, and only their ``size`` smallest keys are generated, as order statistics of exponential draws.
    """
    columns = quote_names(df.columns)
    hash_inputs = [part for name in columns for part in (F.col(name), F.isnull(name))]
    spacing = -F.log1p(-uniform(seed, "sample", [*hash_inputs, "_copy"])) / F.expr(
        "_copies - _copy"
    )
    distinct_df = df.groupBy(*columns).agg(F.count("*").alias("_copies"))
    min_draws = distinct_df.withColumn("_copy", F.expr("0L")).withColumn(
        "_draw", spacing
    )
    # A row can only be sampled if its smallest draw ranks in the group's top N, which bounds the windows below.
    candidates = top_n_per_group(
        min_draws, [group_col], ["_draw", *df.columns], size, "_place"
    )
    sampled = (
        candidates.withColumn(
            "_copy", F.expr(f"explode(sequence(0L, least(_copies, {size:d}) - 1))")
        )
        .withColumn(
            "_draw", F.sum(spacing).over(Window.partitionBy(*columns).orderBy("_copy"))
        )
        .withColumn(
            "_place",
            F.row_number().over(
                Window.partitionBy(quote(group_col)).orderBy("_draw", *columns)
            ),
        )
        .filter(F.col("_place") <= size)
    )
    group_sizes = df.groupBy(quote(group_col)).agg(F.count("*").alias(count_name))
    return join_null_safe(sampled.select(*columns), group_sizes, [group_col])
