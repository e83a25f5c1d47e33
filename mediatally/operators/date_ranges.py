"""Date range operators: fill in missing bounds, split ranges into chunks and aggregate facts per chunk."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mediatally.functions.dates import day_span, parse_date, whole_months_between
from mediatally.operators.aggregate import sum_by
from mediatally.schema import column, quote


def resolve_ranges(
    df: DataFrame,
    start_col: Column | str,
    end_col: Column | str,
    run_date: dt.date,
    period_days: Column | int = 30,
    exclude_days: Column | int = 1,
    date_format: str = "yyyy-MM-dd",
) -> DataFrame:
    """Parse date range bounds from strings and fill in any that are null or empty.

    If both bounds are missing, the range ends ``exclude_days`` before the run date. Any remaining missing bound is set
    so that the range spans ``period_days``. Adds ``status`` (``ok``, ``reversed`` or ``unreadable``), ``range_start``,
    ``range_end`` and their difference in days, whole months and whole years.
    """
    range_start = F.col("range_start")
    range_end = F.col("range_end")
    offset_days = F.lit(period_days) - 1
    parse_failed = ((column(start_col) != "") & range_start.isNull()) | (
        (column(end_col) != "") & range_end.isNull()
    )
    is_parseable = ~parse_failed.eqNullSafe(True)
    resolved_end = F.coalesce(
        range_end,
        F.date_add(range_start, offset_days),
        F.date_sub(F.lit(run_date), F.lit(exclude_days)),
    )
    resolved_start = F.coalesce(range_start, F.date_sub(resolved_end, offset_days))
    months = F.when(
        range_start <= range_end, whole_months_between(range_start, range_end)
    )
    return (
        df.withColumns(
            {
                "range_start": parse_date(start_col, date_format),
                "range_end": parse_date(end_col, date_format),
            }
        )
        .withColumns(
            {
                "range_start": F.when(is_parseable, resolved_start),
                "range_end": F.when(is_parseable, resolved_end),
            }
        )
        .withColumns(
            {
                "status": F.when(range_start <= range_end, "ok")
                .when(range_start > range_end, "reversed")
                .otherwise("unreadable"),
                "day_diff": F.datediff(range_end, range_start),
                "month_diff": months,
                "year_diff": F.floor(months / 12).cast("int"),
            }
        )
    )


def split_ranges(
    df: DataFrame,
    start_col: str,
    end_col: str,
    chunk_days: Column | int,
    backward: bool = False,
) -> DataFrame:
    """Split each inclusive range into chunks, forward from its start or backward from its end, truncating the last one.

    Adds ``chunk_number``, ``chunk_start``, ``chunk_end`` and ``day_count``. Rows with a missing or reversed range, or
    with ``chunk_days`` below 1, are dropped.
    """
    range_start = column(start_col)
    range_end = column(end_col)
    chunk_size = F.lit(chunk_days)
    total_days = day_span(range_start, range_end)
    chunk_numbers = F.sequence(
        F.lit(1), F.ceil(F.try_divide(total_days, chunk_size)).cast("int")
    )
    min_offset = (F.col("chunk_number") - 1) * chunk_size
    day_count = F.least(chunk_size, total_days - min_offset)
    max_offset = min_offset + day_count - 1
    chunks_df = df.filter((range_start <= range_end) & (chunk_size >= 1)).withColumn(
        "chunk_number", F.explode(chunk_numbers)
    )
    return chunks_df.withColumns(
        {
            "chunk_start": (
                F.date_sub(range_end, max_offset)
                if backward
                else F.date_add(range_start, min_offset)
            ),
            "chunk_end": (
                F.date_sub(range_end, min_offset)
                if backward
                else F.date_add(range_start, max_offset)
            ),
            "day_count": day_count,
        }
    )


def sum_chunks(
    chunks_df: DataFrame, daily_df: DataFrame, date_col: str, keys: Sequence[str]
) -> DataFrame:
    """Sum each distinct chunk's matching daily totals from ``chunk_start`` to ``chunk_end``, defaulting to 0.

    Chunks are clipped to the date bounds of the data, exploded into days and equi-joined on keys and day. This avoids
    a range join and reduces skew by distributing a hot key across as many tasks as it has days.
    """
    date_bounds = daily_df.agg(
        F.struct(
            F.min(quote(date_col)).alias("first"), F.max(quote(date_col)).alias("last")
        )
    ).scalar()
    clipped_start = F.greatest("chunk_start", "_known.first")
    clipped_end = F.least("chunk_end", "_known.last")
    epoch_days = F.when(
        clipped_start <= clipped_end,
        F.sequence(F.unix_date(clipped_start), F.unix_date(clipped_end)),
    )
    exploded_df = chunks_df.withColumn("_known", date_bounds).withColumn(
        "_day", F.explode_outer(epoch_days)
    )
    joined_df = exploded_df.join(
        daily_df.withColumn("_day", F.unix_date(quote(date_col))),
        [*keys, "_day"],
        "left",
    )
    return sum_by(
        joined_df,
        chunks_df.columns,
        daily_df.drop(date_col, *keys).columns,
        nulls_as_zero=True,
    )
