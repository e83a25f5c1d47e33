"""Incremental updates of stored aggregates: trailing-window reloads and resumable, chunked backfills."""

import datetime as dt
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mediatally.facts import FactSpec
from mediatally.operators.aggregate import extract_facts, build_sum_exprs
from mediatally.operators.date_ranges import sum_chunks
from mediatally.operators.joins import join_null_safe
from mediatally.operators.rows import DateWindow, all_not_null
from mediatally.schema import quote_names
from mediatally.session import materialize, materialize_counting
from mediatally.sources.stored import VersionedTable

_MIN_UPDATES = 4


def reload_window(
    facts: DataFrame, spec: FactSpec, run_date: dt.date, days: int, table_path: str
) -> VersionedTable:
    """Overwrite the stored aggregates for the ``days`` days before the run date to pick up late-arriving rows.

    Older dates are neither read nor written. Each row records the ``run_date`` that wrote it.
    """
    window = DateWindow.trailing(run_date, days)
    table = VersionedTable(facts.sparkSession, table_path, spec.date, days_per_part=1)
    table.replace_days(
        extract_facts(facts, spec, window).withColumn("run_date", F.lit(run_date)),
        window.days,
    )
    return table


def backfill_chunks(
    chunks: DataFrame,
    facts: DataFrame,
    spec: FactSpec,
    table_path: str,
    chunks_per_update: int = 20_000_000,
) -> VersionedTable:
    """Append ``fact_rows`` and the summed measures for every chunk that is not yet in the table.

    A chunk has ``chunk_start``, ``chunk_end`` and the dimensions of the facts it covers. Chunks are committed oldest
    first, in batches of about a quarter of the pending chunks or ``chunks_per_update``, whichever is smaller. An
    interrupted run therefore loses at most one batch.
    """
    table = VersionedTable(chunks.sparkSession, table_path)
    if table.exists():
        chunks = join_null_safe(
            chunks,
            table.read().select(*quote_names(chunks.columns)),
            chunks.columns,
            "anti",
        )
    pending, pending_count = materialize_counting(chunks)
    if table.exists() and not pending_count:
        return table
    daily_facts = materialize(
        _aggregate_daily_facts(facts, spec.keys, spec.measures.names)
    )
    for date_filter in _iter_date_range_filters(
        pending, min(pending_count / _MIN_UPDATES, chunks_per_update)
    ):
        table.append(
            sum_chunks(
                pending.filter(date_filter), daily_facts, spec.date, spec.dimensions
            )
        )
    return table


def _iter_date_range_filters(chunks: DataFrame, batch_size: float) -> Iterator[Column]:
    """Yield predicates on ``chunk_start`` that split the chunks into batches of about ``batch_size``.

    Only one count per distinct start date is collected to the driver, so the result stays small.
    """
    start = F.col("chunk_start")
    after_previous_batch = F.lit(True)
    running_count = 0
    for day, count in sorted(
        chunks.filter(start.isNotNull()).groupBy(start).count().collect()
    )[:-1]:
        running_count += count
        if running_count >= batch_size:
            yield after_previous_batch & (start <= day)
            after_previous_batch = start > day
            running_count = 0
    yield after_previous_batch | start.isNull()


def _aggregate_daily_facts(
    facts: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    grouped = facts.filter(all_not_null(keys)).groupBy(*quote_names(keys))
    return grouped.agg(
        F.count("*").alias("fact_rows"), *build_sum_exprs(facts, measures)
    )
