"""Data quality checks on a stream of fact rows."""

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediatally.facts import FactSpec
from mediatally.functions.media import funnel_rule_violations
from mediatally.operators.aggregate import daily_sums, date_coverage, build_sum_exprs
from mediatally.operators.freshness import freshness_status
from mediatally.operators.rows import all_not_null, split_rows, stack
from mediatally.operators.variation import (
    DEFAULT_SCORING,
    ScoringConfig,
    invalid_sums,
    outliers,
    score_sums,
)
from mediatally.schema import column, quote_names
from mediatally.session import materialize, run_concurrently
from mediatally.streaming.runner import StreamJob
from mediatally.streaming.tables import RetractableSet, RunningTotals


class DailyFacts(StreamJob):
    """Maintains daily ``totals`` with row count and last load time, and quarantines null-date rows in ``undated``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        spec: FactSpec,
        loaded_at_col: str = "loaded_at",
    ) -> None:
        super().__init__(spark, folder)
        self.totals = RunningTotals(self._table("totals", spec.date), self._combine)
        self.undated = self._table("undated")
        self._spec = spec
        self._loaded_at = loaded_at_col

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add the batch to the daily totals."""
        dated_df, undated_df = split_rows(batch_df, all_not_null([self._spec.date]))
        increments_df = dated_df.select(
            *quote_names(self._spec.keys),
            F.lit(1).alias("row_count"),
            *quote_names(self._spec.measures.names),
            column(self._loaded_at).alias("last_loaded_at"),
        )
        writes = [
            lambda: self.totals.add(increments_df, batch_id),
            lambda: self.undated.append(undated_df, batch_id),
        ]
        run_concurrently(self.spark, writes)

    def _combine(self, df: DataFrame) -> DataFrame:
        sum_exprs = build_sum_exprs(df, ["row_count", *self._spec.measures.names])
        return df.groupBy(*quote_names(self._spec.keys)).agg(
            *sum_exprs, F.max("last_loaded_at").alias("last_loaded_at")
        )


class FreshnessMonitor(StreamJob):
    """Maintains each feed's freshness ``status``. State is one row per feed, so it lives in Spark's state store."""

    output_mode = "complete"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        date: str,
        feed_keys: Sequence[str],
        today: Callable[[], dt.date] = dt.date.today,
        loaded_at_col: str = "loaded_at",
        week_ends_on: str = "Sat",
    ) -> None:
        super().__init__(spark, folder)
        self.status = self._table("status")
        self._date = date
        self._feed_keys = feed_keys
        self._today = today
        self._loaded_at = loaded_at_col
        self._week_ends_on = week_ends_on

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Compute each feed's date coverage and ``late_rows``, the count loaded more than a day after their date."""
        valid_df = (
            super()
            .prepare(*streams)
            .filter(all_not_null([self._date, *self._feed_keys]))
        )
        late_count = F.count_if(
            F.datediff(column(self._loaded_at).cast("date"), column(self._date)) > 1
        )
        return date_coverage(
            valid_df, self._date, self._feed_keys, late_count.alias("late_rows")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Recompute the status of every feed, including those with no new rows."""
        self.status.replace(
            freshness_status(materialize(batch_df), self._today(), self._week_ends_on),
            batch_id=batch_id,
        )


class _DailyAggregationJob(StreamJob):
    """Base class that maintains the stream's ``daily_sums``, from which subclasses refresh their check results."""

    def __init__(self, spark: SparkSession, folder: str, spec: FactSpec) -> None:
        super().__init__(spark, folder)
        self.daily_sums = RunningTotals(
            self._table("daily_sums", spec.date), lambda df: daily_sums(df, spec)
        )
        self._spec = spec

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Drop rows with a null key and select the columns in the spec."""
        return (
            super()
            .prepare(*streams)
            .filter(all_not_null(self._spec.keys))
            .select(*quote_names(self._spec.columns))
        )

    def _add(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Add the batch to the daily sums in a single scan and return the keys of the affected days."""
        batch_sums_df = materialize(daily_sums(batch_df, self._spec))
        self.daily_sums.add(batch_sums_df, batch_id, combined=True)
        return batch_sums_df.select(*quote_names(self._spec.keys))


class InvalidDays(_DailyAggregationJob):
    """Maintains the set of ``invalid`` days. A day is retracted if late-arriving rows make it valid."""

    def __init__(self, spark: SparkSession, folder: str, spec: FactSpec) -> None:
        super().__init__(spark, folder, spec)
        self.invalid = RetractableSet(self._table("invalid", spec.date))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Revalidate the days affected by the batch."""
        affected_df = self._add(batch_df, batch_id)
        weeks = self.daily_sums.changes.parts_of(affected_df)
        candidates_df = self._suspects(affected_df, weeks)
        invalid_df = invalid_sums(
            self.daily_sums.read(weeks, candidates_df, rare=True), self._spec.measures
        )
        self.invalid.revise(candidates_df, invalid_df, batch_id, weeks)

    def _suspects(self, affected_df: DataFrame, weeks: Sequence[str]) -> DataFrame:
        """Return the affected days that are already flagged or could be invalid. Only these need re-aggregating.

        Every rule compares two measures, so a total can violate it only if one of its stored partial sums does.
        """
        keys = quote_names(self._spec.keys)
        violations_df = self.daily_sums.changes.read(weeks).filter(
            funnel_rule_violations(self._spec.measures) != ""
        )
        if self.invalid.changes.exists():
            # The partial sums that made a day invalid may since have been compacted with those that correct it.
            violations_df = stack([violations_df, self.invalid.changes.read(weeks)])
        # A hash is much cheaper to shuffle than the keys. A collision only revalidates an unaffected day.
        key_hash = F.xxhash64(*keys).alias("_hash")
        days_df = violations_df.select(*keys).distinct().select("*", key_hash)
        return materialize(
            days_df.join(affected_df.select(key_hash), "_hash", "semi").drop("_hash")
        )


class OutlierRefresh(_DailyAggregationJob):
    """Maintains the set of ``outliers``. Any new row shifts its series' mean, so the whole series is rescored."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        spec: FactSpec,
        scoring: ScoringConfig = DEFAULT_SCORING,
    ) -> None:
        super().__init__(spark, folder, spec)
        self.outliers = RetractableSet(self._table("outliers"))
        self._scoring = scoring

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Recompute and replace the outliers of each series affected by the batch."""
        series_keys = list(self._spec.dimensions)
        affected_df = (
            self._add(batch_df, batch_id).select(*quote_names(series_keys)).distinct()
        )
        sums_df = self.daily_sums.read(keys=affected_df)
        outliers_df = outliers(
            score_sums(
                sums_df,
                series_keys,
                self._spec.keys,
                self._spec.measures,
                self._scoring,
            )
        )
        self.outliers.revise(affected_df, outliers_df, batch_id)
