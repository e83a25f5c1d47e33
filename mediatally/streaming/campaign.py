"""Streaming aggregation of platform feeds and web analytics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mediatally.layouts import WEB_COLUMNS
from mediatally.operators.aggregate import sum_by
from mediatally.operators.campaign import DEFAULT_RULES, CampaignRules, label_visits
from mediatally.operators.feeds import FeedMapping, click_rate_percent, conform_all
from mediatally.operators.lookup import Dictionaries
from mediatally.session import materialize
from mediatally.streaming.runner import StreamJob
from mediatally.streaming.tables import RunningTotals

_CAMPAIGN_DAY_KEYS = ("report_date", "country", "platform", "campaign_name")
_CAMPAIGN_MEASURES = ("impressions", "clicks", "net_spend")
_VISIT_DAY_KEYS = ("report_date", "market", "platform")
_VISIT_MEASURES = ("sessions", "new_customers", "bounces", "add_to_cart", "turnover")


class ChannelTotals(StreamJob):
    """Maintains daily campaign ``totals`` across feeds. Takes one stream per mapping; no feed blocks another."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        mappings: Sequence[FeedMapping],
        keep: Column,
    ) -> None:
        super().__init__(spark, folder)
        self.totals = RunningTotals(self._table("totals", "report_date"), self._combine)
        self._mappings = mappings
        self._keep = keep

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Conform all feeds to the schema of the totals and filter them by ``keep``."""
        conformed_df = conform_all(zip(streams, self._mappings, strict=True)).filter(
            self._keep
        )
        return conformed_df.select(
            *_CAMPAIGN_DAY_KEYS, *_CAMPAIGN_MEASURES, click_rate_percent()
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add the batch to the daily totals."""
        self.totals.add(batch_df, batch_id)

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        return sum_by(df, _CAMPAIGN_DAY_KEYS, _CAMPAIGN_MEASURES).select(
            "*", click_rate_percent()
        )


class WebSessions(StreamJob):
    """Maintains cleaned, deduplicated ``visits`` and their daily ``totals`` per market and platform.

    A duplicate has the same date as its original, so deduplication reads only that week's partition of the visits.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        dictionaries: Dictionaries,
        rules: CampaignRules = DEFAULT_RULES,
    ) -> None:
        super().__init__(spark, folder)
        self.visits = self._table("visits", "report_date")
        self.totals = RunningTotals(
            self._table("totals", "report_date"), lambda df: sum_by(df, _VISIT_DAY_KEYS)
        )
        self._dictionaries = dictionaries
        self._rules = rules

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Return the complete rows that have a date, labeled with their market and platform."""
        return label_visits(super().prepare(*streams), self._dictionaries, self._rules)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add new visits to the totals before storing them, so a replayed batch identifies the same visits as new."""
        new_visits_df = batch_df.distinct()
        if self.visits.exists():
            new_visits_df = new_visits_df.join(
                self.visits.read(self.visits.parts_of(batch_df)),
                list(WEB_COLUMNS),
                "anti",
            )
        new_visits_df = materialize(new_visits_df)
        self.totals.add(
            new_visits_df.select(
                *_VISIT_DAY_KEYS, F.lit(1).alias("row_count"), *_VISIT_MEASURES
            ),
            batch_id,
        )
        self.visits.append(new_visits_df, batch_id)
