"""Merge-on-read tables. Each batch appends only its own changes, so write volume does not grow with history.

Changes are merged at read time and during table compaction, which keeps the read-time merge cheap.
"""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediatally.operators.joins import join_null_safe, prefilter_by_key_hash
from mediatally.schema import quote_names
from mediatally.sources.stored import VersionedTable


class RunningTotals:
    """Totals per group. ``combine`` aggregates rows or partial totals into one row per group with the same columns."""

    def __init__(
        self, changes: VersionedTable, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        self.changes = changes
        self._combine = combine

    def add(self, df: DataFrame, batch_id: int, combined: bool = False) -> None:
        """Add rows to the totals of their groups. Set ``combined`` for pre-aggregated input to avoid a shuffle."""
        self.changes.append(df, batch_id, self._combine, combined)

    def read(
        self,
        partitions: Collection[str] | None = None,
        keys: DataFrame | None = None,
        rare: bool = False,
    ) -> DataFrame:
        """Return the current totals, optionally filtered by partition and by a semi join on all columns of ``keys``.

        Set ``rare`` when few rows match to drop most others before the shuffle, at the cost of reading ``keys`` twice.
        """
        changes_df = self.changes.read(partitions)
        if rare and keys is not None:
            changes_df = prefilter_by_key_hash(changes_df, keys)
        return self._combine(
            changes_df
            if keys is None
            else join_null_safe(changes_df, keys, keys.columns, "semi")
        )


class RetractableSet:
    """A set of distinct rows that supports retraction. A row is retracted by appending it with the opposite sign."""

    def __init__(self, changes: VersionedTable) -> None:
        self.changes = changes
        self._signed = RunningTotals(changes, _net)

    def read(
        self, partitions: Collection[str] | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows, optionally filtered by partition and by a semi join on all columns of ``keys``."""
        return self._signed.read(partitions, keys).drop("_sign")

    def revise(
        self,
        keys: DataFrame,
        new_df: DataFrame,
        batch_id: int,
        partitions: Collection[str] | None = None,
    ) -> None:
        """Retract the rows matching ``keys``, which must lie in the given partitions, and insert the new rows."""
        signed_df = new_df.withColumn("_sign", F.lit(1))
        if self.changes.exists():
            signed_df = signed_df.unionByName(
                self.read(partitions, keys).withColumn("_sign", F.lit(-1))
            )
        self._signed.add(signed_df, batch_id)


def _net(signed_df: DataFrame) -> DataFrame:
    group_cols = quote_names(signed_df.drop("_sign").columns)
    return (
        signed_df.groupBy(*group_cols)
        .agg(F.sum("_sign").alias("_sign"))
        .filter("_sign != 0")
    )
