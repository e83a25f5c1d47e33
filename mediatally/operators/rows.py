"""Row-level helpers: date windows, not-null filters, two-way splits and unions."""

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mediatally.schema import column, quote_names


@dataclass(frozen=True)
class DateWindow:
    """A date range, inclusive of both ends."""

    first: dt.date
    last: dt.date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"the window starts on {self.first}, after its end on {self.last}"
            )

    @classmethod
    def trailing(cls, run_date: dt.date, days: int) -> "DateWindow":
        """Return the ``days`` days before the run date, which is excluded because its data is still incomplete."""
        return cls(run_date - dt.timedelta(days), run_date - dt.timedelta(1))

    @property
    def days(self) -> list[dt.date]:
        """All dates in the window."""
        return [
            self.first + dt.timedelta(offset)
            for offset in range((self.last - self.first).days + 1)
        ]

    def contains(self, date_col: Column | str) -> Column:
        """Return a predicate for dates in the window. Its literal bounds allow pushdown and partition pruning."""
        return column(date_col).between(self.first, self.last)


def all_not_null(columns: Iterable[str]) -> Column:
    """Return a predicate that all columns are non-null. Unlike ``dropna``, it is pushed down to the source."""
    return F.expr(
        " AND ".join(f"{name} IS NOT NULL" for name in quote_names(columns)) or "true"
    )


def split_rows(df: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """Split into the rows where the condition is true and the rows where it is false or null."""
    return df.filter(condition), df.filter(~condition.eqNullSafe(True))


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Missing columns are filled with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
