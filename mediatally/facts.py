"""Specification of a daily fact table: its date column, dimensions and measures."""

from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass, replace

Levels = Mapping[str, Sequence[str]]
"""Maps each aggregation level name to its dimensions. Levels don't have to form a hierarchy."""


@dataclass(frozen=True)
class Measures:
    """Maps measure roles to column names. The mapped roles determine which KPIs and funnel rules apply."""

    spend: str | None = None
    impressions: str | None = None
    clicks: str | None = None
    conversions: str | None = None
    revenue: str | None = None
    video_views: str | None = None
    video_starts: str | None = None
    video_25: str | None = None
    video_50: str | None = None
    video_75: str | None = None
    video_100: str | None = None
    custom: Sequence[str] = ()

    @property
    def names(self) -> list[str]:
        """The measure columns in report order: mapped roles first, then custom measures."""
        *role_cols, custom_cols = astuple(self)
        return list(dict.fromkeys(name for name in (*role_cols, *custom_cols) if name))

    @property
    def video_steps(self) -> tuple[str | None, ...]:
        """The video funnel columns, ordered from start to completion."""
        return (
            self.video_starts,
            self.video_25,
            self.video_50,
            self.video_75,
            self.video_100,
        )


@dataclass(frozen=True)
class FactSpec:
    """Describes a fact table: a date column, the dimensions that identify a time series, and additive measures."""

    date: str
    dimensions: Sequence[str]
    measures: Measures

    def __post_init__(self) -> None:
        if not self.measures.names:
            raise ValueError("a fact table needs at least one measure")
        if len(set(self.columns)) != len(self.columns):
            raise ValueError(
                f"a column can be only one of date, dimension and measure: {self.columns}"
            )

    @property
    def keys(self) -> list[str]:
        """The key columns: the date followed by the dimensions."""
        return [self.date, *self.dimensions]

    @property
    def columns(self) -> list[str]:
        """All key and measure columns."""
        return [*self.keys, *self.measures.names]

    def by(self, *dimensions: str) -> "FactSpec":
        """Return a copy of this spec with its dimensions replaced."""
        return replace(self, dimensions=dimensions)


def get_level_dimensions(levels: Levels) -> list[str]:
    """Return the distinct dimensions across all levels, in order of first appearance."""
    return list(
        dict.fromkeys(name for dimensions in levels.values() for name in dimensions)
    )


def get_deepest_level(levels: Levels) -> str:
    """Return the name of the level with the most dimensions. Ties resolve to the last one listed."""
    return max(reversed(list(levels)), key=lambda name: len(levels[name]))
