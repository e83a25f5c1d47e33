"""Conform ad platform feeds with different column names and types to a common schema."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mediatally.functions.numbers import finite_or_null_sql, parse_number_sql
from mediatally.operators.aggregate import latest_by, sum_by
from mediatally.operators.rows import stack
from mediatally.schema import SchemaError, literal, quote, quote_names, require_columns

# Names and types of the key and measure columns in the common schema.
FEED_KEYS = {
    "report_date": "date",
    "country": "string",
    "campaign_name": "string",
    "campaign_id": "bigint",
    "placement_name": "string",
    "placement_id": "bigint",
    "ad_id": "string",
    "ad_name": "string",
    "currency": "string",
    "channel": "string",
    "platform": "string",
    "business_line": "string",
}
FEED_MEASURES = {
    "impressions": "bigint",
    "clicks": "bigint",
    "net_spend": "double",
    "video_views": "bigint",
    "video_starts": "bigint",
    "video_25": "bigint",
    "video_50": "bigint",
    "video_75": "bigint",
    "video_100": "bigint",
    "engagements": "bigint",
}
COMMON_SCHEMA = FEED_KEYS | FEED_MEASURES

AD_DAY_KEYS = ("feed", "report_date", "ad_id")
"""The restatement grain: a later fetch replaces all earlier data with the same keys."""

_CTR_EXPR = "try_divide(double(clicks) * 100, double(impressions)) AS ctr_pct"


@dataclass(frozen=True)
class FeedMapping:
    """Maps common schema columns to a feed's source columns. Unmapped columns have the same name in both."""

    name: str
    sources: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if unknown := [name for name in self.sources if name not in COMMON_SCHEMA]:
            raise SchemaError(
                f"the mapping of the {self.name} feed fills unknown columns {unknown}"
            )

    def source_of(self, common_name: str) -> str:
        """Return the source column name for a common schema column."""
        return self.sources.get(common_name, common_name)


Feed = tuple[DataFrame, FeedMapping]


def conform_feed(
    feed: DataFrame, mapping: FeedMapping, keep: Sequence[str] = ()
) -> DataFrame:
    """Rename and cast a feed's columns to the common schema, adding ``feed`` and ``lost_values``. Supports streaming.

    Malformed numeric strings, NaN and infinite values become null and are counted in ``lost_values``.
    """
    require_columns(feed, keep, f"the {mapping.name} feed")
    exprs = _common_column_exprs(feed, mapping)
    lossy_columns = [
        name for name, expr in exprs.items() if not expr.startswith("CAST")
    ]
    loss_flags = (
        f"int({quote(mapping.source_of(name))} IS NOT NULL AND {exprs[name]} IS NULL)"
        for name in lossy_columns
    )
    return feed.select(
        F.lit(mapping.name).alias("feed"),
        *(F.expr(f"{expr} AS {name}") for name, expr in exprs.items()),
        F.expr(" + ".join(["0", *loss_flags])).alias("lost_values"),
        *quote_names(keep),
    )


def conform_all(feeds: Iterable[Feed], keep: Sequence[str] = ()) -> DataFrame:
    """Conform each feed and union the results."""
    return stack(conform_feed(feed, mapping, keep) for feed, mapping in feeds)


def is_international(business_line: str, home_country: str) -> Column:
    """Return a predicate for conformed rows in ``business_line`` with a non-null country other than ``home_country``."""
    return F.expr(is_international_sql(business_line, home_country))


def is_international_sql(business_line: str, home_country: str) -> str:
    """Return the ``is_international`` predicate as a SQL string."""
    return f"business_line = {literal(business_line)} AND country != {literal(home_country)}"


def click_rate_percent() -> Column:
    """Return the click-through rate of conformed rows as a percentage, aliased to ``ctr_pct``."""
    return F.expr(_CTR_EXPR)


def aggregate_feeds(conformed: DataFrame) -> DataFrame:
    """Sum each feed by the common keys and add the click-through rate. Rows from different feeds are never merged."""
    totals = sum_by(conformed, ["feed", *FEED_KEYS], list(FEED_MEASURES))
    return totals.select(*COMMON_SCHEMA, click_rate_percent())


def build_unified_sql(feeds: Mapping[str, Feed], keep: str = "true") -> str:
    """Build the SQL equivalent of ``aggregate_feeds`` for the conformed rows that satisfy the ``keep`` predicate.

    ``feeds`` is keyed by SQL table name.
    """
    keys = ", ".join(FEED_KEYS)
    totals = ", ".join(f"sum({name}) AS {name}" for name in FEED_MEASURES)

    def build_feed_query(table: str) -> str:
        projection = ", ".join(
            f"{expr} AS {name}"
            for name, expr in _common_column_exprs(*feeds[table]).items()
        )
        return f"SELECT {keys}, {totals} FROM (SELECT {projection} FROM {table}) WHERE {keep} GROUP BY {keys}"

    return f"SELECT *, {_CTR_EXPR} FROM ({' UNION ALL '.join(map(build_feed_query, feeds))})"


def campaign_spend(conformed: DataFrame) -> DataFrame:
    """Return daily ``spend`` per country and campaign across all feeds."""
    return conformed.groupBy("report_date", "country", "campaign_name").agg(
        F.sum("net_spend").alias("spend")
    )


def latest_fetches(fetches: DataFrame) -> DataFrame:
    """Deduplicate per-fetch totals, keeping the latest fetch for each feed, day and ad."""
    return latest_by(fetches, AD_DAY_KEYS, ["fetched_at"])


def _common_column_exprs(feed: DataFrame, mapping: FeedMapping) -> dict[str, str]:
    """Map each common column to a SQL expression over the feed. Only casts that never null a value use plain CAST."""
    sources = {name: mapping.source_of(name) for name in COMMON_SCHEMA}
    require_columns(feed, sources.values(), f"the {mapping.name} feed")
    types = dict(feed.dtypes)
    return {
        name: _cast_expr(quote(source), types[source], COMMON_SCHEMA[name])
        for name, source in sources.items()
    }


def _cast_expr(source: str, source_type: str, target_type: str) -> str:
    if source_type == "string" and target_type in ("bigint", "double"):
        return parse_number_sql(f"trim({source})", target_type)
    if source_type in ("float", "double"):
        return f"TRY_CAST({finite_or_null_sql(source)} AS {target_type})"
    return f"CAST({source} AS {target_type})"
