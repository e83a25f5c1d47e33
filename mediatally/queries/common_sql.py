"""Shared column lists and fragments for the DuckDB reference SQL, independent of the Spark code it verifies."""

MEASURES = """net_spend impressions clicks conversions revenue video_views video_starts video_25 video_50 video_75
    video_100 gross_spend engagements""".split()
BASIC_MEASURES = MEASURES[:3]
VIDEO_STEPS = MEASURES[6:11]
CONVERSION_MEASURES = [*MEASURES[:4], *VIDEO_STEPS]

CHANNEL = "country, channel"
PLATFORM = f"{CHANNEL}, platform"
CAMPAIGN = f"{PLATFORM}, campaign_name"
DIMENSIONS = f"source, {CAMPAIGN}, placement_name, audience, objective"
LEVELS = {"Channel": CHANNEL, "Platform": PLATFORM, "Campaign": CAMPAIGN}

VIDEO_FUNNEL_VIOLATION = "(video_25 > video_starts OR video_50 > video_25 OR video_75 > video_50 OR video_100 > video_75)"
FUNNEL_VIOLATIONS = f"""concat_ws(';', IF(clicks > impressions, 'CLICKS>IMPRESSIONS', NULL),
    IF(conversions > clicks, 'CONVERSIONS>CLICKS', NULL), IF({VIDEO_FUNNEL_VIOLATION}, 'VIDEO NOT IN ORDER', NULL))"""


def format_each(template: str, names: list[str] | str, separator: str = ", ") -> str:
    """Format ``template`` with each name in a list or comma-separated string, and join the results."""
    return separator.join(
        template.format(name)
        for name in (names.split(", ") if isinstance(names, str) else names)
    )


def all_not_null(columns: list[str] | str) -> str:
    """Build a predicate that requires all the given columns to be non-null."""
    return format_each("{0} IS NOT NULL", columns, " AND ")


def sums(columns: list[str], template: str = "sum({0})") -> str:
    """Build a sum per column, aliased to the column name. Counts are cast from DuckDB's 128-bit sums to BIGINT."""
    monetary_keywords = ("spend", "revenue", "mediabudget", "turnover")
    return ", ".join(
        f"{template.format(column)}{'' if any(keyword in column for keyword in monetary_keywords) else '::BIGINT'} AS {column}"
        for column in columns
    )


def coalesced_sums(columns: list[str]) -> str:
    """Build the same expressions as ``sums``, coalescing null results to 0."""
    return sums(columns, "coalesce(sum({0}), 0)")


def safe_divide(numerator: str, denominator: str) -> str:
    """Build a division expression that returns null when the denominator is zero."""
    return f"({numerator})::DOUBLE / nullif(({denominator})::DOUBLE, 0)"


def ratios(names: str, spend: str = "net_spend") -> dict[str, str]:
    """Return the SQL expression for each media KPI in the whitespace-separated ``names``."""
    kpi_exprs = {
        "ctr": safe_divide("clicks", "impressions"),
        "cvr": safe_divide("conversions", "clicks"),
        "cpm": safe_divide(f"1000 * {spend}", "impressions"),
        "cpc": safe_divide(spend, "clicks"),
        "cpa": safe_divide(spend, "conversions"),
        "cpv": safe_divide(spend, "video_views"),
        "roas": safe_divide("revenue", spend),
        "aov": safe_divide("revenue", "conversions"),
    }
    return {name: kpi_exprs[name] for name in names.split()}


def named(expressions: dict[str, str]) -> str:
    """Build a SELECT list from a mapping of aliases to SQL expressions."""
    return ", ".join(f"{sql} AS {alias}" for alias, sql in expressions.items())


def unpivot_metrics(measures: list[str], derived: dict[str, str] | None = None) -> str:
    """Build SELECT expressions that unpivot measures and derived metrics into ``value_name`` and ``value``."""
    metrics = {name: name for name in measures} | (derived or {})
    return f"unnest({list(metrics)}) AS value_name, unnest([{format_each('({0})::DOUBLE', list(metrics.values()))}]) AS value"


def expand_levels(table: str, levels: dict[str, str], measures: list[str]) -> str:
    """Build a union with one SELECT per breakdown level, excluding rows with a null date or level dimension."""
    return " UNION ALL BY NAME ".join(
        f"""SELECT '{name}' AS breakdown, report_date, {dimensions}, {", ".join(measures)}
        FROM {table} WHERE {all_not_null("report_date, " + dimensions)}"""
        for name, dimensions in levels.items()
    )


ALL_RATIOS = ratios("ctr cvr cpm cpc cpa cpv roas aov")
BASIC_RATIOS = ratios("ctr cpm cpc")
