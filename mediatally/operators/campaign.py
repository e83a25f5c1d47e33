"""Clean ad performance and web analytics data, and blend the two sources."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mediatally.facts import Measures
from mediatally.functions.dates import parse_date, week_label, week_start
from mediatally.functions.media import media_kpis
from mediatally.functions.numbers import ratio
from mediatally.functions.text import (
    substring_after,
    substring_before,
    classify_substring,
    map_code_to_group,
    recode,
    strip_trailing,
    title_case,
)
from mediatally.layouts import AD_KEYS, AD_MEASURES, WEB_COLUMNS, WEB_MEASURES
from mediatally.operators.aggregate import sum_by
from mediatally.operators.joins import full_outer_join
from mediatally.operators.lookup import Dictionaries
from mediatally.operators.rows import all_not_null, stack
from mediatally.schema import require_columns
from mediatally.session import repartition_for_aggregations

BLEND_KEYS = ("report_date", "platform", "market", "ad_name", "target_group_new")
AD_ATTRIBUTES = (
    "ad_format_new",
    "static_video",
    "gender_new",
    "ad_orientation",
    "ad_duration",
    "ad_dimension",
    "model",
    "product_type",
)
_AD_LABELS = """report_date final_week market final_country platform ident_thema phase campaign_name ad_name ad_format
    ad_format_new target_group target_group_new model product_type static_video ad_orientation ad_duration ad_dimension
    gender gender_new""".split()

# Ad naming convention: attribute -> (token-to-value mapping, default). The first listed token takes precedence.
_AD_NAME_TOKENS = {
    "gender_new": ({"_female": "Female", "_male": "Male"}, "Unisex"),
    "ad_orientation": ({"_h": "Horizontal", "_v": "Vertical"}, ""),
    "ad_duration": ({"15": "15", "30": "30", "60": "60"}, ""),
    "ad_dimension": ({"16x9": "16x9", "9x16": "9x16"}, ""),
}


@dataclass(frozen=True)
class CampaignRules:
    """The labelling conventions of a campaign."""

    market_fixes: Mapping[str, str] = field(default_factory=lambda: {"SL": "SI"})
    phase_fixes: Mapping[str, str] = field(
        default_factory=lambda: {"eyewear_guaranteed": "Eyewear"}
    )
    ad_platforms: Mapping[str, str] = field(
        default_factory=lambda: {"YT": "YT", "IG": "IG"}
    )
    web_platforms: Mapping[str, str] = field(
        default_factory=lambda: {"youtube": "YT", "instagram": "IG"}
    )
    market_groups: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: {"CEE": ("PL", "SI", "TR")}
    )
    single_markets: Sequence[str] = ("DE", "ES", "GB", "US", "MX", "FR")
    ad_name_tokens: Mapping[str, tuple[Mapping[str, str], str]] = field(
        default_factory=_AD_NAME_TOKENS.copy
    )
    static_formats: Sequence[str] = ("carouselad",)
    web_target_group: str = "engager+lal"
    """Target group that all site visits are attributed to, since the source does not provide one."""
    fold_case: bool = False
    """Whether the blend matches visits on ad name case-insensitively."""

    def final_country(self) -> Column:
        """Map ``market`` to its reporting group."""
        groups = {
            **self.market_groups,
            **{market: [market] for market in self.single_markets},
        }
        return map_code_to_group("market", groups, "Others")


DEFAULT_RULES = CampaignRules()


def decode_ad_names(
    ads_df: DataFrame, dictionaries: Dictionaries, rules: CampaignRules = DEFAULT_RULES
) -> DataFrame:
    """Parse the ``AD_ATTRIBUTES`` from ``ad_name``. Tokens match as plain substrings, so ``_h`` matches ``_hero``."""
    ad_format = substring_before("ad_name", "_")
    decoded_df = ads_df.withColumns(
        {
            "ad_format_new": ad_format,
            "static_video": classify_substring(
                ad_format, dict.fromkeys(rules.static_formats, "Static"), "Video"
            ),
            **{
                name: classify_substring("ad_name", *token_rule)
                for name, token_rule in rules.ad_name_tokens.items()
            },
        }
    )
    return dictionaries.map_keywords(
        decoded_df, "ad_name", {"model": "model", "product_type": "product_type"}
    )


def clean_ad_performance(
    raw: DataFrame, dictionaries: Dictionaries, rules: CampaignRules = DEFAULT_RULES
) -> DataFrame:
    """Normalise labels, deduplicate, sum by all keys and add the reporting attributes.

    Ad names are decoded in their original case, then lower-cased for use as a join key in the blend.
    """
    require_columns(raw, [*AD_KEYS, *AD_MEASURES], "the ad performance source")
    normalised_df = raw.select(*AD_KEYS, *AD_MEASURES).filter(all_not_null(AD_KEYS))
    normalised_df = normalised_df.withColumns(
        {
            "campaign_name": strip_trailing("campaign_name", "_"),
            "market": recode("market", rules.market_fixes),
            "platform": classify_substring("platform", rules.ad_platforms),
            "phase": title_case(recode("phase", rules.phase_fixes)),
        }
    )
    # All three aggregations below group by these columns, so they can share one partitioning.
    partitioned_df = repartition_for_aggregations(
        normalised_df.withColumn("_ad", F.lower("ad_name")),
        ["report_date", "market", "platform", "_ad"],
    )
    aggregated_df = sum_by(
        partitioned_df.distinct(), [*AD_KEYS, "_ad"], nulls_as_zero=True
    )
    labelled_df = decode_ad_names(aggregated_df, dictionaries, rules).withColumns(
        {
            "final_week": week_label("report_date"),
            "final_country": rules.final_country(),
            "ad_name": F.col("_ad"),
            "target_group": F.lower("target_group"),
        }
    )
    enriched_df = dictionaries.map_keywords(
        labelled_df, "target_group", {"target_group_new": "target_group"}
    )
    return enriched_df.select(*_AD_LABELS, *AD_MEASURES).distinct()


def filter_complete_visits(raw: DataFrame) -> DataFrame:
    """Drop web analytics rows that contain nulls and add ``report_date``, which is null if the date fails to parse."""
    require_columns(raw, WEB_COLUMNS, "the web analytics source")
    complete_df = raw.select(*WEB_COLUMNS).filter(all_not_null(WEB_COLUMNS))
    return complete_df.withColumn("report_date", parse_date("date_text", "yyyyMMdd"))


def undated_visits(raw: DataFrame) -> DataFrame:
    """Return the complete rows that cleaning rejects because their date fails to parse."""
    return filter_complete_visits(raw).filter("report_date IS NULL").drop("report_date")


def label_visits(
    raw: DataFrame, dictionaries: Dictionaries, rules: CampaignRules = DEFAULT_RULES
) -> DataFrame:
    """Return complete visit rows with a valid date, adding ``market`` and ``platform``. Supports streaming input."""
    valid_df = filter_complete_visits(raw).filter("report_date IS NOT NULL")
    with_market_df = dictionaries.look_up(valid_df, "country", "country", "market")
    return with_market_df.withColumn(
        "platform", classify_substring("source_medium", rules.web_platforms)
    )


def clean_web_analytics(
    raw: DataFrame, dictionaries: Dictionaries, rules: CampaignRules = DEFAULT_RULES
) -> DataFrame:
    """Derive the join keys that link site visits to their ads, and deduplicate."""
    labelled_df = label_visits(raw, dictionaries, rules).select(
        "report_date",
        "market",
        rules.final_country().alias("final_country"),
        "platform",
        "ad_content",
        "keyword",
        substring_after("keyword", "_").alias("ad_name"),
        F.lit(rules.web_target_group).alias("target_group_new"),
        *WEB_MEASURES,
    )
    return labelled_df.distinct()


def audit_country_codes(raw: DataFrame, dictionaries: Dictionaries) -> DataFrame:
    """Report source country codes that match neither the dictionary's code nor the country name."""
    visits_df = (
        filter_complete_visits(raw)
        .select(*WEB_COLUMNS)
        .filter("country_short != country")
    )
    with_code_df = dictionaries.look_up(
        visits_df, "country", "country", "looked_up_code"
    )
    mismatched_df = with_code_df.filter(
        "NOT country_short <=> looked_up_code"
    ).distinct()
    return mismatched_df.groupBy("country", "country_short", "looked_up_code").agg(
        F.count("*").alias("row_count")
    )


def blend_source_label(has_ad: Column, has_visits: Column) -> Column:
    """Label a blended row by the sources it came from."""
    return (
        F.when(has_ad & has_visits, "Combined")
        .when(has_visits, "GA Only")
        .otherwise("Performance Only")
    )


def blend(
    ads_df: DataFrame, visits_df: DataFrame, fold_case: bool = False
) -> DataFrame:
    """Full outer join the cleaned ad and visit rows on the ``BLEND_KEYS``.

    The join fans out and duplicates measures when a key has several rows on either side, so take totals from the
    cleaned tables or ``audit_blend``. With ``fold_case``, visits match on ad name case-insensitively.
    """
    if fold_case:
        visits_df = visits_df.withColumn("ad_name", F.lower("ad_name"))
    joined_df = full_outer_join(
        ads_df.drop("post_saves"), visits_df, [*BLEND_KEYS, "final_country"]
    )
    return joined_df.select(
        blend_source_label(
            F.col("ident_thema").isNotNull(), F.col("keyword").isNotNull()
        ).alias("source"),
        *_AD_LABELS,
        "keyword",
        "ad_content",
        *(name for name in AD_MEASURES if name != "post_saves"),
        *WEB_MEASURES,
    )


def audit_blend(ads_df: DataFrame, visits_df: DataFrame) -> DataFrame:
    """Report the blend's match coverage and fan-out from row counts per key, without running the join."""
    keys = [*BLEND_KEYS, "final_country"]
    source_dfs = [
        ads_df.selectExpr(*keys, "1 AS p", "impressions"),
        visits_df.selectExpr(*keys, "1 AS w", "sessions"),
    ]
    source = blend_source_label(F.col("p") > 0, F.col("w") > 0).alias("source")
    return (
        sum_by(stack(source_dfs), keys, nulls_as_zero=True)
        .groupBy("final_country", "platform", source)
        .agg(
            F.expr("count(*) AS key_count"),
            F.expr("sum(p) AS performance_rows"),
            F.expr("sum(w) AS web_rows"),
            F.expr("sum(greatest(p, 1) * greatest(w, 1)) AS blend_rows"),
            F.expr("sum(impressions) AS impressions"),
            F.expr("sum(sessions) AS sessions"),
            F.expr("sum(impressions * greatest(w, 1)) AS blend_impressions"),
            F.expr("sum(sessions * greatest(p, 1)) AS blend_sessions"),
        )
    )


def weekly_cost_per_session(
    ads_df: DataFrame, visits_df: DataFrame, rules: CampaignRules = DEFAULT_RULES
) -> DataFrame:
    """Compute cost per session by ad and week. The sources are unioned and summed to avoid double counting."""
    keys = ["week_start", "market", "platform", "ad_name"]
    combined_df = stack(
        [ads_df.filter(F.col("target_group_new") == rules.web_target_group), visits_df]
    )
    weekly_df = combined_df.withColumns(
        {"week_start": week_start("report_date", "Mon"), "ad_name": F.lower("ad_name")}
    )
    return sum_by(
        weekly_df, keys, ["mediabudget", "clicks", "sessions", "turnover"]
    ).select(
        *keys,
        blend_source_label(
            F.col("clicks").isNotNull(), F.col("sessions").isNotNull()
        ).alias("source"),
        "mediabudget",
        "clicks",
        "sessions",
        "turnover",
        ratio("mediabudget", "sessions").alias("cost_per_session"),
    )


def creative_attribute_kpis(ads_df: DataFrame) -> DataFrame:
    """Compute spend and media KPIs for each value of each ad attribute, by country group and platform."""
    measures = Measures(
        spend="mediabudget",
        impressions="impressions",
        clicks="clicks",
        revenue="revenue",
    )
    keys = ["final_country", "platform"]
    unpivoted_df = ads_df.unpivot(
        [*keys, *measures.names],
        [*AD_ATTRIBUTES, "target_group_new"],
        "attribute",
        "attribute_value",
    )
    return sum_by(unpivoted_df, [*keys, "attribute", "attribute_value"]).withColumns(
        media_kpis(measures)
    )
