"""DuckDB reference SQL for the campaign queries."""

from mediatally.queries.common_sql import (
    all_not_null,
    safe_divide,
    format_each,
    named,
    ratios,
    sums,
    coalesced_sums,
)

_AD_KEYS = """report_date market platform ident_thema phase campaign_name gender target_group ad_name ad_format
    static_video""".split()
AD_MEASURES = """impressions_video impressions mediabudget_video mediabudget clicks video_views watched_50 watched_100
    page_likes post_likes post_comments post_shares post_saves link_clicks page_views atc order_count revenue engagement
    post_reactions""".split()
_AD_LABELS = """report_date, final_week, market, final_country, platform, ident_thema, phase, campaign_name, ad_name,
    ad_format, ad_format_new, target_group, target_group_new, model, product_type, static_video, ad_orientation,
    ad_duration, ad_dimension, gender, gender_new"""
_ATTRIBUTES = """ad_format_new static_video gender_new ad_orientation ad_duration ad_dimension model product_type
    target_group_new""".split()
WEB_MEASURES = "sessions, session_quality, new_customers, bounces, add_to_cart, sales_local, turnover"
_BLEND_KEYS = "report_date, platform, market, ad_name, target_group_new, final_country"

FINAL_COUNTRY = """CASE WHEN market IN ('PL', 'SI', 'TR') THEN 'CEE'
    WHEN market IN ('DE', 'ES', 'GB', 'US', 'MX', 'FR') THEN market ELSE 'Others' END"""
COUNTRY_CODE = """(SELECT arg_min(mapped_to, rule_order) FROM mapping_rules
    WHERE rule_set = 'country' AND match_text = country)"""
WEB_PLATFORM = """CASE WHEN contains(source_medium, 'youtube') THEN 'YT'
    WHEN contains(source_medium, 'instagram') THEN 'IG' WHEN source_medium IS NOT NULL THEN '' END"""
VISIT_DATE = "IF(regexp_full_match(date_text, '[0-9]{8}'), try_strptime(date_text, '%Y%m%d')::DATE, NULL)"
COMPLETE_VISITS = "FROM web_analytics WHERE COLUMNS(*) IS NOT NULL"


def keyword_label(rule_set: str, column: str) -> str:
    """Build SQL that maps a lowercased column to the label of the first matching keyword rule.

    Falls back to the lowercased value if it is already a label, otherwise to an empty string.
    """
    return f"""(SELECT coalesce(arg_min(mapped_to, rule_order) FILTER (contains(lower({column}), match_text)),
        max(mapped_to) FILTER (mapped_to = lower({column})), '') FROM mapping_rules WHERE rule_set = '{rule_set}')"""


def title_case(expr: str) -> str:
    """Build SQL that capitalises each sequence of letters in a string expression."""
    return rf"""array_to_string([IF(regexp_matches(run, '^\pL'), upper(run[1]) || lower(run[2:]), run)
        FOR run IN regexp_extract_all({expr}, '\pL+|\PL+')], '')"""


AD_NAME_ATTRIBUTES = f"""
SELECT ad_name, split_part(ad_name, '_', 1) AS ad_format_new,
    IF(contains(ad_format_new, 'carouselad'), 'Static', 'Video') AS static_video,
    IF(contains(ad_name, '_female'), 'Female', IF(contains(ad_name, '_male'), 'Male', 'Unisex')) AS gender_new,
    IF(contains(ad_name, '_h'), 'Horizontal', IF(contains(ad_name, '_v'), 'Vertical', '')) AS ad_orientation,
    coalesce([token FOR token IN ['15', '30', '60'] IF contains(ad_name, token)][1], '') AS ad_duration,
    coalesce([token FOR token IN ['16x9', '9x16'] IF contains(ad_name, token)][1], '') AS ad_dimension,
    {keyword_label("model", "ad_name")} AS model, {keyword_label("product_type", "ad_name")} AS product_type
FROM (SELECT DISTINCT ad_name FROM ad_performance WHERE ad_name IS NOT NULL)"""

CLEAN_PERFORMANCE = f"""
WITH normalised AS (
    SELECT DISTINCT * REPLACE (
        rtrim(campaign_name, '_') AS campaign_name, IF(market = 'SL', 'SI', market) AS market,
        IF(contains(platform, 'YT'), 'YT', IF(contains(platform, 'IG'), 'IG', '')) AS platform,
        {title_case("IF(phase = 'eyewear_guaranteed', 'Eyewear', phase)")} AS phase)
    FROM ad_performance WHERE {all_not_null(_AD_KEYS)}),
summed AS (SELECT {", ".join(_AD_KEYS)}, {coalesced_sums(AD_MEASURES)} FROM normalised GROUP BY ALL),
labelled AS (
    SELECT summed.* EXCLUDE (static_video) REPLACE (lower(ad_name) AS ad_name, lower(target_group) AS target_group),
        decoded.* EXCLUDE (ad_name), year(report_date) || '/KW' || week(report_date) AS final_week,
        {FINAL_COUNTRY} AS final_country, {keyword_label("target_group", "summed.target_group")} AS target_group_new
    FROM summed JOIN ({AD_NAME_ATTRIBUTES}) AS decoded USING (ad_name))
SELECT DISTINCT {_AD_LABELS}, {", ".join(AD_MEASURES)} FROM labelled"""

CLEAN_VISITS = f"""
SELECT DISTINCT report_date, market, {FINAL_COUNTRY} AS final_country, {WEB_PLATFORM} AS platform, ad_content, keyword,
    IF(contains(keyword, '_'), keyword[strpos(keyword, '_') + 1:], '') AS ad_name, 'engager+lal' AS target_group_new,
    {WEB_MEASURES}
FROM (SELECT *, {VISIT_DATE} AS report_date, {COUNTRY_CODE} AS market {COMPLETE_VISITS})
WHERE report_date IS NOT NULL"""

BLEND = f"""
SELECT CASE WHEN visits.ad_name IS NULL THEN 'Performance Only' WHEN ads.ad_name IS NULL THEN 'GA Only'
    ELSE 'Combined' END AS source, {_AD_LABELS}, keyword, ad_content,
    {", ".join(name for name in AD_MEASURES if name != "post_saves")}, {WEB_MEASURES}
FROM ({CLEAN_PERFORMANCE}) AS ads FULL JOIN ({CLEAN_VISITS}) AS visits USING ({_BLEND_KEYS})"""

COUNTRY_CODE_ERRORS = f"""
SELECT country, country_short, looked_up_code, count(*) AS row_count
FROM (SELECT DISTINCT *, {COUNTRY_CODE} AS looked_up_code {COMPLETE_VISITS})
WHERE country_short <> country AND country_short IS DISTINCT FROM looked_up_code GROUP BY ALL"""

BLEND_MATCHES = f"""
WITH sides AS (
    SELECT *, true AS is_ad FROM ({CLEAN_PERFORMANCE})
    UNION ALL BY NAME SELECT *, false AS is_ad FROM ({CLEAN_VISITS})),
labelled AS (
    SELECT *, CASE WHEN bool_and(is_ad) OVER keys THEN 'Performance Only' WHEN bool_or(is_ad) OVER keys THEN 'Combined'
        ELSE 'GA Only' END AS source
    FROM sides WINDOW keys AS (PARTITION BY {_BLEND_KEYS})),
clean AS (
    SELECT final_country, platform, source, count(DISTINCT ({_BLEND_KEYS})) AS key_count,
        count(*) FILTER (is_ad) AS performance_rows, count(*) FILTER (NOT is_ad) AS web_rows,
        {coalesced_sums(["impressions", "sessions"])}
    FROM labelled GROUP BY ALL),
blended AS (
    SELECT final_country, platform, source, count(*) AS blend_rows, {coalesced_sums(["impressions", "sessions"])}
    FROM ({BLEND}) GROUP BY ALL)
SELECT final_country, platform, source, key_count, performance_rows, web_rows, blend_rows, clean.impressions,
    clean.sessions, blended.impressions AS blend_impressions, blended.sessions AS blend_sessions
FROM clean JOIN blended USING (final_country, platform, source)"""

ATTRIBUTE_KPIS = f"""
SELECT *, {named(ratios("ctr cpm cpc roas", spend="mediabudget"))} FROM (
    SELECT final_country, platform, attribute, attribute_value,
        {sums(["mediabudget", "impressions", "clicks", "revenue"])}
    FROM (SELECT *, unnest({_ATTRIBUTES}) AS attribute, unnest([{format_each("{0}", _ATTRIBUTES)}]) AS attribute_value
        FROM ({CLEAN_PERFORMANCE}))
    GROUP BY ALL)"""

_AD_WEEK = "(date_trunc('week', report_date)::DATE, market, platform, lower(ad_name)) AS ad_week"
COST_PER_SESSION = f"""
WITH ads AS (
    SELECT {_AD_WEEK}, {sums(["mediabudget", "clicks"])} FROM ({CLEAN_PERFORMANCE})
    WHERE target_group_new = 'engager+lal' GROUP BY ALL),
visits AS (SELECT {_AD_WEEK}, {sums(["sessions", "turnover"])} FROM ({CLEAN_VISITS}) GROUP BY ALL)
SELECT ad_week[1] AS week_start, ad_week[2] AS market, ad_week[3] AS platform, ad_week[4] AS ad_name,
    CASE WHEN visits.ad_week IS NULL THEN 'Performance Only' WHEN ads.ad_week IS NULL THEN 'GA Only'
        ELSE 'Combined' END AS source,
    mediabudget, clicks, sessions, turnover, {safe_divide("mediabudget", "sessions")} AS cost_per_session
FROM ads FULL JOIN visits USING (ad_week)"""
