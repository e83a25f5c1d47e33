"""Check every query that can be expressed in SQL against its DuckDB reference result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from mediatally.queries import (
    budget,
    budget_sql,
    campaign,
    campaign_sql,
    channels,
    channels_sql,
    column_steps,
    column_steps_sql,
    drive,
    drive_sql,
    extracts,
    extracts_sql,
    mail,
    mail_sql,
    profiling,
    profiling_sql,
    quality,
    quality_sql,
    storage_steps,
    storage_steps_sql,
    streams,
    streams_sql,
    table_steps,
    table_steps_sql,
)
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    quality.qa_report_warehouse: quality_sql.REACH_OUTLIERS,
    quality.qa_report_conversions: quality_sql.CONVERSION_OUTLIERS,
    quality.qa_blended_campaign: quality_sql.BLEND_OUTLIERS,
    quality.check_freshness: quality_sql.FRESHNESS,
    quality.validate_funnel_rows: quality_sql.QUARANTINE,
    quality.score_variation: quality_sql.CHANNEL_SCORES,
    quality.variation_by_level: quality_sql.LEVEL_SCORES,
    quality.outlier_summary: quality_sql.ALL_OUTLIERS,
    quality.invalid_buckets: quality_sql.INVALID_CAMPAIGN_DAYS,
    quality.invalid_weeks: quality_sql.INVALID_CAMPAIGN_WEEKS,
    quality.period_change: quality_sql.WEEK_ON_WEEK,
    quality.period_change_by_level: quality_sql.LEVEL_CHANGES,
    quality.frequency_profile: quality_sql.FREQUENCIES,
    quality.level_kpis: quality_sql.LEVEL_KPIS,
    quality.interval_sums: quality_sql.CAMPAIGN_WEEKS,
    quality.series_statistics: quality_sql.SERIES_STATISTICS,
    quality.outlier_drilldown: quality_sql.OUTLIER_CAMPAIGNS,
    quality.peel_masked_outliers: quality_sql.ITERATIVE_OUTLIERS,
    extracts.extract_trailing_facts: extracts_sql.TRAILING_EXTRACT,
    extracts.extract_facts_by_sql: extracts_sql.DECEMBER_EXTRACT,
    extracts.trailing_window_reload: extracts_sql.RELOADED_EXTRACT,
    extracts.sorted_fact_export: extracts_sql.SORTED_METRICS,
    profiling.exploration_report: profiling_sql.MEASURE_SUMMARY,
    profiling.value_counts: profiling_sql.VALUE_COUNTS,
    profiling.correlation_matrix: profiling_sql.CORRELATIONS,
    campaign.campaign_blend_report: campaign_sql.BLEND,
    campaign.blend_campaign: campaign_sql.BLEND,
    campaign.clean_web_analytics: campaign_sql.CLEAN_VISITS,
    campaign.clean_ad_performance: campaign_sql.CLEAN_PERFORMANCE,
    campaign.decode_ad_names: campaign_sql.AD_NAME_ATTRIBUTES,
    campaign.audit_country_codes: campaign_sql.COUNTRY_CODE_ERRORS,
    campaign.country_code_errors: campaign_sql.COUNTRY_CODE_ERRORS,
    campaign.blend_match_audit: campaign_sql.BLEND_MATCHES,
    campaign.creative_attribute_kpis: campaign_sql.ATTRIBUTE_KPIS,
    campaign.weekly_cost_per_session: campaign_sql.COST_PER_SESSION,
    channels.unify_channels: channels_sql.UNIFIED_CHANNELS,
    channels.publish_channel_catalog: channels_sql.CAMPAIGNS_AFTER_LOADS,
    channels.channel_campaign_spend: channels_sql.CAMPAIGN_SPEND,
    channels.conform_feeds: channels_sql.CONFORMED_FEEDS,
    channels.channel_view_changes: channels_sql.SUMMARY_CHANGES,
    channels.upsert_restated_feeds: channels_sql.LATEST_FETCHES,
    channels.unified_feed_health: channels_sql.FEED_HEALTH,
    budget.allocate_budget: budget_sql.ALLOCATED_BUDGET,
    budget.plan_dimension_grid: budget_sql.DIMENSION_GRID,
    budget.derive_plan_funnel: budget_sql.PLANNED_FUNNEL,
    budget.plan_pacing: budget_sql.PACING,
    budget.fit_channel_rates: budget_sql.CHANNEL_RATES,
    budget.resolve_date_ranges: budget_sql.RESOLVED_RANGES,
    budget.split_date_ranges: budget_sql.RANGE_CHUNKS,
    budget.chunked_campaign_backfill: budget_sql.CHUNK_DELIVERY,
    budget.unvaried_score_panel: budget_sql.UNVARIED_SCORES,
    budget.market_product_grid: budget_sql.MARKET_PRODUCT_GRID,
    budget.plan_weeks: budget_sql.PLAN_WEEKS,
    budget.funnel_at_fitted_rates: budget_sql.FUNNEL_AT_FITTED_RATES,
    budget.default_date_ranges: budget_sql.DEFAULT_RANGES,
    budget.weekly_request_ranges: budget_sql.WEEKLY_REQUESTS,
    mail.search_messages: mail_sql.LATEST_DELIVERY_REPORTS,
    mail.save_matching_attachments: mail_sql.SAVED_REPORT_FILES,
    mail.move_matching_messages: mail_sql.MESSAGES_AFTER_ARCHIVING,
    mail.delete_matching_messages: mail_sql.OLD_NEWSLETTERS,
    mail.folder_descendants: mail_sql.NON_EMPTY_FOLDERS,
    mail.mail_folder_audit: mail_sql.FOLDER_AUDIT,
    mail.page_folder_messages: mail_sql.MESSAGE_PAGES,
    mail.assign_file_names: mail_sql.UNIQUE_FILE_NAMES,
    mail.export_messages_delimited: mail_sql.FLAT_MESSAGES,
    mail.archive_newest_budget_mail: mail_sql.ARCHIVED_BUDGET_MAIL,
    mail.delete_reports_without_files: mail_sql.MESSAGES_WITHOUT_EMPTY_REPORTS,
    mail.extract_attachments: mail_sql.LATEST_BUDGET_FILES,
    drive.list_drives: drive_sql.DRIVES,
    drive.list_drive_items: drive_sql.ITEMS,
    drive.drive_file_inventory: drive_sql.FILE_INVENTORY,
    drive.shared_folder_paths: drive_sql.SHARED_FOLDER_PATHS,
    drive.shared_link_manifest: drive_sql.LINK_MANIFEST,
    drive.mailed_link_catalog: drive_sql.MAILED_LINK_CATALOG,
    drive.resolve_item_links: drive_sql.RESOLVED_LINKS,
    streams.stream_daily_facts: streams_sql.DAILY_TOTALS,
    streams.stream_freshness_monitor: streams_sql.SOURCE_STATUS,
    streams.stream_invalid_buckets: streams_sql.INVALID_DAYS,
    streams.stream_outlier_refresh: streams_sql.PLATFORM_OUTLIERS,
    streams.stream_unify_channels: streams_sql.CHANNEL_TOTALS,
    streams.stream_web_sessions: streams_sql.VISIT_TOTALS,
    streams.stream_attachment_intake: streams_sql.REPORT_FILES,
    storage_steps.scan_table: storage_steps_sql.SOCIAL_FEED,
    storage_steps.scan_sql: storage_steps_sql.SPEND_BY_FORMAT,
    storage_steps.create_view: storage_steps_sql.CLICKS_BY_LINE,
    storage_steps.extract_facts: storage_steps_sql.DATED_EXTRACT,
    storage_steps.stage_table: storage_steps_sql.WEB_ANALYTICS,
    storage_steps.staged_ad_days: storage_steps_sql.AD_DAYS,
    storage_steps.write_delimited: storage_steps_sql.AD_PERFORMANCE,
    storage_steps.write_report: storage_steps_sql.REPORT_CONTENTS,
    storage_steps.write_blobs: storage_steps_sql.SAVED_FILES,
    table_steps.project_columns: table_steps_sql.PROJECTED_VISITS,
    table_steps.conform_schema: table_steps_sql.CONFORMED_SOCIAL_FEED,
    table_steps.flatten_nested: table_steps_sql.FLAT_SENDERS_AND_BODIES,
    table_steps.filter_rows: table_steps_sql.NON_US_FACTS,
    table_steps.filter_trailing_days: table_steps_sql.TRAILING_FACTS,
    table_steps.filter_date_between: table_steps_sql.DECEMBER_FACTS,
    table_steps.filter_nonnegative_total: table_steps_sql.FACTS_WITHOUT_CREDITS,
    table_steps.filter_keywords: table_steps_sql.DELIVERY_SUBJECTS,
    table_steps.drop_null_rows: table_steps_sql.VISITS_WITHOUT_NULLS,
    table_steps.distinct_rows: table_steps_sql.DISTINCT_VISITS,
    table_steps.split_rows: table_steps_sql.VIDEO_SPLIT,
    table_steps.join_full_outer: table_steps_sql.SPEND_WITH_SESSIONS,
    table_steps.join_provenance: table_steps_sql.MARKET_PROVENANCE,
    table_steps.join_left: table_steps_sql.FACTS_WITH_CAMPAIGN_SPEND,
    table_steps.lookup_join: table_steps_sql.VISIT_MARKETS,
    table_steps.group_sum: table_steps_sql.MARKET_PHASE_SUMS,
    table_steps.aggregate_levels: table_steps_sql.SOURCE_AND_AUDIENCE_SUMS,
    table_steps.assign_interval: table_steps_sql.FACTS_WITH_WEEK_BOUNDS,
    table_steps.interval_sum: table_steps_sql.SOURCE_BUCKETS,
    table_steps.date_coverage: table_steps_sql.CAMPAIGN_DATES,
    table_steps.days_behind_latest: table_steps_sql.CAMPAIGN_LAG,
    table_steps.group_mean_std: table_steps_sql.SOURCE_STATISTICS,
    table_steps.zscore: table_steps_sql.CLICK_SCORES,
    table_steps.describe_numeric: table_steps_sql.VISIT_SUMMARY,
    table_steps.unpivot_metrics: table_steps_sql.LONG_FACTS,
    table_steps.normalize_shares: table_steps_sql.MARKET_SHARES,
    table_steps.sequence_number: table_steps_sql.NUMBERED_PLANS,
    table_steps.sort_rows: table_steps_sql.RANKED_CAMPAIGNS,
    table_steps.page_rows: table_steps_sql.SECOND_PAGE,
    table_steps.latest_k: table_steps_sql.LATEST_PER_FOLDER,
    table_steps.union_all: table_steps_sql.APPENDED_ENGAGEMENTS,
    table_steps.union_by_name: table_steps_sql.APPENDED_VIDEO_COUNTS,
    table_steps.table_changes: table_steps_sql.DAILY_CLICK_CHANGES,
    column_steps.parse_format_dates: column_steps_sql.VISIT_DATES,
    column_steps.week_label: column_steps_sql.WEEK_LABELS,
    column_steps.last_week_end: column_steps_sql.WEEK_ENDS,
    column_steps.flag_recent: column_steps_sql.RECENT_FLAGS,
    column_steps.normalize_text: column_steps_sql.NORMALISED_LABELS,
    column_steps.recode_values: column_steps_sql.RECODED_MARKETS,
    column_steps.split_once: column_steps_sql.KEYWORD_HALVES,
    column_steps.classify_substring: column_steps_sql.VISIT_PLATFORMS,
    column_steps.map_keywords: column_steps_sql.TARGET_GROUP_LABELS,
    column_steps.bucket_members: column_steps_sql.COUNTRY_GROUPS,
    column_steps.fill_nulls: column_steps_sql.FILLED_FACTS,
    column_steps.finite_or_null: column_steps_sql.FINITE_COSTS,
    column_steps.media_kpis: column_steps_sql.ROW_RATIOS,
    column_steps.ratio_percent: column_steps_sql.CLICK_RATES,
    column_steps.validate_funnel: column_steps_sql.ROW_VALIDATIONS,
    column_steps.cap_score: column_steps_sql.CAPPED_SCORES,
}


@pytest.fixture(scope="module")
def results(request, spark, tables):
    """Run the selected queries concurrently, since a single query on these small tables leaves most cores idle."""
    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        query: pool.submit(lambda query_fn: query_fn(spark, tables).toArrow(), query)
        for query in selected_queries
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "query",
    SQL_BY_QUERY,
    ids=lambda query: f"{query.__module__.split('.')[-1]}.{query.__name__}",
)
def test_query_matches_sql(results, tables, query):
    assert_matches_sql(results[query].result(), tables, SQL_BY_QUERY[query])
