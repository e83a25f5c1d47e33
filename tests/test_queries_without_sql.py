"""Test queries with no SQL equivalent against pure-Python references or their documented invariants and error bounds."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from mediatally.layouts import BUDGET_SHEET, PERFORMANCE_SHEET, WEB_SHEET, Sheet
from mediatally.operators.feeds import is_international
from mediatally.plans.budget import export_dashboard
from mediatally.plans.campaign import blend_workbooks
from mediatally.plans.channels import unify_feeds
from mediatally.plans.intake import land_files
from mediatally.queries import (
    agency,
    budget,
    budget_sql,
    campaign,
    campaign_sql,
    channels_sql,
    column_steps,
    drive,
    drive_sql,
    extracts,
    extracts_sql,
    mail,
    mail_sql,
    pages,
    profiling,
    profiling_sql,
    quality,
    quality_sql,
)
from mediatally.queries.common_sql import MEASURES
from mediatally.sources.tables import read_table, table_path
from tests import plain
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    fetch_sql_rows,
)


def attachments(tables, condition):
    rows = fetch_sql_rows(
        tables,
        f"SELECT attachment_id, content_bytes FROM mail_attachments WHERE {condition}",
    )
    return {
        attachment_id: plain.decode_base64(encoded) for attachment_id, encoded in rows
    }


def extract_gallery_cards(tables):
    page_rows = fetch_sql_rows(tables, "SELECT page_id, html FROM gallery_pages")
    return [
        (page_id, *card)
        for page_id, html in page_rows
        for card in plain.Page(html).cards()
    ]


def test_csv_facts_and_qa_report_match_reference(spark, tables, tmp_path):
    facts_df = extracts.load_csv_facts(spark, tables)
    assert_same_rows(
        facts_df,
        plain.sum_delivery_rows(
            attachments(tables, "file_name LIKE 'delivery%.csv'").values()
        ),
    )
    assert_matches_sql(facts_df, tables, extracts_sql.DELIVERY_FILE_FACTS)

    facts_df.write.parquet(str(tmp_path / "ad_facts.parquet"))
    outliers_sql = f"SELECT * EXCLUDE (outlier) FROM ({quality_sql.LEVEL_SCORES}) WHERE outlier = '!'"
    assert_matches_sql(
        quality.qa_report_from_csv(spark, tables), str(tmp_path), outliers_sql
    )


def test_mixed_file_facts_and_qa_report_match_reference(spark, tables, tmp_path):
    is_workbook = "contains(file_name, '.xlsx')"
    sheet = Sheet(agency.WORKBOOK_DELIVERY, PERFORMANCE_SHEET.name)
    csv_rows = plain.parse_delivery_rows(
        attachments(tables, f"{is_workbook} IS NOT TRUE").values()
    )
    rows = [
        (day, country, platform, *measures, 1, 0)
        for day, _, country, _, platform, _, *measures in csv_rows
    ]
    for content in attachments(tables, is_workbook).values():
        rows += [
            (*row[1:], 0, 1)
            for row in plain.sheet_values(plain.workbook_sheets(content), sheet) or ()
        ]
    groups = defaultdict(list)
    for row in filter(lambda row: all(row[:3]), rows):
        groups[row[:3]].append(
            [float(row[3] or 0), *(int(value or 0) for value in row[4:])]
        )
    facts_df = extracts.load_mixed_fact_files(spark, tables)
    assert_same_rows(
        facts_df, [(*key, *map(sum, zip(*group))) for key, group in groups.items()]
    )
    assert [dtype for _, dtype in facts_df.dtypes[3:]] == ["double", *["bigint"] * 4]

    facts_df.write.parquet(str(tmp_path / "ad_facts.parquet"))
    assert_matches_sql(
        quality.qa_report_from_drop_folder(spark, tables),
        str(tmp_path),
        quality_sql.COUNTRY_SCORES,
    )


def test_qa_suite_populates_every_table(spark, tables):
    counts = {
        name: count for name, _, count in collect_rows(quality.qa_suite(spark, tables))
    }
    score_tables = {"scores_Channel", "scores_Platform", "scores_Campaign"}
    assert set(counts) == {
        "raw",
        "freshness",
        "outliers",
        "invalid_rows",
        "frequencies",
        "changes",
        *score_tables,
    }
    assert min(counts.values()) > 0


def test_ingest_workbooks_matches_reference(spark, tables):
    ingested_df = extracts.ingest_workbooks(spark, tables)
    sheet = Sheet(
        [
            field
            for field in PERFORMANCE_SHEET.layout
            if field.name in ingested_df.columns
        ],
        PERFORMANCE_SHEET.name,
    )
    expected = [
        (attachment_id, *row)
        for attachment_id, content in attachments(
            tables, "file_name ILIKE '%.xlsx'"
        ).items()
        for row in plain.sheet_values(plain.workbook_sheets(content), sheet) or ()
    ]
    assert expected
    assert_same_rows(ingested_df, expected)


def test_latest_budget_workbooks_match_reference(spark, tables):
    attachments_sql = f"""SELECT mailbox, message_id, attachment_id, content_bytes
        FROM ({mail_sql.LATEST_BUDGET_MAIL}) JOIN mail_attachments USING (message_id)
            WHERE contains(file_name, '.xlsx')"""
    expected = [
        (*keys, *row)
        for *keys, encoded in fetch_sql_rows(tables, attachments_sql)
        for row in plain.sheet_values(
            plain.workbook_sheets(plain.decode_base64(encoded)), BUDGET_SHEET
        )
        or ()
    ]
    assert expected
    assert_same_rows(mail.latest_budget_workbooks(spark, tables), expected)


def write_campaign_sheet_tables(spark, tables, output_dir, **sheets):
    """Union each sheet across campaign workbooks and write it as a Parquet table, along with the mapping rules.

    Workbooks missing any of the requested sheets are skipped.
    """
    workbooks = map(
        plain.workbook_sheets,
        attachments(tables, "file_name LIKE 'campaign_data%.xlsx'").values(),
    )
    parsed = [
        {name: plain.sheet_values(workbook, sheet) for name, sheet in sheets.items()}
        for workbook in workbooks
    ]
    for name in sheets:
        rows = [
            row[1:]
            for workbook in parsed
            if None not in workbook.values()
            for row in workbook[name]
        ]
        spark.createDataFrame(
            rows, read_table(spark, tables, name).schema
        ).write.parquet(f"{output_dir}/{name}.parquet")
    read_table(spark, tables, "mapping_rules").write.parquet(
        f"{output_dir}/mapping_rules.parquet"
    )
    return str(output_dir)


def test_workbook_blend_matches_sql_on_unioned_sheets(spark, tables, tmp_path):
    tables_dir = write_campaign_sheet_tables(
        spark,
        tables,
        tmp_path,
        ad_performance=PERFORMANCE_SHEET,
        web_analytics=WEB_SHEET,
    )
    assert_matches_sql(
        campaign.campaign_workbooks_to_blend(spark, tables),
        tables_dir,
        campaign_sql.BLEND,
    )


def test_workbook_qa_report_matches_sql_on_unioned_sheets(spark, tables, tmp_path):
    tables_dir = write_campaign_sheet_tables(
        spark, tables, tmp_path, ad_performance=PERFORMANCE_SHEET
    )
    assert_matches_sql(
        quality.qa_report_from_workbooks(spark, tables),
        tables_dir,
        quality_sql.MARKET_SCORES,
    )


def test_workbook_blend_reports_all_skipped_files(spark, tables, tmp_path):
    # The invalid files are synthetic test data.
    contents = {
        "undecoded": None,
        "void": b"",
        "damaged": b"PK",
        "other": plain.make_workbook({"Notes": []}),
    }
    files_df = spark.createDataFrame(
        contents.items(), "attachment_id string, content binary"
    )
    landing = land_files(
        files_df.withColumn("file_name", F.col("attachment_id")), str(tmp_path)
    )
    report = blend_workbooks(
        spark, landing, agency.load_dictionaries(spark, tables), str(tmp_path)
    )
    skipped_df = report.read("skipped_workbooks").selectExpr(
        "coalesce(file_name, substring_index(path, '_', -1))",
        "substring_index(reason, ':', 1)",
    )
    assert_same_rows(
        skipped_df,
        zip(
            contents,
            ["not valid base64", "empty file", "not a workbook", "missing sheet"],
        ),
    )


def test_unify_feeds_writes_campaign_spend(spark, tables, tmp_path):
    sources = {
        table_path(tables, name): mapping
        for name, mapping in agency.FEED_MAPPINGS.items()
    }
    report = unify_feeds(
        spark,
        sources,
        is_international(agency.BUSINESS_LINE, agency.HOME_COUNTRY),
        str(tmp_path),
    )
    assert_matches_sql(
        report.read("campaign_spend"), tables, channels_sql.CAMPAIGN_SPEND
    )


def test_exported_spreadsheet_column_stats_match_source_tables(spark, tables):
    sheet_queries = {
        "Final Merged Data": campaign_sql.BLEND,
        "Performance Data (Clean)": campaign_sql.CLEAN_PERFORMANCE,
        "GA Data (Clean)": campaign_sql.CLEAN_VISITS,
    }
    expected = []
    for sheet, query in sheet_queries.items():
        columns = [row[0] for row in fetch_sql_rows(tables, f"DESCRIBE {query}")]
        for position, (name, cells) in enumerate(
            zip(columns, zip(*fetch_sql_rows(tables, query))), 1
        ):
            non_empty, stats = [cell for cell in cells if cell not in (None, "")], [
                None
            ] * 5
            if non_empty and isinstance(non_empty[0], str):
                stats[:2] = len(set(non_empty)), len("".join(non_empty).encode())
            elif non_empty and isinstance(non_empty[0], int | float):
                stats[2] = float(sum(non_empty))
            elif non_empty:
                stats[3:] = min(non_empty), max(non_empty)
            expected += [
                (fmt, sheet, name, position, len(cells), len(non_empty), *stats)
                for fmt in ("xlsx", "csv")
            ]
    assert_same_rows(campaign.export_report_spreadsheets(spark, tables), expected)


def test_every_manifest_url_is_downloaded_or_logs_an_error(spark, tables):
    links_sql = f"SELECT source_url, NULL, NULL, download_url, stamped_name FROM ({drive_sql.LINK_MANIFEST})"
    remote_df = pages.gallery_image_harvest(spark, tables).where("status = 'remote'")
    images = collect_rows(
        remote_df.selectExpr("NULL", "page_id", "card_number", "image_url", "file_name")
    )
    file_names = {row[:4]: row[4] for row in fetch_sql_rows(tables, links_sql) + images}
    outcomes = {
        url: outcome
        for url, *outcome in fetch_sql_rows(tables, drive_sql.FETCH_OUTCOMES)
    }

    log_df = drive.download_linked_files(spark, tables)
    expected = [
        (*key, *outcomes.get(key[3], [None, None, "no answer"])) for key in file_names
    ]
    assert_same_rows(log_df.drop("saved_path"), expected)
    names_by_path = {
        row[4]: file_names[row[:4]] for row in collect_rows(log_df) if row[4]
    }
    assert (
        len(names_by_path)
        == log_df.where("error IS NULL").count()
        == log_df.where("saved_path IS NOT NULL").count()
    )
    for path, name in names_by_path.items():
        assert (
            path.endswith(f"/{name}")
            or name is None
            or re.search(r"[/\\]", name)
            or len(name.encode()) > 255
        )


def test_drive_mirror_saves_each_file_to_a_unique_path(spark, tables):
    mirror_df = drive.mirror_drive_files(spark, tables)
    assert_matches_sql(mirror_df.drop("saved_path"), tables, drive_sql.MIRROR_ACTIONS)
    saved_paths = dict(
        collect_rows(
            mirror_df.where("byte_count IS NOT NULL").select("item_id", "saved_path")
        )
    )
    path_expr = "concat_ws('/', root_id, nullif(folder_path, ''), file_name)"
    source_paths = dict(
        fetch_sql_rows(
            tables, f"SELECT item_id, {path_expr} FROM ({drive_sql.FILE_INVENTORY})"
        )
    )
    renamed = [
        path for item_id, path in saved_paths.items() if path != source_paths[item_id]
    ]
    assert len(set(saved_paths.values())) == len(saved_paths) > 5 * len(
        renamed
    ) and all(path.startswith("_") for path in renamed)


def test_extract_cards_matches_reference(spark, tables):
    assert_same_rows(pages.extract_cards(spark, tables), extract_gallery_cards(tables))


def test_extract_elements_matches_reference(spark, tables):
    expected = [
        (table, page_id, *element)
        for table in ("pages", "gallery_pages")
        for page_id, html in fetch_sql_rows(
            tables, f"SELECT page_id, html FROM {table}"
        )
        for element in plain.Page(html).elements()
    ]
    assert_same_rows(pages.extract_elements(spark, tables), expected)


def test_gallery_images_and_manifest_match_reference(spark, tables):
    expected = []
    for page_id, card_number, title, link, image_src, _ in extract_gallery_cards(
        tables
    ):
        if None in (title, link, image_src):
            continue
        content = plain.decode_base64(image_src.split(",")[-1].strip())
        if "data:image" not in image_src:
            image = "remote", image_src, None, None
        elif content is None:
            image = "broken", None, None, None
        else:
            image = "saved", None, len(content), hashlib.sha256(content).hexdigest()
        expected.append(
            (
                page_id,
                card_number,
                title,
                link,
                re.sub("[^A-Za-z0-9]+", "_", title)[:100] + ".png",
                *image,
            )
        )

    images_df = pages.gallery_image_harvest(spark, tables)
    assert_same_rows(images_df.drop("file_name"), expected)
    names = dict(collect_rows(images_df.select("file_name", "base_name")))
    assert len(names) == len(expected)
    assert all(
        name.startswith(base[:-4]) and name.endswith(".png") and base in names
        for name, base in names.items()
    )
    assert_same_rows(
        pages.image_manifest(spark, tables),
        images_df.select("file_name", "title", "link"),
    )


def test_flattened_records_match_reference_in_long_and_wide_format(spark, tables):
    expected = [
        (response_id, index, *leaf)
        for response_id, payload in fetch_sql_rows(
            tables, "SELECT response_id, payload FROM drive_responses"
        )
        for index, record in plain.json_records(payload)
        for leaf in plain.flatten_json(record)
    ]
    assert_same_rows(drive.flatten_api_records(spark, tables), expected)

    wide_df = drive.records_to_table(spark, tables)
    cells = {
        (*row[:2], name): value
        for row in collect_rows(wide_df)
        for name, value in zip(wide_df.columns[2:], row[2:])
    }
    assert cells == dict.fromkeys(cells) | {leaf[:3]: leaf[4] for leaf in expected}


def test_shared_folder_files_use_shortest_paths(spark, tables):
    items = fetch_sql_rows(
        tables,
        f"SELECT listed_id, parent_id, item_id, item_name, kind FROM ({drive_sql.ITEMS})",
    )
    folders = {
        listed_id: target_id
        for listed_id, _, target_id, _, kind in items
        if kind == "folder"
    }
    shares_sql = f"""SELECT share_token, arg_max(record ->> '$.id', (fetched_at, response_id)) FROM ({drive_sql.RECORDS})
        WHERE endpoint = 'share' AND share_token IS NOT NULL GROUP BY ALL"""
    expected = {
        (token, file_id): paths
        for token, item_id in fetch_sql_rows(tables, shares_sql)
        if item_id in folders
        for file_id, paths in plain.shortest_file_paths(
            [item[1:] for item in items], folders[item_id]
        ).items()
    }
    actual = collect_rows(drive.shared_folder_files(spark, tables))
    assert sorted(row[:2] for row in actual) == sorted(expected) != []
    assert all(row[2:] in expected[row[:2]] for row in actual)


def compute_rate_ratios(jittered_df, plans_df):
    """Return the ratio of each row's rates to its plan's base rates as a pandas DataFrame."""
    rates_df = plans_df.selectExpr(
        "plan_id", "roas", "som AS base_som", "inline(channels)"
    )
    return (
        jittered_df.join(
            rates_df.withColumnRenamed("label", "channel"), ["plan_id", "channel"]
        )
        .selectExpr(
            "try_divide(spend, clicks * cpc)",
            "try_divide(100 * clicks, impressions * ctr)",
            "try_divide(100 * engagements, clicks * engagement_rate)",
            "try_divide(completed_views, impressions * vcr)",
            "try_divide(revenue, spend * roas)",
            "try_divide(som, base_som)",
        )
        .toPandas()
    )


def test_jittered_funnel_preserves_spend_and_varies_each_rate(spark, tables):
    jittered_df = budget.varied_plan_funnel(spark, tables)
    keys = ["plan_id", "country", "channel", "spend"]
    assert_matches_sql(
        jittered_df.select(*keys),
        tables,
        f"SELECT {', '.join(keys)} FROM ({budget_sql.PLANNED_FUNNEL})",
    )
    ratios = compute_rate_ratios(jittered_df, read_table(spark, tables, "media_plans"))
    assert (
        ratios.min().between(0.5, 0.55).all() and ratios.max().between(1.45, 1.5).all()
    )
    assert np.allclose(ratios.corr(), np.eye(6), atol=0.25)
    min_rate, max_rate = jittered_df.selectExpr(
        *(f"{agg}(try_divide(conversions, clicks))" for agg in ("min", "max"))
    ).first()
    assert 0.01 <= min_rate == pytest.approx(max_rate) and max_rate < 0.05


def test_jittered_plan_preserves_totals_and_stays_within_bounds(spark, tables):
    jittered_df = budget.plan_dashboard_export(spark, tables)
    assert_same_rows(jittered_df, budget.build_plan_table(spark, tables))
    keys = jittered_df.columns[:8]
    assert_matches_sql(
        jittered_df.select(*keys),
        tables,
        f"SELECT {', '.join(keys)} FROM ({budget_sql.ALLOCATED_BUDGET})",
    )
    base_totals_sql = f"""SELECT plan_id, country, category, market, product, sum(spend) AS spend
        FROM ({budget_sql.ALLOCATED_BUDGET}) GROUP BY ALL"""
    totals_df = jittered_df.groupBy(
        "plan_id", "country", "category", "market", "product"
    ).agg(F.sum("spend").alias("spend"))
    assert_matches_sql(totals_df, tables, base_totals_sql)

    ratios = compute_rate_ratios(jittered_df, read_table(spark, tables, "media_plans"))
    assert (
        ratios.min().between(0.5, 0.501).all()
        and ratios.max().between(1.499, 1.5).all()
    )
    assert np.allclose(ratios.mean(), 1, atol=0.01) and np.allclose(
        ratios.corr(), np.eye(6), atol=0.03
    )
    min_rate, max_rate = (
        jittered_df.selectExpr("try_divide(conversions, clicks) AS rate")
        .selectExpr("min(rate)", "max(rate)")
        .first()
    )
    assert 0.01 <= min_rate == pytest.approx(max_rate) and max_rate < 0.05


def test_score_panel_jitters_scores_and_caps_them_below_one(spark, tables, tmp_path):
    panel_df = export_dashboard(
        read_table(spark, tables, "media_plans"), budget.SEED, str(tmp_path)
    ).read("scores")
    assert_same_rows(panel_df, budget.plan_score_panel(spark, tables))
    assert_matches_sql(
        panel_df.drop("score"),
        tables,
        f"SELECT * EXCLUDE (score) FROM ({budget_sql.UNVARIED_SCORES})",
    )
    scores = [
        (base, score)
        for base, score in collect_rows(panel_df.select("base_score", "score"))
        if base
    ]
    assert all(
        score < 1 and (0.5 <= score / base < 1.5 or (score == 0.99 and base * 1.5 > 1))
        for base, score in scores
    )
    assert len({score for _, score in scores}) > len(scores) / 2


def test_jittered_budgets_are_deterministic(spark, tables):
    first_run = collect_rows(column_steps.seeded_jitter(spark, tables))
    assert_same_rows(first_run, column_steps.seeded_jitter(spark, tables))
    factors = [jittered / total for _, total, jittered in first_run if total]
    assert all(0.8 <= factor < 1.2 for factor in factors) and len(set(factors)) == len(
        factors
    )


def test_forecast_beats_mean_baseline_on_holdout_days(spark, tables):
    forecast_df = quality.forecast_expected_delivery(spark, tables)
    holdout_sql = """
        WITH days AS (
            SELECT country, channel, platform, report_date, coalesce(sum(impressions), 0) AS actual FROM ad_facts
            WHERE country || channel || platform || report_date IS NOT NULL GROUP BY ALL),
        trained AS (
            SELECT country, channel, platform, avg(actual) AS training_mean FROM days
            WHERE report_date <= '2025-01-14' GROUP BY ALL HAVING count(*) >= 14)
        SELECT country, channel, platform, report_date, training_mean, actual
        FROM (SELECT *, DATE '2025-01-15' + unnest(range(14))::INT AS report_date FROM trained)
            NATURAL LEFT JOIN days"""
    assert_matches_sql(forecast_df.drop("expected"), tables, holdout_sql)
    assert forecast_df.where(
        "expected IS NULL OR isnan(expected) OR expected < 0"
    ).isEmpty()
    error, baseline_error = forecast_df.selectExpr(
        "sum(abs(actual - expected))", "sum(abs(actual - training_mean))"
    ).first()
    assert error <= 0.95 * baseline_error


def test_approx_quartiles_are_within_rank_error_bound(spark, tables):
    exact_values = {
        (channel, measure): np.array(values)
        for measure in MEASURES
        for channel, values in fetch_sql_rows(
            tables,
            f"SELECT channel, list({measure}::DOUBLE) FROM ad_facts WHERE {measure} IS NOT NULL GROUP BY ALL",
        )
    }
    actual = collect_rows(profiling.approx_measure_quartiles(spark, tables))
    assert len(actual) == len(exact_values)
    for channel, measure, count, min_value, *quartiles, max_value in actual:
        values = exact_values[channel, measure]
        assert (count, min_value, max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles):
            assert (values < estimate).sum() <= (quantile + 0.01) * count + 1
            assert (values <= estimate).sum() >= (quantile - 0.01) * count - 1


def test_approx_cardinality_is_exact_for_small_groups(spark, tables):
    query = " UNION ALL ".join(
        f"""SELECT source, report_date - dayofweek(report_date)::INT AS week_start, '{name}' AS variable_name,
            count(*) AS row_count, count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_estimate
        FROM ad_facts WHERE source IS NOT NULL AND report_date IS NOT NULL GROUP BY ALL"""
        for name in ("campaign_name", "placement_name", "audience", "objective")
    )
    assert_matches_sql(
        profiling.approx_dimension_cardinality(spark, tables), tables, query
    )


def test_approx_frequent_values_include_heavy_hitters_and_exclude_rare_values(
    spark, tables
):
    counts = {
        (name, value): count
        for name, value, count, _ in fetch_sql_rows(tables, profiling_sql.VALUE_COUNTS)
    }
    totals = dict(
        fetch_sql_rows(
            tables,
            f"SELECT column_name, sum(row_count) FROM ({profiling_sql.VALUE_COUNTS}) GROUP BY ALL",
        )
    )
    actual = collect_rows(profiling.approx_frequent_values(spark, tables))
    assert {key for key, count in counts.items() if count >= 0.01 * totals[key[0]]} <= {
        row[:2] for row in actual
    }
    for name, value, estimate, total in actual:
        assert total == totals[name]
        assert (
            abs(estimate - counts[name, value]) <= 0.005 * total <= counts[name, value]
        )


def test_scatter_sample_is_a_representative_subset(spark, tables):
    eligible = fetch_sql_rows(
        tables,
        """SELECT channel, count(*) OVER (PARTITION BY channel), report_date, campaign_name,
            net_spend, impressions, clicks
        FROM ad_facts WHERE channel IS NOT NULL AND net_spend + impressions + clicks IS NOT NULL""",
    )
    sample = collect_rows(profiling.scatter_sample(spark, tables))
    assert Counter(sample) <= Counter(eligible)
    for channel, size in {row[:2] for row in eligible}:
        sampled, population = (
            np.array([row[4:] for row in rows if row[0] == channel], float)
            for rows in (sample, eligible)
        )
        assert len(sampled) == min(1000, size)
        for threshold in np.quantile(population, np.linspace(0, 1, 21), axis=0):
            assert (
                np.abs(
                    (sampled <= threshold).mean(axis=0)
                    - (population <= threshold).mean(axis=0)
                ).max()
                < 0.1
            )
