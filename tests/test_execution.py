"""Tests for the physical plan properties that keep the jobs efficient on large tables."""

import re
from types import SimpleNamespace

import pytest

from mediatally.queries import (
    budget,
    campaign,
    channels,
    extracts,
    quality,
    table_steps,
)
from mediatally.session import repartition_by_size, materialize, get_shared_dir, spread
from mediatally.sources.tables import read_table
from tests.support import get_executed_plan


@pytest.fixture
def small_tables(data_root, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    return str(data_root / "sf0.001")


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (extracts.extract_trailing_facts, 1),
        (quality.score_variation, 2),
        (quality.variation_by_level, 3),
        (quality.interval_sums, 1),
        (quality.level_kpis, 2),
        (quality.forecast_expected_delivery, 2),
        (campaign.clean_ad_performance, 1),
        (channels.conform_feeds, 0),
        (budget.build_plan_table, 1),
        (budget.plan_pacing, 2),
    ],
)
def test_core_queries_have_expected_shuffles_and_no_joins_or_python_udfs(
    spark, small_tables, query, shuffles
):
    plan = get_executed_plan(query(spark, small_tables))
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert not re.search("Join|Cartesian|Python|Arrow", plan)


def test_scan_pushes_down_date_filter_and_prunes_columns(spark, small_tables):
    plan = get_executed_plan(extracts.extract_trailing_facts(spark, small_tables))
    assert (
        "GreaterThanOrEqual(report_date,2024-10-31), LessThanOrEqual(report_date,2025-01-28)"
        in plan
    )
    assert "loaded_at" not in plan


def test_channel_filter_is_pushed_down_to_both_feeds(spark, small_tables):
    plan = get_executed_plan(channels.channel_campaign_spend(spark, small_tables))
    assert plan.count("EqualTo(business_line,GCA)") == 2 and "impressions" not in plan


def test_freshness_check_scans_fact_table_once(spark, small_tables):
    status_df = quality.check_freshness(spark, small_tables)
    status_df.collect()
    assert "ReusedExchange" in get_executed_plan(status_df)


def test_top_k_limit_is_applied_before_each_shuffle(spark, small_tables):
    assert (
        len(
            re.findall(
                r"WindowGroupLimit .* 5, Partial",
                get_executed_plan(table_steps.latest_k(spark, small_tables)),
            )
        )
        == 2
    )


def test_partition_count_scales_with_input_size(spark, data_root, settings):
    def count_shuffle_partitions(df):
        return int(
            re.search(r"Exchange hashpartitioning\(.*, (\d+)\)", get_executed_plan(df))[
                1
            ]
        )

    settings({"spark.sql.files.maxPartitionBytes": "4k"})
    small_dir, large_dir = (str(data_root / name) for name in ("sf0.01", "sf0.1"))
    assert count_shuffle_partitions(
        budget.build_plan_table(spark, large_dir)
    ) > 3 * count_shuffle_partitions(budget.build_plan_table(spark, small_dir))
    small_df, large_df = (
        read_table(spark, folder, "ad_facts") for folder in (small_dir, large_dir)
    )
    assert (
        count_shuffle_partitions(repartition_by_size(large_df, "source"))
        > 3 * count_shuffle_partitions(repartition_by_size(small_df, "source"))
        and spread(large_df, "source") is large_df
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in name for name in files
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
