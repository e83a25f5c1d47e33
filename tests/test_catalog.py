import uuid

import pytest

from mediatally.operators.aggregate import sum_by
from mediatally.operators.feeds import is_international_sql
from mediatally.plans.channels import ChannelCatalog
from mediatally.queries import agency, channels_sql, storage_steps, storage_steps_sql
from mediatally.schema import SchemaError
from mediatally.sources.catalog import (
    Buckets,
    CatalogTable,
    create_database,
    refresh_and_read,
    create_catalog_view,
)
from mediatally.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    with_failing_task,
    get_executed_plan,
    collect_rows,
)


@pytest.fixture
def database(spark, tmp_path):
    name = f"test_{uuid.uuid4().hex}"
    create_database(spark, name, f"{tmp_path}/it's here")
    return name


def test_other_session_sees_table_updates_and_view_replacement(
    spark, tmp_path, database
):
    table = CatalogTable(spark, f"{database}.numbers", str(tmp_path))
    reader_session = spark.newSession()
    table.replace(spark.range(0))
    create_catalog_view(
        spark, f"{database}.total", f"SELECT sum(id) AS total FROM {table.name}"
    )
    for expected in (3, 6):
        table.append(spark.range(3))
        assert collect_rows(refresh_and_read(reader_session, f"{database}.total")) == [
            (expected,)
        ]
    table.replace(spark.range(2))
    assert collect_rows(refresh_and_read(reader_session, f"{database}.total")) == [(1,)]
    create_catalog_view(
        spark, f"{database}.total", f"SELECT count(*) AS rows FROM {table.name}"
    )
    assert refresh_and_read(reader_session, f"{database}.total").first().rows == 2
    with pytest.raises(SchemaError):
        table.append(spark.range(1).selectExpr("string(id) AS id"))


def test_example_view_is_visible_to_other_sessions(spark, tables):
    storage_steps.create_view(spark, tables)
    view_df = spark.newSession().table(f"{agency.DATABASE}.clicks_by_line")
    assert_matches_sql(view_df, tables, storage_steps_sql.CLICKS_BY_LINE)


def test_channel_view_matches_channel_job_and_prunes_scans(
    spark, tables, tmp_path, database
):
    catalog = ChannelCatalog(spark, database, str(tmp_path), agency.FEED_MAPPINGS)
    reader_session = spark.newSession()
    feeds = {name: read_table(spark, tables, name) for name in agency.FEED_MAPPINGS}
    catalog.start(feeds)
    view_name = catalog.publish(
        "unified", is_international_sql(agency.BUSINESS_LINE, agency.HOME_COUNTRY)
    )
    assert refresh_and_read(reader_session, view_name).isEmpty()
    catalog.load(feeds)
    assert_matches_sql(
        refresh_and_read(reader_session, view_name),
        tables,
        channels_sql.UNIFIED_CHANNELS,
    )
    assert_same_rows(
        reader_session.table(f"{database}.social_feed"), feeds["social_feed"]
    )

    reader_session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = get_executed_plan(reader_session.table(view_name).select("clicks"))
    assert plan.count("EqualTo(business_line,GCA)") == 2 and "video" not in plan


def test_bucketed_table_aggregates_and_joins_without_shuffle(
    spark, tmp_path, database, as_if_large
):
    df = spark.range(1_000).selectExpr(
        "nullif(id % 50, 0) AS key", "id % 7 AS day", "id AS n"
    )
    table = CatalogTable(
        spark, f"{database}.staged", str(tmp_path), Buckets(["key", "day"], 4)
    )
    table.stage(lambda: df)
    table.append(df.select("n", "day", "key"))
    staged_df = table.stage(pytest.fail)
    assert len(staged_df.inputFiles()) == 8
    totals_df = sum_by(staged_df, ["key", "day"])
    assert "Exchange" not in get_executed_plan(totals_df) + get_executed_plan(
        staged_df.join(totals_df, ["key", "day"])
    )
    assert_same_rows(totals_df, sum_by(df.union(df), ["key", "day"]))


def test_staged_ad_days_requires_no_shuffle(spark, data_root, as_if_large):
    assert "Exchange" not in get_executed_plan(
        storage_steps.staged_ad_days(spark, str(data_root / "sf0.001"))
    )


def test_failed_refresh_leaves_staged_table_unchanged(spark, tmp_path, database):
    table = CatalogTable(spark, f"{database}.staged", str(tmp_path))
    with pytest.raises(Exception, match="stopped midway"):
        table.stage(lambda: with_failing_task(spark.range(100)))
    initial_df = table.stage(lambda: spark.range(3))
    with pytest.raises(Exception, match="stopped midway"):
        table.stage(lambda: with_failing_task(spark.range(100)), refresh=True)
    assert table.read().count() == 3
    assert (
        table.stage(lambda: spark.range(5), refresh=True).count() == 5
        and initial_df.count() == 3
    )


def test_replace_does_not_drop_managed_table(spark, tmp_path, database):
    spark.range(3).write.saveAsTable(f"{database}.managed")
    with pytest.raises(ValueError, match="managed"):
        CatalogTable(spark, f"{database}.managed", str(tmp_path)).replace(
            spark.range(1)
        )
    assert spark.table(f"{database}.managed").count() == 3
