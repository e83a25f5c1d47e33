"""Verify that AQE can split every join exposed to a hot key, using lowered skew thresholds."""

import pytest
from pyspark.sql import functions as F

from mediatally import session
from mediatally.functions.links import share_token
from mediatally.operators import anomalies, drive, mail, trees
from mediatally.operators.aggregate import with_group_total
from mediatally.operators.date_ranges import sum_chunks
from mediatally.operators.lookup import Dictionaries
from mediatally.operators.naming import deduplicate_names_by_key
from tests.support import get_executed_plan


@pytest.fixture
def rows(spark, settings):
    """Return a skewed DataFrame where a third of the rows share one ``key``, with an incompressible ``noise`` column."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    return spark.range(0, 6_000, numPartitions=8).selectExpr(
        "id",
        "IF(id % 3 = 0, 'hot', string(id % 200)) AS key",
        "sha2(string(id), 256) AS noise",
    )


def assert_skew_joins(df, joins=1):
    df.collect()
    assert get_executed_plan(df).count("skew=true") >= joins


def test_name_deduplication_handles_skewed_file_name(rows):
    assert_skew_joins(deduplicate_names_by_key(rows, ["id"], "key", "name"))


def test_group_total_handles_skewed_group(rows):
    assert_skew_joins(with_group_total(rows, ["key"], "id", "total"))


def test_large_dictionary_lookups_handle_skewed_key(rows):
    rules_df = rows.filter("id < 50").selectExpr(
        "id AS rule_order", "'s' AS rule_set", "key AS match_text", "key AS mapped_to"
    )
    dictionaries = Dictionaries(rules_df, max_inline_rules=1)
    assert_skew_joins(dictionaries.look_up(rows, "s", "key", "label"))
    assert_skew_joins(dictionaries.map_keywords(rows, "key", {"label": "s"}))


def test_explain_outliers_handles_skewed_series(rows):
    days_df = rows.selectExpr("*", "explode(sequence(1, 12)) AS at")
    facts_df = days_df.selectExpr(
        "date_from_unix_date(at) AS day", "key", "noise", "IF(at = 1, 99, 1) AS spend"
    )
    assert_skew_joins(
        anomalies.explain_outliers(facts_df, "day", ["key"], "noise", "spend")
    )


def test_filter_attachments_handles_skewed_message(rows):
    matches_df = (
        rows.selectExpr("key AS message_id")
        .distinct()
        .selectExpr("*", "'box' AS mailbox")
    )
    attachments_df = rows.selectExpr(
        "noise AS attachment_id",
        "key AS message_id",
        "'a' AS file_name",
        "'' AS content_bytes",
    )
    assert_skew_joins(mail.filter_attachments(matches_df, attachments_df, []))


def test_plan_moves_handles_skewed_folder_and_mailbox(rows):
    mailboxes_df = rows.selectExpr(
        "key AS mailbox", "explode(array('Inbox', 'Archive')) AS display_name"
    ).distinct()
    folders_df = mailboxes_df.selectExpr(
        "*",
        "mailbox || display_name AS folder_id",
        "string(NULL) AS parent_id",
        "1 AS total_item_count",
    )
    messages_df = rows.selectExpr(
        "noise AS message_id",
        "key || 'Inbox' AS folder_id",
        "'2024-01-01T00:00:00Z' AS received_time",
        "struct(struct('' AS address) AS email_address) AS sender",
        "'' AS subject",
    )
    assert_skew_joins(
        mail.plan_moves(messages_df, folders_df, mail.MessageSearch(), "Archive"),
        joins=2,
    )


def test_resolve_links_handles_skewed_url(rows):
    links_df = rows.selectExpr("noise", "key AS source_url")
    shares_df = links_df.groupBy(share_token("source_url").alias("share_token")).agg(
        F.max("source_url").alias("item_id")
    )
    ids_df = rows.selectExpr("key AS listed_id").distinct()
    items_df = ids_df.selectExpr(
        "*", "'d' AS listed_drive_id", "'n' AS item_name", "'file' AS kind"
    )
    assert_skew_joins(
        drive.resolve_links(links_df, items_df, shares_df, "direct"), joins=2
    )


def test_file_inventory_handles_skewed_folder(rows):
    files_df = rows.selectExpr("noise AS item_id", "key AS parent_id", "'file' AS kind")
    entries_df = files_df.union(rows.selectExpr("key", "NULL", "'folder'").distinct())
    detail_exprs = (
        f"item_id AS {name}"
        for name in (
            "listed_id",
            "item_name",
            "drive_id",
            "last_modified",
            "download_url",
        )
    )
    assert_skew_joins(
        drive.build_file_inventory(
            entries_df.selectExpr(
                "*", *detail_exprs, "1 AS size", "false AS is_shortcut"
            )
        )
    )


def test_tree_operators_handle_skewed_parent(rows, monkeypatch):
    iteration_dfs = []
    original_add = session.AppendOnlyStore.add
    original_materialize = trees.materialize_counting
    monkeypatch.setattr(
        session.AppendOnlyStore,
        "add",
        lambda store, df, condition: iteration_dfs.append(df)
        or original_add(store, df, condition),
    )
    monkeypatch.setattr(
        trees,
        "materialize_counting",
        lambda df, condition: iteration_dfs.append(df)
        or original_materialize(df, condition),
    )
    roots_df = rows.selectExpr("key", "NULL", "1").distinct()
    nodes_df = rows.selectExpr("noise AS id", "key AS parent", "1 AS n").union(roots_df)
    trees.resolve_hierarchy(nodes_df, "id", "parent")
    assert_skew_joins(iteration_dfs[-1])
    trees.subtree_totals(nodes_df, "id", "parent", "n", "total")
    assert_skew_joins(iteration_dfs[-1])


def test_sum_chunks_handles_skewed_campaign(rows):
    chunks_df = rows.selectExpr(
        "noise", "key", "DATE '2024-01-01' AS chunk_start", "chunk_start AS chunk_end"
    )
    daily_df = session.materialize(
        chunks_df.selectExpr("key", "chunk_start AS day", "1 AS clicks").distinct()
    )
    assert_skew_joins(sum_chunks(chunks_df, daily_df, "day", ["key"]))
