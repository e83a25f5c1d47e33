"""Streaming job tests: a job interrupted between two writes of a batch must resume and match an uninterrupted run."""

import datetime as dt
import re
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from mediatally import FactSpec, Measures
from mediatally.operators import joins
from mediatally.operators.aggregate import daily_sums, sum_by
from mediatally.operators.lookup import Dictionaries
from mediatally.operators.mail import MessageSearch
from mediatally.operators.variation import invalid_days
from mediatally.schema import SchemaError
from mediatally.sources.stored import VersionedTable
from mediatally.streaming import facts as fact_streams
from mediatally.streaming.attachments import AttachmentIngestion
from mediatally.streaming.campaign import ChannelTotals, WebSessions
from mediatally.streaming.facts import (
    DailyFacts,
    FreshnessMonitor,
    InvalidDays,
    OutlierRefresh,
)
from mediatally.streaming.runner import read_parquet_stream, replay_as_stream
from mediatally.streaming.tables import RunningTotals
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    fail_before_commit,
)
from tests.test_campaign import RULES, visits
from tests.test_feeds_and_plans import MAPPING, feed
from tests.test_mail import MESSAGE_SCHEMA, message

FACT_SPEC = FactSpec("day", ["key"], Measures(impressions="seen", clicks="clicks"))


def january_date(day):
    return day and dt.date(2024, 1, day)


def facts(spark, *rows):
    df = spark.createDataFrame(
        [(january_date(day), *rest) for day, *rest in rows],
        "day date, key string, seen long, clicks long",
    )
    return df.selectExpr("*", "TIMESTAMP_NTZ '2024-01-21 03:00:00' AS loaded_at")


def ingest_batch(job, *input_dfs, stop_at_update=None):
    """Append one Parquet file to each input directory and run the job until all available data is processed."""
    streams = []
    for i, df in enumerate(input_dfs):
        df.coalesce(1).write.mode("append").parquet(f"{job.folder}/in{i}")
        streams.append(read_parquet_stream(job.spark, f"{job.folder}/in{i}", df.schema))
    if stop_at_update:
        with (
            fail_before_commit(stop_at_update),
            pytest.raises(Exception, match="InterruptedError"),
        ):
            job.catch_up(*streams)
    job.catch_up(*streams)


def test_late_arriving_rows_update_daily_facts(spark, tmp_path):
    job = DailyFacts(spark, str(tmp_path), FACT_SPEC)
    ingest_batch(job, facts(spark, (None, "k", 1, 1)))
    ingest_batch(job, facts(spark, (1, None, 5, None), (20, "k", 1, 1)))
    ingest_batch(
        job, facts(spark, (1, None, 5, None), (None, "k", 2, 2)), stop_at_update=2
    )
    expected = [(january_date(1), None, 2, 10, None), (january_date(20), "k", 1, 1, 1)]
    assert_same_rows(job.totals.read().drop("last_loaded_at"), expected)
    assert job.undated.read().count() == 2


@pytest.mark.parametrize("kind", [DailyFacts, InvalidDays, OutlierRefresh])
def test_late_arriving_row_does_not_rewrite_history(spark, tmp_path, kind):
    def count_stored_rows():
        return sum(
            pq.read_metadata(path).num_rows
            for path in tmp_path.glob("*/update-*/**/*.parquet")
        )

    job = kind(spark, str(tmp_path), FACT_SPEC)
    history = (
        (day, f"k{key}", 1 if day == 3 else 100, 200 * (day == 2))
        for day in range(1, 21)
        for key in range(50)
    )
    ingest_batch(job, facts(spark, *history))
    initial_count = count_stored_rows()
    ingest_batch(job, facts(spark, (2, "k0", 1, 0)))
    assert initial_count >= 1_000 and 1 <= count_stored_rows() - initial_count <= 3


def test_freshness_status_retains_stale_feeds(spark, tmp_path):
    job = FreshnessMonitor(
        spark, str(tmp_path), "day", ["key"], lambda: january_date(21)
    )
    ingest_batch(job, facts(spark, (10, "silent", 1, 1), (10, "busy", 1, 1)))
    ingest_batch(
        job,
        facts(spark, (20, "busy", 1, 1), (19, "busy", 1, 1), (20, None, 1, 1)),
        stop_at_update=1,
    )
    status_df = job.status.read().select("key", "late_rows", "vs_max_date")
    assert_same_rows(
        status_df, [("silent", 1, "* missing 10 days"), ("busy", 2, "updated")]
    )


def test_corrected_days_are_removed_from_invalid_table(spark, tmp_path):
    job = InvalidDays(spark, str(tmp_path), FACT_SPEC)
    ingest_batch(job, facts(spark, (1, "k", 0, 5), (10, "k", None, 5), (20, "k", 5, 5)))
    assert job.invalid.read().count() == 2
    ingest_batch(job, facts(spark, (1, "k", 5, 0), (20, "k", 0, 1)), stop_at_update=2)
    assert_same_rows(
        job.invalid.read().select("day", "clicks"),
        [(january_date(10), 5), (january_date(20), 6)],
    )


def test_valid_days_are_aggregated_only_once(spark, tmp_path):
    job = InvalidDays(spark, str(tmp_path), FACT_SPEC)
    valid_rows = [(1, f"k{key}", 9, 1) for key in range(20)]
    changes = job.daily_sums.changes
    job.apply(
        facts(spark, *valid_rows, (1, "touched", 0, 5), (1, "untouched", 0, 5)), 0
    )
    with (
        patch.object(changes, "_write", wraps=changes._write) as write_spy,
        patch.object(
            fact_streams, "invalid_sums", wraps=fact_streams.invalid_sums
        ) as invalid_sums_spy,
    ):
        job.apply(facts(spark, *valid_rows, (1, "touched", 1, 0)), 1)
    assert "Aggregate" not in get_executed_plan(write_spy.call_args.args[0])
    assert collect_rows(invalid_sums_spy.call_args.args[0]) == [
        (january_date(1), "touched", 1, 5)
    ]
    assert_same_rows(
        job.invalid.read().select("key", "seen"), [("touched", 1), ("untouched", 0)]
    )


def test_updated_days_are_semi_joined_on_key_hash(spark, tmp_path, as_if_large):
    with patch.object(
        fact_streams, "materialize", wraps=fact_streams.materialize
    ) as materialize_spy:
        InvalidDays(spark, str(tmp_path), FACT_SPEC).apply(
            facts(spark, (1, "k", 0, 5)), 0
        )
    assert re.search(
        r"Join \[_hash#\w+\], \[_hash#\w+\], LeftSemi",
        get_executed_plan(materialize_spy.call_args.args[0]),
    )


def test_stored_sums_are_prefiltered_before_shuffle(spark, tmp_path, as_if_large):
    with patch.object(
        fact_streams, "invalid_sums", wraps=fact_streams.invalid_sums
    ) as invalid_sums_spy:
        InvalidDays(spark, str(tmp_path), FACT_SPEC).apply(
            facts(spark, (1, "k", 0, 5)), 0
        )
    plan = get_executed_plan(invalid_sums_spy.call_args.args[0])
    assert re.search(
        r"Exchange hashpartitioning.*\n.*BroadcastHashJoin .*\[_bucket#\w+\], LeftSemi",
        plan,
    )
    assert plan.count("BroadcastExchange") == 1


def test_hash_prefilter_keeps_all_matches_with_few_false_positives(spark):
    candidates_df = joins.prefilter_by_key_hash(
        spark.range(10_000), spark.range(0, 10_000, 100)
    )
    assert (
        candidates_df.filter("id % 100 = 0").count()
        == 100
        <= candidates_df.count()
        < 110
    )


@pytest.mark.parametrize("buckets", [1, 1 << 20])
def test_selective_key_lookup_returns_exact_totals(
    spark, tmp_path, monkeypatch, as_if_large, buckets
):
    monkeypatch.setattr(joins, "_KEY_BUCKETS", buckets)
    totals = RunningTotals(
        VersionedTable(spark, str(tmp_path), "day"),
        lambda df: sum_by(df, FACT_SPEC.keys),
    )
    facts_df = facts(
        spark,
        (1, "k", 1, None),
        (1, "K", 2, 2),
        (1, None, 3, 3),
        (None, "", 4, 4),
        (2, "k", 5, 5),
    )
    for batch_id in range(2):
        totals.add(facts_df.drop("loaded_at"), batch_id)
    keys_df = (
        facts_df.union(facts_df).filter("seen IN (1, 3, 4)").select(*FACT_SPEC.keys)
    )
    expected = [
        (january_date(1), "k", 2, None),
        (january_date(1), None, 6, 6),
        (None, "", 8, 8),
    ]
    assert_same_rows(totals.read(keys=keys_df, rare=True), expected)
    assert totals.read(keys=keys_df.limit(0), rare=True).isEmpty()


def test_hash_collisions_do_not_merge_distinct_keys(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *keys: F.lit(0))
    job = InvalidDays(spark, str(tmp_path), FACT_SPEC)
    job.apply(
        facts(
            spark,
            (1, "repaired", 0, 5),
            (1, "untouched", None, 5),
            (1, "credit", -9, 1),
        ),
        0,
    )
    job.apply(
        facts(
            spark, (1, "repaired", 5, 0), (1, "", 0, 1), (1, "", 0, 1), (1, None, 0, 1)
        ),
        1,
    )
    assert_same_rows(
        job.invalid.read().select("key", "clicks"), [("untouched", 5), ("", 2)]
    )
    assert job.invalid.changes.read().filter("key = 'untouched'").count() == 1


@pytest.mark.parametrize("folders_per_merge", [2, 8])
def test_incremental_invalid_days_match_full_recompute(
    spark, tmp_path, monkeypatch, as_if_large, folders_per_merge
):
    def make_batch(rows):
        return facts(spark, *rows).selectExpr(
            "day", "key AS `a.b`", "CAST(seen AS decimal(9,2)) AS seen", "clicks"
        )

    batches = [
        [
            (1, "repaired", 0, 5),
            (1, "credit", -9, 1),
            (1, "spoilt", 5, 5),
            (1, None, 0, 1),
            (None, "k", 0, 1),
        ],
        [
            (1, "credit", 9, 0),
            (2, "copies", None, 1),
            (2, "copies", None, 1),
            (20, "", None, None),
        ],
        [(1, "repaired", 5, 0), (1, "spoilt", -1, 0), (20, "", 0, 1)],
        [],
        [(1, "repaired", 0, 1), (1, "credit", -9, -9), (2, "copies", 1, 0)],
    ]
    monkeypatch.setattr(VersionedTable, "folders_per_merge", folders_per_merge)
    spec, all_rows = FACT_SPEC.by("a.b"), []
    job = InvalidDays(spark, str(tmp_path), spec)
    for batch_id, rows in enumerate(batches):
        job.apply(make_batch(rows), batch_id)
        all_rows += rows
        assert_same_rows(
            job.invalid.read(),
            invalid_days(make_batch(all_rows), spec, january_date(21)).drop("recent"),
        )
    assert_same_rows(job.daily_sums.read(), daily_sums(make_batch(all_rows), spec))
    assert sorted(row["a.b"] for row in job.invalid.read().collect()) == [
        "",
        "copies",
        "repaired",
        "spoilt",
    ]


def test_stale_outlier_flags_are_removed(spark, tmp_path):
    job = OutlierRefresh(spark, str(tmp_path), FACT_SPEC)
    ingest_batch(
        job,
        facts(
            spark,
            *(
                (day, key, 1 if day == 3 else 100, 0)
                for day in range(1, 21)
                for key in ("late", "low")
            ),
        ),
    )
    assert job.outliers.read().count() == 2
    ingest_batch(job, facts(spark, (3, "late", 99, 0)), stop_at_update=2)
    assert collect_rows(job.outliers.read().select("day", "key")) == [
        (january_date(3), "low")
    ]


def test_channel_totals_include_lagging_feed(spark, tmp_path):
    def make_batch(*clicks):
        return feed(spark, *(("ad", text, None) for text in clicks)).withColumn(
            "impressions", F.lit(100)
        )

    job = ChannelTotals(spark, str(tmp_path), [MAPPING, MAPPING], F.lit(True))
    ingest_batch(job, make_batch("10"), make_batch())
    ingest_batch(job, make_batch("n/a"), make_batch("5", "5"), stop_at_update=1)
    assert collect_rows(
        job.totals.read().select("impressions", "clicks", "net_spend", "ctr_pct")
    ) == [(400, 20, None, 5.0)]


def test_replay_processes_all_rows_across_micro_batches(spark, tmp_path):
    job = DailyFacts(spark, str(tmp_path), FACT_SPEC)
    job.catch_up(
        replay_as_stream(
            facts(spark, *[(1, "k", 1, 1)] * 10).coalesce(1),
            f"{tmp_path}/history",
            batches=3,
        )
    )
    assert job.totals.changes.version == 3 and job.totals.read().first().row_count == 10


def test_visits_are_deduplicated_across_restarts(spark, tmp_path):
    rules = Dictionaries(
        spark.createDataFrame(
            RULES, ["rule_order", "rule_set", "match_text", "mapped_to"]
        )
    )
    ingest_batch(
        WebSessions(spark, str(tmp_path), rules),
        visits(spark, {}, {}, {"date_text": "bad"}),
    )
    restarted_job = WebSessions(spark, str(tmp_path), rules)
    ingest_batch(
        restarted_job,
        visits(spark, {}, {"sessions": 10}, {"bounces": None}),
        stop_at_update=2,
    )
    assert collect_rows(
        restarted_job.totals.read().select(
            "market", "platform", "row_count", "sessions"
        )
    ) == [("SI", "YT", 2, 11)]


@pytest.mark.parametrize("stop_at_update", [2, 3])
def test_attachments_are_saved_exactly_once_regardless_of_arrival_order(
    spark, tmp_path, stop_at_update
):
    # The messages and their single-character attachments are synthetic test data.
    def make_batch(messages, parent_ids):
        attachments = [
            (f"file of {message_id}", message_id, "../a.csv", "QQ==")
            for message_id in parent_ids
        ]
        columns = ["attachment_id", "message_id", "file_name", "content_bytes"]
        return spark.createDataFrame(messages, MESSAGE_SCHEMA), spark.createDataFrame(
            attachments, columns
        )

    job = AttachmentIngestion(
        spark, str(tmp_path), MessageSearch(subject=["report"]), [".csv"]
    )
    ingest_batch(job, *make_batch([message("early")], ["late", "unwanted", "never"]))
    staged_inodes = {
        path: path.stat().st_ino for path in (tmp_path / "parked").rglob("*.csv")
    }
    later_messages = [
        message("early"),
        message("late"),
        message("late"),
        message("unwanted", subject=None),
    ]
    ingest_batch(
        job, *make_batch(later_messages, ["early"]), stop_at_update=stop_at_update
    )
    assert_same_rows(job.saved.read().select("message_id"), [("early",), ("late",)])
    assert collect_rows(job.waiting.read().select("message_id")) == [("never",)]
    assert [
        path.read_bytes() for path in (tmp_path / "files").rglob("*") if path.is_file()
    ] == [b"A", b"A"]
    assert len(staged_inodes) == 3 and staged_inodes == {
        path: path.stat().st_ino for path in (tmp_path / "parked").rglob("*.csv")
    }
    assert "content" not in job.waiting.changes.read().columns


def test_small_batch_prunes_history_partitions_by_id(spark, tmp_path):
    def make_batch(message_ids, parent_ids):
        # The messages and their single-character attachments are synthetic test data.
        attachments = [
            (f"file of {message_id}", message_id, "a.csv", "QQ==")
            for message_id in parent_ids
        ]
        schema = "attachment_id string, message_id string, file_name string, content_bytes string"
        return spark.createDataFrame(
            map(message, message_ids), MESSAGE_SCHEMA
        ), spark.createDataFrame(attachments, schema)

    job = AttachmentIngestion(
        spark,
        str(tmp_path),
        MessageSearch(subject=["report"]),
        [".csv"],
        history_parts=16,
    )
    ingest_batch(job, *make_batch([f"old {i}" for i in range(800)], []))
    with patch.object(job.messages, "read", wraps=job.messages.read) as read_spy:
        ingest_batch(
            job,
            *make_batch(
                [f"new {i}" for i in range(50)],
                ["old 7", *(f"new {i}" for i in range(50))],
            ),
        )
    ((partitions,),) = [call.args for call in read_spy.call_args_list]
    assert (
        len(partitions) == 1
        and job.messages.read(partitions).count() < 100
        and job.messages.read().count() == 850
    )
    assert job.saved.read().count() == 51 and job.waiting.read().isEmpty()
    repartitioned_job = AttachmentIngestion(
        spark, str(tmp_path), MessageSearch(), [], history_parts=8
    )
    with pytest.raises(SchemaError, match="16 parts by a hash"):
        repartitioned_job.messages.append(job.messages.read())
