import datetime as dt

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mediatally import FactSpec, Measures
from mediatally.operators import allocation
from mediatally.operators.changes import diff_by_key, diff_rows
from mediatally.operators.date_ranges import resolve_ranges, split_ranges
from mediatally.operators.feeds import COMMON_SCHEMA, FeedMapping, conform_feed
from mediatally.plans.channels import RestatedFeeds
from mediatally.plans.exploration import export_sorted_metrics
from mediatally.plans.reload import backfill_chunks, reload_window
from mediatally.schema import SchemaError
from mediatally.sources.stored import VersionedTable
from tests.support import (
    assert_same_rows,
    with_failing_task,
    collect_rows,
    fail_before_commit,
)

MAPPING = FeedMapping("test", {"clicks": "Link Clicks"})
SPEC = FactSpec("day", ["key"], Measures(clicks="n"))
FAST_SETTINGS = settings(max_examples=4, deadline=None, derandomize=True, database=None)


def january(day):
    return dt.date(2024, 1, 1) + dt.timedelta(day - 1)


def facts(spark, *rows):
    return spark.createDataFrame(
        [(january(day), key, n) for day, key, n in rows], "day date, key string, n long"
    )


def feed(spark, *rows):
    df = spark.createDataFrame(
        rows, "ad_id string, `Link Clicks` string, fetched string"
    )
    populated_columns = {
        "report_date": F.lit(january(1)),
        "fetched_at": F.col("fetched").cast("timestamp_ntz"),
    }
    null_columns = {
        name: F.lit(None).cast(data_type)
        for name, data_type in COMMON_SCHEMA.items()
        if name not in ("ad_id", "clicks")
    }
    return df.withColumns(null_columns | populated_columns)


def test_conform_feed_counts_failed_casts_and_rejects_invalid_mappings(spark):
    feed_df = feed(
        spark,
        ("a", " 12 ", None),
        ("b", "1,204", None),
        ("c", None, None),
        ("d", "\t1", None),
    )
    conformed_df = conform_feed(
        feed_df.withColumn("net_spend", F.lit(float("nan"))), MAPPING
    )
    assert_same_rows(
        conformed_df.select("clicks", "lost_values"),
        [(12, 1), (None, 2), (None, 1), (None, 2)],
    )
    with pytest.raises(SchemaError, match="Link Clicks"):
        conform_feed(feed_df.drop("Link Clicks"), MAPPING)
    with pytest.raises(SchemaError, match="klicks"):
        FeedMapping("test", {"klicks": "clicks"})


def test_restated_feed_merge_is_idempotent_and_order_independent(spark, tmp_path):
    older_df = feed(
        spark,
        ("a", "100", "2024-01-02"),
        ("b", "7", "2024-01-02"),
        (None, "1", "2024-01-02"),
    )
    newer_df = feed(
        spark,
        ("a", "2", "2024-02-02"),
        ("a", "2", "2024-02-02"),
        ("a", " 2", "2024-02-02"),
    )
    restated_feeds = RestatedFeeds(spark, str(tmp_path), ["clicks"])
    for batch_df in (newer_df, older_df, newer_df, older_df):
        restated_feeds.merge([(batch_df, MAPPING)])
    assert_same_rows(
        restated_feeds.table.read().select("ad_id", "clicks"), [("a", 4), ("b", 7)]
    )
    assert restated_feeds.keyless.read().count() == 1


def test_diff_detects_changes_between_snapshots(spark):
    old_df = spark.createDataFrame(
        [(None, 1), ("same", None), ("gone", None)], "k string, v long"
    )
    new_df = spark.createDataFrame(
        [(None, None), ("same", None), ("new", 2)], "k string, v long"
    )
    assert_same_rows(
        diff_by_key(old_df, new_df, ["k"]),
        [
            ("DELETE", True, None, 1),
            ("INSERT", True, None, None),
            ("DELETE", False, "gone", None),
            ("INSERT", False, "new", 2),
        ],
    )
    assert_same_rows(
        diff_rows(new_df, new_df.union(new_df).union(new_df)),
        [("INSERT", *row, 2) for row in collect_rows(new_df)],
    )


def test_reload_atomically_overwrites_only_its_date_window(spark, tmp_path):
    table = reload_window(
        facts(spark, (1, "k", 1), (2, "k", 1), (3, None, 1)),
        SPEC,
        january(4),
        3,
        str(tmp_path),
    )
    new_df = facts(
        spark, (1, "k", 50), (3, None, 1), (3, None, 5), (4, "k", None), (5, "k", 9)
    )
    with pytest.raises(Exception, match="stopped midway"):
        reload_window(with_failing_task(new_df), SPEC, january(5), 3, str(tmp_path))
    assert table.read().count() == 3
    for _ in range(2):
        reload_window(new_df, SPEC, january(5), 3, str(tmp_path))
    expected = [
        (january(1), "k", 1, january(4)),
        (january(3), None, 6, january(5)),
        (january(4), "k", None, january(5)),
    ]
    assert_same_rows(table.read(), expected)


def test_resumed_backfill_computes_only_missing_chunks(spark, tmp_path):
    ranges_df = spark.createDataFrame(
        [(key, january(1), january(20)) for key in ("k", None)],
        "key string, a date, b date",
    )
    chunks_df = split_ranges(ranges_df, "a", "b", 2).select(
        "key", "chunk_start", "chunk_end"
    )

    def run_backfill(clicks):
        facts_df = facts(
            spark, *((day, key, clicks) for day in range(1, 11) for key in ("k", None))
        )
        return collect_rows(
            backfill_chunks(chunks_df, facts_df, SPEC, str(tmp_path)).read()
        )

    with fail_before_commit(2), pytest.raises(InterruptedError):
        run_backfill(1)
    committed_chunks = {
        row[:3] for row in collect_rows(VersionedTable(spark, str(tmp_path)).read())
    }
    assert {start for _, start, _ in committed_chunks} == {
        january(1),
        january(3),
        january(5),
    }
    has_facts_by_chunk = {
        chunk: chunk[0] == "k" and chunk[2] <= january(10)
        for chunk in collect_rows(chunks_df)
    }
    expected = [
        (
            *chunk,
            2 * has_facts,
            2 * has_facts * (1 if chunk in committed_chunks else 100),
        )
        for chunk, has_facts in has_facts_by_chunk.items()
    ]
    assert_same_rows(run_backfill(100), expected)
    assert_same_rows(run_backfill(7), expected)


@pytest.mark.usefixtures("as_if_large")
def test_sorted_export_is_globally_ordered_across_part_files(spark, tmp_path):
    facts_df = facts(
        spark, *((day, key, day) for day in range(1, 60) for key in ("b", None, "B"))
    )
    export_sorted_metrics(facts_df, SPEC, str(tmp_path))
    parts = [
        pq.read_table(path).to_pylist() for path in sorted(tmp_path.rglob("*.parquet"))
    ]
    written_rows = [
        (row["position"], row["day"], row["key"]) for part in parts for row in part
    ]
    expected_order = [
        (january(day), key) for day in range(59, 0, -1) for key in ("B", "b", None)
    ]
    assert len(parts) > 1 and written_rows == [
        (position, *row) for position, row in enumerate(expected_order, 1)
    ]


def test_resolve_ranges_fills_missing_bounds_and_flags_invalid_ranges(spark):
    cases = {
        (None, ""): ("ok", january(1), january(30), 29, 0, 0),
        ("2024-01-05", None): ("ok", january(5), january(34), 29, 0, 0),
        (None, "2024-02-09"): ("ok", january(11), january(40), 29, 0, 0),
        ("2024-01-31", "2025-02-28"): (
            "ok",
            january(31),
            dt.date(2025, 2, 28),
            394,
            12,
            1,
        ),
        ("2024-01-02", "2024-01-01"): (
            "reversed",
            january(2),
            january(1),
            -1,
            None,
            None,
        ),
        ("2024-01-02", "tbc"): ("unreadable", None, None, None, None, None),
    }
    resolved_df = resolve_ranges(
        spark.createDataFrame(list(cases), "a string, b string"), "a", "b", january(31)
    )
    actual_df = resolved_df.select(
        "a",
        "b",
        "status",
        "range_start",
        "range_end",
        "day_diff",
        "month_diff",
        "year_diff",
    )
    assert {row[:2]: row[2:] for row in collect_rows(actual_df)} == cases


@FAST_SETTINGS
@given(
    st.lists(
        st.tuples(st.integers(-2, 40), st.integers(-1, 12) | st.just(2**31 - 1)),
        min_size=25,
    ),
    st.booleans(),
)
def test_chunks_cover_each_day_exactly_once(spark, range_specs, backward):
    rows = [
        (range_id, january(1), january(days), length)
        for range_id, (days, length) in enumerate(range_specs)
    ]
    ranges_df = spark.createDataFrame(rows, "id long, a date, b date, length int")
    chunks = sorted(
        collect_rows(
            split_ranges(ranges_df, "a", "b", F.col("length"), backward).drop(
                "a", "b", "length"
            )
        )
    )
    expected = []
    for range_id, (days, length) in enumerate(range_specs):
        dates = sorted(map(january, range(1, days + 1)), reverse=backward)
        date_chunks = (
            [dates[start : start + length] for start in range(0, len(dates), length)]
            if length > 0
            else []
        )
        expected += [
            (range_id, chunk_number, min(chunk), max(chunk), len(chunk))
            for chunk_number, chunk in enumerate(date_chunks, 1)
        ]
    assert chunks == expected


ENTRIES = st.dictionaries(
    st.sampled_from(["a", "b", "", None]),
    st.sampled_from([0.1, 0.7, 30.0, 2.0, 0.0, -1.0, None]),
)


@FAST_SETTINGS
@given(
    st.lists(
        st.tuples(st.integers(0, 4), st.lists(ENTRIES, min_size=5, max_size=5)),
        min_size=6,
        max_size=10,
    )
)
def test_allocation_preserves_total_spend_per_plan(spark, plan_specs):
    rows, expected = [], []
    for plan_id, (weeks, dimensions) in enumerate(plan_specs):
        *other_dimensions, channels = dimensions = [
            list((entries | {"z": 1.0} if plan_id % 3 else entries).items())
            for entries in dimensions
        ]
        rows.append(
            (
                plan_id,
                january(1),
                weeks,
                1000.0,
                2.0,
                0.1,
                *other_dimensions,
                [(*entry, 0.0, 1.0, 1.0, None) for entry in channels],
            )
        )
        row_count = weeks
        for entries in dimensions:
            row_count *= sum(
                label is not None and (weight or 0) > 0 for label, weight in entries
            )
        expected += [(plan_id, row_count, 1000.0)] if row_count else []
    dimensions_ddl = ", ".join(
        f"{name} array<struct<label: string, weight: double>>"
        for name in ("countries", "categories", "markets", "products")
    )
    plans_df = spark.createDataFrame(
        rows,
        f"""plan_id long, start_date date, weeks int, total_spend double, roas double, som double, {dimensions_ddl}, channels
        array<struct<label: string, weight: double, cpc: double, ctr: double, engagement_rate: double, vcr: double>>""",
    )
    for allocated_df in (
        allocation.allocate_budget(plans_df),
        allocation.simulate_plan(plans_df, allocation.VariationConfig()),
    ):
        assert_same_rows(
            allocated_df.groupBy("plan_id").agg(F.count("*"), F.sum("spend")), expected
        )
