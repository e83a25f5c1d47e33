import pytest
from pyspark.sql import functions as F

from mediatally.operators.changes import filter_changed_buckets, diff_by_key, diff_rows
from mediatally.plans.channels import TrackedView
from tests.support import assert_same_rows, get_executed_plan


def test_diff_compares_only_the_bucket_with_a_changed_row(spark, as_if_large):
    old_df = spark.range(10_000).selectExpr("id", "id % 3 AS bucket")
    new_df = old_df.withColumn(
        "bucket", F.expr("IF(id = 77, NULL, bucket)")
    ).repartition(5)
    filtered_dfs = filter_changed_buckets(old_df, new_df, ["id"], buckets=100)
    assert 60 < filtered_dfs[0].count() == filtered_dfs[
        1
    ].count() < 140 and "hashpartitioning" not in get_executed_plan(filtered_dfs[0])
    assert_same_rows(
        diff_by_key(old_df, new_df, ["id"], 100),
        [("DELETE", True, 77, 2), ("INSERT", True, 77, None)],
    )
    assert all(
        df.isEmpty()
        for df in filter_changed_buckets(
            old_df, old_df.selectExpr("int(bucket)", "id"), ["id"]
        )
    )


@pytest.mark.parametrize(
    ("before", "after"),
    [
        ([(1, None, None)], [(None, 1, None)]),
        ([(1, 1, [1, None])], [(1, 1, [None, 1])]),
        ([(1, 1, [])], [(1, 1, None)]),
        ([(1, 2, None), (3, 4, None)], [(1, 4, None), (3, 2, None)]),
        ([(1, 1, None)] * 2, [(2, 2, None)] * 2),
    ],
)
def test_digests_detect_changes_that_collide_under_naive_hashing(spark, before, after):
    old_df, new_df = (
        spark.createDataFrame(rows, "a long, b long, c array<long>")
        for rows in (before, after)
    )
    assert diff_rows(old_df, new_df, buckets=1).agg(F.sum("copies")).first()[0] == len(
        before + after
    )


def test_tracked_view_diffs_against_latest_snapshot(spark, tmp_path):
    view = TrackedView(spark, "tracked_numbers", ["id"], str(tmp_path))
    for row_count in (2, 4):
        view.publish(spark.range(row_count).selectExpr("id", "1 AS n"))
        view.take_snapshot()
        assert view.changes().isEmpty()
    view.publish(spark.range(2).selectExpr("id", "1 AS n"))
    assert_same_rows(view.changes(), [("DELETE", False, 2, 1), ("DELETE", False, 3, 1)])
