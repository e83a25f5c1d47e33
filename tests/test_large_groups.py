"""Tests for operators that must split a group across tasks, using skewed input (one group has a third of the rows)."""

import random
from collections import Counter
from itertools import accumulate, count, groupby, product

import pytest
from pyspark.sql import functions as F

from mediatally import session
from mediatally.operators import drive, joins
from mediatally.operators import trees
from mediatally.operators.joins import full_outer_join, join_null_safe
from mediatally.operators.naming import deduplicate_names_by_number
from mediatally.operators.ranking import number_rows, add_running_total, top_n_per_group
from mediatally.operators.trees import (
    resolve_hierarchy,
    find_shortest_paths,
    subtree_totals,
)
from tests.support import assert_same_rows, get_executed_plan, collect_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

SCHEMA = "`the group` string, id long, weight long"


@pytest.fixture(scope="module")
def skewed():
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", None, f"g{rng.randrange(40)}"]), i, rng.randrange(-3, 9))
        for i in range(3_000)
    ]
    return rng.sample(rows, len(rows))


def group_rows(rows):
    sorted_rows = sorted(rows, key=lambda row: (str(row[0]), -row[1]))
    return [list(group) for _, group in groupby(sorted_rows, key=lambda row: row[0])]


def test_rows_are_numbered_across_partitions(spark, skewed):
    numbered_df = number_rows(
        spark.createDataFrame(skewed, SCHEMA),
        ["the group"],
        [F.desc("id")],
        size_name="size",
    )
    assert_same_rows(
        numbered_df,
        [
            (*row, position, len(group))
            for group in group_rows(skewed)
            for position, row in enumerate(group, 1)
        ],
    )


def test_global_row_numbering_is_ordered_and_uses_multiple_partitions(spark, skewed):
    numbered_df = number_rows(spark.createDataFrame(skewed, SCHEMA), [], ["id"])
    assert numbered_df.rdd.getNumPartitions() > 1
    assert [(row.id, row.position) for row in numbered_df.collect()] == [
        (i, i + 1) for i in range(len(skewed))
    ]


def test_running_totals_accumulate_across_partitions(spark, skewed):
    totals_df = add_running_total(
        spark.createDataFrame(skewed, SCHEMA),
        ["the group"],
        [F.desc("id")],
        "weight",
        "total",
    )
    expected = [
        (*row, total)
        for group in group_rows(skewed)
        for row, total in zip(group, accumulate(row[2] for row in group))
    ]
    assert_same_rows(totals_df, expected)


def test_top_n_per_group(spark, skewed):
    top_df = top_n_per_group(
        spark.createDataFrame(skewed, SCHEMA), ["the group"], [F.desc("id")], 25
    )
    assert_same_rows(
        top_df,
        [
            (*row, position)
            for group in group_rows(skewed)
            for position, row in enumerate(group[:25], 1)
        ],
    )


@pytest.mark.parametrize("rows_per_cell", [1, 7, 100, 10**6])
def test_salted_outer_join_matches_unsalted_join(spark, rows_per_cell):
    key_counts = {
        "both": (30, 20),
        "left": (25, 0),
        "right": (0, 25),
        "lopsided": (40, 1),
        "pair": (1, 1),
        None: (9, 9),
    }
    left_df = spark.createDataFrame(
        [(key, i % 3) for key, (n, _) in key_counts.items() for i in range(n)],
        "k string, a long",
    )
    right_df = spark.createDataFrame(
        [(key, i) for key, (_, n) in key_counts.items() for i in range(n)],
        "k string, b long",
    )
    assert_same_rows(
        full_outer_join(left_df, right_df, ["k"], rows_per_cell),
        join_null_safe(left_df, right_df, ["k"], "full"),
    )


def test_outer_join_distributes_duplicate_rows_of_hot_key(spark):
    left_df, right_df = (
        spark.range(300).selectExpr("'hot' AS k", f"1 AS {name}") for name in "ab"
    )
    partition_sizes = Counter(
        collect_rows(
            full_outer_join(left_df, right_df, ["k"], rows_per_cell=1_000).select(
                F.spark_partition_id()
            )
        )
    )
    assert (
        partition_sizes.total() == 90_000 and max(partition_sizes.values()) < 90_000 / 3
    )


@pytest.mark.parametrize("broadcast_bytes", [0, session.BROADCAST_BYTES])
def test_outer_join_splits_any_number_of_hot_keys(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    left_df, right_df = (
        spark.range(120_000).selectExpr("id % 12000 AS k", f"id AS {name}")
        for name in "ab"
    )
    joined_df = full_outer_join(left_df, right_df, ["k"], rows_per_cell=1)
    grouped_by_key = joined_df.select(
        "k", F.spark_partition_id().alias("task")
    ).groupBy("k")
    key_stats = collect_rows(
        grouped_by_key.agg(F.count_distinct("task") > 1, F.count("*")).drop("k")
    )
    assert key_stats == [(True, 100)] * 12_000
    assert ("Broadcast" in get_executed_plan(joined_df)) == bool(broadcast_bytes)


def test_folder_shared_by_many_links_is_split_across_partitions(spark):
    files_df = spark.range(400).selectExpr(
        "string(id) AS listed_id", "'top' AS parent_id", "'file' AS kind"
    )
    entries_df = files_df.union(spark.sql("SELECT 'top', NULL, 'folder'"))
    items_df = entries_df.selectExpr(
        "*", "listed_id AS item_id", "listed_id AS item_name", "false AS is_shortcut"
    )
    shares_df = spark.range(400).selectExpr(
        "string(id) AS share_token", "'top' AS item_id"
    )
    partition_sizes = Counter(
        collect_rows(
            drive.list_shared_folder_files(items_df, shares_df).select(
                F.spark_partition_id()
            )
        )
    )
    assert (
        partition_sizes.total() == 160_000
        and max(partition_sizes.values()) < 160_000 / 2
    )


@pytest.mark.parametrize(
    ("key", "shuffled"), [("id", True), ("IF(id % 2 = 0, 0, id)", False)]
)
def test_rows_are_repartitioned_unless_key_is_skewed(spark, key, shuffled):
    df = spark.range(300_000).selectExpr(f"{key} AS k")
    assert (
        "Exchange" in get_executed_plan(session.repartition_for_aggregations(df, ["k"]))
    ) == shuffled


def test_repartitioning_bounds_partition_size_for_large_tables(spark):
    total_rows = 300_000 * spark.sparkContext.defaultParallelism
    repartitioned_df = session.repartition_for_aggregations(
        spark.range(total_rows).selectExpr("id AS k"), ["k"]
    )
    partition_sizes = [
        row_count
        for _, row_count in collect_rows(
            repartitioned_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == total_rows and max(partition_sizes) < 110_000


@pytest.fixture
def route_passes(monkeypatch):
    """Record the number of paths stored by each iteration of a shortest-path search."""
    counts = []
    original_add = session.AppendOnlyStore.add

    def add_and_record_count(store, df, condition):
        stored_df, row_count = original_add(store, df, condition)
        if df.columns == ["start", "node", "length", "previous"]:
            counts.append(row_count)
        return stored_df, row_count

    monkeypatch.setattr(session.AppendOnlyStore, "add", add_and_record_count)
    return counts


def test_path_search_doubles_depth_per_iteration_and_stores_each_path_once(
    spark, route_passes
):
    chain_df = spark.range(63).selectExpr(
        "id AS source", "id + 1 AS target", "array(string(id)) AS path"
    )
    paths_df = find_shortest_paths(spark.range(64).toDF("start"), chain_df)
    expected = [
        (start, node, list(map(str, range(start, node))))
        for node in range(64)
        for start in range(node + 1)
    ]
    assert_same_rows(paths_df, expected)
    assert len(route_passes) == 7 and sum(route_passes) == len(expected)


@pytest.mark.parametrize(("link_count", "growth"), [(45, 8), (90, 1), (45, 0)])
def test_shortest_paths_in_cyclic_graph_with_and_without_path_doubling(
    spark, monkeypatch, link_count, growth
):
    monkeypatch.setattr(trees, "_MAX_JUMP_GROWTH", growth)
    rng = random.Random(link_count)
    endpoints = [(rng.randrange(25), rng.randrange(25)) for _ in range(link_count)]
    edges = [
        (*pair, [str(i)] * rng.choice([1, 1, 2, 9])) for i, pair in enumerate(endpoints)
    ]
    distances = {(start, start): 0 for start in range(4)}
    for _, start, (source, target, path) in product(range(25), range(4), edges):
        if distances.get((start, source), 999) + len(path) < distances.get(
            (start, target), 999
        ):
            distances[start, target] = distances[start, source] + len(path)

    edges_df = spark.createDataFrame(
        edges, "source long, target long, path array<string>"
    )
    shortest_paths = collect_rows(
        find_shortest_paths(spark.range(4).toDF("start"), edges_df)
    )
    assert sorted(
        ((start, node), len(path)) for start, node, path in shortest_paths
    ) == sorted(distances.items())
    for start, node, path in shortest_paths:
        path_edges = [endpoints[int(edge_id)] for edge_id, _ in groupby(path)]
        assert [start, *(target for _, target in path_edges)] == [
            *(source for source, _ in path_edges),
            node,
        ]


def test_hierarchy_and_subtree_totals_on_deep_chain(spark):
    chain_df = spark.range(1_000).selectExpr(
        "id", "nullif(id - 1, -1) AS parent", "1L AS size"
    )
    hierarchy_df = resolve_hierarchy(chain_df, "id", "parent").select(
        "id", "status", "root_id", "depth"
    )
    assert_same_rows(hierarchy_df, [(i, "rooted", 0, i) for i in range(1_000)])
    assert_same_rows(
        subtree_totals(chain_df, "id", "parent", "size", "total"),
        [(i, 1_000 - i) for i in range(1_000)],
    )


@pytest.mark.parametrize("seed", range(3))
def test_hierarchy_with_cycles_and_orphans(spark, seed):
    rng = random.Random(seed)
    parents = {0: None, 1: None, 2: 999, 3: 3, 4: 5, 5: 6, 6: 4}
    for node in range(7, 150):
        parents[node] = node - rng.choice([4, 6, 7, 7, 7])

    def get_ancestor_path(node):
        path = [node]
        while parents.get(path[-1]) is not None and len(path) <= len(parents):
            path.append(parents[path[-1]])
        return path

    expected, subtree_sizes = [], Counter()
    for node in parents:
        *descendants, top_ancestor = get_ancestor_path(node)
        if top_ancestor in parents and parents[top_ancestor] is None:
            expected.append(
                (
                    node,
                    "rooted",
                    top_ancestor,
                    len(descendants),
                    [f"n{node_id}" for node_id in reversed(descendants)],
                )
            )
            subtree_sizes.update([*descendants, top_ancestor])
        else:
            expected.append(
                (
                    node,
                    "cyclic" if top_ancestor in parents else "orphaned",
                    None,
                    None,
                    None,
                )
            )

    rows = [(node, parent, f"n{node}", 1) for node, parent in parents.items()]
    hierarchy_df = resolve_hierarchy(
        spark.createDataFrame(rows, "id long, parent long, name string, size long"),
        "id",
        "parent",
        "name",
    )
    assert_same_rows(hierarchy_df.drop("parent", "name", "size"), expected)
    assert_same_rows(
        subtree_totals(
            hierarchy_df.filter("status = 'rooted'"), "id", "parent", "size", "total"
        ),
        subtree_sizes.items(),
    )


def test_subtree_totals_rejects_cycles(spark):
    cycle_df = spark.range(3).selectExpr("id", "(id + 1) % 3 AS parent")
    with pytest.raises(ValueError, match="cycle"):
        subtree_totals(cycle_df, "id", "parent", "id", "total")


def test_shortest_path_minimizes_length_rather_than_edge_count(spark):
    edges = [
        ("a", "c", list("long")),
        ("a", "b", ["x"]),
        ("b", "c", ["y"]),
        ("c", "d", ["z"]),
        ("d", "a", ["back"]),
    ]
    paths_df = find_shortest_paths(
        spark.createDataFrame([("a",)], "start string"),
        spark.createDataFrame(
            edges, "source string, target string, path array<string>"
        ),
    )
    assert {node: "".join(path) for _, node, path in collect_rows(paths_df)} == {
        "a": "",
        "b": "x",
        "c": "xy",
        "d": "xyz",
    }


@pytest.mark.parametrize("seed", range(3))
def test_name_deduplication_skips_suffixes_already_in_use(spark, seed):
    rng = random.Random(seed)
    suffixes = [
        "",
        "",
        "",
        "",
        "_1",
        "_2",
        "_5",
        "_6",
        "_40",
        "_0",
        "_03",
        "_1_1",
        "_" + "9" * 30,
    ]
    names = [
        rng.choice(["a", "A", "a.b", "_"])
        + rng.choice(suffixes)
        + rng.choice([".csv", "", "."])
        for _ in range(400)
    ]
    used_names = set(names)
    occurrences = Counter()
    expected = []
    for i, name in enumerate(names):
        stem, dot, extension = name.rpartition(".") if "." in name else (name, "", "")
        candidates = (f"{stem}_{number}{dot}{extension}" for number in count(1))
        unique_name = (
            next(candidate for candidate in candidates if candidate not in used_names)
            if occurrences[name]
            else name
        )
        expected.append((i, name, occurrences[name], unique_name))
        used_names.add(unique_name)
        occurrences[name] += 1
    files_df = spark.createDataFrame(
        list(enumerate(names))[::-1], "id long, name string"
    )
    assert_same_rows(deduplicate_names_by_number(files_df, "id", "name"), expected)
