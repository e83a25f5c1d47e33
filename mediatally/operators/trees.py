"""Operators for trees of any depth stored as rows with a parent id, including those with orphans or cycles.

Level-by-level traversal takes one join per level. These operators use pointer jumping to double the distance covered in
each iteration, so a chain of a million folders takes twenty iterations. Each iteration writes at most one row per node,
regardless of tree shape.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediatally.operators.joins import join_many_to_many, splittable
from mediatally.schema import column, quote
from mediatally.session import (
    AppendOnlyStore,
    materialize,
    materialize_counting,
    run_concurrently,
)

ROOTED = "rooted"
ORPHANED = "orphaned"
CYCLIC = "cyclic"

# Jumps are doubled only while the self-join yields at most this many rows per edge and discovered path.
_MAX_JUMP_GROWTH = 8


def resolve_hierarchy(
    nodes: DataFrame, node_col: str, parent_col: str, name: str | None = None
) -> DataFrame:
    """Resolve each node's ancestor chain, adding ``status`` and, for rooted nodes, ``root_id`` and ``depth``.

    A node is ``rooted`` if the chain ends at a null parent, ``orphaned`` if it ends at a missing node id, and
    ``cyclic`` if it never ends. If a ``name`` column is given, ``path`` lists the names from the root (exclusive) down
    to the node; that column may itself be an array of names. Node ids must be unique.
    """
    is_root = column(parent_col).isNull()
    initial_cols = {
        "status": F.when(is_root, ROOTED),
        "root_id": F.coalesce(quote(parent_col), quote(node_col)),
        "depth": (~is_root).cast("int"),
    }
    update_cols = {
        "status": F.when(F.col("_above").isNull(), ORPHANED).otherwise(
            F.col("_above.status")
        ),
        "root_id": F.col("_above.root_id"),
        "depth": F.expr("depth + _above.depth"),
    }
    if name:
        is_array = dict(nodes.dtypes)[name].startswith("array")
        segments = (
            column(name) if is_array else F.array(F.coalesce(quote(name), F.lit("")))
        )
        initial_cols["path"] = F.when(is_root, F.array()).otherwise(segments)
        update_cols["path"] = F.concat("_above.path", "path")

    # Until a node's status is resolved, its root_id is the highest ancestor found so far.
    is_unresolved = F.col("status").isNull()
    ancestor_cols = column(node_col).alias("_ancestor"), F.struct(*initial_cols).alias(
        "_above"
    )
    store = AppendOnlyStore(nodes.sparkSession)
    latest, remaining = store.add(nodes.withColumns(initial_cols), is_unresolved)
    state = latest
    while remaining:
        joined = latest.filter(is_unresolved).join(
            state.select(*ancestor_cols), F.expr("root_id = _ancestor"), "left"
        )
        previous_remaining = remaining
        latest, remaining = store.add(
            joined.withColumns(update_cols).drop("_ancestor", "_above"), is_unresolved
        )
        state = store.read().filter(~is_unresolved).union(latest.filter(is_unresolved))
        # Any remaining acyclic chain would have resolved a node in this iteration, so no progress means only cycles remain.
        if remaining == previous_remaining:
            break

    is_rooted = F.col("status") == ROOTED
    resolved = state.withColumns(
        {
            col_name: F.when(is_rooted, F.col(col_name))
            for col_name in initial_cols
            if col_name != "status"
        }
    )
    return resolved.withColumn("status", F.coalesce("status", F.lit(CYCLIC)))


def subtree_totals(
    nodes: DataFrame, node_col: str, parent_col: str, value: str, name: str
) -> DataFrame:
    """Sum the ``value`` column over each node and all its descendants. The hierarchy must be acyclic.

    After iteration k, a node holds the total of its descendants fewer than ``2 ** k`` levels down, and points to its
    ancestor ``2 ** k`` levels up.
    """
    has_ancestor = F.col("_jump").isNotNull()
    initial_state = nodes.select(
        column(node_col).alias("_node"),
        column(parent_col).alias("_jump"),
        column(value).alias("_total"),
    )
    state, remaining = materialize_counting(initial_state, has_ancestor)
    while remaining:
        active = state.filter(has_ancestor)
        next_hops = active.selectExpr("_node AS _landing", "_jump AS _next")
        jumps = active.join(next_hops, F.expr("_jump = _landing")).selectExpr(
            "_node", "_next", "NULL AS _total"
        )
        propagated_totals = active.selectExpr("_jump", "NULL", "_total")
        updates = jumps.union(propagated_totals).union(
            state.selectExpr("_node", "NULL", "_total")
        )
        merged = updates.groupBy("_node").agg(
            F.max("_next").alias("_jump"), F.sum("_total").alias("_total")
        )
        previous_remaining = remaining
        state, remaining = materialize_counting(merged, has_ancestor)
        if remaining == previous_remaining:
            raise ValueError(
                f"{remaining} nodes lie in or below a cycle, so they have no subtree total"
            )
    return state.select(F.col("_node").alias(node_col), F.col("_total").alias(name))


def find_shortest_paths(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Find the shortest path from each distinct ``start`` to each reachable ``node``. The graph may contain cycles.

    ``edges`` has ``source``, ``target`` and a non-empty ``path`` of names. The output ``path`` concatenates the paths
    of the traversed edges, and its length is the number of names. The search tracks only lengths and predecessors.
    These form one shortest-path tree per start node, from which the full paths are reconstructed at the end.
    """
    shortest_edge = F.expr("min(struct(size(path) AS length, path)) AS _link")
    unique_edges = (
        edges.filter("source != target").groupBy("source", "target").agg(shortest_edge)
    )
    unique_edges, edge_count = materialize_counting(
        unique_edges.selectExpr("source AS previous", "target AS node", "_link.*")
    )
    predecessors = _search_paths(
        start_nodes,
        unique_edges.selectExpr("previous AS start", "node", "length", "previous"),
        edge_count,
    )
    trees = predecessors.join(unique_edges, ["previous", "node"], "left").selectExpr(
        "struct(start, node) AS _route",
        "IF(previous IS NULL, NULL, struct(start, previous AS node)) AS _shorter",
        "path AS _names",
    )
    return resolve_hierarchy(trees, "_route", "_shorter", "_names").select(
        "_route.*", "path"
    )


def _search_paths(
    start_nodes: DataFrame, jumps: DataFrame, edge_count: int
) -> DataFrame:
    """Compute the ``length`` and ``previous`` node of each shortest path, starting from single-edge jumps.

    Before iteration k, paths of fewer than ``2 ** k`` edges are known and every jump spans exactly that many, so each
    iteration doubles the search depth. If branching would produce too many jumps, they are not doubled and only the
    new paths are extended, which converges to the same lengths. Only new or shorter paths are stored.
    """
    store = AppendOnlyStore(start_nodes.sparkSession)
    all_rows = F.lit(True)
    zero_length_paths = start_nodes.selectExpr(
        "start", "start AS node", "0 AS length", "nullif(start, start) AS previous"
    )
    frontier, path_count = store.add(zero_length_paths, all_rows)
    while edge_count:
        # Null out the predecessor of known paths so they sort first on ties and are not stored again.
        known_paths = store.read().withColumn("previous", F.lit(None))
        improved_paths = _keep_shortest_paths(
            _extend_paths(frontier, jumps).union(known_paths)
        ).filter("previous IS NOT NULL")
        (frontier, improved_count), two_hop_count = run_concurrently(
            start_nodes.sparkSession,
            [
                partial(store.add, improved_paths, all_rows),
                partial(_count_two_hop_paths, jumps),
            ],
        )
        path_count += improved_count
        if not improved_count or not two_hop_count:
            break
        if two_hop_count <= _MAX_JUMP_GROWTH * (edge_count + path_count):
            frontier = store.read()
            jumps = materialize(
                _keep_shortest_paths(
                    _extend_paths(jumps, jumps).filter("start != node")
                )
            )
    return splittable(_keep_shortest_paths(store.read()))


def _extend_paths(paths: DataFrame, jumps: DataFrame) -> DataFrame:
    """Extend each path by every jump from its end node. Join keys that are skewed on both sides are split."""
    next_hops = jumps.toDF("node", "_landing", "_further", "_last")
    joined = join_many_to_many(paths, next_hops, ["node"])
    return joined.selectExpr(
        "start", "_landing AS node", "length + _further AS length", "_last AS previous"
    )


def _count_two_hop_paths(jumps: DataFrame) -> int:
    """Count the pairs of jumps where the first ends at the start of the second."""
    by_node = jumps.selectExpr(
        "stack(2, node, true, start, false) AS (node, lands)"
    ).groupBy("node")
    pair_counts = by_node.agg(F.expr("count_if(lands) * count_if(NOT lands) AS ways"))
    return pair_counts.agg(F.sum("ways")).first()[0] or 0


def _keep_shortest_paths(paths: DataFrame) -> DataFrame:
    shortest = paths.groupBy("start", "node").agg(
        F.min(F.struct("length", "previous")).alias("_best")
    )
    return shortest.select("start", "node", "_best.*")
