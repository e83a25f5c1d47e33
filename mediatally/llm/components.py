"""Compute the connected components of an edge list using minimum-neighbour hooking and pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediatally.operators.joins import splittable
from mediatally.session import BROADCAST_BYTES, lookup_side, materialize_counting

_EDGE_BYTES = 48


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``doc_id`` with the smallest id in its component as ``component_id``; that id itself gets no row.

    The first two columns of ``edges`` are the endpoints, in either order. A node's parent is its minimum neighbour.
    Each iteration redirects a node's parent edge to its grandparent, and moves its other edges to the parents of their
    endpoints. The edge count never grows, path lengths halve, and no task collects a node's adjacency list.
    """
    src_col, dst_col = edges.columns[:2]
    edges = edges.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    edges, n_changed = materialize_counting(edges.filter("high > low"))
    # The initial edge count is an upper bound on the size of the parent table in every iteration.
    apply_join_hint = (
        F.broadcast if n_changed * _EDGE_BYTES <= BROADCAST_BYTES else splittable
    )
    while n_changed:
        parents = apply_join_hint(_get_min_neighbours(edges))
        joined = edges.join(parents.toDF("high", "parent"), "high").join(
            parents.toDF("low", "above"), "low", "left"
        )
        new_src = F.when(F.col("low") == F.col("parent"), F.col("high")).otherwise(
            F.col("parent")
        )
        new_dst = F.coalesce("above", "low")
        updated_edges = joined.filter(new_src != new_dst).select(
            F.greatest(new_src, new_dst).alias("high"),
            F.least(new_src, new_dst).alias("low"),
            ((new_src != F.col("high")) | (new_dst != F.col("low"))).alias("moved"),
        )
        edges, n_changed = materialize_counting(updated_edges, F.col("moved"))
    return lookup_side(_get_min_neighbours(edges).toDF("doc_id", "component_id"))


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low"))
