"""Quantise embeddings to integer coordinates, so that sums and distances are exact regardless of row order."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mediatally.schema import column, require_columns

# Below this squared norm, the squared distance between any two points fits in 64 bits.
_MAX_SQUARED_LENGTH = 2.0**60


def quantise(
    vectors: DataFrame,
    scale: int,
    dimensions: int | None = None,
    vector_col: str = "embedding",
) -> DataFrame:
    """Replace the vector column with ``point``, which holds ``floor(scale * x)`` for each component ``x``.

    Rows are dropped if the vector is null or empty, has a null or non-finite component, or does not match
    ``dimensions`` when given. The job fails if a vector's norm is large enough for distances to overflow; use a smaller
    scale in that case. Other columns are preserved, except that an existing ``point`` column is overwritten.
    """
    require_columns(vectors, [vector_col], "the vectors")
    values = column(vector_col).cast("array<double>")
    has_valid_size = (
        F.size(values) > 0 if dimensions is None else F.size(values) == dimensions
    )
    valid_df = vectors.filter(
        has_valid_size & F.forall(values, lambda x: F.abs(x) < float("inf"))
    )
    squared_norm = (
        F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x * x) * scale**2
    )
    point = F.when(
        squared_norm < _MAX_SQUARED_LENGTH,
        F.transform(values, lambda x: F.floor(x * scale).cast("int")),
    ).otherwise(
        F.raise_error(f"a vector is too long for exact distances at a scale of {scale}")
    )
    return valid_df.withColumn("point", point).drop(*{vector_col} - {"point"})


def points_to_matrix(points: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert a batch of points to a matrix with one row per point."""
    if (
        points.null_count
        or pc.any(pc.not_equal(pc.list_value_length(points), dimensions)).as_py()
    ):
        raise ValueError(f"every point needs {dimensions} coordinates")
    return (
        pc.list_flatten(points)
        .to_numpy()
        .reshape(len(points), dimensions)
        .astype(np.int64)
    )


def take_ordered_points(points: DataFrame, order_by: Column, count: int) -> np.ndarray:
    """Collect the first ``count`` points sorted by ``order_by``, with nulls last and ties broken by coordinates."""
    rows = (
        points.orderBy(order_by.asc_nulls_last(), "point")
        .select("point")
        .limit(count)
        .collect()
    )
    return np.array([row.point for row in rows], np.int64).reshape(
        len(rows), -1 if rows else 0
    )


def apply_point_udf(
    func: Callable[[np.ndarray], pa.Array], dimensions: int, result_type: str
) -> Column:
    """Apply ``func`` to the ``point`` column as an Arrow UDF, passing each batch as a matrix."""

    def apply_batch(points: pa.Array) -> pa.Array:
        return func(points_to_matrix(points, dimensions))

    # The UDF is deterministic, but marking it nondeterministic stops Spark from re-evaluating it for each result field.
    return F.arrow_udf(apply_batch, result_type).asNondeterministic()("point")


def update_centroids(centroids: np.ndarray, partial_sums: DataFrame) -> np.ndarray:
    """Move each centroid to the mean of its cluster, rounded down. Centroids of empty clusters are unchanged.

    ``partial_sums`` has any number of rows per ``centre``, each with a point count (``members``) and a vector sum
    (``total``). They are aggregated in Spark, so only one row per centroid coordinate is collected to the driver.
    """
    exploded = partial_sums.filter("members > 0").select(
        "centre", "members", F.posexplode("total").alias("axis", "value")
    )
    sums = (
        exploded.groupBy("centre", "axis")
        .agg(F.sum("value"), F.sum("members"))
        .toArrow()
    )
    cluster_ids, axes, totals, counts = (values.to_numpy() for values in sums.columns)
    updated = centroids.copy()
    updated[cluster_ids, axes] = totals // counts
    return updated
