"""Pairwise correlation of columns, using the rows where both columns are non-null.

Built-in aggregates update every pair row by row. With a dozen columns, that is too wide for code generation and many
times slower than one matrix product per batch. Instead, each task computes the moments of all pairs with NumPy, and
Spark merges these small partial aggregates.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediatally.schema import quote_names

# Per pair: the row count, both means, and the centred sums of squares and cross products.
_MOMENTS = ("n", "mean_x", "mean_y", "xx", "yy", "xy")
# A ratio of centred to raw sum of squares below this threshold indicates catastrophic cancellation.
_CANCELLATION_TOLERANCE = 1e-6


def correlation_matrix(
    df: DataFrame, columns: Sequence[str], decimals: int = 2
) -> DataFrame:
    """Return Pearson ``correlation`` (null if either column is constant) and ``pair_count`` for every ordered pair."""
    numeric_df = df.selectExpr(
        *(
            f"double({name}) AS c{index}"
            for index, name in enumerate(quote_names(columns))
        )
    )
    partial_moments_df = numeric_df.mapInArrow(
        _compute_partition_moments,
        ", ".join(["pair bigint", *(f"{name} double" for name in _MOMENTS)]),
    )
    # Shift the partition means by their minimum so that the variance of a constant column stays exactly 0.
    shifted_df = partial_moments_df.selectExpr(
        "*",
        *(f"mean_{v} - min(mean_{v}) OVER (PARTITION BY pair) AS {v}" for v in "xy"),
    )
    merged_df = shifted_df.groupBy("pair").agg(
        F.expr("bigint(sum(n)) AS pair_count"),
        *(
            F.expr(
                f"sum({a}{b}) + sum(n * {a} * {b}) - sum(n * {a}) * sum(n * {b}) / sum(n) AS {a}{b}"
            )
            for a, b in ("xx", "yy", "xy")
        ),
    )
    col_names = F.lit(list(columns))
    num_cols = len(columns)
    all_pairs_df = df.sparkSession.range(num_cols**2, numPartitions=1).toDF("pair")
    return all_pairs_df.join(merged_df, "pair", "left").select(
        col_names[F.expr(f"int(pair DIV {num_cols})")].alias("column_x"),
        col_names[F.expr(f"int(pair % {num_cols})")].alias("column_y"),
        F.expr("coalesce(pair_count, 0) AS pair_count"),
        F.expr(
            f"bround(try_divide(xy, sqrt(xx) * sqrt(yy)), {decimals:d}) AS correlation"
        ),
    )


def _compute_partition_moments(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Accumulate moments across batches using the pairwise update of Chan, Golub and LeVeque.

    Entry ``[i, j]`` of each matrix describes column i over the rows where column j is also non-null.
    """
    n = mean = sum_squares = cross_products = np.zeros(1)
    for batch in filter(len, batches):
        values = np.column_stack(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        batch_n, batch_mean, batch_sum_squares, batch_cross_products = (
            _compute_batch_moments(values)
        )
        delta = batch_mean - mean
        batch_weight = batch_n / (n + batch_n).clip(min=1)
        sum_squares = sum_squares + batch_sum_squares + delta * delta * n * batch_weight
        cross_products = (
            cross_products + batch_cross_products + delta * delta.T * n * batch_weight
        )
        mean, n = mean + delta * batch_weight, n + batch_n
    nonempty_pairs = np.flatnonzero(n)
    matrices = (n, mean, mean.T, sum_squares, sum_squares.T, cross_products)
    yield pa.record_batch(
        [nonempty_pairs, *(matrix.ravel()[nonempty_pairs] for matrix in matrices)],
        ["pair", *_MOMENTS],
    )


def _compute_batch_moments(values: np.ndarray) -> np.ndarray:
    """Compute pairwise counts, means, sums of squares and cross products for one batch.

    Uses four masked matrix products, whose cost is independent of the null pattern.
    """
    is_finite = np.isfinite(values)
    shifts = np.nan_to_num(
        values[is_finite.argmax(axis=0), np.arange(values.shape[1])], posinf=0, neginf=0
    )
    shifted = np.where(is_finite, values - shifts, 0)
    mask = is_finite.astype(float)
    n = mask.T @ mask
    sums = shifted.T @ mask
    raw_sum_squares = (shifted**2).T @ mask
    shifted_means = sums / n.clip(min=1)
    sum_squares = raw_sum_squares - sums * shifted_means
    moments = np.stack(
        [
            n,
            shifts[:, None] + shifted_means,
            sum_squares,
            shifted.T @ shifted - sums * shifted_means.T,
        ]
    )
    # Recompute near-constant pairs with a shift taken from their own rows, so constants keep exactly zero variance.
    for pair in (
        np.argwhere(sum_squares < _CANCELLATION_TOLERANCE * raw_sum_squares)
        if not is_finite.all()
        else []
    ):
        pair_moments = _compute_batch_moments(
            values[:, pair][is_finite[:, pair].all(axis=1)]
        )
        moments[:, pair, pair[::-1]] = pair_moments[:, [0, 1], [1, 0]]
    return moments
