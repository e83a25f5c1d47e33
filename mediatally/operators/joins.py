"""Null-safe joins and joins on skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediatally.schema import quote, quote_names
from mediatally.session import BROADCAST_BYTES, materialize_with_sum, estimate_row_bytes

ROWS_PER_CELL = 10_000
# Beyond this limit, extra cells replicate more rows without improving task balance.
_MAX_CELLS_PER_TASK = 32
_KEY_BUCKETS = 1 << 20


def splittable(rows: DataFrame) -> DataFrame:
    """Hide a DataFrame's output partitioning from the planner so that the next stage reshuffles it.

    Adaptive query execution (AQE) splits a skewed join key only if both sides come directly from a shuffle, which is
    not the case after an aggregation on that key, and only if no downstream operator relies on the join's partitioning.
    """
    # Coalescing to more partitions than exist leaves the data unchanged and only resets the partitioning metadata.
    return rows.coalesce(2**24)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Each key column appears once, taken from whichever side is present."""
    key_aliases = {key: f"_twin_{index}" for index, key in enumerate(keys)}
    condition = F.expr(
        " AND ".join(f"{quote(key)} <=> {alias}" for key, alias in key_aliases.items())
    )
    joined = left.join(right.withColumnsRenamed(key_aliases), condition, how)
    if how in ("full", "right"):
        joined = joined.withColumns(
            {key: F.coalesce(quote(key), alias) for key, alias in key_aliases.items()}
        )
    return joined.drop(*key_aliases.values())


def prefilter_by_key_hash(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep rows that share a hash bucket with a row of ``keys``, whose columns they must have with the same types.

    This retains every match and drops most other rows before a join shuffles them. Only bucket IDs are broadcast,
    at most ``_KEY_BUCKETS`` of them. If the keys occupy every bucket, no rows are filtered out.
    """
    bucket = F.pmod(F.xxhash64(*quote_names(keys.columns)), F.lit(_KEY_BUCKETS))
    key_buckets = keys.select(bucket.alias("_bucket")).distinct()
    return rows.join(F.broadcast(key_buckets), bucket == key_buckets["_bucket"], "semi")


def full_outer_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_cell: int = ROWS_PER_CELL,
) -> DataFrame:
    """Run ``join_many_to_many`` as a full outer join, keeping unmatched rows from both sides."""
    return join_many_to_many(left, right, keys, "full", rows_per_cell)


def join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_cell: int = ROWS_PER_CELL,
) -> DataFrame:
    """Run a null-safe inner or outer join, salting every key that produces more than ``rows_per_cell`` output rows.

    AQE cannot detect a small input that produces a huge output, nor can it split a full outer join. Instead, the rows
    of a skewed key are salted into slices on both sides, and each pair of slices (a cell) is joined independently.
    Both inputs are read several times, so they should be materialized.
    """
    spark = left.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    skewed_keys = _find_skewed_keys(
        left, right, keys, rows_per_cell, num_partitions * _MAX_CELLS_PER_TASK
    )
    skewed_keys, skewed_keys_bytes = materialize_with_sum(
        skewed_keys, estimate_row_bytes(skewed_keys)
    )
    if not skewed_keys_bytes:
        return join_null_safe(left, right, keys, how)
    if skewed_keys_bytes <= BROADCAST_BYTES:
        skewed_keys = F.broadcast(skewed_keys)

    # An explicit partition count stops AQE from coalescing cells with few input rows but many output rows.
    salted_keys = [*keys, "_left_slice", "_right_slice"]
    left_salted = _salt_rows(left, skewed_keys, keys, "left", "right").repartition(
        num_partitions, *quote_names(salted_keys)
    )
    right_salted = _salt_rows(right, skewed_keys, keys, "right", "left").repartition(
        num_partitions, *quote_names(salted_keys)
    )
    joined = join_null_safe(left_salted, right_salted, salted_keys, how)
    # Drop rows that only appear unmatched because all their matches were assigned to other slices.
    is_matched = (
        F.col("_left_has_partners").isNotNull()
        & F.col("_right_has_partners").isNotNull()
    )
    joined = joined.filter(
        is_matched | ~F.coalesce("_left_has_partners", "_right_has_partners")
    )
    return joined.drop(
        "_left_slice", "_right_slice", "_left_has_partners", "_right_has_partners"
    )


def _find_skewed_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_cell: int,
    max_cells: int,
) -> DataFrame:
    """Return the keys that need salting, each with the slice counts that minimize row replication."""
    key_columns = quote_names(keys)
    tagged_keys = left.selectExpr(*key_columns, "true AS _is_left").union(
        right.selectExpr(*key_columns, "false")
    )
    key_counts = tagged_keys.groupBy(*key_columns).agg(
        F.expr("double(greatest(count_if(_is_left), 1)) AS _left_rows"),
        F.expr("double(greatest(count_if(NOT _is_left), 1)) AS _right_rows"),
        F.expr("any(_is_left) AND any(NOT _is_left) AS _has_partners"),
    )
    return (
        key_counts.withColumn(
            "_cells", F.ceil(F.col("_left_rows") * F.col("_right_rows") / rows_per_cell)
        )
        .filter("_cells > 1")
        .withColumn("_cells", F.least("_cells", F.lit(max_cells)))
        .withColumn(
            "_left_slices",
            F.expr("least(_cells, ceil(sqrt(_cells * _left_rows / _right_rows)))"),
        )
        .selectExpr(
            *key_columns,
            "_has_partners",
            "_left_slices",
            "ceil(_cells / _left_slices) AS _right_slices",
        )
    )


def _salt_rows(
    rows: DataFrame, skewed_keys: DataFrame, keys: Sequence[str], side: str, other: str
) -> DataFrame:
    """Assign each row with a skewed key to one slice on its side, and replicate it for every slice on the other."""
    columns = quote_names(rows.columns)
    # Salting by row position also spreads exact duplicates. Sorting first keeps it deterministic across task retries.
    skewed_rows = join_null_safe(rows, skewed_keys, keys).sortWithinPartitions(
        F.xxhash64(*columns)
    )
    salted = skewed_rows.withColumn(
        "_turn", F.monotonically_increasing_id()
    ).selectExpr(
        *columns,
        f"_has_partners AS _{side}_has_partners",
        f"pmod(xxhash64(_turn), _{side}_slices) AS _{side}_slice",
        f"explode(sequence(0L, _{other}_slices - 1)) AS _{other}_slice",
    )
    return salted.union(
        join_null_safe(rows, skewed_keys, keys, "left_anti").selectExpr(
            *columns, "false", "0L", "0L"
        )
    )
