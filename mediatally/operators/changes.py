"""Change data capture by diffing two snapshots of a table.

Most rows of a large table do not change, so rows are hash-bucketed by key and each snapshot is first reduced to one
digest per bucket using map-side aggregation. Only rows in buckets whose digests differ are shuffled and compared.
Each snapshot is scanned twice, so pass materialised tables.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from mediatally.operators.joins import join_null_safe
from mediatally.schema import column, quote_names
from mediatally.session import lookup_side

DEFAULT_NUM_BUCKETS = 1 << 16


def bucket_digests(
    rows: DataFrame, keys: Sequence[str], buckets: int = DEFAULT_NUM_BUCKETS
) -> DataFrame:
    """Compute an order-independent ``digest`` (row count and two hash sums) for each non-empty ``bucket``."""
    hash_inputs = []
    for field in rows.schema:
        # Spark's hash functions skip nulls, so encode null positions to keep (1, null) and (null, 1) from colliding.
        value = column(field.name)
        is_atomic = isinstance(field.dataType, AtomicType)
        hash_inputs += [
            value,
            value.isNull() if is_atomic else F.to_json(F.array(value)),
        ]
    hashes = [
        F.xxhash64(F.lit(seed), *hash_inputs).cast("decimal(20,0)") for seed in (1, 2)
    ]
    digest = F.struct(
        F.count("*").alias("rows"),
        F.sum(hashes[0]).alias("first"),
        F.sum(hashes[1]).alias("second"),
    )
    return rows.groupBy(_bucket(keys, buckets).alias("bucket")).agg(
        digest.alias("digest")
    )


def filter_changed_buckets(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    buckets: int = DEFAULT_NUM_BUCKETS,
    earlier_digests: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Filter both snapshots to the buckets whose digests differ. Precomputed ``earlier_digests`` save one scan."""
    new_df = new_df.select(*quote_names(old_df.columns))
    if new_df.dtypes != old_df.dtypes:
        # Coerce both snapshots to a common schema, since equal values of different types hash differently.
        old_df, new_df, earlier_digests = (
            old_df.union(new_df.limit(0)),
            old_df.limit(0).union(new_df),
            None,
        )
    old_digests_df = (
        bucket_digests(old_df, keys, buckets)
        if earlier_digests is None
        else earlier_digests
    )
    grouped_digests = old_digests_df.union(
        bucket_digests(new_df, keys, buckets)
    ).groupBy(F.col("bucket").alias("_changed"))
    changed_df = grouped_digests.agg(
        F.expr("count(*) = 1 OR min(digest) != max(digest) AS differs")
    ).filter("differs")
    changed_df = lookup_side(changed_df.select("_changed"))
    join_condition = _bucket(keys, buckets) == F.col("_changed")
    return old_df.join(changed_df, join_condition, "semi"), new_df.join(
        changed_df, join_condition, "semi"
    )


def diff_by_key(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    buckets: int = DEFAULT_NUM_BUCKETS,
    earlier_digests: DataFrame | None = None,
) -> DataFrame:
    """Return the rows to ``DELETE`` and ``INSERT`` between two snapshots with unique keys.

    An updated row produces one of each, both with ``is_update`` set. Comparisons are null-safe.
    """
    old_df, new_df = filter_changed_buckets(
        old_df, new_df, keys, buckets, earlier_digests
    )
    value_struct = F.struct(*quote_names(old_df.drop(*keys).columns))
    old_values_df = old_df.select(*quote_names(keys), value_struct.alias("_old"))
    new_values_df = new_df.select(*quote_names(keys), value_struct.alias("_new"))
    return (
        join_null_safe(old_values_df, new_values_df, keys, "full")
        .filter("NOT _old <=> _new")
        .selectExpr(
            "stack(2, 'DELETE', _old, 'INSERT', _new) AS (action, _row)",
            "_old IS NOT NULL AND _new IS NOT NULL AS is_update",
            *quote_names(keys),
        )
        .filter("_row IS NOT NULL")
        .select("action", "is_update", *quote_names(keys), "_row.*")
    )


def diff_rows(
    old_df: DataFrame, new_df: DataFrame, buckets: int = DEFAULT_NUM_BUCKETS
) -> DataFrame:
    """Diff snapshots without a key, returning each distinct row to ``DELETE`` or ``INSERT`` and its ``copies`` count."""
    old_df, new_df = filter_changed_buckets(old_df, new_df, old_df.columns, buckets)
    quoted_cols = quote_names(old_df.columns)
    signed_df = old_df.selectExpr(*quoted_cols, "-1 AS _sign").union(
        new_df.selectExpr(*quoted_cols, "1")
    )
    net_changes_df = (
        signed_df.groupBy(*quoted_cols)
        .agg(F.sum("_sign").alias("_net"))
        .filter("_net != 0")
    )
    return net_changes_df.selectExpr(
        "IF(_net > 0, 'INSERT', 'DELETE') AS action",
        *quoted_cols,
        "abs(_net) AS copies",
    )


def _bucket(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*quote_names(keys)), F.lit(buckets))
