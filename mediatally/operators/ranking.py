"""Skew-resistant row numbers, running totals and top-N rows per group.

A window partitioned by group sends the whole group to one task. These operators range-partition by group and sort order
instead, so a large group spans many partitions and the cross-partition window sees one row per partition and group.
"""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from mediatally.operators.joins import join_null_safe, splittable
from mediatally.schema import column, quote_names
from mediatally.session import as_parquet_scan, checkpoint

Order = Sequence[Column | str]

_MAX_TOP_N_BUCKETS = 256


def list_order_key(value: Column | str, ordered_values: Sequence[str]) -> Column:
    """Return a sort key that orders by position in ``ordered_values``. Unlisted values sort last."""
    return F.nullif(
        F.array_position(F.lit(list(ordered_values)), column(value)), F.lit(0)
    ).asc_nulls_last()


def number_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    output_col: str = "position",
    size_name: str | None = None,
) -> DataFrame:
    """Number the rows of each group from 1, and optionally add the group's size.

    ``order_by`` should break all ties. Without group columns, the whole table is numbered and returned in that order.
    """
    sort_keys = [*quote_names(group_cols), *map(column, order_by)]
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    partitioned = checkpoint(
        sorted_df.withColumns(
            {"_slice": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    partition_stats = partitioned.groupBy("_slice", *quote_names(group_cols)).agg(
        F.min("_row").alias("_first"), F.count("*").alias("_weight")
    )
    offsets = partition_stats.select(
        "_slice",
        *quote_names(group_cols),
        (_slice_offset(group_cols) + 1 - F.col("_first")).alias(output_col),
        *(
            [F.sum("_weight").over(_group_window(group_cols)).alias(size_name)]
            if size_name
            else []
        ),
    )
    # Without group columns there is only one offset per partition, so the offsets are safe to broadcast.
    joined = join_null_safe(
        partitioned,
        offsets if group_cols else F.broadcast(offsets),
        ["_slice", *group_cols],
    )
    return joined.withColumn(output_col, column(output_col) + F.col("_row")).drop(
        "_slice", "_row"
    )


def count_rows_per_file(parquet_df: DataFrame) -> dict[str, int]:
    """Count the rows in each file of a Parquet scan, omitting empty files. No data columns are read."""
    files = parquet_df.select(
        parquet_df.metadataColumn("_metadata")["file_path"].alias("path")
    )
    return dict(files.groupBy("path").count().collect())


def add_file_row_numbers(
    df: DataFrame,
    output_col: str = "position",
    row_counts: Mapping[str, int] | None = None,
) -> DataFrame:
    """Number rows from 1 by Parquet file and row index, without sorting or shuffling them.

    If the result of ``count_rows_per_file`` is already available, pass it as ``row_counts`` to save a scan.
    """
    parquet_df = as_parquet_scan(df)
    row_counts = count_rows_per_file(parquet_df) if row_counts is None else row_counts
    metadata = parquet_df.metadataColumn("_metadata")
    indexed = parquet_df.select(
        "*", metadata["file_path"].alias("_slice"), metadata["row_index"].alias("_row")
    )
    schema = pa.schema({"_slice": pa.string(), "_weight": pa.int64()})
    row_counts_df = df.sparkSession.createDataFrame(
        pa.table([list(row_counts), list(row_counts.values())], schema=schema)
    )
    offsets = F.broadcast(
        row_counts_df.select("_slice", (_slice_offset([]) + 1).alias("_first"))
    )
    return indexed.join(offsets, "_slice").select(
        *quote_names(df.columns), F.expr("_first + _row").alias(output_col)
    )


def add_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    weight_col: str,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of a non-null weight column within each group, including the current row."""
    order_by = [column(key) for key in order_by]
    partitioned = checkpoint(
        df.repartitionByRange(*quote_names(group_cols), *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partition_keys = ["_slice", *group_cols]
    subtotals = partitioned.groupBy(*quote_names(partition_keys)).agg(
        F.sum(column(weight_col)).alias("_weight")
    )
    # Only a partition's first group can start in an earlier partition, so at most one row per partition is broadcast.
    offsets = subtotals.select(
        *quote_names(partition_keys), _slice_offset(group_cols).alias("_carried")
    ).filter("_carried != 0")
    local_total = F.sum(column(weight_col)).over(
        _group_window(partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = join_null_safe(partitioned, F.broadcast(offsets), partition_keys, "left")
    return joined.withColumn(
        output_col, local_total + F.coalesce("_carried", F.lit(0))
    ).drop("_slice", "_carried")


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    n: int,
    output_col: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1. ``order_by`` should break all ties.

    Each input partition emits only its local top rows. Partitions are assigned to buckets, and only the top rows of
    each bucket reach the group's final ranking, so the load per task does not grow with the group size.
    """
    order_by = [column(key) for key in order_by]

    def keep_top_n(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
        return candidates.withColumn(
            output_col, F.row_number().over(_group_window(keys).orderBy(*order_by))
        ).filter(column(output_col) <= n)

    bucketed = splittable(df).withColumn(
        "_heat", F.spark_partition_id() % _MAX_TOP_N_BUCKETS
    )
    return keep_top_n(
        keep_top_n(bucketed, [*group_cols, "_heat"]).drop("_heat"), group_cols
    )


def _group_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*quote_names(keys))


def _slice_offset(group_cols: Sequence[str]) -> Column:
    return F.sum("_weight").over(_group_window(group_cols).orderBy("_slice")) - F.col(
        "_weight"
    )
