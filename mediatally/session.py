"""Spark session defaults and helpers for storing intermediate results in a shared directory."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from mediatally.schema import column, quote_names

T = TypeVar("T")

BROADCAST_BYTES = 64 << 20
# Tasks with at most this many rows are not worth splitting.
_TARGET_ROWS_PER_TASK = 100_000

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site for every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("mediatally").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="mediatally-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to the shared directory as Parquet and read it back.

    This truncates the lineage, survives executor loss, enables column and partition pruning for each reader, and gives
    the optimizer accurate size statistics for choosing join strategies.
    """
    path = new_scratch_path(rows.sparkSession, "step")
    rows.write.parquet(path, partitionBy=list(partition_by))
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return (
        materialized_df.select(*quote_names(rows.columns))
        if partition_by
        else materialized_df
    )


def as_parquet_scan(rows: DataFrame) -> DataFrame:
    """Return the DataFrame as a plain Parquet scan, materializing it unless it already is one."""
    plan = rows._jdf.queryExecution().analyzed()
    is_scan = (
        plan.nodeName() == "LogicalRelation" and plan.relation().toString() == "parquet"
    )
    return rows if is_scan else materialize(rows)


def materialize_all(*tables: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        tables[0].sparkSession, [partial(materialize, df) for df in tables]
    )


def materialize_counting(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and, in the same pass, count the rows matching ``condition`` (all rows by default)."""
    return materialize_with_sum(
        rows, F.lit(1) if condition is None else condition.cast("int")
    )


def materialize_with_sum(rows: DataFrame, value_expr: Column) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and sum an integer expression in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, F.sum(value_expr).alias("total"))
    )
    return materialized_df, observation.get["total"] or 0


def lookup_side(rows: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Materialize a flat lookup table, adding a broadcast hint if its estimated size is at most ``max_bytes``."""
    materialized_df, estimated_bytes = materialize_with_sum(
        rows, estimate_row_bytes(rows)
    )
    return (
        F.broadcast(materialized_df)
        if estimated_bytes <= max_bytes
        else materialized_df
    )


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate the bytes that each row of a flat DataFrame occupies in an in-memory hash table."""
    variable_length_cols = [
        column(name) for name, dtype in rows.dtypes if dtype in ("string", "binary")
    ]
    return sum(
        (F.zeroifnull(F.octet_length(col)) for col in variable_length_cols),
        F.lit(32 + 8 * len(rows.columns)).cast("long"),
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory. Unlike ``materialize``, this preserves partitioning and order."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


class AppendOnlyStore:
    """Accumulates a loop's output in the shared directory without rewriting rows from earlier iterations."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folders: list[str] = []
        self._schema = None

    def add(self, rows: DataFrame, condition: Column) -> tuple[DataFrame, int]:
        """Append one iteration's rows. Return the materialized rows and the number matching ``condition``."""
        path = new_scratch_path(self._spark, "pass")
        observation = Observation()
        rows.observe(observation, F.count_if(condition).alias("n")).write.parquet(path)
        self._folders.append(path)
        self._schema = rows.schema
        return self._spark.read.schema(self._schema).parquet(path), observation.get["n"]

    def read(self) -> DataFrame:
        """Read all rows appended so far."""
        return self._spark.read.schema(self._schema).parquet(*self._folders)


def input_bytes(rows: DataFrame) -> int:
    """Return the total stored size of the DataFrame's source tables, excluding those of unknown size."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = [
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    ]
    return sum(
        size for size in sizes if size < rows.sparkSession._jconf.defaultSizeInBytes()
    )


def num_tasks_for_bytes(spark: SparkSession, size: float) -> int:
    """One task per ``spark.sql.files.maxPartitionBytes`` of work, and at least one per core."""
    return max(
        math.ceil(size / spark._jconf.filesMaxPartitionBytes()),
        spark.sparkContext.defaultParallelism,
    )


def num_tasks_for_rows(spark: SparkSession, rows: int) -> int:
    """Return a task count that meets the target rows per task, rounded up to a multiple of the core count."""
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores * max(math.ceil(rows / _TARGET_ROWS_PER_TASK / num_cores), 1)


def repartition_by_size(
    rows: DataFrame, *keys: str, size: float | None = None
) -> DataFrame:
    """Repartition by ``keys`` before an operation that is expensive per row or that multiplies the row count.

    The partition count is derived from ``size`` in bytes, which defaults to the input size. It is set explicitly
    because adaptive query execution (AQE) would size partitions by shuffle bytes alone.
    """
    return rows.repartition(
        num_tasks_for_bytes(
            rows.sparkSession, input_bytes(rows) if size is None else size
        ),
        *keys,
    )


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan to increase parallelism, unless it is already large enough to use every core."""
    spark, size = rows.sparkSession, input_bytes(rows)
    return (
        rows
        if num_tasks_for_bytes(spark, size) > spark.sparkContext.defaultParallelism
        else repartition_by_size(rows, *keys, size=size)
    )


def repartition_for_aggregations(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` so that aggregations whose grouping columns include them share a single shuffle.

    This gives up map-side partial aggregation, so the keys are scanned for skew first. If a partition would be skewed,
    the DataFrame is returned unchanged and each aggregation shuffles its own partial results.

    Each task holds an uncompressed copy of its rows per aggregation, so the partition count is based on the row count.
    AQE would use the compressed size, which is much smaller.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_counts_df = rows.groupBy(
        F.pmod(F.hash(*quote_names(keys)), F.lit(num_partitions))
    ).count()
    max_partition_rows, total_rows = partition_counts_df.agg(
        F.zeroifnull(F.max("count")), F.zeroifnull(F.sum("count"))
    ).first()
    if max_partition_rows > max(3 * total_rows / num_partitions, _TARGET_ROWS_PER_TASK):
        return rows
    return rows.repartition(
        num_tasks_for_rows(rows.sparkSession, total_rows), *quote_names(keys)
    )


@contextmanager
def activated(spark: SparkSession) -> Iterator[None]:
    """Temporarily set this thread's active session. Spark resolves Python data sources only in the active session."""
    jvm_session_cls = spark._jvm.org.apache.spark.sql.SparkSession
    previous_session = jvm_session_cls.getActiveSession()
    jvm_session_cls.setActiveSession(spark._jsparkSession)
    try:
        yield
    finally:
        jvm_session_cls.setActiveSession(
            previous_session.get() if previous_session.isDefined() else None
        )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
