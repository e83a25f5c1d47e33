"""File stream sources and the base class for micro-batch jobs.

Delivery rows can arrive weeks late and must still be counted, so no job here sets a watermark. To avoid unbounded
state, history is kept in stored tables. A batch appends only its own changes to them and reads at most the weeks or
series it affects. Each update records its batch ID, so replaying a batch is idempotent.
"""

import math
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from mediatally.operators.rows import stack
from mediatally.sources.storage import Folder
from mediatally.sources.stored import VersionedTable


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int = 1_000,
) -> DataFrame:
    """Read the Parquet files that arrive in a folder as a stream."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def replay_as_stream(history_df: DataFrame, folder: str, batches: int) -> DataFrame:
    """Write a table to a new folder and stream it back in several micro-batches, to backfill a new job."""
    history_df.write.option(
        "maxRecordsPerFile", math.ceil(history_df.count() / batches)
    ).parquet(folder)
    files = [
        name
        for name in Folder(history_df.sparkSession, folder).list()
        if name.endswith(".parquet")
    ]
    return read_parquet_stream(
        history_df.sparkSession,
        folder,
        history_df.schema,
        math.ceil(len(files) / batches),
    )


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in one folder, and resumes from there on restart."""

    output_mode = "append"
    days_per_part = 7
    """Number of days per partition. If a single day fills whole files, 1 minimizes the data read."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Transform the input streams into the single stream whose micro-batches are passed to ``apply``."""
        return stack(streams)

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch. Must be idempotent, as a batch may be replayed."""

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``5 minutes``, or by default an available-now trigger."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.apply)
        )
        return (
            writer.option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available data, blocking until done."""
        self.start(*streams).awaitTermination()

    def _table(self, name: str, date_col: str | None = None) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.folder}/{name}", date_col, self.days_per_part
        )
