"""Write binary payloads as individual files, publishing them only if the whole write job succeeds.

Spark has no such sink, so this is a Python data source. Each task attempt stages its payloads and writes a manifest
entry for each. Job commit accepts the manifests of the attempts Spark selected; job abort deletes all staged files.
Executors move the accepted files into place only after the commit, so no single machine ever handles every file.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import chain, count

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from mediatally.batches import expand_rows
from mediatally.schema import column, quote_names
from mediatally.session import activated, materialize
from mediatally.sources.file_store import STAGING_DIR, FileStore, new_staging_name
from mediatally.sources.storage import escape_glob

_ACCEPTED_MARKER = "accepted"
_UNSAFE_PATH_PATTERN = r"[\\\x00]|(^|/)\.{0,2}(/|\z)"


@dataclass(frozen=True)
class StagedFiles:
    """Files that a job has written to the staging area but that are not yet visible to readers."""

    store: FileStore
    job: str

    def write(self, content: bytes) -> str:
        """Stage a payload from the task that produced it and return its staging path for the ``_draft`` column."""
        with self.store.open_draft(
            staging_path := f"{self.job}/{new_staging_name()}"
        ) as stream:
            stream.write(content)
        return staging_path

    def publish(self, manifest_df: DataFrame, path: str = "saved_path") -> DataFrame:
        """Move each ``_draft`` in a persisted manifest to its final path and add the file's size and checksum."""
        store = self.store

        def publish_file(
            staging_path: str | None, relative_path: str
        ) -> Iterator[tuple]:
            if staging_path is None:
                yield None, None
            else:
                store.publish(staging_path, relative_path)
                yield store.describe(relative_path)

        keep_cols = manifest_df.drop("_draft").columns
        stats_schema = "byte_count bigint, content_sha256 string"
        return materialize(
            expand_rows(
                manifest_df, keep_cols, ["_draft", path], publish_file, stats_schema
            )
        )


@contextmanager
def drafting(spark: SparkSession, folder: str) -> Iterator[StagedFiles]:
    """Yield a staging area under ``folder`` and delete any unpublished files on exit."""
    staging = StagedFiles(FileStore.at(spark, folder), new_staging_name())
    try:
        yield staging
    finally:
        staging.store.discard(staging.job)


def save_files(
    files: DataFrame, folder: str, path: str = "saved_path", content: str = "content"
) -> DataFrame:
    """Write each row's content to its relative path and return the rows with file stats in place of the content.

    ``byte_count`` and ``content_sha256`` are read back from the saved file and are null for rows without content.
    Nothing is published unless every file was computed and written; a path that escapes the folder fails the job. An
    interruption during publishing leaves only complete files, and a rerun overwrites them.
    """
    is_safe = column(content).isNull() | ~column(path).rlike(_UNSAFE_PATH_PATTERN)
    path_error = F.raise_error(
        F.format_string("'%s' is not a path inside the output folder", column(path))
    )
    validated_df = files.withColumn(
        path, F.when(is_safe, column(path)).otherwise(path_error)
    )
    spark = files.sparkSession
    metadata_cols = [name for name in files.columns if name != content]
    # Rename columns by position, because not every name survives a round trip through Arrow and Parquet.
    positional_df = validated_df.select(*quote_names([*metadata_cols, content])).toDF(
        *(f"c{i}" for i in range(len(metadata_cols))), "content"
    )
    reader = spark.read.schema(
        positional_df.drop("content").withColumn("draft", F.lit("")).schema
    )
    with drafting(spark, folder) as staging, activated(spark):
        spark.dataSource.register(_StagingSink)
        positional_df.write.format(_StagingSink.name()).mode("append").save(
            url=staging.store.uri, job=staging.job
        )
        manifest_df = reader.parquet(
            f"{escape_glob(folder)}/{STAGING_DIR}/{staging.job}/{_ACCEPTED_MARKER}"
        )
        return staging.publish(manifest_df.toDF(*metadata_cols, "_draft"), path)


def load_files(files: DataFrame, folder: str, path: str = "saved_path") -> DataFrame:
    """Add a ``content`` column read from each row's relative path, without listing the folder."""
    store = FileStore.at(files.sparkSession, folder)
    return expand_rows(
        files,
        files.columns,
        [path],
        lambda rel_path: [(store.read(rel_path),)],
        "content binary",
        rows_per_batch=8,
    )


class _StagingSink(DataSource):
    """Sink that stages each row's binary ``content`` as a file. Requires the ``url`` and ``job`` options."""

    @classmethod
    def name(cls) -> str:
        return "mediatally_drafts"

    def writer(self, schema: StructType, overwrite: bool) -> "_DraftWriter":
        return _DraftWriter(FileStore(self.options["url"]), self.options["job"])


@dataclass
class _TaskCommitMessage(WriterCommitMessage):
    """The staging folder name of a task attempt, or ``None`` if the attempt had no rows."""

    attempt: str | None


@dataclass
class _DraftWriter(DataSourceArrowWriter):
    store: FileStore
    job: str

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _TaskCommitMessage:
        attempt = new_staging_name()
        staging_paths = (f"{self.job}/{attempt}/{i}" for i in count())
        manifest_batches = (
            self._write_batch(batch, staging_paths) for batch in iterator
        )
        try:
            if (first_batch := next(manifest_batches, None)) is None:
                return _TaskCommitMessage(None)
            with self.store.open_draft(f"{self.job}/{attempt}/receipts") as stream:
                with pq.ParquetWriter(stream, first_batch.schema) as manifest_writer:
                    for batch in chain([first_batch], manifest_batches):
                        manifest_writer.write_batch(batch)
        except BaseException:
            self.store.discard(f"{self.job}/{attempt}")
            raise
        return _TaskCommitMessage(attempt)

    def commit(self, messages: list[_TaskCommitMessage]) -> None:
        for attempt in filter(None, (message.attempt for message in messages)):
            self.store.publish(
                f"{self.job}/{attempt}/receipts",
                f"{STAGING_DIR}/{self.job}/{_ACCEPTED_MARKER}/{attempt}.parquet",
            )
        self.store.open_draft(f"{self.job}/{_ACCEPTED_MARKER}/_SUCCESS").close()

    def abort(self, messages: list[_TaskCommitMessage | None]) -> None:
        self.store.discard(self.job)

    def _write_batch(
        self, batch: pa.RecordBatch, staging_paths: Iterator[str]
    ) -> pa.RecordBatch:
        batch_paths = [
            next(staging_paths) if content.is_valid else None
            for content in batch["content"]
        ]
        for staging_path, content in zip(batch_paths, batch["content"]):
            if staging_path:
                with self.store.open_draft(staging_path) as stream:
                    stream.write(content.as_buffer())
        return batch.append_column(
            "draft", pa.array(batch_paths, pa.string())
        ).drop_columns("content")
