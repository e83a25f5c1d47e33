"""Streaming ingestion that saves each attachment once both it and its message have arrived."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediatally.functions.files import storage_path
from mediatally.functions.text import contains_all
from mediatally.operators.mail import MessageSearch, decode_attachments
from mediatally.operators.rows import split_rows, stack
from mediatally.session import repartition_by_size, materialize
from mediatally.sources.blobs import load_files, save_files
from mediatally.sources.stored import HashPartitionedTable
from mediatally.streaming.runner import StreamJob
from mediatally.streaming.tables import RetractableSet

_MESSAGE_COLUMNS = ("message_id", "wanted", "received_time", "subject")
_FILE_COLUMNS = ("message_id", "attachment_id", "file_name", "content")


class AttachmentIngestion(StreamJob):
    """Joins a message stream with an attachment stream and records each written file in ``saved``.

    Either side can be arbitrarily late, so a stream-stream join would keep every payload in state forever. Instead, an
    attachment stays in ``waiting`` only until its message arrives, whether or not that message matches the search. Its
    payload is staged to a file once, and the table holds only its IDs and name. The search's flag and keyword filters
    apply; its folder and time filters do not.

    The match result of every message is stored in ``messages``, hash-partitioned by ID into ``history_parts``
    partitions. Only attachments that arrive without their message are looked up there, with partition pruning. Set
    ``history_parts`` to several times the typical number of such attachments per batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        search: MessageSearch,
        name_keywords: Sequence[str],
        history_parts: int = 32,
    ) -> None:
        super().__init__(spark, folder)
        self.messages = HashPartitionedTable(
            spark, f"{folder}/messages", "message_id", history_parts
        )
        self.waiting = RetractableSet(self._table("waiting"))
        self.saved = self._table("saved")
        self._search = search
        self._name_keywords = name_keywords

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Union each message's match result with the decodable attachments whose names contain the keywords."""
        messages_df, attachments_df = streams
        is_match = self._search.matches_content().eqNullSafe(True)
        detail_cols = (
            F.when(is_match, F.col(name)).alias(name)
            for name in ("received_time", "subject")
        )
        files_df = decode_attachments(
            attachments_df.filter(contains_all("file_name", self._name_keywords))
        )
        match_results_df = messages_df.select(
            "message_id", is_match.alias("wanted"), *detail_cols
        )
        return stack([match_results_df, files_df.filter("content IS NOT NULL")])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Record the messages, save the matched attachments, and only then remove them from ``waiting``."""
        messages_df, files_df = split_rows(batch_df, F.col("wanted").isNotNull())
        messages_df = materialize(messages_df.select(*_MESSAGE_COLUMNS).distinct())
        self.messages.append(messages_df, batch_id)

        files_df, message_ids_df = files_df.select(*_FILE_COLUMNS), messages_df.select(
            "message_id"
        )
        path_col = storage_path("attachment_id", "file_name").alias("saved_path")
        resolved_df = files_df.drop("content").limit(0)
        if self.waiting.changes.exists():
            resolved_df = materialize(self.waiting.read(keys=message_ids_df))
        missing_ids_df = materialize(
            files_df.select("message_id")
            .distinct()
            .join(message_ids_df, "message_id", "anti")
        )
        history_df = self.messages.read(self.messages.parts_of(missing_ids_df)).join(
            missing_ids_df, "message_id", "semi"
        )
        match_results_df = messages_df.union(materialize(history_df.distinct()))

        matched_df = match_results_df.filter("wanted")
        staging_dir = f"{self.folder}/parked"
        incoming_df, staged_df = (
            repartition_by_size(
                df.join(matched_df, "message_id"), "attachment_id"
            ).select("*", path_col)
            for df in (files_df, resolved_df)
        )
        ready_df = incoming_df.unionByName(load_files(staged_df, staging_dir)).select(
            "attachment_id",
            "message_id",
            "received_time",
            "subject",
            "file_name",
            "content",
            "saved_path",
        )
        self.saved.append(save_files(ready_df, f"{self.folder}/files"), batch_id)

        pending_df = repartition_by_size(
            files_df.join(match_results_df, "message_id", "anti"), "attachment_id"
        ).select("*", path_col)
        self.waiting.revise(
            message_ids_df,
            save_files(pending_df, staging_dir).select(*resolved_df.columns),
            batch_id,
        )
