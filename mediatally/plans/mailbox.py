"""Mailbox export jobs: save attachments, read attached workbooks, and move or delete messages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from mediatally.functions.files import FOLDER_DIGITS
from mediatally.layouts import Sheet
from mediatally.operators.mail import (
    MessageSearch,
    apply_moves,
    filter_attachments,
    plan_moves,
    search_messages,
)
from mediatally.operators.records import flatten_structs
from mediatally.plans.intake import LandingZone, ingest_workbooks, land_files
from mediatally.session import repartition_by_size, materialize, run_concurrently
from mediatally.sources.delimited import read_delimited, write_delimited
from mediatally.sources.stored import VersionedTable, store


class MailExport:
    """Exported mail folders and messages. The export is immutable; edits are saved as snapshots in the output folder."""

    def __init__(
        self,
        folders: DataFrame,
        messages: DataFrame,
        output_folder: str,
        folder_digits: int = FOLDER_DIGITS,
    ) -> None:
        self._spark = folders.sparkSession
        self._folders = folders
        self._exported = messages
        self._output = output_folder
        self._folder_digits = folder_digits
        self._snapshots = VersionedTable(self._spark, f"{output_folder}/messages")

    @property
    def messages(self) -> DataFrame:
        """The latest complete snapshot, or the original export if there have been no edits."""
        return self._snapshots.read() if self._snapshots.exists() else self._exported

    def search(self, search: MessageSearch) -> DataFrame:
        """Return the messages that match the search criteria."""
        return search_messages(self.messages, self._folders, search)

    def move(self, search: MessageSearch, destination: str) -> DataFrame:
        """Move matching messages to their mailbox's top-level destination folder and return the ``moved`` table."""
        moves_df = store(
            plan_moves(self.messages, self._folders, search, destination),
            f"{self._output}/moved",
        )
        self._snapshots.replace(apply_moves(self.messages, moves_df))
        return moves_df

    def delete(self, search: MessageSearch) -> DataFrame:
        """Write a new snapshot excluding all copies of the matching messages and return the ``removed`` table."""
        removed_df = store(self.search(search), f"{self._output}/removed")
        self._snapshots.replace(
            self.messages.join(removed_df.select("message_id"), "message_id", "anti")
        )
        return removed_df

    def save_attachments(
        self,
        attachments: DataFrame,
        search: MessageSearch,
        name_keywords: Sequence[str],
    ) -> LandingZone:
        """Save each attachment of the matching messages as a separate file if its name contains all the keywords."""
        files = filter_attachments(self.search(search), attachments, name_keywords)
        return land_files(
            repartition_by_size(files, "attachment_id"),
            self._output,
            self._folder_digits,
        )

    def read_workbooks(
        self, attachments: DataFrame, search: MessageSearch, sheet: Sheet
    ) -> DataFrame:
        """Save the matching messages' workbooks and read one sheet from each, listing failures in ``unreadable``."""
        workbooks = filter_attachments(self.search(search), attachments, [".xlsx"])
        materialized_df = materialize(repartition_by_size(workbooks, "attachment_id"))

        def read_sheet() -> DataFrame:
            (sheet_df,), skipped_df = ingest_workbooks(
                self._spark, materialized_df, [sheet], self._output, refresh=True
            )
            store(skipped_df, f"{self._output}/unreadable")
            return sheet_df

        return run_concurrently(
            self._spark,
            [
                read_sheet,
                lambda: land_files(materialized_df, self._output, self._folder_digits),
            ],
        )[0]


def export_flat(df: DataFrame, path: str, separator: str = "\t") -> DataFrame:
    """Flatten nested records, write them as delimited text with arrays as JSON, and read the result back."""
    flat_df = flatten_structs(df, lists_as_json=True)
    write_delimited(flat_df, path, separator)
    return read_delimited(df.sparkSession, path, flat_df.schema, separator)
