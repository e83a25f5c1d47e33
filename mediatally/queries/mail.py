"""Search queries and jobs on the exported mailboxes."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediatally.layouts import BUDGET_SHEET
from mediatally.operators import mail
from mediatally.operators.mail import MessageSearch
from mediatally.operators.naming import deduplicate_names_by_number
from mediatally.plans.mailbox import MailExport, export_flat
from mediatally.session import new_scratch_path
from mediatally.sources.tables import read_table

_LATEST_BUDGET_MAIL_SEARCH = MessageSearch(
    has_attachments=True, subject=["budget overview"], newest=1
)


def search_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 latest delivery reports per mailbox received from 2024-12-01 to 2025-01-20."""
    search = MessageSearch(
        has_attachments=True,
        sender=["reports@"],
        subject=["delivery", "report"],
        body=["attached"],
        received_from=dt.datetime(2024, 12, 1),
        received_to=dt.datetime(2025, 1, 20),
        newest=20,
    )
    matched_df = _load_mail_export(spark, folder).search(search)
    return matched_df.select(
        "mailbox",
        "position",
        "message_id",
        "folder_id",
        "received_at",
        "sender_address",
        "subject",
    )


def save_matching_attachments(spark: SparkSession, folder: str) -> DataFrame:
    """Save the CSV attachments received from report senders since 2024-11-01 and return the saved files."""
    search = MessageSearch(
        has_attachments=True,
        sender=["reports@"],
        received_from=dt.datetime(2024, 11, 1),
    )
    attachments_df = read_table(spark, folder, "mail_attachments")
    return (
        _load_mail_export(spark, folder)
        .save_attachments(attachments_df, search, [".csv"])
        .saved
    )


def latest_budget_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows of the workbooks attached to each mailbox's latest budget message."""
    attachments_df = read_table(spark, folder, "mail_attachments")
    budget_df = _load_mail_export(spark, folder).read_workbooks(
        attachments_df, _LATEST_BUDGET_MAIL_SEARCH, BUDGET_SHEET
    )
    budget_cols = [field.name for field in BUDGET_SHEET.layout]
    return budget_df.select(
        "mailbox", "message_id", "attachment_id", "row_number", *budget_cols
    )


def move_matching_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive delivery reports received up to 2025-01-01 and return all messages with their old and new folders."""
    export = _load_mail_export(spark, folder)
    moves_df = export.move(
        MessageSearch(
            subject=["delivery", "report"], received_to=dt.datetime(2025, 1, 1)
        ),
        "Archive",
    )
    return export.messages.join(
        moves_df.select("message_id", "previous_folder_id"), "message_id", "left"
    ).selectExpr(
        "message_id",
        "folder_id",
        "coalesce(previous_folder_id, folder_id) AS previous_folder_id",
        "previous_folder_id IS NOT NULL AS moved",
        "received_time",
        "subject",
    )


def delete_matching_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Delete old newsletters and return the deleted messages."""
    search = MessageSearch(
        sender=["newsletter@"],
        body=["unsubscribe"],
        received_to=dt.datetime(2025, 1, 20),
    )
    return _load_mail_export(spark, folder).delete(search)


def archive_newest_budget_mail(spark: SparkSession, folder: str) -> DataFrame:
    """Archive only the three latest budget messages per mailbox and return the moved messages."""
    moves_df = _load_mail_export(spark, folder).move(
        MessageSearch(subject=["budget"], newest=3), "Archive"
    )
    return moves_df.select("message_id", "mailbox", "previous_folder_id", "folder_id")


def delete_reports_without_files(spark: SparkSession, folder: str) -> DataFrame:
    """Delete delivery reports without attachments from every folder tree and return the remaining messages."""
    export = _load_mail_export(spark, folder)
    export.delete(
        MessageSearch(
            folder=None, has_attachments=False, subject=["delivery", "report"]
        )
    )
    return export.messages.select("message_id", "folder_id", "received_time", "subject")


def extract_attachments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the decoded size and SHA-256 of the workbooks in each mailbox's latest budget message, without saving them."""
    matched_df = _load_mail_export(spark, folder).search(_LATEST_BUDGET_MAIL_SEARCH)
    workbooks_df = mail.filter_attachments(
        matched_df, read_table(spark, folder, "mail_attachments"), ["budget", ".xlsx"]
    )
    digest_exprs = {
        "byte_count": F.octet_length("content").cast("bigint"),
        "content_sha256": F.sha2("content", 256),
    }
    return workbooks_df.withColumns(digest_exprs).drop("content")


def folder_descendants(spark: SparkSession, folder: str) -> DataFrame:
    """Return all folders reachable from a root folder, excluding those known to be empty."""
    return mail.list_folder_descendants(read_table(spark, folder, "mail_folders"))


def mail_folder_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return each folder's reachability status and actual message counts."""
    return mail.audit_folders(
        read_table(spark, folder, "mail_folders"),
        read_table(spark, folder, "mail_messages"),
    )


def page_folder_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Paginate each folder's messages, newest first, with a page size of 100."""
    return mail.paginate_messages(
        read_table(spark, folder, "mail_messages"), page_size=100
    )


def assign_file_names(spark: SparkSession, folder: str) -> DataFrame:
    """Assign a sanitized, unique output file name to each attachment that has content."""
    attachments_df = read_table(spark, folder, "mail_attachments").filter(
        "content_bytes IS NOT NULL"
    )
    return deduplicate_names_by_number(attachments_df, "attachment_id", "file_name")


def export_messages_delimited(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the messages, write them as TSV and read them back."""
    return export_flat(
        read_table(spark, folder, "mail_messages"),
        new_scratch_path(spark, "messages_tsv"),
    )


def _load_mail_export(spark: SparkSession, folder: str) -> MailExport:
    folders_df = read_table(spark, folder, "mail_folders")
    messages_df = read_table(spark, folder, "mail_messages")
    return MailExport(folders_df, messages_df, new_scratch_path(spark, "mail"))
