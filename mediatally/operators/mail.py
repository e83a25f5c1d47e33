"""Search, paginate and audit exported mailboxes.

Exports contain duplicate messages where pages overlap, so rows are deduplicated by ``message_id``.
"""

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mediatally.functions.dates import parse_utc_timestamp, utc_literal
from mediatally.functions.files import decode_base64
from mediatally.functions.text import contains_all
from mediatally.operators.joins import splittable
from mediatally.operators.ranking import number_rows, top_n_per_group
from mediatally.operators.records import flatten_structs
from mediatally.operators.trees import ROOTED, resolve_hierarchy, subtree_totals
from mediatally.schema import select_fields, quote_names

_COLUMN_ALIASES = {
    "sender_email_address_address": "sender_address",
    "sender_email_address_name": "sender_name",
}


@dataclass(frozen=True)
class MessageSearch:
    """Message search criteria. A field must contain all its keywords, ignoring case; both time bounds are inclusive."""

    folder: str | None = "Inbox"
    """The top-level folder to search, including its descendants; ``None`` searches all top-level folders."""
    folder_id: str | None = None
    """The ID of a folder at any depth to search instead of ``folder``."""
    has_attachments: bool | None = None
    sender: Sequence[str] = ()
    subject: Sequence[str] = ()
    body: Sequence[str] = ()
    received_from: dt.datetime | None = None
    received_to: dt.datetime | None = None
    newest: int | None = None
    """The number of most recent matches to keep per mailbox; ``None`` keeps all."""
    fields: Sequence[str] = ("sender_address", "subject")
    """Fields to return besides the IDs and timestamp, by flattened name (e.g. ``body_content``). Empty selects all."""

    def starts_at(self) -> Column:
        """Return the predicate that selects the root folders of the search."""
        if self.folder_id is not None:
            return F.col("folder_id") == self.folder_id
        is_top_level = F.col("parent_id").isNull()
        return (
            is_top_level
            if self.folder is None
            else is_top_level & (F.col("display_name") == self.folder)
        )

    def matches_content(self) -> Column:
        """Return the predicate on the attachment flag and keywords. Fields that are not searched are not read."""
        attachment_filter = (
            F.lit(True)
            if self.has_attachments is None
            else F.col("has_attachments") == self.has_attachments
        )
        return (
            attachment_filter
            & contains_all(
                F.col("sender.email_address.address"), self.sender, ignore_case=True
            )
            & contains_all("subject", self.subject, ignore_case=True)
            & contains_all(F.col("body.content"), self.body, ignore_case=True)
        )

    def matches_time(self, received_at: Column) -> Column:
        """Return the time range predicate. Messages with a missing or unparseable timestamp never match."""
        earliest = self.received_from or dt.datetime.min
        latest = self.received_to or dt.datetime.max
        return received_at.between(utc_literal(earliest), utc_literal(latest))


def list_folder_descendants(
    folders: DataFrame, root_condition: Column | None = None
) -> DataFrame:
    """Return the root folders (default: all top-level ones) and their descendants, except those known to be empty."""
    parent_id = F.col("parent_id")
    is_root = (
        parent_id.isNull()
        if root_condition is None
        else root_condition.eqNullSafe(True)
    )
    nodes = folders.filter(is_root | parent_id.isNotNull()).select(
        "folder_id",
        "mailbox",
        F.when(~is_root, parent_id).alias("parent_id"),
        "display_name",
        "total_item_count",
    )
    reachable = resolve_hierarchy(nodes, "folder_id", "parent_id").filter(
        F.col("status") == ROOTED
    )
    non_empty = reachable.filter("NOT total_item_count <=> 0")
    return non_empty.select(
        "folder_id", "mailbox", "root_id", "display_name", "depth", "total_item_count"
    )


def search_messages(
    messages: DataFrame, folders: DataFrame, search: MessageSearch
) -> DataFrame:
    """Return matching messages with their ``mailbox``. If ``search.newest`` is set, add ``position``, newest first."""
    flattened = flatten_structs(
        messages.filter(search.matches_content())
    ).withColumnsRenamed(_COLUMN_ALIASES)
    flattened = flattened.withColumn(
        "received_at", parse_utc_timestamp("received_time")
    )
    projected = select_fields(
        flattened,
        ["message_id", "folder_id", "received_at"],
        search.fields,
        "a message",
    )
    matches = projected.filter(
        search.matches_time(F.col("received_at"))
    ).dropDuplicates(["message_id"])
    search_folders = list_folder_descendants(folders, search.starts_at()).select(
        "folder_id", "mailbox"
    )
    results = matches.join(search_folders, "folder_id").select(
        "message_id", "mailbox", *quote_names(projected.columns[1:])
    )
    return (
        results
        if search.newest is None
        else top_n_per_group(results, ["mailbox"], _newest_first_order(), search.newest)
    )


def plan_moves(
    messages: DataFrame, folders: DataFrame, search: MessageSearch, destination: str
) -> DataFrame:
    """Return each match's ``previous_folder_id`` and the ``folder_id`` of its mailbox's top-level destination folder.

    If several folders have that name, the smallest ID is used. Matches in mailboxes with no such folder are not moved.
    """
    destination_folders = folders.filter(
        F.col("parent_id").isNull() & (F.col("display_name") == destination)
    )
    targets = destination_folders.groupBy("mailbox").agg(
        F.min("folder_id").alias("folder_id")
    )
    matches = search_messages(messages, folders, search).withColumnRenamed(
        "folder_id", "previous_folder_id"
    )
    return matches.join(splittable(targets), "mailbox").filter(
        "folder_id != previous_folder_id"
    )


def apply_moves(messages: DataFrame, moves: DataFrame) -> DataFrame:
    """Deduplicate messages and update ``folder_id`` for those with a move from ``plan_moves``."""
    targets = moves.selectExpr("message_id", "folder_id AS _target")
    joined = messages.dropDuplicates(["message_id"]).join(targets, "message_id", "left")
    return joined.withColumn("folder_id", F.coalesce("_target", "folder_id")).select(
        *messages.columns
    )


def decode_attachments(attachments: DataFrame) -> DataFrame:
    """Return each attachment's IDs, file name and decoded ``content``, which is null for invalid base64."""
    content = decode_base64("content_bytes").alias("content")
    return attachments.select("attachment_id", "message_id", "file_name", content)


def filter_attachments(
    matches: DataFrame, attachments: DataFrame, name_keywords: Sequence[str]
) -> DataFrame:
    """Return the matched messages' decoded attachments whose file name contains every keyword (case-sensitive)."""
    decoded = decode_attachments(
        attachments.filter(contains_all("file_name", name_keywords))
    )
    joined = decoded.join(
        splittable(matches.select("message_id", "mailbox")), "message_id"
    )
    return joined.select(
        "attachment_id", "message_id", "mailbox", "file_name", "content"
    )


def paginate_messages(messages: DataFrame, page_size: int = 100) -> DataFrame:
    """Number each folder's messages, newest first, and assign them to deterministic pages."""
    projected = messages.select(
        "message_id",
        "folder_id",
        parse_utc_timestamp("received_time").alias("received_at"),
    )
    numbered = number_rows(
        projected.dropDuplicates(["message_id"]),
        ["folder_id"],
        _newest_first_order(),
        size_name="_size",
    )
    page = F.expr(f"(position - 1) DIV {page_size:d} + 1")
    return numbered.withColumns(
        {"page_number": page, "has_next_page": page * page_size < F.col("_size")}
    ).drop("_size")


def audit_folders(folders: DataFrame, messages: DataFrame) -> DataFrame:
    """Report each folder's reachability, actual own and subtree message counts, and whether its stored count is stale."""
    counts = messages.groupBy("folder_id").agg(
        F.count_distinct("message_id").alias("message_count")
    )
    nodes = folders.select("folder_id", "mailbox", "parent_id", "total_item_count")
    nodes_with_counts = nodes.join(counts, "folder_id", "left").fillna(
        {"message_count": 0}
    )
    hierarchy = resolve_hierarchy(nodes_with_counts, "folder_id", "parent_id")
    rooted = hierarchy.filter(F.col("status") == ROOTED)
    subtree_counts = subtree_totals(
        rooted, "folder_id", "parent_id", "message_count", "subtree_messages"
    )
    return hierarchy.join(subtree_counts, "folder_id", "left").selectExpr(
        "folder_id",
        "mailbox",
        "status",
        "message_count",
        "NOT total_item_count <=> message_count AS count_is_stale",
        "subtree_messages",
    )


def _newest_first_order() -> list[Column]:
    return [F.desc_nulls_last("received_at"), F.asc("message_id")]
