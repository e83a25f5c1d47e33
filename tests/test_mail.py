"""All mailboxes, addresses and messages in this module are synthetic test data."""

import base64
import datetime as dt

import pytest

from mediatally.layouts import BUDGET_SHEET
from mediatally.operators import mail
from mediatally.operators.mail import MessageSearch
from mediatally.plans.mailbox import MailExport
from mediatally.sources.stored import VersionedTable
from tests.plain import make_workbook
from tests.support import assert_same_rows, collect_rows, fail_before_commit

MESSAGE_SCHEMA = """message_id string, folder_id string, received_time string, has_attachments boolean, subject string,
    sender struct<email_address: struct<address: string>>, body struct<content: string>"""


def message(
    name,
    folder="inbox",
    time="2024-01-10T00:00:00Z",
    attached=True,
    subject="Weekly REPORT",
):
    return name, folder, time, attached, subject, None, None


@pytest.fixture(scope="module")
def folders(spark):
    rows = [
        ("inbox", "a@example.com", None, "Inbox", None),
        ("emptied", "a@example.com", "inbox", "Archive", 0),
        ("deep", "a@example.com", "emptied", "Deep", 1),
        ("archive2", "a@example.com", None, "Archive", 0),
        ("archive1", "a@example.com", None, "Archive", 0),
        ("nested", "a@example.com", "archive1", "Inbox", 1),
        ("loop", "a@example.com", "loop", "Inbox", 0),
        ("other", "b@example.com", None, "Inbox", 5),
    ]
    return spark.createDataFrame(
        rows, ["folder_id", "mailbox", "parent_id", "display_name", "total_item_count"]
    ).cache()


@pytest.fixture(scope="module")
def messages(spark):
    rows = [
        *[message("twice")] * 2,
        *(
            message(f"in {folder}", folder)
            for folder in ("emptied", "deep", "nested", "other", "unknown")
        ),
        message("later that day", time="2024-01-10T09:00:00Z"),
        message("unreadable", time="yesterday"),
        message("bare", attached=False),
        message("untitled", subject=None),
    ]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA).cache()


REPORT_SEARCH = MessageSearch(
    has_attachments=True,
    subject=["report", "WEEK"],
    received_to=dt.datetime(2024, 1, 10),
)


@pytest.mark.parametrize(
    ("search", "found"),
    [
        (REPORT_SEARCH, ["twice", "in deep", "in other"]),
        (MessageSearch(has_attachments=False), ["bare"]),
        (MessageSearch(folder_id="emptied"), ["in deep"]),
        (
            MessageSearch(folder=None, newest=4),
            ["later that day", "bare", "in deep", "in nested", "in other"],
        ),
    ],
)
def test_search_returns_matching_messages(folders, messages, search, found):
    assert_same_rows(
        mail.search_messages(messages, folders, search).select("message_id"),
        [(name,) for name in found],
    )


def test_move_is_atomic_lossless_and_idempotent(folders, messages, tmp_path):
    export = MailExport(folders, messages, str(tmp_path))
    with fail_before_commit(2), pytest.raises(InterruptedError):
        export.move(REPORT_SEARCH, "Archive")
    assert_same_rows(export.messages, messages)

    export.move(REPORT_SEARCH, "Archive")
    moved_ids = {"twice", "in deep"}
    expected = [
        (name, "archive1" if name in moved_ids else folder, *rest)
        for name, folder, *rest in set(collect_rows(messages))
    ]
    assert_same_rows(export.messages, expected)
    assert export.move(REPORT_SEARCH, "Archive").isEmpty()


def test_delete_removes_all_duplicates_and_is_idempotent(folders, messages, tmp_path):
    export = MailExport(folders, messages, str(tmp_path))
    deleted_ids = {row[0] for row in collect_rows(export.delete(REPORT_SEARCH))}
    assert deleted_ids == {"twice", "in deep", "in other"}
    assert_same_rows(
        export.messages,
        [row for row in collect_rows(messages) if row[0] not in deleted_ids],
    )
    assert export.delete(REPORT_SEARCH).isEmpty()


def test_unreadable_latest_workbook_is_recorded_without_fallback_to_older_mail(
    spark, folders, messages, tmp_path
):
    workbook = base64.b64encode(make_workbook({"First": [["Budget"], [5]]})).decode()
    content_by_message = {
        "later that day": "QQ==",
        "twice": workbook,
        "in other": workbook,
    }
    attachments_df = spark.createDataFrame(
        [
            (f"file of {name}", name, "budget.xlsx", content)
            for name, content in content_by_message.items()
        ],
        ["attachment_id", "message_id", "file_name", "content_bytes"],
    )
    budget_df = MailExport(folders, messages, str(tmp_path)).read_workbooks(
        attachments_df, MessageSearch(newest=1), BUDGET_SHEET
    )
    assert collect_rows(budget_df.select("message_id", "budget", "week")) == [
        ("in other", 5.0, None)
    ]
    assert (
        VersionedTable(spark, f"{tmp_path}/unreadable").read().first().message_id
        == "later that day"
    )
    assert len(list((tmp_path / "files").rglob("*budget.xlsx"))) == 2


def test_pagination_sorts_unparseable_timestamps_last(messages):
    pages_df = (
        mail.paginate_messages(messages, page_size=2)
        .filter("folder_id = 'inbox'")
        .drop("folder_id", "received_at")
    )
    expected_order = ["later that day", "bare", "twice", "untitled", "unreadable"]
    assert_same_rows(
        pages_df,
        [(name, i + 1, i // 2 + 1, i < 4) for i, name in enumerate(expected_order)],
    )


def test_folder_audit(folders, messages):
    audit = {
        row[0]: row[2:] for row in collect_rows(mail.audit_folders(folders, messages))
    }
    assert audit["inbox"] == ("rooted", 5, True, 7)
    assert audit["archive1"] == ("rooted", 0, False, 1)
    assert audit["loop"] == ("cyclic", 0, False, None)
