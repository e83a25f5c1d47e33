"""Check each job's secondary output tables against hand-computed expected rows. All input is synthetic."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mediatally import FactSpec, Measures
from mediatally.operators.mail import MessageSearch, search_messages
from mediatally.plans import drive
from mediatally.plans.exploration import explore
from mediatally.plans.qa import QaProfile, run_qa
from mediatally.schema import SchemaError
from mediatally.sources import xlsx
from mediatally.sources.facts import TableFacts
from mediatally.sources.reports import Report
from tests.support import assert_same_rows, collect_rows
from tests.test_records_and_pages import item, responses


def reopen_report(report):
    return Report.open(report.spark, report.path)


def january(day):
    return dt.date(2024, 1, day)


def test_exploration_outputs(spark, tmp_path):
    rows = [("a", 1, 2), ("a", 2, 1), ("b", 3, 3), ("a", 4, None)]
    df = spark.createDataFrame(rows, "kind string, x long, y long")
    report = reopen_report(
        explore(df, ["x", "y"], ["kind"], str(tmp_path), preview_rows=3)
    )
    assert len(
        preview := set(collect_rows(report.read("preview")))
    ) == 3 and preview < set(rows)
    assert [row[:3] for row in sorted(collect_rows(report.read("class_counts")))] == [
        ("kind", "a", 3),
        ("kind", "b", 1),
    ]
    expected_correlations = [
        ("x", "x", 4, 1.0),
        ("x", "y", 3, 0.5),
        ("y", "x", 3, 0.5),
        ("y", "y", 3, 1.0),
    ]
    assert_same_rows(report.read("correlations"), expected_correlations)


def test_drive_listing_and_inventory_outputs(spark, tmp_path):
    api_responses = responses(
        spark,
        [
            {"value": [item("root"), item("a", "root"), item("f", "a", file=True)]},
            "<html>",
        ],
    )
    listing_report, inventory_report = (
        reopen_report(job(api_responses, str(tmp_path)))
        for job in (drive.list_drive_items, drive.take_inventory)
    )
    assert collect_rows(
        listing_report.read("files").select("item_id", "parent_id")
    ) == [("f", "a")]
    assert_same_rows(
        listing_report.read("folders").select("item_id", "parent_id"),
        [("root", None), ("a", "root")],
    )
    assert collect_rows(
        inventory_report.read("inventory").select("item_id", "folder_path")
    ) == [("f", "A")]
    for report in (listing_report, inventory_report):
        assert collect_rows(report.read("set_aside").select("payload", "reason")) == [
            ("<html>", "not JSON")
        ]


@pytest.mark.parametrize(
    ("options", "name"),
    [
        ({}, "F_T0930"),
        ({"stamp": False}, "F"),
        ({"name": "plan.xlsx"}, "plan_T0930.xlsx"),
    ],
)
def test_link_manifest_outputs(spark, tmp_path, options, name):
    shares = {
        "u!YQ": item("f", file=True) | {"lastModifiedDateTime": "T09:30"},
        "u!Yg": item("folder"),
    }
    links_df = spark.createDataFrame(
        zip(["a", "a", "b", "expired", None]), "source_url string"
    )
    report = reopen_report(
        drive.write_link_manifest(
            links_df, responses(spark, [], shares), str(tmp_path), **options
        )
    )
    assert collect_rows(
        report.read("manifest").select("source_url", "stamped_name")
    ) == [("a", name)]
    assert_same_rows(report.read("unresolved"), [("b", "folder"), ("expired", None)])


def test_flatten_responses_outputs(spark, tmp_path):
    records = [
        {"id": "a", "n": {"x": 1}},
        {"id": "b"},
        {"id": "c", "p": {"q": 1}, "p_q": 2},
    ]
    api_responses = responses(spark, [{"value": records}, "{"])
    report = reopen_report(drive.flatten_responses(api_responses, str(tmp_path)))
    assert report.read("wide").columns == ["response_id", "record_index", "id", "n_x"]
    assert_same_rows(report.read("wide"), [(0, 0, "a", "1"), (0, 1, "b", None)])
    assert_same_rows(
        report.read("set_aside"),
        [(0, 2, "clashing field names"), (1, None, "not JSON")],
    )


def test_link_catalog_with_all_fields(spark, tmp_path):
    schema = "folder_id string, mailbox string, parent_id string, display_name string, total_item_count long"
    folders_df = spark.createDataFrame([("in", "box", None, "Inbox", 1)], schema)
    messages_df = folders_df.selectExpr(
        "'m' AS message_id",
        "folder_id",
        "'2024-01-01T00:00:00Z' AS received_time",
        "'Plans' AS subject",
        "struct(struct('Ann' AS name, 'ann@example.org' AS address) AS email_address) AS sender",
        "struct('see links' AS content) AS body",
    )
    links = [
        ("1", "m", "d/?id=a&cid=here"),
        ("2", "m", "d/?id=alias&cid=here"),
        ("3", "m", "old"),
        ("4", "x", "x"),
    ]
    attachments_df = spark.createDataFrame(
        links, "attachment_id string, message_id string, source_url string"
    )
    entries = [
        item("a"),
        item("loop", "a", points_to="a"),
        item("alias", "a", file=True, points_to="unlisted"),
    ]
    api_responses = responses(
        spark,
        [
            {
                "value": [
                    *entries,
                    item("f", "a", file=True) | {"createdDateTime": "once"},
                ]
            }
        ],
    )

    matches = search_messages(messages_df, folders_df, MessageSearch(fields=[]))
    report = reopen_report(
        drive.catalogue_links(
            matches, attachments_df, api_responses, "d/", str(tmp_path)
        )
    )
    columns = [
        "attachment_id",
        "file_id",
        "created",
        "parent_id",
        "sender_name",
        "body_content",
    ]
    catalog_df = report.read("catalog").select(*columns)
    expected_files = [
        ("1", "f", "once", "a"),
        ("1", "unlisted", None, None),
        ("2", "unlisted", None, None),
    ]
    assert_same_rows(
        catalog_df, [(*file, "Ann", "see links") for file in expected_files]
    )
    assert collect_rows(
        report.read("unresolved").select("attachment_id", "source_url")
    ) == [("3", "old")]
    with pytest.raises(SchemaError, match="colour"):
        search_messages(messages_df, folders_df, MessageSearch(fields=["colour"]))


def test_qa_run_end_to_end(spark, tmp_path):
    # Feed "a" has 11 days of 10 impressions, then one of 22. Feed "b" stops after one day with clicks > impressions.
    rows = [(january(day), "a", 22 if day == 12 else 10, 0) for day in range(1, 13)] + [
        (january(2), "b", 1, 5)
    ]
    spark.createDataFrame(rows[::-1], ["day", "feed", "seen", "clicks"]).write.parquet(
        f"{tmp_path}/facts"
    )
    profile = QaProfile(
        name="daily",
        source=TableFacts(f"{tmp_path}/facts"),
        facts=FactSpec("day", ["feed"], Measures(impressions="seen", clicks="clicks")),
        freshness_by=["feed"],
        levels={"Feed": ["feed"]},
        bucket_days=[1],
        frequencies_of=["feed"],
        compare_days=[1],
        export_extract="inside",
        sort_extract=True,
        spreadsheets=["xlsx", "csv"],
    )
    report = reopen_report(run_qa(spark, profile, january(13), str(tmp_path)))

    def read_table(name, *columns):
        return report.read(name).select(*columns)

    assert_same_rows(report.read("raw"), rows)
    assert_same_rows(
        read_table("freshness", "feed", "vs_last_week_end", "vs_max_date"),
        [("a", "updated", "updated"), ("b", "* missing 4 days", "* missing 10 days")],
    )
    outliers_df = read_table(
        "outliers", "recent", "max_date", "value_name", "mean", "std", "z_score"
    )
    assert_same_rows(
        outliers_df, [("!", january(12), "seen", 11.0, 12**0.5, 11 / 12**0.5)]
    )
    score_counts_df = report.read("scores_Feed").groupBy("value_name", "mean").count()
    assert_same_rows(
        score_counts_df, [("seen", 11.0, 12), ("clicks", 0.0, 12), ("ctr", 0.0, 12)]
    )
    assert collect_rows(
        read_table("invalid_rows", "max_date", "feed", "validation")
    ) == [(january(2), "b", "CLICKS>IMPRESSIONS")]
    assert_same_rows(
        read_table("frequencies", "variable_value", "row_count", "position"),
        [("b", 1, 1), ("a", 12, 2)],
    )
    changes_df = read_table(
        "changes", "feed", "value_name", "value", "value_comparison", "value_pct"
    )
    assert_same_rows(changes_df, [("a", "seen", 22.0, 10.0, 1.2)])

    lines = [
        line
        for path in sorted(tmp_path.glob("daily*/csv/raw/*.csv"))
        for line in path.read_text().split()[1:]
    ]
    assert lines == [",".join(map(str, row)) for row in rows]
    with next(tmp_path.glob("daily*/xlsx/*.xlsx")).open("rb") as stream:
        assert set(xlsx.Workbook(stream).sheets) == set(report.origins)
