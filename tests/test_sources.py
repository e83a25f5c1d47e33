import datetime as dt
import io
import random
import urllib.error
import uuid
from http.client import HTTPResponse
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from mediatally import FactSpec, Measures
from mediatally.layouts import DIGITS, Field, Sheet
from mediatally.plans.intake import LandedFacts, ingest_workbooks, land_files
from mediatally.schema import SchemaError
from mediatally.sources import workbooks
from mediatally.sources.delimited import read_delimited, write_delimited
from mediatally.sources.downloads import (
    HttpDownloader,
    ReplayDownloader,
    _iter_chunks,
    fetch_url,
)
from mediatally.sources.facts import CsvFacts, DelimitedFacts, WorkbookFacts
from mediatally.sources.folders import list_files
from mediatally.sources.reports import Report
from mediatally.sources.stored import VersionedTable, stage
from tests.plain import make_workbook
from tests.support import assert_same_rows, with_failing_task, collect_rows

SOURCE_FIELDS = [
    Field("Date", "day", "date"),
    Field("Name", "name"),
    Field("Count", "count", "bigint"),
]
FEBRUARY_1 = dt.date(2024, 2, 1)
FACT_SPEC = FactSpec("day", ["name"], Measures(clicks="count"))


def files(spark, **contents):
    return spark.createDataFrame(list(contents.items()), "file string, content binary")


def test_rows_not_matching_date_pattern_are_quarantined(spark, tmp_path):
    for folder, content in [
        ("text", b"day,name,count\n2024-02-01,x,2\n1/2/2024,x,3\n1/2/2024,x,4\n"),
        (
            "sheets",
            make_workbook(
                {
                    "A": [
                        ["Date", "Name", "Count"],
                        ["2024-02-01", "x", 2],
                        ["1/2/2024", "x", 7],
                    ]
                }
            ),
        ),
    ]:
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "file").write_bytes(content)
    for source in (
        DelimitedFacts(f"{tmp_path}/text", "day string, name string, count long"),
        WorkbookFacts(
            f"{tmp_path}/sheets",
            [Field("Date", "day"), *SOURCE_FIELDS[1:]],
            date_pattern="yyyy-MM-dd",
        ),
    ):
        extract = source.extract(spark, FACT_SPEC, FEBRUARY_1)
        assert collect_rows(extract.facts) == [(FEBRUARY_1, "x", 2)]
        quarantined_df = extract.set_aside.select("day", "count", "reason")
        assert collect_rows(quarantined_df) == [
            ("1/2/2024", 7, "not a date in the pattern yyyy-MM-dd")
        ]


def test_large_workbook_is_ingested_atomically(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workbooks, "_ROWS_HELD", 2)
    rows = [["Count"], *([i] for i in range(5))]
    # The workbook with malformed XML after its last row is synthetic test data.
    files_df = files(
        spark,
        sound=make_workbook({"A": rows}),
        broken=make_workbook({"A": [*rows, [b"<c>"]]}),
    )
    (sheet_df,), skipped_df = ingest_workbooks(
        spark, files_df, [Sheet(SOURCE_FIELDS[2:])], str(tmp_path)
    )
    assert_same_rows(sheet_df, [("sound", i + 2, i) for i in range(5)])
    assert collect_rows(skipped_df.select("file")) == [("broken",)]


def test_ingest_workbooks_parses_cells_and_skips_invalid_files(spark, tmp_path):
    rich_text = (
        "<r><rPr><b/></rPr><t> two </t></r><r><t>pieces</t></r><rPh><t>guide</t></rPh>"
    )
    rows = [
        ["Count", "Name", *[None] * 25, "Date", "Name", "Code"],
        [
            7.9,
            b'<c r="B2" t="s"><v>0</v></c>',
            *[None] * 25,
            45323.75,
            "second",
            20240201.0,
        ],
        ["12", 12, *[None] * 25, "2024-02-01", None, "text"],
        [None, ""],
        [None, None, "unwanted"],
        [23800011000001341, b'<c t="str"><f>A1</f><v>NA</v></c>', *[None] * 25, 1e12],
        [1e30, b'<c r="B7" t="e"><v>#N/A</v></c>'],
    ]
    valid_workbook = make_workbook({"Cover": [["x"]], "Data": rows}, [rich_text])
    # The corrupt workbooks are synthetic test data.
    files_df = files(
        spark,
        whole=valid_workbook,
        cut=valid_workbook[:-40],
        bad_xml=make_workbook({"Data": [*rows, [b"<c>"]]}, [rich_text]),
        no_sheet=make_workbook({"Other": rows}),
        no_header=make_workbook({"Data": [["Date", "Name", "Code"], [1]]}),
        nothing=None,
    )
    (sheet_df,), skipped_df = ingest_workbooks(
        spark,
        files_df,
        [Sheet([*SOURCE_FIELDS, Field("Code", "code", DIGITS)], "Data")],
        str(tmp_path),
    )
    assert_same_rows(
        sheet_df,
        [
            ("whole", 2, FEBRUARY_1, " two pieces", 7, "20240201"),
            ("whole", 3, None, None, None, "text"),
            ("whole", 5, None, None, None, None),
            ("whole", 6, None, "NA", 23800011000001341, None),
            ("whole", 7, None, None, None, None),
        ],
    )
    assert {
        file: reason.split(":")[0] for file, reason in collect_rows(skipped_df)
    } == {
        "cut": "not a workbook",
        "bad_xml": "not a workbook",
        "no_sheet": "missing sheet",
        "no_header": "missing headers in Data",
        "nothing": "no readable content",
    }


@pytest.mark.parametrize(
    ("day", "kind", "pattern"),
    [(45323, "date", None), ("1/2/2024", "string", "d/M/yyyy")],
)
def test_extracts_facts_from_workbook_folder(spark, tmp_path, day, kind, pattern):
    for name in ("a", "b"):
        sheet = [["Date", "Name", "Count"], [day, "x", 2], [day, None, 9]]
        (tmp_path / f"{name}.xlsx").write_bytes(
            make_workbook({"First": sheet, "Second": []})
        )
    source = WorkbookFacts(
        str(tmp_path),
        [Field("Date", "day", kind), *SOURCE_FIELDS[1:]],
        date_pattern=pattern,
    )
    extract = source.extract(spark, FACT_SPEC, FEBRUARY_1)
    assert collect_rows(extract.facts) == [(FEBRUARY_1, "x", 4)]


@pytest.mark.parametrize("separator", ["\t", ","])
def test_delimited_text_round_trips(spark, tmp_path, separator):
    rng = random.Random(1)
    tokens = [
        "\t",
        ",",
        '"',
        '""',
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "#",
        "é😀",
        "null",
        "\\N",
        "\N{ZWNBSP}",
        "\0",
        "a",
    ]
    values = (
        [None, ""] * 20
        + tokens
        + ["".join(rng.choices(tokens, k=rng.randint(2, 5))) for _ in range(400)]
    )
    rows = [
        (rng.choice(values), rng.choice([None, 1.5]), *rng.choices(values, k=2))
        for _ in range(3_000)
    ]
    rows += [
        (None, None, None, None),
        ("", None, "", ""),
        ("x" * 100_000, 1e300, None, ""),
    ]
    df = spark.createDataFrame(rows, "a string, number double, b string, c string")
    write_delimited(df, f"{tmp_path}/text", separator)
    assert_same_rows(
        read_delimited(spark, f"{tmp_path}/text", df.schema, separator), rows
    )


def test_landed_files_with_unsafe_names_are_all_listed(spark, tmp_path):
    contents = [
        ("../up.txt", b"1"),
        ("_hidden", b"2"),
        ("_hidden", b"2"),
        (None, b"3"),
        ("bad", None),
        ("void", b""),
    ]
    files_df = spark.createDataFrame(
        [(str(i), *entry) for i, entry in enumerate(contents)],
        ["attachment_id", "file_name", "content"],
    )
    landing = land_files(files_df, str(tmp_path))
    assert_same_rows(
        list_files(spark, landing.folder).contents().select("content"),
        zip([b"1", b"2", b"2", b"3"]),
    )
    assert_same_rows(landing.unusable, [("4", "bad", "not valid base64")])
    extract = LandedFacts(landing, CsvFacts(landing.folder, SOURCE_FIELDS)).extract(
        spark, FACT_SPEC, FEBRUARY_1
    )
    reasons = [
        "not valid base64",
        "empty file",
        *["missing headers: Date, Name, Count"] * 4,
    ]
    assert_same_rows(extract.set_aside.select("reason"), zip(reasons))


def test_downloads_retry_record_failures_and_resume(spark, tmp_path):
    attempts = []

    def flaky_fetch(url):
        attempts.append(url)
        if url == "gone" or attempts.count(url) < 3:
            raise urllib.error.HTTPError(
                url,
                404 if url == "gone" else 503,
                f"attempt {attempts.count(url)}",
                None,
                None,
            )
        return b"first"

    manifest_df = spark.createDataFrame(
        [("busy", "a"), ("gone", "b")], "url string, saved_path string"
    )
    log_df = (
        HttpDownloader(flaky_fetch, pauses=(0, 0))
        .download(manifest_df, str(tmp_path))
        .select("byte_count", "error")
    )
    assert_same_rows(
        log_df, [(5, None), (None, "HTTPError: HTTP Error 404: attempt 1")]
    )
    HttpDownloader(lambda url: b"second").download(manifest_df, str(tmp_path)).collect()
    assert [(tmp_path / name).read_bytes() for name in "ab"] == [b"first", b"second"]
    fetched_df = (
        HttpDownloader(flaky_fetch, pauses=(0,))
        .fetch_all(manifest_df.filter("url = 'busy'"))
        .select("content", "error")
    )
    assert collect_rows(fetched_df) == [(None, "HTTPError: HTTP Error 503: attempt 2")]
    with pytest.raises(ValueError, match="not a web address"):
        fetch_url((tmp_path / "a").as_uri())


def test_streamed_download_leaves_no_partial_file_when_truncated(spark, tmp_path):
    def fake_fetch(content_length):
        # The responses are synthetic and read from memory.
        stream = io.BytesIO(
            f"HTTP/1.1 200 OK\r\nContent-Length: {content_length}\r\n\r\n".encode()
            + bytes(3_000_000)
        )
        response = HTTPResponse(SimpleNamespace(makefile=lambda _: stream))
        response.begin()
        return _iter_chunks(response)

    manifest_df = spark.createDataFrame(
        [("3000000", "whole"), ("3000001", "cut")], "url string, saved_path string"
    )
    log_df = (
        HttpDownloader(fake_fetch, pauses=(0,))
        .download(manifest_df, str(tmp_path))
        .selectExpr("byte_count", "left(error, 14)")
    )
    assert_same_rows(log_df, [(3_000_000, None), (None, "IncompleteRead")])
    assert [path.name for path in tmp_path.rglob("*") if path.is_file()] == ["whole"]


def test_replay_downloader_retries_and_follows_redirects(spark):
    # The URLs and responses are synthetic test data.
    responses_by_url = {
        "file": [(200, None, "QQ=="), (200, None, "Qg==")],
        "busy": [(429, None, "Qg=="), (None, None, None), (200, None, "")],
        "slow": [(503, None, None)] * 30 + [(200, None, "QQ==")],
        "down": [(503, None, None), (None, None, None)],
        "gone": [(404, None, "Qg=="), (200, None, "QQ==")],
        "cut": [(200, None, "QQ")],
        "near": [(500, None, None), (302, "file", "Qg==")],
        "far": [(301, "hop 0", None)],
        "loop": [(307, "loop", None)],
        "into loop": [(308, "loop", None)],
        "astray": [(302, "nowhere", None)],
        "aimless": [(302, None, None)],
    }
    rows = [
        (url, *response)
        for url, responses in responses_by_url.items()
        for response in responses
    ]
    rows += [
        (f"hop {i}", 303, f"hop {i + 1}" if i < 40 else "near", None) for i in range(41)
    ]
    schema = "response_id long, url string, status int, location string, body string"
    downloader = ReplayDownloader(
        spark.createDataFrame([(i, *row) for i, row in enumerate(rows)][::-1], schema)
    )
    fetched_df = downloader.fetch_all(
        spark.createDataFrame(zip([*responses_by_url, "FILE", None]), "url string")
    )
    assert {
        url: content if error is None else error
        for url, content, error in collect_rows(fetched_df)
    } == {
        **{
            "file": b"A",
            "busy": b"",
            "slow": b"A",
            "near": b"A",
            "far": b"A",
            "cut": "bad body",
        },
        **dict.fromkeys(["gone", "aimless"], "bad status"),
        **dict.fromkeys(["loop", "into loop"], "redirect loop"),
        **dict.fromkeys(["down", "astray", "FILE", None], "no answer"),
    }


def days(spark, *rows):
    return spark.createDataFrame(
        [(day and dt.date(2024, 2, day), n) for day, n in rows], "day date, n long"
    )


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    def sum_by_day(df):
        return df.groupBy("day").agg(F.sum("n").alias("n"))

    table = VersionedTable(spark, str(tmp_path), "day")
    table.merge(days(spark, (1, 1), (2, 1), (20, 1), (None, 1)), sum_by_day, batch_id=0)
    unchanged_files = table.read(["2024-02-15"]).inputFiles()
    for _ in range(2):
        table.merge(days(spark, (1, 10), (None, 10)), sum_by_day, batch_id=1)
    assert_same_rows(table.read(), days(spark, (1, 11), (2, 1), (20, 1), (None, 11)))
    assert unchanged_files and set(unchanged_files) < set(table.read().inputFiles())
    assert table.version == 2 and table.read(version=1).agg(F.sum("n")).first()[0] == 4
    assert sorted(path.rpartition("=")[2] for path in table.superseded_folders()) == [
        "2024-02-01",
        "undated",
    ]
    with pytest.raises(SchemaError):
        table.append(days(spark, (1, 1)).withColumn("extra", F.lit(1)))
    with pytest.raises(SchemaError, match="parts of 7 days"):
        VersionedTable(spark, str(tmp_path), "day", days_per_part=1).merge(
            days(spark, (2, 1)), sum_by_day
        )


def test_append_compacts_small_files(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "day")
    table.folders_per_merge = 2
    snapshots = []
    for i in range(10):
        table.append(days(spark, (1, i)))
        snapshots.append(set(table.read().inputFiles()))
    assert_same_rows(table.read(), days(spark, *((1, i) for i in range(10))))
    assert [len(snapshot) for snapshot in snapshots] == [1, 2, 1, 2, 3, 2, 1, 2, 3, 2]
    assert (
        snapshots[6] < snapshots[9]
    ), "merging new folders must leave the old, large one alone"


def test_failed_staging_write_is_not_visible_to_readers(spark, tmp_path):
    def build_failing_df():
        return with_failing_task(spark.range(100))

    with pytest.raises(Exception, match="stopped midway"):
        stage(spark, str(tmp_path), build_failing_df)
    assert stage(spark, str(tmp_path), lambda: spark.range(3)).count() == 3
    with pytest.raises(Exception, match="stopped midway"):
        stage(spark, str(tmp_path), build_failing_df, refresh=True)
    assert stage(spark, str(tmp_path), pytest.fail).count() == 3
    assert (
        stage(spark, str(tmp_path), lambda: spark.range(0), refresh=True).count() == 0
    )


def test_uncommitted_report_is_not_opened_or_overwritten(spark, tmp_path):
    run_time = dt.datetime(2024, 2, 1)
    uncommitted_report = Report.start(
        spark, str(tmp_path), "daily", run_time
    ).write_all({"numbers": spark.range(1)})
    with pytest.raises(FileNotFoundError):
        Report.open(spark, uncommitted_report.path)
    with pytest.raises(ValueError, match="cannot name"):
        uncommitted_report.write("../outside", spark.range(1))
    assert (
        Report.start(spark, str(tmp_path), "daily", run_time).path
        == f"{tmp_path}/daily_20240201_000000_2"
    )
