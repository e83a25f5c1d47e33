"""Tests for spreadsheet exports and the drive mirror. All files and URLs are synthetic test data."""

import datetime as dt
import io
import zipfile
from decimal import Decimal
from unittest.mock import patch
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from mediatally import session
from mediatally.layouts import DIGITS, Field, Sheet
from mediatally.operators.naming import assign_unique_paths
from mediatally.plans.delivery import compute_export_totals
from mediatally.plans.intake import ingest_workbooks
from mediatally.plans.mirror import DriveMirror
from mediatally.sources import spreadsheets, workbooks, xlsx, xlsx_columns
from mediatally.sources.delimited import read_delimited
from mediatally.sources.downloads import HttpDownloader
from mediatally.sources.reports import Report
from mediatally.sources.spreadsheets import sanitize_sheet_names
from mediatally.sources.xlsx_writer import TEXT_END, TEXT_START, write_workbook
from tests.support import assert_same_rows, collect_rows, fail_before_commit

DAY = dt.date(2024, 2, 1)
LAYOUT = [
    Field("n", "n", "bigint"),
    Field("a <b>.c", "text"),
    Field("x", "x", "double"),
    Field("day", "day", "date"),
]


def test_export_round_trip_preserves_values_and_order(spark, tmp_path):
    texts = [
        " padded ",
        'a "b",\r\nc\\',
        "=1+1",
        "007",
        "é😀",
        "<&>]]>",
        "\0\x1f\t",
        "_x000D_",
        "_x0041\r",
        "",
        None,
    ]
    rows = [
        (2**60 + i, text, i / 3 or None, i and DAY or None)
        for i, text in enumerate(texts)
    ]
    df = spark.createDataFrame(
        rows, "n long, `a <b>.c` string, x double, day date"
    ).repartition(3)
    report = Report.start(spark, str(tmp_path), "weekly").write_all(
        {"Rows (all)": df, "None": df.limit(0)}
    )
    report.export(order={"Rows (all)": [F.desc("n")]}, rows_per_workbook=4)

    (ingested_df,), skipped_df = ingest_workbooks(
        spark, f"{report.path}/xlsx", [Sheet(LAYOUT, "Rows (all)")], str(tmp_path)
    )
    ingested_rows = sorted(collect_rows(ingested_df))
    assert [row[2:] for row in ingested_rows] == [
        (n, text or None, *rest) for n, text, *rest in reversed(rows)
    ]
    assert [row[1] for row in ingested_rows] == [
        2,
        3,
        4,
        5,
        2,
        3,
        4,
        5,
        2,
        3,
        4,
    ] and skipped_df.isEmpty()
    assert_same_rows(
        read_delimited(spark, f"{report.path}/csv/Rows (all)", df.schema), rows
    )

    totals_df = (
        compute_export_totals(report)
        .filter("column_position IN (2, 4)")
        .drop("file_format")
    )
    non_empty_texts = [text for text in texts if text]
    expected = [
        (
            "Rows (all)",
            "a <b>.c",
            2,
            11,
            9,
            9,
            len("".join(non_empty_texts).encode()),
            None,
            None,
            None,
        ),
        ("Rows (all)", "day", 4, 11, 10, None, None, None, DAY, DAY),
        ("None", "a <b>.c", 2, 0, 0, *[None] * 5),
        ("None", "day", 4, 0, 0, *[None] * 5),
    ]
    assert_same_rows(totals_df, expected * 2)


def test_small_report_exports_to_single_well_formed_workbook(spark, tmp_path):
    values = (
        DAY,
        Decimal("1.50"),
        True,
        float("nan"),
        [1],
        dt.datetime(2024, 2, 1, 18),
    )
    schema = (
        "a date, b decimal(9,2), c boolean, d double, e array<int>, f timestamp_ntz"
    )
    df = spark.createDataFrame([values], schema)
    Report.start(spark, str(tmp_path), "r").write_all(
        {"kinds": df, "empty": df.limit(0)}
    ).export(["xlsx"])
    (path,) = tmp_path.glob("*/xlsx/*.xlsx")
    with zipfile.ZipFile(path) as archive:
        parts = {
            name: ElementTree.fromstring(archive.read(name))
            for name in archive.namelist()
        }
    declared_parts = {
        element.get("PartName")
        for element in parts["[Content_Types].xml"].iterfind("{*}Override")
    }
    assert declared_parts == {
        f"/{name}" for name in parts if name.startswith("xl/") and name.endswith(".xml")
    }

    cell = parts["xl/worksheets/sheet1.xml"].find(".//{*}row[2]/{*}c")
    format_id = (
        parts["xl/styles.xml"].find("{*}cellXfs")[int(cell.get("s"))].get("numFmtId")
    )
    assert (
        parts["xl/styles.xml"]
        .find(f".//{{*}}numFmt[@numFmtId='{format_id}']")
        .get("formatCode")
        == "dd/mm/yy"
    )
    with path.open("rb") as stream:
        workbook = xlsx.Workbook(stream)
        (_, (_, row)), (header,) = workbook.rows("kinds"), workbook.rows("empty")
    assert [text for _, text in row.values()] == [
        "45323",
        "1.50",
        "1",
        "NaN",
        "[1]",
        "45323.75",
    ]
    assert [text for _, text in header[1].values()] == df.columns
    assert [cell_type for cell_type, _ in row.values()] == [
        "number",
        "number",
        "other",
        "text",
        "text",
        "number",
    ]


def make_single_column_workbook(cells):
    write_workbook(
        stream := io.BytesIO(),
        {"S": ["A"]},
        [(0, f"<row>{cell}</row>") for cell in cells],
    )
    return stream.getvalue()


def test_columnar_reader_matches_cell_reader_on_exported_sheets(monkeypatch):
    texts = [
        " a\n\t",
        "é😀",
        "&amp;lt;&lt;c&gt;",
        "_x000D__x005F_x0041_",
        "_xD800_",
        "12",
    ]
    numbers = [
        "0",
        "-0.0",
        "1.5",
        "45323.75",
        "1.0E-7",
        "1.0E999",
        "0.30000000000000004",
        str(2**63 - 1),
        str(2**63),
    ]
    cells = [f"{TEXT_START}{text}{TEXT_END}" for text in texts] + [
        f"<c><v>{number}</v></c>" for number in numbers
    ]
    content = make_single_column_workbook(
        [*cells, "<c/>", '<c t="b"><v>1</v></c>', '<c s="1"><v>45323</v></c>'] * 9
    )
    sheets = [
        Sheet(
            [
                Field("A", data_type, data_type)
                for data_type in ("string", DIGITS, "bigint", "double", "date")
            ]
        )
    ]
    cell_reader_rows = workbooks._iter_selected_rows(
        xlsx.Workbook(io.BytesIO(content)), sheets
    )
    expected = [(row_number, values) for row_number, (values,), _ in cell_reader_rows]
    monkeypatch.setattr(xlsx_columns, "_READ_BYTES", 500)
    with patch.object(
        xlsx.Workbook, "rows", side_effect=AssertionError("read cell by cell")
    ):
        rows = [
            row
            for batch in workbooks._parse_workbook(content, sheets)
            for row in batch.to_pylist()
        ]
    assert [
        (row["row_number"], tuple(row["cells"]["sheet_0"].values())) for row in rows
    ] == expected
    assert len(rows) == 17 * 9


def test_sheet_with_late_formula_or_malformed_cell_is_never_partially_read(monkeypatch):
    monkeypatch.setattr(xlsx_columns, "_READ_BYTES", 500)
    plain_cells = ["<c><v>1</v></c>"] * 99
    sheets = [Sheet([Field("A", "a", "bigint")])]
    parsed_rows = workbooks._parse_workbook(
        make_single_column_workbook([*plain_cells, "<c><f>1+1</f><v>2</v></c>"]), sheets
    )
    assert [value for _, ((value,),), _ in parsed_rows] == [1] * 99 + [2]
    for malformed_cell in (
        "<c><v>2</c>",
        f"{TEXT_START}a & b{TEXT_END}",
        f"{TEXT_START}\0{TEXT_END}",
    ):
        ((_, _, reason),) = workbooks._parse_workbook(
            make_single_column_workbook([*plain_cells, malformed_cell]), sheets
        )
        assert reason.startswith("not a workbook")


def test_unordered_export_fills_workbooks_without_sorting(spark, tmp_path):
    report = Report.start(spark, str(tmp_path), "r").write_all(
        {"S": spark.range(0, 103, numPartitions=5)}
    )
    with patch.object(
        spreadsheets, "number_rows", side_effect=AssertionError("sorted")
    ):
        report.export(["xlsx"], rows_per_workbook=5)
    exported_workbooks = [
        xlsx.Workbook(io.BytesIO(path.read_bytes()))
        for path in sorted(tmp_path.glob("*/xlsx/*.xlsx"))
    ]
    ids = [
        [int(cells[1][1]) for row_number, cells in workbook.rows("S") if row_number > 1]
        for workbook in exported_workbooks
    ]
    assert list(map(len, ids)) == [5] * 20 + [3] and sorted(sum(ids, [])) == list(
        range(103)
    )


def test_export_does_not_materialize_or_recount_stored_tables(spark, tmp_path):
    df = spark.range(0, 12, numPartitions=3)
    report = Report.start(spark, str(tmp_path), "r").write_all({"S": df})
    with (
        patch.object(session, "materialize", side_effect=AssertionError("copied")),
        patch.object(type(df), "count", side_effect=AssertionError("counted again")),
    ):
        report.export(["xlsx"], rows_per_workbook=5)
    assert len(list(tmp_path.glob("*/xlsx/*.xlsx"))) == 3


def test_export_preserves_duplicate_null_and_nested_rows(spark, tmp_path):
    flat_df = spark.createDataFrame(
        [("a", 1)] * 3 + [(None, 2), ("", None), (None, None)],
        "path string, count long",
    )
    tables = {
        "50% (all)": flat_df,
        "nested": flat_df.selectExpr("array(count) AS counts"),
        "empty": flat_df.limit(0),
    }
    Report.start(spark, str(tmp_path), "r").write_all(tables).export(
        ["xlsx"], rows_per_workbook=4
    )
    exported_workbooks = [
        xlsx.Workbook(io.BytesIO(path.read_bytes()))
        for path in sorted(tmp_path.glob("*/xlsx/*.xlsx"))
    ]

    def read_row_texts(sheet_name):
        rows = (
            row
            for workbook in exported_workbooks
            for row in ElementTree.parse(workbook.open_sheet(sheet_name)).findall(
                ".//{*}row"
            )[1:]
        )
        return sorted("".join(row.itertext()) for row in rows)

    assert read_row_texts("50% (all)") == ["", "", "2", "a1", "a1", "a1"]
    assert read_row_texts("nested") == ["[1]", "[1]", "[1]", "[2]", "[null]", "[null]"]
    assert read_row_texts("empty") == [] and len(exported_workbooks) == 2


def test_export_enforces_sheet_name_size_and_format_limits(spark, tmp_path):
    assert sanitize_sheet_names(["a:b", "A_B", "x" * 40, "x" * 41]) == [
        "a_b",
        "A_B~2",
        "x" * 31,
        "x" * 29 + "~2",
    ]
    for options in ({"rows_per_workbook": 1_048_576}, {"formats": ["ods"]}):
        with pytest.raises(ValueError):
            Report(spark, str(tmp_path)).export(**options)


def test_only_invalid_and_colliding_paths_are_renamed(spark):
    unchanged_files = [("", "a.txt"), ("x/y", "a.txt"), ("x", "_é .b"), ("", "A.txt")]
    renamed_files = [
        ("", "a.txt"),
        ("x", "y"),
        ("", "x"),
        ("", None),
        ("", ""),
        ("..", "b"),
        ("x//y", "b"),
        ("", "é" * 128),
    ]
    rows = [
        (f"{i:02d}", "root", *path_parts)
        for i, path_parts in enumerate(unchanged_files + renamed_files)
    ]
    paths_df = assign_unique_paths(
        spark.createDataFrame(rows, ["id", "root", "folder", "name"]),
        "id",
        "root",
        "folder",
        "name",
    )
    paths = [path for _, path in sorted(collect_rows(paths_df))]
    assert paths[:4] == [
        "root/a.txt",
        "root/x/y/a.txt",
        "root/x/_é .b",
        "root/A.txt",
    ] and len(set(paths)) == len(rows)
    assert all(path.startswith("_renamed/") for path in paths[4:])


@pytest.mark.parametrize("gather", [True, False])
def test_mirror_downloads_incrementally_and_recovers_from_failure(
    spark, tmp_path, gather
):
    def make_listing(*files):
        df = spark.createDataFrame(
            files, "item_id string, file_name string, last_modified string"
        )
        return df.selectExpr(
            "*", "'root' AS root_id", "'' AS folder_path", "item_id AS download_url"
        )

    def make_downloader(run_id, failing_urls):
        def fetch(url):
            (tmp_path / f"asked {url} {run_id}").touch()
            if url in failing_urls:
                raise OSError("down")
            return f"{url} {run_id}".encode()

        return HttpDownloader(fetch, pauses=())

    def read_mirrored_files():
        copies = mirror.copies.read().filter("tree IS NOT NULL").collect()
        mirror_dir = tmp_path / "mirror"
        paths = (
            (mirror_dir / copies[0].tree).rglob("*")
            if gather
            else (mirror_dir / row.tree / row.saved_path for row in copies)
        )
        return {path.name: path.read_text() for path in paths if path.is_file()}

    mirror = DriveMirror(spark, f"{tmp_path}/mirror")
    base_items = [
        ("stale", "s", "1"),
        ("changed", "c", "1"),
        ("gone", "g", "1"),
        ("never", "n", "1"),
        ("late", "l", "1"),
    ]
    mirror.update(
        make_listing(("one", "a", None), ("two", "b", "1"), *base_items),
        make_downloader(1, ["never", "late"]),
    )
    initial_files = read_mirrored_files()
    new_listing_df = make_listing(
        ("one", "b", None),
        ("two", "a", "1"),
        ("stale", "s", "2"),
        ("changed", "c", "2"),
        base_items[4],
    )
    with fail_before_commit(1), pytest.raises(InterruptedError):
        mirror.update(new_listing_df, make_downloader(2, ["stale"]), gather)
    assert (
        read_mirrored_files()
        == initial_files
        == {"a": "one 1", "b": "two 1", "s": "stale 1", "c": "changed 1", "g": "gone 1"}
    )

    actions_df = mirror.update(
        new_listing_df, make_downloader(2, ["stale"]), gather
    ).select("item_id", "action", "saved_path")
    assert_same_rows(
        actions_df,
        [
            ("one", "kept", "root/b"),
            ("two", "kept", "root/a"),
            ("stale", "failed", "root/s"),
            ("gone", "removed", None),
        ]
        + [
            ("changed", "replaced", "root/c"),
            ("late", "added", "root/l"),
            ("never", "removed", None),
        ],
    )
    assert read_mirrored_files() == {
        "b": "one 1",
        "a": "two 1",
        "s": "stale 1",
        "c": "changed 2",
        "l": "late 2",
    }
    assert sorted(path.name.split()[1] for path in tmp_path.glob("asked * 2")) == [
        "changed",
        "late",
        "stale",
    ]
    assert len(mirror.superseded_trees()) == gather
    assert (
        "".join(sorted(path[-1] for (path,) in collect_rows(mirror.superseded_files())))
        == "abcg" + "s" * gather
    )
    assert collect_rows(mirror.failures.read()) == [("stale", "stale", "OSError: down")]
    assert mirror.copies.read().filter("item_id = 'stale'").first().last_modified == "1"

    written_paths = set((tmp_path / "mirror/trees").rglob("*"))
    mirror.update(new_listing_df, make_downloader(3, ["stale"]))
    assert (
        set((tmp_path / "mirror/trees").rglob("*")) == written_paths
        and len(read_mirrored_files()) == 5
    )
