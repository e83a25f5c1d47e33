"""Tests for reading folders of CSV files and workbooks. All files, including the corrupt ones, are synthetic."""

import csv
import datetime as dt
import io
import random
import re
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from mediatally import FactSpec, Measures
from mediatally.layouts import Field, Sheet
from mediatally.plans.intake import ingest_workbooks, land_fact_files
from mediatally.sources import csv_files, folders
from mediatally.sources.csv_files import read_csv_files
from mediatally.sources.facts import CsvFacts, MixedFacts
from mediatally.sources.file_store import FileStore
from mediatally.sources.folders import list_files
from tests.plain import make_workbook
from tests.support import assert_same_rows, get_executed_plan, collect_rows

LAYOUT = [
    Field("Date", "day", "date"),
    Field("Name", "name"),
    Field("Count", "count", "bigint"),
]
TWO_STRING_LAYOUT = [Field("A", "a"), Field("B", "b")]
FEBRUARY_1 = dt.date(2024, 2, 1)
SPEC = FactSpec("day", ["name"], Measures(clicks="count"))
CSV_EXPORT = b"Date,Name,Count\n1/2/2024,x,1\n"
WORKBOOK = make_workbook(
    {
        "First": [["Date", "Name", "Count"], [45323, "x", 10], ["Total", None, 10]],
        "Second": [],
    }
)


def write_and_list_files(spark, folder, contents):
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return list_files(spark, str(folder))


def test_csv_columns_are_resolved_from_each_file_header(spark, tmp_path):
    contents = {
        "plain": b'Date,Name,Count\n1/2/2024,NA,\n\n01/02/2024,"",-3\n'
        b"Total,,9\n1/2/2024,x\n1/2/2024,x, 1\n1/2/2024,x,1,\nDate,Name,Count\n",
        "shuffled": '\N{ZWNBSP}Count,Notes,Name,Date,Name\r\n5,x," é, ""b""\r\nc\\",1/2/2024,second'.encode(),
        "wrapped": '\N{ZWNBSP}"Own\nnotes, if any",Date,"Name",Count,\n,1/2/2024,w,7,\n"a,\nb",1\n,soon,w,7,'.encode(),
        "long": b"Date,Name,Count\n1/2/2024," + b"n" * 200_000 + b",1",
        "latin": b"Date,Name,Count\n1/2/2024,\xe9,1\n",
        "headless": b"Date,Count\n1/2/2024,1\n",
        "nearly": b'Date,"Name,Count",Counts\n',
        "mark": "\N{ZWNBSP}".encode(),
    }
    valid_df, rejected_df = read_csv_files(
        write_and_list_files(spark, tmp_path, contents), LAYOUT, "d/M/yyyy"
    )
    assert_same_rows(
        valid_df,
        [
            ("plain", 2, FEBRUARY_1, "NA", None),
            ("plain", 4, FEBRUARY_1, None, -3),
            ("shuffled", 2, FEBRUARY_1, ' é, "b"\r\nc\\', 5),
            ("wrapped", 2, FEBRUARY_1, "w", 7),
            ("long", 2, FEBRUARY_1, "n" * 200_000, 1),
        ],
    )
    assert_same_rows(
        rejected_df,
        [
            ("plain", 5, "unreadable Date", "Total,,9"),
            ("plain", 6, "2 fields instead of 3", "1/2/2024,x"),
            ("plain", 7, "unreadable Count", "1/2/2024,x, 1"),
            ("plain", 8, "4 fields instead of 3", "1/2/2024,x,1,"),
            ("plain", 9, "repeated header", "Date,Name,Count"),
            ("wrapped", 3, "2 fields instead of 5", '"a,\nb",1'),
            ("wrapped", 4, "unreadable Date", ",soon,w,7,"),
            ("latin", None, "not UTF-8", None),
            ("headless", None, "missing headers: Name", "Date,Count"),
            (
                "nearly",
                None,
                "missing headers: Name, Count",
                'Date,"Name,Count",Counts',
            ),
            ("mark", None, "empty file", None),
        ],
    )


@pytest.mark.parametrize("separator", [",", "|"])
def test_csv_parsing_matches_stdlib_reader(spark, tmp_path, separator):
    rng, plain_tokens = random.Random(2), ["a", "é😀", " ", "\\", "#", "null"]

    def random_field(line_breaks):
        if rng.random() < 0.5:
            return "".join(rng.choices(plain_tokens, k=rng.randrange(3)))
        return (
            '"'
            + "".join(
                rng.choices(
                    [*plain_tokens, separator, '""', '""', *line_breaks],
                    k=rng.randrange(5),
                )
            )
            + '"'
        )

    def random_csv(line_breaks, line_endings):
        records = [
            separator.join(
                random_field(line_breaks) for _ in range(rng.choice([1, 2, 2, 2, 3]))
            )
            for _ in range(20)
        ]
        return "".join(
            record + rng.choice(line_endings)
            for record in [f"A{separator}B", *filter(None, records)]
        )

    newline_styles = [
        ([], ["\n", "\r\n", "\r", "\n\n"]),
        (["\n", "\r\n", "\ra"], ["\r\n", "\r\n\r\n"]),
        (["\n", "\r\n"], ["\n", "\r\n"]),
    ]
    texts = {str(i): random_csv(*newline_styles[i % 3]) for i in range(300)}
    files = write_and_list_files(
        spark, tmp_path, {name: text.encode() for name, text in texts.items()}
    )
    valid_df, rejected_df = read_csv_files(
        files, TWO_STRING_LAYOUT, "d/M/yyyy", separator
    )
    records = [
        (name, row_number, fields)
        for name, text in texts.items()
        for row_number, fields in enumerate(
            csv.reader(io.StringIO(text, newline=""), delimiter=separator), 1
        )
        if fields and row_number > 1
    ]
    assert_same_rows(
        valid_df,
        [
            (*key, pair[0] or None, pair[1] or None)
            for *key, pair in records
            if len(pair) == 2
        ],
    )
    expected_rejects = [
        (*key, f"{len(fields)} fields instead of 2")
        for *key, fields in records
        if len(fields) != 2
    ]
    assert_same_rows(rejected_df.drop("record"), expected_rejects)


def test_unbalanced_quotes_do_not_silently_drop_rows(spark, tmp_path):
    contents = {
        "inches": b'A,B\n5" wide,x\n6" or 7",y\nplain,z\n',
        "unclosed": b'A,B\nfine,x\n"open,y\nlost,z\n',
    }
    valid_df, rejected_df = read_csv_files(
        write_and_list_files(spark, tmp_path, contents), TWO_STRING_LAYOUT, "d/M/yyyy"
    )
    assert_same_rows(
        valid_df.select("a", "b"),
        [('5" wide', "x"), ('6" or 7"', "y"), ("plain", "z"), ("fine", "x")],
    )
    assert collect_rows(rejected_df) == [
        ("unclosed", 3, "1 fields instead of 2", '"open,y\nlost,z')
    ]


def test_large_csv_is_read_in_parallel_without_python_udfs(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "20k"})
    lines = "".join(
        f'"é, {i}",{"bad" if i % 5_000 == 0 else i},1/2/2024\r\n'
        for i in range(2, 20_001)
    )
    large_csv = f"Name,Count,Date\r\n{lines}".encode()
    files = write_and_list_files(
        spark,
        tmp_path,
        {
            "large": large_csv,
            "spoilt at its end": large_csv + b"\xff",
            "other header": CSV_EXPORT,
        },
    )
    with patch.object(
        csv_files, "materialize", wraps=csv_files.materialize
    ) as materialize_spy:
        valid_df, rejected_df = read_csv_files(files, LAYOUT, "d/M/yyyy")
    (parsed_df,) = materialize_spy.call_args.args
    assert (
        parsed_df.filter("path = 'large'")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 20
    )
    assert not re.search("Python|Arrow|hashpartitioning", get_executed_plan(parsed_df))
    assert (
        valid_df.filter("row_number = count AND name = 'é, ' || count").count()
        == valid_df.count() - 1
        == 19_995
    )
    expected = [
        ("spoilt at its end", None),
        *(("large", row_number) for row_number in range(5_000, 20_001, 5_000)),
    ]
    assert_same_rows(rejected_df.select("path", "row_number"), expected)
    assert "Join" not in get_executed_plan(valid_df.drop("row_number"))


@pytest.mark.parametrize("is_mounted", [False, True])
def test_every_file_is_read_or_reported_as_skipped(
    spark, tmp_path, mounted, is_mounted
):
    readable_files = {
        "a.csv": CSV_EXPORT,
        "deep/er still/d [1]%20+é.csv": CSV_EXPORT,
        "k=1/{b}*": CSV_EXPORT + b'1/2/2024,"\n",\n',
    }
    skip_reasons = {
        "void.csv": "empty file",
        "_drafts/1": "unfinished write",
        "deep/_SUCCESS": "file system marker",
        **dict.fromkeys(["_b.csv", ".c", "_deep/er/d.csv"], "hidden name"),
        "at 10:30.csv": "colon in the name",
        "packed.csv.gz": "compressed file",
    }
    write_and_list_files(
        spark,
        tmp_path / "drop [é]%41",
        readable_files | dict.fromkeys(skip_reasons, CSV_EXPORT) | {"void.csv": b""},
    )
    folder = f"{mounted if is_mounted else tmp_path}/drop [é]%41"
    extract = CsvFacts(folder, LAYOUT).extract(spark, SPEC, FEBRUARY_1)
    assert_same_rows(extract.facts, [(FEBRUARY_1, "x", 3), (FEBRUARY_1, "\n", 0)])
    assert_same_rows(extract.set_aside.select("path", "reason"), skip_reasons.items())
    assert dict(
        collect_rows(list_files(spark, folder).contents())
    ) == readable_files | {"packed.csv.gz": CSV_EXPORT}
    with pytest.raises(FileNotFoundError):
        list_files(spark, f"{folder}/absent")


def test_workbooks_are_read_through_session_file_systems(
    spark, tmp_path, mounted, settings
):
    settings({"spark.sql.sources.binaryFile.maxLength": "100000"})
    write_and_list_files(
        spark,
        tmp_path / "books",
        {"a/1.xlsx": WORKBOOK, "void.xlsx": b"", "huge.xlsx": bytes(100_001)},
    )
    (sheet_df,), skipped_df = ingest_workbooks(
        spark, f"{mounted}/books", [Sheet(LAYOUT)], f"{mounted}/staging"
    )
    assert_same_rows(
        sheet_df,
        [("a/1.xlsx", 2, FEBRUARY_1, "x", 10), ("a/1.xlsx", 3, None, None, 10)],
    )
    assert_same_rows(
        skipped_df, [("void.xlsx", "empty file"), ("huge.xlsx", "no readable content")]
    )


def test_file_format_is_inferred_from_file_name(spark, tmp_path, mounted):
    contents = {
        "a.csv": CSV_EXPORT + b"Total,,1\n",
        "nameless": CSV_EXPORT,
        "b.xlsx": WORKBOOK,
        "c.xlsx.txt": WORKBOOK,
    }
    invalid_files = {
        "d.XLSX": WORKBOOK,
        "e.xlsx": CSV_EXPORT,
        "f.xlsx/notes": b"hello",
        "void.xlsx": b"",
    }
    write_and_list_files(spark, tmp_path, contents | invalid_files)
    spec = FactSpec(
        "day", ["name"], Measures(clicks="count", custom=["csv_rows", "workbook_rows"])
    )
    extract = MixedFacts(mounted, LAYOUT, LAYOUT).extract(spark, spec, FEBRUARY_1)
    assert collect_rows(extract.facts) == [(FEBRUARY_1, "x", 22, 2, 2)]
    assert_same_rows(
        extract.set_aside.selectExpr(
            "path", "row_number", "substring_index(reason, ':', 1)"
        ),
        [
            ("a.csv", 3, "unreadable Date"),
            ("b.xlsx", 3, "no day, name"),
            ("c.xlsx.txt", 3, "no day, name"),
        ]
        + list(
            zip(
                invalid_files,
                [None] * 4,
                ["not UTF-8", "not a workbook", "missing headers", "empty file"],
            )
        ),
    )


def test_landing_preserves_file_format_for_any_file_name(spark, tmp_path):
    text_date_workbook = make_workbook(
        {"Cover": [], "Data": [["Tag", "Name", "Count"], ["1/2/2024", "x", 10]]}
    )
    attachments = [
        ("1", "a.xlsx" + "!" * 99, text_date_workbook),
        ("2", None, CSV_EXPORT),
        ("3", "_b.gz", CSV_EXPORT),
    ]
    landing = land_fact_files(
        spark.createDataFrame(attachments, ["attachment_id", "file_name", "content"]),
        str(tmp_path),
    )
    source = MixedFacts(
        landing.folder, LAYOUT, [Field("Tag", "day"), *LAYOUT[1:]], sheet="Data"
    )
    extract = source.extract(spark, SPEC, FEBRUARY_1)
    assert (
        collect_rows(extract.facts) == [(FEBRUARY_1, "x", 12)]
        and extract.set_aside.isEmpty()
    )


def test_empty_folder_returns_empty_extract(spark, tmp_path):
    extract = MixedFacts(str(tmp_path), LAYOUT, LAYOUT).extract(spark, SPEC, FEBRUARY_1)
    assert extract.facts.isEmpty() and extract.set_aside.isEmpty()


def test_driver_lists_only_large_files_when_folder_has_many_files(spark, tmp_path):
    contents = {f"{i % 7}/{i % 3}/{i}.csv": CSV_EXPORT for i in range(1_100)} | {
        "0/large [1].csv": CSV_EXPORT * 20_000
    }
    contents_df = write_and_list_files(spark, tmp_path, contents).contents()
    assert (
        len([name for name in contents_df.inputFiles() if name.endswith(".csv")]) == 1
    )
    assert dict(collect_rows(contents_df)) == contents


def test_small_file_packing_preserves_lines_and_skip_reasons(
    spark, tmp_path, mounted, monkeypatch
):
    names = [
        "_b",
        ".c",
        "_d/e",
        "_k=1/f",
        "_metadata/g",
        "h/_metadata",
        "_drafts/1",
        "i._COPYING_",
        "1:2",
        "é %20+{*}",
    ]
    texts = [
        b"",
        b"\xef\xbb\xbf",
        b"\xef\xbb\xbf\n",
        b"a\r\rb\r\n\nc\n\r",
        b"\xe9\x85\0\n\xc3\xa9",
        b"long\n" * 30,
    ]
    write_and_list_files(
        spark,
        tmp_path / "drop",
        dict.fromkeys(names, CSV_EXPORT)
        | {str(i): text for i, text in enumerate(texts)},
    )

    def collect_lines_and_skipped(files):
        lines_df = (
            files.lines()
            .join(files.listing(), "address", "full")
            .orderBy("path", "_block", "_place")
        )
        return collect_rows(lines_df.selectExpr("path", "hex(value)")), sorted(
            collect_rows(files.unread())
        )

    expected = collect_lines_and_skipped(list_files(spark, f"{mounted}/drop"))
    monkeypatch.setattr(folders, "_FEW_ENTRIES", 0)
    monkeypatch.setattr(folders, "_SMALL_FILE_BYTES", 100)
    packed_files = list_files(spark, f"{mounted}/drop")
    assert (
        collect_lines_and_skipped(packed_files) == expected
        and packed_files.packed.count() == 7
    )


def test_listing_falls_back_to_session_when_file_store_cannot_access_folder(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folders, "_FEW_ENTRIES", 0)
    monkeypatch.setattr(
        folders,
        "FileStore",
        SimpleNamespace(at=lambda *_: FileStore((tmp_path / "absent").as_uri())),
    )
    assert collect_rows(
        write_and_list_files(spark, tmp_path, {"a.csv": CSV_EXPORT}).contents()
    ) == [("a.csv", CSV_EXPORT)]


def test_small_multiline_csv_files_are_not_listed_on_driver(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(3)
    names = [
        "x",
        "",
        '""',
        " é😀 ",
        "#",
        "\\",
        '"a,""b"""',
        '"\n"',
        '"a\r\n\rb"',
        '"""\n"""',
        "x,y",
    ]

    def random_csv():
        line_endings = rng.choice(
            [["\n"], ["\r\n"], ["\n", "\r\n", "\n\n", "\r\n\r\n"]]
        )
        field_choices = (
            ["1/2/2024", '"1/2/2024"', "soon"],
            names,
            ["1", '"2"', "", '""', '"3\n"'],
        )
        records = [
            "Date,Name,Count",
            '1/2/2024,"a\nb",1',
            *(",".join(map(rng.choice, field_choices)) for _ in range(9)),
        ]
        content = rng.choice(["", "\N{ZWNBSP}"]) + "".join(
            record + rng.choice(line_endings) for record in records
        )
        return rng.choice([content, content.rstrip("\r\n")]).encode()

    malformed_files = {
        "unclosed": CSV_EXPORT + b'1/2/2024,"x,1\n',
        "inches": CSV_EXPORT + b'1/2/2024,5" wide,1\n',
    }
    files = write_and_list_files(
        spark, tmp_path, {str(i): random_csv() for i in range(28)} | malformed_files
    )
    expected = read_csv_files(files, LAYOUT, "d/M/yyyy")
    monkeypatch.setattr(folders, "_FEW_ENTRIES", 0)
    with patch.object(
        csv_files, "_parse_files", wraps=csv_files._parse_files
    ) as parse_files_spy:
        actual = read_csv_files(list_files(spark, str(tmp_path)), LAYOUT, "d/M/yyyy")
    assert {
        path for call in parse_files_spy.call_args_list for path in call.args[1]
    } == set(malformed_files)
    for actual_df, expected_df in zip(actual, expected):
        assert_same_rows(actual_df, expected_df)
