"""Test API response and HTML parsing. All inputs, including the malformed ones, are synthetic."""

import json

import pytest

from mediatally.operators import drive, pages, records
from mediatally.operators.pages import Selector
from mediatally.plans.downloads import download_links_and_images
from mediatally.plans.gallery import export_images
from mediatally.queries.agency import RESULT_CARDS
from mediatally.schema import SchemaError
from mediatally.sources.delimited import read_delimited
from mediatally.sources.downloads import HttpDownloader
from tests.support import assert_same_rows, collect_rows


def responses(spark, payloads, shares=None):
    entries = [("children", None, body) for body in payloads] + [
        ("share", *share) for share in (shares or {}).items()
    ]
    rows = [
        (
            response_id,
            endpoint,
            token,
            0,
            json.dumps(payload) if isinstance(payload, dict) else payload,
        )
        for response_id, (endpoint, token, payload) in enumerate(entries)
    ]
    return spark.createDataFrame(
        rows,
        "response_id long, endpoint string, share_token string, fetched_at long, payload string",
    )


def item(name, parent=None, file=False, points_to=None):
    record = {
        "id": name,
        "name": name.upper(),
        "parentReference": {"id": parent, "driveId": "here"},
    }
    remote_item = points_to and {
        "id": points_to,
        "parentReference": {"driveId": "there"},
    }
    return record | {
        "@content.downloadUrl": "url" if file else None,
        "remoteItem": remote_item,
    }


def test_records_require_valid_json_objects_with_an_id(spark):
    valid = [
        {
            "value": [
                1,
                None,
                "x",
                [{"id": "nested"}],
                {"name": "no id"},
                {"id": None},
                {"id": "a", "name": "old", "size": 1},
            ]
        },
        {"id": "b", "value": "[]", "Size": 3, "folder": None},
        {"id": "envelope", "value": []},
        ' {"id": "a", "name": "n\\u00e9w"}\n',
    ]
    invalid = [
        '{"value": [{"id": "cut"}',
        '{"id": "c"} trailing',
        "{'id': 'd'}",
        "<html>",
        "",
        None,
        {"error": {}},
    ]
    parsed_df = drive.parse_responses(
        responses(spark, [*invalid, *valid, '[{"id": "listed"}]'])
    )
    assert_same_rows(
        drive.list_items(parsed_df).select("listed_id", "item_name", "size"),
        [("a", "néw", None), ("b", None, None)],
    )
    reasons_df = drive.filter_invalid_responses(parsed_df).select(
        "response_id", "reason"
    )
    assert_same_rows(
        reasons_df,
        [
            *((i, "not JSON") for i in range(6)),
            (6, "error answer"),
            (11, "not a JSON object"),
        ],
    )


def test_typed_and_untyped_parsers_agree_on_record_counts_and_errors(spark):
    cases = {
        '{"value": [{"id": "a", "name": "ok"}, {"id": "b", "x": 1, "x": 2}]}': 2,
        '{"value": [{"id": "lost"}], "value": []}': 0,
        '{"id": null, "id": "last"}': 1,
        '{"id": 7, "error": "beside a record"}': 1,
        '{"error": null}': "error answer",
        **dict.fromkeys(['"text"', "null", " [{}]", "12"], "not a JSON object"),
        **dict.fromkeys(
            [
                '{"id": "c"}] <html>',
                '{"id": "c"}, 1]',
                '{"id": "c"}, {"id": "d"}',
                "{}{}",
            ],
            "not JSON",
        ),
        **dict.fromkeys(
            ['{"id": NaN}', '{"id": 01}', '{"id": "a\nb"}', '{"id": "a",}', " ", "]"],
            "not JSON",
        ),
    }
    responses_df = responses(spark, list(cases))
    typed_df = drive.parse_responses(responses_df).selectExpr(
        "response_id", "reason", "size(array_compact(records.id))"
    )
    flat_df = records.flatten_json(responses_df, ["response_id"], "payload")
    untyped_results = dict.fromkeys(range(len(cases)), 0)
    for response_id, record_index, reason in collect_rows(flat_df.drop("leaves")):
        untyped_results[response_id] = (
            reason if record_index is None else untyped_results[response_id] + 1
        )
    assert {
        response_id: reason or count
        for response_id, reason, count in collect_rows(typed_df)
    } == untyped_results
    assert list(untyped_results.values()) == list(cases.values())
    assert_same_rows(
        flat_df.filter("response_id = 0").select("reason"),
        [(None,), ("clashing field names",)],
    )


@pytest.fixture(scope="module")
def two_drives(spark):
    folders = [
        item("root"),
        item("a", "root"),
        item("b", "a"),
        item("c", "b"),
        item("x", "y"),
        item("y", "x"),
    ]
    shortcuts = [
        item("to c", "a", points_to="c"),
        item("to far", "c", points_to="far"),
        item("back", "far", points_to="a"),
    ]
    files = [
        item(f"in {parent}", parent, file=True)
        for parent in ("root", "b", "c", "far", "x")
    ]
    listing = {
        "value": [
            *folders,
            *shortcuts,
            *files,
            item("alias", "a", file=True, points_to="in b"),
        ]
    }
    shares = {
        "u!YQ": folders[1],
        "shortcut": shortcuts[1],
        "loop": folders[5],
        "file": files[0],
    }
    parsed_df = drive.parse_responses(responses(spark, [listing], shares)).cache()
    return drive.list_items(parsed_df), drive.list_shares(parsed_df)


def test_inventory_excludes_shortcuts_orphans_and_cycles(two_drives):
    inventory_df = drive.build_file_inventory(two_drives[0]).select(
        "item_id", "folder_path", "depth"
    )
    assert_same_rows(
        inventory_df, [("in root", "", 0), ("in b", "A/B", 2), ("in c", "A/B/C", 3)]
    )


def test_inventory_lists_all_files_under_each_nested_root(spark, two_drives):
    inventory_df = drive.build_file_inventory(
        two_drives[0], spark.createDataFrame(zip("acy"), "item_id string")
    )
    expected = [
        ("a", "in b", "B"),
        ("a", "in c", "B/C"),
        ("c", "in c", ""),
        ("y", "in x", "X"),
    ]
    assert_same_rows(inventory_df.select("root_id", "item_id", "folder_path"), expected)


def test_shared_folder_traversal_follows_shortcuts_and_handles_cycles(two_drives):
    assert_same_rows(
        drive.list_shared_folder_files(*two_drives),
        [
            ("u!YQ", "in b", 0, "", "ALIAS"),
            ("u!YQ", "in c", 1, "TO C", "IN C"),
            ("u!YQ", "in far", 2, "TO C/TO FAR", "IN FAR"),
            ("shortcut", "in far", 0, "", "IN FAR"),
            ("shortcut", "in b", 1, "BACK", "ALIAS"),
            ("shortcut", "in c", 2, "BACK/TO C", "IN C"),
            ("loop", "in x", 1, "X", "IN X"),
        ],
    )


def test_links_resolve_to_listed_item_in_matching_drive(spark, two_drives):
    expected = {
        "d/?cid=here&id=to%20c": "to c",
        "d/?id=to%20c&cid=there": None,
        "d/?id=a": None,
        "a": "a",
        "expired": None,
    }
    links_df = spark.createDataFrame(
        [(url,) for url in [*expected, None]], "source_url string"
    )
    assert_same_rows(
        drive.resolve_links(links_df, *two_drives, "d/").select(
            "source_url", "item_id"
        ),
        expected.items(),
    )


def test_flatten_json_preserves_number_literals(spark):
    nested_payload = r"""{"id": "é\n", "n": {"@a.b": 1.50, "e": -1E+3, "none": {}},
        "list": [ 1.0, "é\/\"", {"k" : null} ], "x": null}"""
    list_payload = '{"value": [7, {"id": 1, "a": {"b": 1}, "a_b": 2}, {"id": "\\ud800", "ID": true}]}'
    flat_df = records.flatten_json(
        responses(spark, [nested_payload, list_payload, '{"id": NaN}', "[]"]),
        ["response_id"],
        "payload",
    )
    assert_same_rows(
        records.to_long_format(flat_df),
        [
            (0, 0, "id", "string", "é\n"),
            (0, 0, "n_@a.b", "number", "1.50"),
            (0, 0, "n_e", "number", "-1E+3"),
            (0, 0, "list", "array", r'[1.0,"é/\"",{"k":null}]'),
            (0, 0, "x", "null", None),
            (1, 2, "id", "string", "?"),
            (1, 2, "ID", "boolean", "true"),
        ],
    )
    rejected = [
        (1, 1, "clashing field names"),
        (2, None, "not JSON"),
        (3, None, "not a JSON object"),
    ]
    assert_same_rows(flat_df.filter("reason IS NOT NULL").drop("leaves"), rejected)
    assert records.to_wide_format(flat_df).columns[2:] == [
        "ID",
        "id#2",
        "list",
        "n_@a.b",
        "n_e",
        "x",
    ]
    selected_df = records.to_wide_format(flat_df, ["id", "absent"]).filter(
        "response_id = 1"
    )
    assert selected_df.first().asDict() == {
        "response_id": 1,
        "record_index": 2,
        "id": "?",
        "absent": None,
    }


def test_wide_format_has_a_column_for_every_field(spark):
    record = {"id": "a"} | {f"f{i}": str(i) for i in range(2_500)}
    wide_df = records.to_wide_format(
        records.flatten_json(responses(spark, [record]), ["response_id"], "payload")
    )
    assert wide_df.toArrow().to_pylist() == [
        {"response_id": 0, "record_index": 0} | record
    ]


def test_attribute_unescaping_preserves_query_parameters(spark):
    links = {
        "/p?id=1&region=eu&currency=EUR&copy=2&timestamp=5&notit;": None,
        "?a=1&amp;b=2&#38;c=3&#x26;d&amp;amp;": "?a=1&b=2&c=3&d&amp;",
        "&copy 2020 &eacute;&lt": "© 2020 é<",
    }
    pages_df = spark.createDataFrame(
        [(link, f'<a href="{link}">x</a>') for link in links],
        "link string, html string",
    )
    elements_df = pages.extract_elements(
        pages_df, ["link"], {"link": Selector("a", "href")}
    ).select("link", "attribute_value")
    assert dict(collect_rows(elements_df)) == {
        link: decoded or link for link, decoded in links.items()
    }


def test_flatten_structs_expands_fields_and_rejects_name_collisions(spark):
    df = spark.createDataFrame(
        [((("x",), [1]),), (None,)], "a struct<`b.c`: struct<d: string>, e: array<int>>"
    )
    flat_df = records.flatten_structs(df)
    assert flat_df.columns == ["a_b.c_d", "a_e"] and collect_rows(flat_df) == [
        ("x", [1]),
        (None, None),
    ]
    with pytest.raises(SchemaError, match="a_e"):
        records.flatten_structs(df.selectExpr("a", "1 AS A_e"))


def test_extract_elements_handles_malformed_html(spark):
    cases = {
        "<A title=\"a > b\" HREF='x&amp;y' href=second>one<b>two</A>three": [
            ("x&y", "onetwo")
        ],
        "<p><a href>open</p>after<a data-href=no>": [("", "open")],
        "<a href=/x/>a < b &lt;<!-- <a href=no> --><script>'</a><a href=no>'</SCRIPT ><br>c": [
            ("/x/", "a < b <c")
        ],
        '<a href="1">x<a href="2">y</a></i>z</a><a href="3"/>out': [
            ("1", "xyz"),
            ("2", "y"),
            ("3", ""),
        ],
        "<!DOCTYPE html><![odd]><abbr href=no></abbr><!-- <a href=no>": [],
        "<div>" * 20_000 + "</p>" * 20_000 + "<a href=deep>end": [("deep", "end")],
        None: [],
    }
    pages_df = spark.createDataFrame(list(enumerate(cases)), "page long, html string")
    expected = [
        (page, "link", i, *link)
        for page, links in enumerate(cases.values())
        for i, link in enumerate(links, 1)
    ]
    assert_same_rows(
        pages.extract_elements(pages_df, ["page"], {"link": Selector("a", "href")}),
        expected,
    )


def test_extract_cards_uses_first_matching_descendant_of_each_card(spark):
    html = """
        <div class="result-card tile wide"><a href=no></a></div><div class="tile result-card wide x"></div>
        <div class=" tile  result-card\twide"><h3 class="tile-title-note">no</h3><p><img alt=first><img src="" alt=no>
            <div><h3 class="clamp tile-title"> A <b>b</b></div><a>no</a></div><a href=outside></a>
        <div class="tile result-card wide"><div class="tile result-card wide"><h3 class=tile-title></h3></div>
        <a href=late>"""
    cards_df = pages.extract_cards(
        spark.createDataFrame([(html,)], "html string"), [], RESULT_CARDS
    )
    assert collect_rows(cards_df) == [
        (1, " A b", None, "", "first"),
        (2, "", "late", None, None),
        (3, "", None, None, None),
    ]


def test_repeated_export_and_download_do_not_duplicate_images(spark, tmp_path):
    card_template = '<div class="tile result-card wide"><h3 class=tile-title>a, "b"</h3><a href=x><img src="{}"></a></div>'
    image_sources = [
        "data:image/png;base64, QQ==\n",
        "data:image/png;base64,Qg==",
        "data:image/png;base64,cut",
        "https://h/c",
    ]
    pages_df = spark.createDataFrame(
        [(7, "".join(map(card_template.format, image_sources)))],
        "page long, html string",
    )
    for _ in range(2):
        report = export_images(pages_df, ["page"], RESULT_CARDS, str(tmp_path))
    names = ["a_b_.png", "a_b_-7-2.png", "a_b_-7-3.png", "a_b_-7-4.png"]
    manifest_df = read_delimited(
        spark, f"{report.path}/manifest", "file_name string, title string, link string"
    )
    assert_same_rows(manifest_df, [(name, 'a, "b"', "x") for name in names])

    shares = {"u!YQ": item("report", file=True), "u!Yg": item("report", file=True)}
    links_df = spark.createDataFrame(
        [("a",), ("b",), ("expired",)], "source_url string"
    )
    files_df = drive.resolve_shared_links(
        links_df, drive.list_shares(drive.parse_responses(responses(spark, [], shares)))
    )
    log_df = download_links_and_images(
        files_df,
        report.read("cards"),
        str(tmp_path),
        HttpDownloader(str.encode),
        2,
        ["page"],
    )
    expected = [
        ("a", None, None, "url", None),
        ("b", None, None, "url", None),
        (None, 7, 4, "https://h/c", None),
    ]
    assert_same_rows(
        log_df.select("source_url", "page", "card_number", "url", "error"), expected
    )
    assert [path.read_bytes() for path in (tmp_path / "shared").glob("*/*/*")] == [
        b"url",
        b"url",
    ]
    images = {
        path.name: path.read_bytes() for path in (tmp_path / "images").glob("??/*")
    }
    assert images == {names[0]: b"A", names[1]: b"B", names[3]: b"https://h/c"}
