import base64
import datetime as dt
import re
from dataclasses import replace
from itertools import product

import pytest
from pyspark.sql import functions as F

from mediatally import FactSpec, Measures
from mediatally.facts import get_deepest_level
from mediatally.functions import dates, draws, files, links, media, numbers, text
from tests.support import evaluate

day = dt.date.fromisoformat


def assert_cases(spark, function, cases, schema="x string"):
    assert dict(zip(cases, evaluate(spark, function, list(cases), schema))) == cases


@pytest.mark.parametrize(
    ("pattern", "readable", "unreadable"),
    [
        (
            "yyyy-MM-dd",
            {"2024-02-29": "2024-02-29"},
            ["2025-02-29", "2025-1-05", " 2025-01-05", "2025-01-05\n", "0000-01-01"],
        ),
        (
            "yyyyMMdd",
            {"20250107": "2025-01-07"},
            ["2025-01-07", "202501071", "20251301", "２０２５０１０７", "(other)"],
        ),
        (
            "d/M/yyyy",
            {"1/2/2023": "2023-02-01", "01/02/2023": "2023-02-01"},
            ["31/11/2024", "1/2/23", "001/2/2023"],
        ),
        (
            "dd/MM/yy",
            {
                "31/12/68": "2068-12-31",
                "01/01/69": "1969-01-01",
                "29/02/96": "1996-02-29",
            },
            ["1/1/69"],
        ),
    ],
)
def test_parse_date_requires_exact_pattern_match(spark, pattern, readable, unreadable):
    cases = {raw: day(iso_date) for raw, iso_date in readable.items()} | dict.fromkeys(
        [*unreadable, "", None]
    )
    assert_cases(spark, lambda x: dates.parse_date(x, pattern), cases)


def test_parse_date_raises_on_invalid_date_in_strict_mode(spark):
    def parse_strict(column):
        return dates.parse_date(column, "d/M/yy", strict=True)

    assert_cases(spark, parse_strict, {"1/2/99": dt.date(1999, 2, 1), None: None})
    with pytest.raises(
        Exception, match="'30/2/99' is not a date in the pattern d/M/yy"
    ):
        evaluate(spark, parse_strict, ["30/2/99"])


def test_parse_date_rejects_unsupported_pattern_fields():
    with pytest.raises(ValueError, match="MMM"):
        dates.parse_date("x", "d MMM yyyy")


def test_parse_utc_timestamp_is_strict_and_ignores_session_time_zone(spark, settings):
    settings({"spark.sql.session.timeZone": "America/New_York"})
    invalid = [
        "2025-01-29T08:30:00",
        "2025-01-29 08:30:00Z",
        "2025-01-29T24:00:00Z",
        "2025-02-30T00:00:00Z",
        None,
    ]
    cases = {"2025-03-09T02:30:00Z": dt.datetime(2025, 3, 9, 2, 30)} | dict.fromkeys(
        invalid
    )
    assert_cases(spark, dates.parse_utc_timestamp, cases)


def test_week_label_at_year_boundary(spark):
    assert_cases(
        spark,
        dates.week_label,
        {day("2023-01-01"): "2023/KW52", day("2024-12-30"): "2024/KW1", None: None},
        "x date",
    )
    iso_cases = {day("2023-01-01"): "2022/KW52", day("2024-12-30"): "2025/KW1"}
    assert_cases(
        spark, lambda x: dates.week_label(x, iso_year=True), iso_cases, "x date"
    )


def test_previous_weekday_is_strictly_earlier(spark):
    cases = {day("2024-01-27"): day("2024-01-20"), day("2024-01-28"): day("2024-01-27")}
    assert_cases(spark, lambda x: dates.previous_weekday(x, "Sat"), cases, "x date")


def test_parse_number_accepts_only_plain_decimal_notation(spark):
    invalid = dict.fromkeys(
        ["", "n/a", "1,204", "+1", "1e3", " 1", "1\n", "1.", ".5", "٣", "NaN", None]
    )
    integer_cases = {
        "23800011000001341": 23800011000001341,
        "-7": -7,
        "007": 7,
        "1.0": None,
        "9" * 19: None,
    }
    assert_cases(
        spark, lambda x: numbers.parse_number(x, "bigint"), integer_cases | invalid
    )
    assert_cases(
        spark,
        lambda x: numbers.parse_number(x, "double"),
        {"-1.50": -1.5, "2": 2.0, "9" * 400: None} | invalid,
    )


def test_non_finite_numbers_become_null(spark):
    values = [1.5, float("inf"), float("-inf"), float("nan"), None]
    assert evaluate(spark, numbers.finite_or_null, values, "x double") == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_cap_score_only_caps_values_of_one_or_more(spark):
    assert_cases(
        spark,
        numbers.cap_score,
        {0.995: 0.995, 1.0: 0.99, 1.2: 0.99, None: None},
        "x double",
    )


def test_text_normalisation(spark):
    assert_cases(
        spark,
        text.title_case,
        {
            "a_b 2ND": "A_B 2Nd",
            "früh-ÉTÉ": "Früh-Été",
            "": "",
            " 1 ": " 1 ",
            None: None,
        },
    )
    assert_cases(
        spark,
        lambda x: text.strip_trailing(x, "_"),
        {"_a_b__": "_a_b", "__": "", "a_\n": "a_\n", None: None},
    )
    assert_cases(
        spark,
        lambda x: text.recode(x, {"SL": "SI"}),
        {"SL": "SI", "sl": "sl", "SLO": "SLO", None: None},
    )


def test_substring_before_and_after_split_on_first_delimiter(spark):
    assert_cases(
        spark,
        lambda x: text.substring_before(x, "_"),
        {"a_b_c": "a", "abc": "abc", "_x": "", None: None},
    )
    assert_cases(
        spark,
        lambda x: text.substring_after(x, "_"),
        {"a_b_c": "b_c", "abc": "", "😀_x": "x", None: None},
    )


def test_classify_substring_uses_first_matching_rule_regardless_of_position(spark):
    rules = {"15": "short", "30": "long", ".*": "literal"}
    cases = {
        "spot_30_2015": "short",
        "30": "long",
        "a.*": "literal",
        "other": "",
        None: None,
    }
    assert_cases(spark, lambda x: text.classify_substring(x, rules), cases)


def test_unknown_and_null_codes_map_to_default_group(spark):
    groups = {"CEE": ["PL", "SI"], "DE": ["DE"]}
    assert_cases(
        spark,
        lambda x: text.map_code_to_group(x, groups, "Others"),
        {"PL": "CEE", "DE": "DE", "UK": "Others", None: "Others"},
    )


def test_contains_all_keywords(spark):
    ignore_case_cases = {
        "Große ÜBERSICHT 100%": True,
        "übersicht 1000": False,
        None: None,
    }
    assert_cases(
        spark,
        lambda x: text.contains_all(x, ["Übersicht", "100%"], ignore_case=True),
        ignore_case_cases,
    )
    assert_cases(
        spark, lambda x: text.contains_all(x, [".csv"]), {"a.csv": True, "a.CSV": False}
    )
    assert_cases(spark, lambda x: text.contains_all(x, []), {"": True, None: True})


def test_only_standard_padded_base64_is_decoded(spark):
    invalid = dict.fromkeys(
        [
            "QQ",
            "QQ=",
            "QQ==\n",
            "Q Q=",
            "QQ==QQ==",
            "====",
            "Q===",
            "-_-_",
            "QUJD\n\n\n\n",
            None,
        ]
    )
    assert_cases(
        spark,
        files.decode_base64,
        {"QQ==": b"A", "QUI=": b"AB", "": b"", "QUJD" * 50_000: b"ABC" * 50_000}
        | invalid,
    )


def test_base64_validation_matches_reference_regex_on_short_strings(spark):
    base64_pattern = re.compile("(A{4})*(AA==|AAA=)?")
    inputs = [
        "".join(chars)
        for length in (3, 4, 5, 8)
        for chars in product("A= \n" if length > 5 else "A= \né-", repeat=length)
    ]
    inputs += ["AAAA\N{EM SPACE} ", "AA\N{EM SPACE} =="]
    assert_cases(
        spark,
        files.decode_base64,
        {
            value: base64.b64decode(value) if base64_pattern.fullmatch(value) else None
            for value in inputs
        },
    )


def test_file_name_helpers(spark):
    fallback_cases = dict.fromkeys([None, "", ".", ".."], "attachment")
    assert_cases(
        spark,
        files.safe_name,
        {"../up.txt": ".._up.txt", "C:\\a/b": "C:_a_b"} | fallback_cases,
    )
    timestamp_cases = {
        "a.v2.pdf": "a.v2_T0113Z.pdf",
        "README": "README_T0113Z",
        ".rc": "_T0113Z.rc",
        "a.\n": "a_T0113Z.\n",
        None: None,
    }
    assert_cases(
        spark, lambda x: files.stamped_name(x, F.lit("T01:13Z")), timestamp_cases
    )
    title_cases = {
        "Part 4: red & blue": "Part_4_red_blue.png",
        "": ".png",
        "é" + "a" * 200: "_" + "a" * 99 + ".png",
    }
    assert_cases(spark, lambda x: files.filename_from_title(x, ".png"), title_cases)


def test_storage_paths_are_short_unique_and_not_hidden(spark):
    ids_and_names = [
        ("a", "../../x"),
        ("A", "../../x"),
        ("b", "𝒳" * 500 + ".csv"),
        ("c", None),
        ("d", "_hidden:*?\0"),
    ]
    paths = evaluate(spark, files.storage_path, ids_and_names, "id string, name string")
    assert len({path.lower() for path in paths}) == len(ids_and_names)
    for folder, name in (path.split("/") for path in paths):
        assert (
            folder.isalnum()
            and name[0].isalnum()
            and len(name.encode()) < 255
            and not set(name) & set(":*?\0")
        )


def test_share_tokens_have_no_padding_or_line_breaks(spark):
    urls = ["https://share.example.org/" + "é?>~" * length for length in (0, 1, 2, 60)]
    assert_cases(
        spark,
        links.share_token,
        {
            url: "u!" + base64.urlsafe_b64encode(url.encode()).decode().rstrip("=")
            for url in urls
        },
    )


def test_query_parameters_are_extracted_by_name(spark):
    cases = {
        "https://h/?cid=1&id=A%211#id=B": "A!1",
        "https://h/?id=first&id=second": "first",
        "https://h/a b?id=a+b%zz=%C3%A9?": "a+b%zz=é?",
        "https://h/?id=&id=x": "",
        "https://h/#?id=x": None,
        "https://h/?cid=1&ID=2": None,
    }
    assert_cases(spark, lambda x: links.query_parameter(x, "id"), cases)


def test_random_values_are_uniform_and_depend_only_on_seed_purpose_and_keys(spark):
    def sample_uniform(num_partitions, seed, purpose):
        df = (
            spark.range(4_000)
            .repartition(num_partitions)
            .select("id", draws.uniform(seed, purpose, ["id"], (2, 3)))
        )
        return [value for _, value in sorted(df.collect())]

    values = sample_uniform(1, 7, "a")
    assert values == sample_uniform(5, 7, "a")
    assert not set(values) & {*sample_uniform(1, 8, "a"), *sample_uniform(1, 7, "b")}
    assert all(
        abs(value - (2 + rank / 4_000)) < 0.03 and 2 <= value < 3
        for rank, value in enumerate(sorted(values))
    )


MEASURE_ROLES = Measures(
    spend="s",
    impressions="i",
    clicks="c",
    conversions="k",
    revenue="r",
    video_views="v",
)


def test_media_kpi_values(spark):
    kpis_df = spark.createDataFrame(
        [(50, 1000, 20, 0, 100, 200)], MEASURE_ROLES.names
    ).withColumns(media.media_kpis(MEASURE_ROLES))
    expected = {
        "ctr": 0.02,
        "cvr": 0,
        "cpm": 50,
        "cpc": 2.5,
        "cpa": None,
        "cpv": 0.25,
        "roas": 2,
        "aov": None,
    }
    assert kpis_df.drop(*MEASURE_ROLES.names).first().asDict() == expected


def test_media_kpis_are_selected_by_configured_measures_and_names(spark):
    assert list(
        media.media_kpis(replace(MEASURE_ROLES, conversions=None, revenue=None))
    ) == ["ctr", "cpm", "cpc", "cpv"]
    assert list(media.media_kpis(MEASURE_ROLES, ["roas", "ctr"])) == ["ctr", "roas"]
    with pytest.raises(ValueError, match="CTR"):
        media.media_kpis(MEASURE_ROLES, ["CTR"])


def test_funnel_rule_violations(spark):
    measures = Measures(None, "i", "c", "k", None, None, "v0", "v1", "v2", "v3", "v4")
    schema = ", ".join(f"{name} long" for name in measures.names)
    cases = {
        (
            10,
            11,
            12,
            1,
            1,
            1,
            1,
            2,
        ): "CLICKS>IMPRESSIONS;CONVERSIONS>CLICKS;VIDEO NOT IN ORDER",
        (5, 5, 5, 5, 5, 5, 5, 5): "",
        (None, 5, 6, 9, 1, None, 8, 7): "CONVERSIONS>CLICKS",
    }
    assert_cases(
        spark, lambda *_: media.funnel_rule_violations(measures), cases, schema
    )
    partial_measures = replace(measures, clicks=None, video_25=None)
    assert_cases(
        spark,
        lambda *_: media.funnel_rule_violations(partial_measures),
        dict.fromkeys(cases, ""),
        schema,
    )


def test_deepest_level_and_fact_spec_validation():
    assert get_deepest_level({"a": "xy", "b": "yz", "c": "x"}) == "b"
    with pytest.raises(ValueError, match="only one of"):
        FactSpec("day", ["s"], MEASURE_ROLES)
    with pytest.raises(ValueError, match="at least one measure"):
        FactSpec("day", ["x"], Measures())
