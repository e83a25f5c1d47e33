import datetime as dt
import logging

import pytest

from mediatally.layouts import DIGITS, PERFORMANCE_SHEET, WEB_SHEET
from mediatally.operators import campaign
from mediatally.operators.lookup import Dictionaries
from mediatally.plans.campaign import blend_tables
from mediatally.schema import SchemaError
from tests.support import assert_same_rows, get_executed_plan, collect_rows

RULES = [
    (9, "country", "Silvenka", "later"),
    (1, "country", "Silvenka", "SI"),
    (2, "country", "Namora", "NA"),
    (4, "model", "noel", "Noel"),
    (3, "model", "anoeli", "Anoeli"),
    (5, "model", "a+b", "plus"),
    (6, "target_group", "lal", "engager+lal"),
]
DEFAULT_AD = {
    "report_date": dt.date(2024, 12, 30),
    "market": "SI",
    "platform": "YT",
    "ad_name": "spot",
    "target_group": "LAL",
}
DEFAULT_VISIT = {
    "source_medium": "youtube",
    "keyword": "x_spot",
    "date_text": "20241230",
    "country": "Silvenka",
    "country_short": "SI",
}


def table(spark, sheet, defaults, overrides):
    type_defaults = {"string": "x", "bigint": 1, "double": 1.0}
    rows = [
        [
            (defaults | override).get(field.name, type_defaults.get(field.type))
            for field in sheet.layout
        ]
        for override in overrides
    ]
    return spark.createDataFrame(
        rows,
        ", ".join(
            f"{field.name} {field.type.replace(DIGITS, 'string')}"
            for field in sheet.layout
        ),
    )


def make_ads(spark, *overrides):
    return table(spark, PERFORMANCE_SHEET, DEFAULT_AD, overrides)


def visits(spark, *overrides):
    return table(spark, WEB_SHEET, DEFAULT_VISIT, overrides)


@pytest.fixture(scope="module")
def rules(spark):
    return spark.createDataFrame(
        RULES, "rule_order long, rule_set string, match_text string, mapped_to string"
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("max_inline_rules", [100, 2])
def test_small_and_large_dictionaries_give_same_results(spark, rules, max_inline_rules):
    dictionaries = Dictionaries(rules, max_inline_rules)
    expected_labels = {
        "NOEL_anoeli": "Anoeli",
        "x_noel": "Noel",
        "A+B": "plus",
        "aab": "",
        "PLUS": "plus",
        "": "",
        None: None,
    }
    texts_df = spark.createDataFrame(
        [(text,) for text in [*expected_labels, "x_noel"]], "text string"
    )
    assert_same_rows(
        dictionaries.map_keywords(texts_df, "text", {"label": "model"}),
        [*expected_labels.items(), ("x_noel", "Noel")],
    )
    assert {
        label
        for _, label in collect_rows(
            dictionaries.map_keywords(texts_df, "text", {"label": "unknown"})
        )
    } == {"", None}

    expected_codes = {"Silvenka": "SI", "silvenka": None, "Namora": "NA", None: None}
    result_df = dictionaries.look_up(
        spark.createDataFrame([(name,) for name in expected_codes], "name string"),
        "country",
        "name",
        "code",
    )
    assert ("Broadcast" in get_executed_plan(result_df)) == (
        max_inline_rules >= len(RULES)
    )
    assert_same_rows(result_df, expected_codes.items())


def test_deduplicates_after_normalizing_and_before_aggregating(spark, rules):
    normalized = {"phase": "Eyewear"}
    unnormalized = {
        "campaign_name": "x__",
        "market": "SL",
        "platform": "IG+YT mix",
        "phase": "eyewear_guaranteed",
    }
    raw_df = make_ads(
        spark,
        normalized,
        unnormalized,
        normalized | {"clicks": 10, "atc": None},
        {"platform": None},
        normalized | {"ad_name": "Spot_H"},
    )
    clean_df = campaign.clean_ad_performance(raw_df, Dictionaries(rules))
    assert_same_rows(
        clean_df.select(
            "final_week",
            "final_country",
            "ad_name",
            "ad_orientation",
            "target_group_new",
            "clicks",
            "atc",
        ),
        [
            ("2024/KW1", "CEE", "spot", "", "engager+lal", 11, 1),
            ("2024/KW1", "CEE", "spot_h", "", "engager+lal", 1, 1),
        ],
    )


def test_blend_fans_out_measures_and_supports_case_insensitive_join(spark, rules):
    clean_ads_df = campaign.clean_ad_performance(
        make_ads(spark, {}, {"gender": "y"}, {"ad_name": "unseen"}), Dictionaries(rules)
    )
    raw_visits_df = visits(
        spark,
        {"sessions": 5},
        {"keyword": "x_SPOT", "sessions": 7},
        {"country": "Nowhere", "sessions": 9},
    )
    clean_visits_df = campaign.clean_web_analytics(raw_visits_df, Dictionaries(rules))
    common_rows = [
        ("Combined", 5),
        ("Combined", 5),
        ("Performance Only", None),
        ("GA Only", 9),
    ]
    for ignore_case, extra_rows in (
        (False, [("GA Only", 7)]),
        (True, [("Combined", 7)] * 2),
    ):
        assert_same_rows(
            campaign.blend(clean_ads_df, clean_visits_df, ignore_case).select(
                "source", "sessions"
            ),
            common_rows + extra_rows,
        )


def test_campaign_job_stages_sources_and_reports_data_quality_issues(
    spark, rules, tmp_path, caplog
):
    def run_job(**options):
        return blend_tables(
            spark,
            "raw_ads",
            "raw_visits",
            Dictionaries(rules),
            str(tmp_path),
            **options,
        )

    make_ads(spark, {}).createOrReplaceTempView("raw_ads")
    raw_visits_df = visits(
        spark, {}, {"date_text": "(other)", "country_short": "SL"}, {"bounces": None}
    )
    raw_visits_df.createOrReplaceTempView("raw_visits")
    with caplog.at_level(logging.INFO, "mediatally"):
        first_report = run_job()
    assert "1 distinct country code errors" in caplog.text
    table_names = [
        "clean_performance",
        "clean_web",
        "undated_web",
        "country_code_errors",
        "blend",
    ]
    assert_same_rows(
        first_report.contents(), [(name, "fresh", 1) for name in table_names]
    )

    raw_visits_df.drop("keyword").createOrReplaceTempView("raw_visits")
    assert_same_rows(run_job().read("blend"), first_report.read("blend"))
    with pytest.raises(SchemaError, match="raw_visits lacks the columns .'keyword'."):
        run_job(refresh=True)
