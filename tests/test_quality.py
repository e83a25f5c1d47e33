import datetime as dt
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from mediatally import FactSpec, Measures
from mediatally.operators import anomalies, baselines, profiling, sketches, variation
from mediatally.operators.aggregate import daily_sums, extract_facts
from mediatally.operators.correlation import correlation_matrix
from mediatally.operators.freshness import check_freshness
from mediatally.operators.levels import aggregate_by_bucket
from mediatally.operators.periods import period_change
from mediatally.operators.rows import DateWindow
from mediatally.plans.qa import QaProfile, quarantine_rows, run_qa
from mediatally.schema import SchemaError
from mediatally.sources.facts import TableFacts
from mediatally.sources.reports import Report
from tests.support import assert_same_rows, collect_rows

# Column names contain spaces, dots and parentheses, like the headers of real exports.
SPEC = FactSpec(
    "The Day",
    ["a.b", "Sub/Type"],
    Measures(spend="Cost (EUR)", impressions="50% seen", clicks="clicks"),
)
FACT_SCHEMA = "`The Day` date, `a.b` string, `Sub/Type` string, `Cost (EUR)` double, `50% seen` long, clicks long"
TOP_LEVEL_GROUPING = {"Top": ["a.b"]}


def january(day):
    return dt.date(2024, 1, 1) + dt.timedelta(day - 1)


def facts(spark, *rows):
    return spark.createDataFrame(list(rows), FACT_SCHEMA)


def make_fact_row(day, key="k", spend=0.0, seen=0, clicks=0, part="p"):
    return day and january(day), key, part, spend, seen, clicks


def test_extract_preserves_nulls_and_daily_sums_do_not(spark):
    df = facts(
        spark,
        make_fact_row(1, None, 1.0),
        make_fact_row(1, "k", None),
        make_fact_row(None, "k", 2.0),
        make_fact_row(2, "k", 4.0),
    )
    extract_df = extract_facts(df, SPEC, DateWindow.trailing(january(2), 30))
    assert_same_rows(
        extract_df, [make_fact_row(1, None, 1.0), make_fact_row(1, "k", None)]
    )
    assert_same_rows(
        daily_sums(df, SPEC), [make_fact_row(1, "k", 0.0), make_fact_row(2, "k", 4.0)]
    )


@pytest.mark.parametrize(
    ("days", "buckets"),
    [
        (range(1, 31), [(3, 9, 7), (10, 16, 7), (17, 23, 7), (24, 30, 7)]),
        (range(8, 11), [(4, 10, 3)]),
    ],
)
def test_buckets_align_to_latest_date_and_drop_partial_oldest_bucket(
    spark, days, buckets
):
    bucketed_df = aggregate_by_bucket(
        facts(spark, *(make_fact_row(day, clicks=1) for day in days)),
        SPEC,
        TOP_LEVEL_GROUPING,
        [7],
    )
    assert_same_rows(
        bucketed_df.select("min_date", "max_date", "clicks"),
        [(january(start), january(end), n) for start, end, n in buckets],
    )


def test_each_level_has_its_own_latest_date(spark):
    df = facts(
        spark,
        make_fact_row(1, clicks=1),
        make_fact_row(2, clicks=2),
        make_fact_row(40, clicks=4, part=None),
    )
    levels = {**TOP_LEVEL_GROUPING, "Deep": ["a.b", "Sub/Type"]}
    weekly_df = aggregate_by_bucket(df, SPEC, levels, [7]).select(
        "breakdown", "max_date", "clicks"
    )
    assert_same_rows(weekly_df, [("Top", january(40), 4), ("Deep", january(2), 3)])
    changes_df = period_change(df, SPEC, levels, [1], kpis=[]).select(
        "breakdown", "date_range", "value_pct"
    )
    assert_same_rows(
        changes_df, [("Top", "2024-02-09", None), ("Deep", "2024-01-02", 1.0)]
    )


def test_daily_z_scores_and_outlier_flags(spark):
    series = {
        "eleven": [0.0] * 10 + [11.0],
        "ten": [0.0] * 9 + [10.0],
        "single": [5.0],
        "noise": [0.3] * 20 + [0.1 + 0.2],
    }
    rows = [
        make_fact_row(31 - len(spends) + i, key, spend)
        for key, spends in series.items()
        for i, spend in enumerate(spends)
    ]
    excluded_rows = [
        make_fact_row(1, "eleven", -1000.0),
        make_fact_row(2, "eleven", 1000.0, seen=1, clicks=2),
    ]
    scores_df = variation.score_days(
        facts(spark, *rows, *excluded_rows), SPEC.by("a.b"), january(37)
    )
    assert {name for (name,) in collect_rows(scores_df.select("value_name"))} == set(
        SPEC.measures.names
    )
    assert_same_rows(
        scores_df.where("recent = '!' AND value_name = 'Cost (EUR)'").select(
            "`a.b`", "mean", "std", "z_score", "outlier"
        ),
        [
            ("eleven", 1.0, 11**0.5, 10 / 11**0.5, "!"),
            ("ten", 1.0, 10**0.5, 9 / 10**0.5, ""),
            ("single", 5.0, None, None, ""),
            ("noise", 0.3, 0.0, None, ""),
        ],
    )


def test_period_changes(spark):
    period_clicks = {
        "up": (15, 10),
        "new": (5, None),
        "gone": (None, 5),
        "idle": (0, 0),
        "same": (3, 3),
    }
    rows = [
        make_fact_row(day, key, clicks=n)
        for key, pair in period_clicks.items()
        for day, n in zip((10, 7), pair)
        if n is not None
    ]
    changes_df = period_change(
        facts(spark, *rows, make_fact_row(6, "up", clicks=99)),
        SPEC,
        TOP_LEVEL_GROUPING,
        [2],
        kpis=[],
    )
    expected = {"up": 0.5, "new": None, "gone": -1.0, "same": 0.0}
    assert_same_rows(changes_df.select("`a.b`", "value_pct"), expected.items())
    assert changes_df.first().date_range == "2024-01-09 to 2024-01-10"


def test_freshness(spark):
    df = facts(
        spark,
        make_fact_row(30, "on time"),
        make_fact_row(27, "weekly"),
        make_fact_row(24, "late"),
        make_fact_row(31, None),
        make_fact_row(None, "undated"),
    )
    assert_same_rows(
        check_freshness(df, "The Day", ["a.b"], january(31)).drop(
            "min_date", "max_date"
        ),
        [
            ("on time", 0, "updated", "updated"),
            ("weekly", 3, "updated to last Sat", "* missing 3 days"),
            ("late", 6, "* missing 3 days", "* missing 6 days"),
        ],
    )


def test_iterative_detection_finds_masked_outliers(spark):
    spends = [10.0, 11.0] * 15 + [1e2, 1e4, 1e6]
    df = facts(
        spark,
        *(make_fact_row(day, spend=spend) for day, spend in enumerate(spends, 1)),
        make_fact_row(1, "single", 5.0),
    )
    outliers_df = anomalies.detect_outliers_iteratively(
        df, "The Day", ["a.b"], "Cost (EUR)"
    )
    assert_same_rows(
        outliers_df.select("round_number", "value"), [(1, 1e6), (2, 1e4), (3, 1e2)]
    )


def test_drop_is_attributed_to_missing_segment_and_ties_sort_nulls_last(spark):
    steady_rows = [
        make_fact_row(day, spend=1.0, part=part)
        for day in range(1, 21)
        for part in (None, "b", "a")
    ]
    stopped_rows = [
        make_fact_row(day, spend=100.0, part="stopped") for day in range(1, 20)
    ]
    contributors_df = anomalies.explain_outliers(
        facts(spark, *steady_rows, *stopped_rows),
        "The Day",
        ["a.b"],
        "Sub/Type",
        "Cost (EUR)",
    )
    assert_same_rows(
        contributors_df.select(*contributors_df.columns[3:]),
        [(1, "stopped", 0.0, -95.0), (2, "a", 1.0, 0.0), (3, "b", 1.0, 0.0)],
    )


def test_forecast_learns_weekly_seasonality_without_leaking_horizon_data(spark):
    history_rows = [
        make_fact_row(day, seen=50 if january(day).weekday() > 4 else 100)
        for day in range(1, 57)
    ]
    edge_case_rows = [make_fact_row(day, "zero") for day in range(1, 15)] + [
        make_fact_row(day, "short", seen=1) for day in range(44, 70)
    ]
    horizon = DateWindow(january(57), january(63))

    def run_forecast(*horizon_rows):
        df = facts(spark, *history_rows, *edge_case_rows, *horizon_rows)
        return collect_rows(
            baselines.forecast_days(df, "The Day", ["a.b"], "50% seen", horizon).drop(
                "actual"
            )
        )

    forecast = run_forecast()
    assert_same_rows(forecast, run_forecast(make_fact_row(57, seen=10**9)))
    assert {
        (key, day.weekday() > 4, round(value)) for key, day, _, value in forecast
    } == {
        ("k", False, 100),
        ("k", True, 50),
        ("zero", False, 0),
        ("zero", True, 0),
    }


@pytest.fixture(scope="module")
def measurements():
    rng = np.random.default_rng(1)
    x = rng.normal(size=900)
    pdf = pd.DataFrame(
        {
            "x": x,
            "far off": 1e9 + x + rng.normal(size=900),
            "tied": rng.integers(0, 3, 900) * 1.0,
        }
    )
    pdf = pdf.assign(
        constant=0.5, single=np.nan, empty=np.nan, partly=np.where(x > 0, 0.25, x)
    )
    pdf = pdf.mask(rng.random(pdf.shape) < 0.2).assign(
        positive=np.where(x > 0, x, np.nan)
    )
    pdf.loc[0, "single"] = 4.0
    return pdf


def create_double_df(spark, pdf):
    rows = [
        [None if np.isnan(value) else value for value in row]
        for row in pdf.to_numpy().tolist()
    ]
    return spark.createDataFrame(rows, ", ".join(f"`{name}` double" for name in pdf))


@pytest.mark.usefixtures("as_if_large")
def test_summary_statistics_match_pandas(spark, measurements):
    summary_pdf = profiling.describe_numeric(
        create_double_df(spark, measurements), list(measurements)
    ).toPandas()
    np.testing.assert_allclose(
        summary_pdf.set_index("column_name").loc[list(measurements)],
        measurements.describe().T,
        rtol=1e-6,
    )


def test_correlations_match_pandas(spark, measurements):
    corr_pdf = correlation_matrix(
        create_double_df(spark, measurements), list(measurements), decimals=9
    ).toPandas()
    matrix = corr_pdf.pivot(index="column_x", columns="column_y", values="correlation")
    np.testing.assert_allclose(
        matrix, measurements.corr().loc[matrix.index, matrix.columns], atol=1e-6
    )


def test_correlation_is_null_for_inexact_float_constant(spark):
    df = spark.range(0, 1_001, numPartitions=7).selectExpr("id", "0.1D AS constant")
    non_null_df = correlation_matrix(df, df.columns).where("correlation IS NOT NULL")
    assert collect_rows(non_null_df) == [("id", "id", 1_001, 1.0)]


def test_correlation_handles_scattered_nulls_and_low_pairwise_variance(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    nullable_exprs = (
        f"IF(hash(id, {i}) % 3 = 0, NULL, sin(id) + cos(id * {i})) AS c{i}"
        for i in range(1, 8)
    )
    df = spark.range(0, 3_000, numPartitions=3).selectExpr(
        "IF(id % 2 = 1, id, NULL) AS odd",
        "IF(id % 2 = 1, 0.1D, id) AS flat",
        "IF(id % 2 = 1, 1e12 + id, 0) AS far",
        *nullable_exprs,
    )
    corr_pdf = correlation_matrix(df, df.columns, decimals=9).toPandas()
    matrix = corr_pdf.pivot(index="column_x", columns="column_y", values="correlation")
    assert np.isnan(matrix.loc["odd", "flat"]) and matrix.loc[
        "odd", "far"
    ] == pytest.approx(1)
    np.testing.assert_allclose(
        matrix, df.toPandas().corr().loc[matrix.index, matrix.columns], atol=1e-6
    )


def test_sampling_is_order_independent_and_treats_duplicates_as_separate_rows(spark):
    df = spark.range(9_003).selectExpr(
        "IF(id < 3, NULL, 'big') AS kind", "IF(id % 3 = 0, 0, id) AS value"
    )
    sample = collect_rows(profiling.sample_groups(df, "kind", 900, seed=4))
    assert_same_rows(
        sample,
        profiling.sample_groups(
            df.repartition(3).orderBy(F.desc("value")), "kind", 900, seed=4
        ),
    )
    assert sorted(row[1:] for row in sample if row[0] is None) == [
        (0, 3),
        (1, 3),
        (2, 3),
    ]
    assert len(sample) == 903 and 250 < sample.count(("big", 0, 9_000)) < 350


def test_sketches_stay_within_error_bounds_above_capacity(spark):
    label_expr = """CASE WHEN id < 2000 THEN 'early' WHEN id % 100 = 0 THEN 'even' WHEN id % 250 = 1 THEN 'rare'
        ELSE string(id) END"""
    df = spark.range(200_000).selectExpr(
        f"{label_expr} AS label", "IF(id < 5, 'few', NULL) AS sparse"
    )
    frequent_df = sketches.approximate_frequent_values(df, df.columns).select(
        "column_value", "count_estimate"
    )
    assert dict(collect_rows(frequent_df)) == pytest.approx(
        {"early": 2_000, "even": 1_980, "few": 5}, abs=200
    )

    original, duplicated = (
        sketches.approximate_cardinality(input_df, [], ["label"]).first()
        for input_df in (df.coalesce(1), df.union(df))
    )
    assert (
        original.distinct_estimate
        == duplicated.distinct_estimate
        == pytest.approx(195_231, rel=0.03)
    )


def test_quarantine_preserves_all_rows(spark, tmp_path):
    valid_rows = [make_fact_row(1), make_fact_row(None, seen=None, clicks=3)]
    invalid_rows = [make_fact_row(2, clicks=1)] * 2
    report = quarantine_rows(
        facts(spark, *valid_rows, *invalid_rows), SPEC.measures, str(tmp_path)
    )
    assert_same_rows(report.read("valid"), valid_rows)
    assert_same_rows(
        report.read("quarantine"),
        [(*row, "CLICKS>IMPRESSIONS") for row in invalid_rows],
    )


@pytest.fixture
def profile(spark):
    rows = [make_fact_row(day, spend=1.0) for day in range(1, 21)] + [
        make_fact_row(21, spend=90.0),
        make_fact_row(22, clicks=1),
        make_fact_row(3, part=None),
    ]
    facts(spark, *rows).createOrReplaceTempView("small_facts")
    levels = {**TOP_LEVEL_GROUPING, "Deep": SPEC.dimensions}
    return QaProfile(
        "small",
        TableFacts("small_facts"),
        SPEC,
        ["a.b"],
        levels,
        frequencies_of=["Sub/Type"],
    )


def test_builds_qa_report_from_template(spark, profile, tmp_path):
    template_dfs = {
        name: spark.range(size)
        for name, size in (("notes", 2), ("scratch", 3), ("freshness", 4))
    }
    template = (
        Report.start(spark, str(tmp_path), "old").write_all(template_dfs).finish()
    )
    original_mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}
    profile = replace(
        profile,
        template=template.path,
        template_tables=["notes", "freshness"],
        export_extract="beside",
    )

    run_qa(spark, profile, january(23), str(tmp_path), dt.datetime(2024, 1, 23, 6, 30))

    report = Report.open(spark, f"{tmp_path}/small_20240123_063000")
    computed_tables = [
        "freshness",
        "scores_Top",
        "scores_Deep",
        "outliers",
        "invalid_rows",
        "frequencies",
    ]
    assert report.origins == dict.fromkeys(computed_tables, "fresh") | {
        "notes": "template"
    }
    assert_same_rows(report.read("notes"), [(0,), (1,)])
    outliers_df = report.read("outliers").select("breakdown", "max_date", "Sub/Type")
    assert_same_rows(
        outliers_df, [("Top", january(21), None), ("Deep", january(21), "p")]
    )
    assert_same_rows(
        report.read("invalid_rows").select("max_date", "validation"),
        [(january(22), "CLICKS>IMPRESSIONS")],
    )
    assert_same_rows(
        report.read("frequencies").select("variable_value", "position"),
        [("* NULL *", 1), ("p", 2)],
    )
    assert (
        Report.open(spark, f"{report.path}_raw")
        .read("raw")
        .where("`Sub/Type` IS NULL")
        .count()
        == 1
    )
    assert all(
        path.stat().st_mtime_ns == mtime for path, mtime in original_mtimes.items()
    )


def test_sort_scores_writes_rows_in_report_order(spark, profile, tmp_path):
    report = run_qa(
        spark,
        replace(profile, levels=TOP_LEVEL_GROUPING, sort_scores=True),
        january(23),
        str(tmp_path),
    )
    metrics = [*SPEC.measures.names, "ctr", "cpm", "cpc"]
    scores = report.read("scores_Top").collect()
    sort_keys = [
        (row.date_interval, metrics.index(row.value_name), -row.max_date.toordinal())
        for row in scores
    ]
    assert sort_keys == sorted(sort_keys)


def test_outliers_and_invalid_rows_are_computed_only_once(
    spark, profile, tmp_path, monkeypatch
):
    def patch_with_row_counter(func_name):
        original_func = getattr(variation, func_name)
        row_counter = spark.sparkContext.accumulator(0)

        def count_row(_):
            row_counter.add(1)
            return True

        count_udf = F.udf(count_row, "boolean").asNondeterministic()
        monkeypatch.setattr(
            variation,
            func_name,
            lambda *args: original_func(*args).where(count_udf("max_date")),
        )
        return row_counter

    outlier_counter = patch_with_row_counter("outliers")
    invalid_counter = patch_with_row_counter("invalid_finest_buckets")
    report = run_qa(spark, profile, january(23), str(tmp_path))
    assert outlier_counter.value == report.read("outliers").count() == 2
    assert invalid_counter.value == report.read("invalid_rows").count() == 1


def test_qa_results_are_sorted_by_date_desc_with_duplicates_and_null_keys(
    spark, tmp_path, as_if_large
):
    def run_qa_and_read_dates(name, rows):
        facts(spark, *rows).createOrReplaceTempView(name)
        profile = QaProfile(
            name, TableFacts(name), SPEC, ["a.b"], TOP_LEVEL_GROUPING, bucket_days=[1]
        )
        report = run_qa(spark, profile, january(70), str(tmp_path))
        return [
            list(pd.read_parquet(f"{report.path}/{table}").max_date)
            for table in ("outliers", "invalid_rows")
        ]

    valid_rows = [
        make_fact_row(day, spend=90.0 if day in (5, 25, 45) else 1.0)
        for day in range(1, 61)
    ]
    invalid_rows = [
        make_fact_row(day, spend=None, seen=None, clicks=1) for day in (61, 63, 62)
    ]
    null_key_rows = [make_fact_row(64, None, clicks=1), make_fact_row(None, clicks=1)]
    expected = [list(map(january, days)) for days in ((45, 25, 5), (63, 62, 61))]
    assert (
        run_qa_and_read_dates(
            "odd_facts", (valid_rows + invalid_rows + null_key_rows) * 2
        )
        == expected
    )
    assert run_qa_and_read_dates("no_facts", []) == [[], []]


def test_invalid_profiles_raise_before_writing_output(spark, profile, tmp_path):
    with pytest.raises(SchemaError, match="region"):
        replace(profile, levels={"Region": ["region"]})
    with pytest.raises(SchemaError, match="region"):
        run_qa(
            spark,
            replace(profile, facts=SPEC.by(*SPEC.dimensions, "region")),
            january(23),
            str(tmp_path),
        )
    with pytest.raises(FileNotFoundError, match="no_such_table"):
        run_qa(
            spark,
            replace(profile, source=TableFacts("no_such_table")),
            january(23),
            str(tmp_path),
        )
    assert not list(tmp_path.iterdir())
