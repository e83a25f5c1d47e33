"""The daily data quality job: extract the facts once, run the checks, and write the results as one report."""

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediatally.facts import FactSpec, Levels, Measures, get_level_dimensions
from mediatally.functions.dates import WEEKDAYS
from mediatally.functions.media import funnel_rule_violations
from mediatally.operators import variation
from mediatally.operators.freshness import check_freshness
from mediatally.operators.levels import aggregate_by_bucket
from mediatally.operators.periods import period_change
from mediatally.operators.profiling import NULL_LABEL, frequency_profile
from mediatally.operators.ranking import Order
from mediatally.operators.rows import split_rows, stack
from mediatally.schema import SchemaError, column, quote_names
from mediatally.session import materialize, run_concurrently
from mediatally.sources.facts import FactSource
from mediatally.sources.reports import Report
from mediatally.sources.spreadsheets import require_formats


@dataclass(frozen=True)
class QaProfile:
    """Configuration for one account's data quality job."""

    name: str
    """The prefix of the report folder name."""
    source: FactSource
    facts: FactSpec
    freshness_by: Sequence[str]
    levels: Levels = field(default_factory=dict)
    """The aggregation levels at which time series are scored. If empty, the job only checks coverage."""
    week_ends_on: str = "Sat"
    bucket_days: Sequence[int] = (1, 7)
    scoring: variation.ScoringConfig = variation.DEFAULT_SCORING
    sort_scores: bool = False
    """Whether to sort the large score tables in report order, like the outliers. Costs one shuffle per table."""
    frequencies_of: Sequence[str] = ()
    null_label: str | None = NULL_LABEL
    compare_days: Sequence[int] = ()
    """Period lengths, in days, for period-over-period comparisons."""
    export_extract: Literal["inside", "beside"] | None = None
    """Where to write the aggregated input as table ``raw``: in the report, or in a separate one with the same timestamp."""
    sort_extract: bool = False
    """Whether to sort the exported extract by its dimensions and then by date. Costs one shuffle."""
    spreadsheets: Sequence[str] = ()
    """The formats (``xlsx`` or ``csv``) to export the report tables in, in addition to Parquet."""
    template: str | None = None
    """The folder of an earlier report to copy the ``template_tables`` from."""
    template_tables: Sequence[str] = ()

    def __post_init__(self) -> None:
        used_dimensions = [
            *get_level_dimensions(self.levels),
            *self.freshness_by,
            *self.frequencies_of,
        ]
        if unknown := [
            name
            for name in dict.fromkeys(used_dimensions)
            if name not in self.facts.dimensions
        ]:
            raise SchemaError(
                f"profile {self.name} uses {unknown}, which are not among its dimensions"
            )
        if self.compare_days and not self.levels:
            raise ValueError(f"profile {self.name} has no levels to compare periods at")
        if self.export_extract not in ("inside", "beside", None):
            raise ValueError(
                f"the extract can be exported 'inside' or 'beside', not {self.export_extract!r}"
            )
        require_formats(self.spreadsheets)
        if self.week_ends_on not in WEEKDAYS:
            raise ValueError(
                f"the week must end on one of {WEEKDAYS}, not {self.week_ends_on!r}"
            )


def run_qa(
    spark: SparkSession,
    profile: QaProfile,
    run_date: dt.date,
    output_folder: str,
    run_time: dt.datetime | None = None,
) -> Report:
    """Run the checks and write ``freshness``, ``scores_<level>`` for each level, ``outliers`` and ``invalid_rows``.

    Depending on the profile and its source, the report also includes ``frequencies``, ``changes``, ``raw``,
    ``set_aside`` and tables copied from a template.
    """
    template = Report.open(spark, profile.template) if profile.template else None
    extract = profile.source.extract(spark, profile.facts, run_date)
    report = Report.start(spark, output_folder, profile.name, run_time)
    checks = _QaChecks(
        report, _materialise_extract(report, extract.facts, profile), profile, run_date
    )
    run_concurrently(
        spark,
        [
            checks.score_series,
            checks.judge_freshness,
            checks.count_frequencies,
            checks.compare_periods,
        ],
    )
    if extract.set_aside is not None:
        report.write("set_aside", extract.set_aside)
    if template:
        report.carry_over(template, profile.template_tables)
    return report.export(profile.spreadsheets, _get_sort_orders(profile)).finish()


def quarantine_rows(facts: DataFrame, measures: Measures, output_folder: str) -> Report:
    """Split raw rows into a ``valid`` table and a ``quarantine`` table that lists each row's funnel rule violations."""
    validated = facts.withColumn("validation", funnel_rule_violations(measures))
    valid, invalid = split_rows(validated, F.col("validation") == "")
    report = Report.start(facts.sparkSession, output_folder, "funnel_check")
    return report.write_all(
        {"valid": valid.drop("validation"), "quarantine": invalid}
    ).finish()


def _get_sort_orders(profile: QaProfile) -> dict[str, Order]:
    """Return the sort order of each report table that has one, keyed by table name."""
    spec = profile.facts
    latest_first = [F.desc("max_date")]
    orders = {
        "freshness": latest_first,
        "invalid_rows": latest_first,
        "frequencies": ["variable_name", "position"],
    }
    if profile.levels:
        orders["outliers"] = variation.report_order(spec.measures, profile.levels)
    if profile.sort_scores:
        for name, dimensions in profile.levels.items():
            orders[f"scores_{name}"] = variation.report_order(
                spec.measures, {name: dimensions}
            )
    if profile.sort_extract:
        orders["raw"] = [
            column(name).asc_nulls_last() for name in (*spec.dimensions, spec.date)
        ]
    return orders


def _materialise_extract(
    report: Report, facts: DataFrame, profile: QaProfile
) -> DataFrame:
    """Materialize the extract so that all checks read the same rows and the source is queried only once."""
    if profile.export_extract and profile.sort_extract:
        # Sorting scans its input twice, so materialize first to avoid querying the source again.
        facts = materialize(facts).orderBy(*_get_sort_orders(profile)["raw"])
    if profile.export_extract == "beside":
        raw_report = Report(report.spark, f"{report.path}_raw").write_all(
            {"raw": facts}
        )
        return (
            raw_report.export(profile.spreadsheets, _get_sort_orders(profile))
            .finish()
            .read("raw")
        )
    return report.write("raw", facts) if profile.export_extract else materialize(facts)


def _shuffle_before_sort(df: DataFrame) -> DataFrame:
    """Shuffle rows filtered from large tables so that a subsequent sort does not rescan those tables for sampling."""
    return df.hint("rebalance", "max_date")


@dataclass(frozen=True)
class _QaChecks:
    """The independent checks of a QA run. Each writes its own tables and is skipped if the profile does not enable it."""

    report: Report
    facts: DataFrame
    profile: QaProfile
    run_date: dt.date

    def score_series(self) -> None:
        profile = self.profile
        measures = self.profile.facts.measures
        levels = self.profile.levels
        if not levels:
            return
        buckets = materialize(
            aggregate_by_bucket(self.facts, profile.facts, levels, profile.bucket_days),
            ["breakdown"],
        )
        scores = {
            f"scores_{name}": self._scores(buckets, {name: dimensions})
            for name, dimensions in levels.items()
        }
        invalid = variation.invalid_finest_buckets(
            buckets,
            measures,
            levels,
            min(profile.bucket_days),
            self.run_date,
            profile.scoring.recent_days,
        )
        self.report.write_all(
            {
                **scores,
                "invalid_rows": _shuffle_before_sort(invalid).orderBy(
                    F.desc("max_date")
                ),
            }
        )

        outliers = stack(variation.outliers(self.report.read(name)) for name in scores)
        key_columns = [
            "breakdown",
            "recent",
            "date_interval",
            "min_date",
            "max_date",
            *get_level_dimensions(levels),
        ]
        summary = outliers.select(
            *quote_names(key_columns), "value_name", "mean", "std", "value", "z_score"
        )
        self.report.write(
            "outliers",
            variation.sort_by_report_order(
                _shuffle_before_sort(summary), measures, levels
            ),
        )

    def judge_freshness(self) -> None:
        profile = self.profile
        date_column = self.profile.facts.date
        status = check_freshness(
            self.facts,
            date_column,
            profile.freshness_by,
            self.run_date,
            profile.week_ends_on,
        )
        self.report.write("freshness", status.orderBy(F.desc("max_date")))

    def count_frequencies(self) -> None:
        profile = self.profile
        date_column = self.profile.facts.date
        if profile.frequencies_of:
            counts = frequency_profile(
                self.facts, date_column, profile.frequencies_of, profile.null_label
            )
            self.report.write("frequencies", counts)

    def compare_periods(self) -> None:
        profile = self.profile
        if profile.compare_days:
            past_facts = self.facts.filter(column(profile.facts.date) < self.run_date)
            changes = period_change(
                past_facts,
                profile.facts,
                profile.levels,
                profile.compare_days,
                profile.scoring.kpis,
            )
            self.report.write("changes", changes)

    def _scores(self, buckets: DataFrame, level: Levels) -> DataFrame:
        measures = self.profile.facts.measures
        scored = variation.score_buckets(
            buckets, measures, level, self.run_date, self.profile.scoring
        )
        return (
            variation.sort_by_report_order(scored, measures, level)
            if self.profile.sort_scores
            else scored
        )
