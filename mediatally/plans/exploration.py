"""Exploratory data profiling and sorted metric exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from mediatally.facts import FactSpec
from mediatally.operators.aggregate import sum_by, unpivot_metrics
from mediatally.operators.correlation import correlation_matrix
from mediatally.operators.profiling import describe_numeric, value_counts
from mediatally.operators.ranking import list_order_key, number_rows
from mediatally.schema import column, quote_names, require_columns
from mediatally.session import run_concurrently
from mediatally.sources.reports import Report


def explore(
    df: DataFrame,
    measures: Sequence[str],
    categorical_columns: Sequence[str],
    output_folder: str,
    preview_rows: int = 10,
) -> Report:
    """Profile a table for charting, writing ``preview``, ``summary``, ``class_counts`` and ``correlations``."""
    require_columns(df, [*measures, *categorical_columns], "the table to explore")
    report = Report.start(df.sparkSession, output_folder, "exploration")
    write_tasks = [
        lambda: report.write("preview", df.limit(preview_rows)),
        lambda: report.write("summary", describe_numeric(df, measures)),
        lambda: report.write("class_counts", value_counts(df, categorical_columns)),
        lambda: report.write("correlations", correlation_matrix(df, measures)),
    ]
    run_concurrently(df.sparkSession, write_tasks)
    return report.finish()


def export_sorted_metrics(
    facts: DataFrame, spec: FactSpec, output_folder: str
) -> Report:
    """Write ``metrics`` in long format, with its files sorted by measure (as listed), then date descending."""
    long_df = unpivot_metrics(
        sum_by(facts, spec.keys, spec.measures.names), spec.keys, spec.measures.names
    )
    sort_keys = [
        list_order_key("value_name", spec.measures.names),
        column(spec.date).desc_nulls_last(),
        *(column(name).asc_nulls_last() for name in spec.dimensions),
    ]
    report = Report.start(facts.sparkSession, output_folder, "sorted_metrics")
    report.write(
        "metrics",
        number_rows(long_df, [], sort_keys).select(
            "position", "value_name", *quote_names(spec.keys), "value"
        ),
    )
    return report.finish()
