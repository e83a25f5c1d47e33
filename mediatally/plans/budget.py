"""Budget job: build dashboard tables from budget plans."""

from pyspark.sql import DataFrame

from mediatally.operators.allocation import (
    VariationConfig,
    build_score_panel,
    simulate_plan,
)
from mediatally.session import run_concurrently
from mediatally.sources.reports import Report


def export_dashboard(plans: DataFrame, seed: int, output_folder: str) -> Report:
    """Write the weekly ``performance`` and brand ``scores`` tables. Output is deterministic for a given seed."""
    variation_config = VariationConfig(seed)
    report = Report.start(plans.sparkSession, output_folder, "plan_dashboard")
    write_tasks = [
        lambda: report.write("performance", simulate_plan(plans, variation_config)),
        lambda: report.write("scores", build_score_panel(plans, variation_config)),
    ]
    run_concurrently(report.spark, write_tasks)
    return report.finish()
