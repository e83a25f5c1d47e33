"""Daily fact sources for a QA run: tables, warehouses, CSV files, workbooks, or a folder mixing CSV and workbooks."""

import datetime as dt
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from mediatally.facts import FactSpec
from mediatally.functions.dates import parse_date
from mediatally.layouts import Layout, Sheet
from mediatally.operators.aggregate import daily_sums, extract_facts, sum_by
from mediatally.operators.rows import DateWindow, all_not_null, split_rows, stack
from mediatally.schema import cast_columns, column, require_columns
from mediatally.session import materialize, run_concurrently
from mediatally.sources.csv_files import read_csv_files
from mediatally.sources.delimited import read_delimited
from mediatally.sources.folders import list_files
from mediatally.sources.tables import read_source
from mediatally.sources.warehouse import Warehouse
from mediatally.sources.workbooks import (
    get_sheet_rows,
    skipped_workbooks,
    parse_workbooks,
)

WORKBOOK_EXTENSION = ".xlsx"

_MONEY_TYPE = "decimal(28,2)"


@dataclass(frozen=True)
class Extract:
    """Facts aggregated by date and all dimensions, with any rejected input in ``set_aside``."""

    facts: DataFrame
    set_aside: DataFrame | None = None

    def also_set_aside(self, rejected_df: DataFrame) -> "Extract":
        """Return a copy with ``rejected_df`` appended to the rejected input."""
        return Extract(
            self.facts,
            (
                rejected_df
                if self.set_aside is None
                else stack([self.set_aside, rejected_df])
            ),
        )


class FactSource(Protocol):
    """Interface for sources that produce an ``Extract``."""

    def extract(
        self, spark: SparkSession, spec: FactSpec, run_date: dt.date
    ) -> Extract:
        """Aggregate the source's facts, raising an error if ``spec`` references missing columns."""


@dataclass(frozen=True)
class TableFacts:
    """Facts from a date window of a table: the trailing ``days``, or ``first`` to ``last`` if both are set.

    ``table`` is a Parquet path or catalog name, or a warehouse table name if ``warehouse`` is set. Null keys are kept.
    """

    table: str
    days: int = 90
    first: dt.date | None = None
    last: dt.date | None = None
    warehouse: Warehouse | None = None

    def extract(
        self, spark: SparkSession, spec: FactSpec, run_date: dt.date
    ) -> Extract:
        """Aggregate the date window, pushing the aggregation down to the warehouse if one is configured."""
        has_date_range = self.first and self.last
        window = (
            DateWindow(self.first, self.last)
            if has_date_range
            else DateWindow.trailing(run_date, self.days)
        )
        if self.warehouse:
            return Extract(self.warehouse.extract(spark, self.table, spec, window))
        return Extract(extract_facts(read_source(spark, self.table), spec, window))


@dataclass(frozen=True)
class CsvFacts:
    """Facts from a folder of CSV exports, with columns matched by header. Rows with a null key are dropped."""

    folder: str
    layout: Layout
    date_pattern: str = "d/M/yyyy"
    separator: str = ","

    def extract(
        self, spark: SparkSession, spec: FactSpec, run_date: dt.date
    ) -> Extract:
        """Aggregate all files with no date filter. Decimal amounts are rounded to cents after summing."""
        files = list_files(spark, self.folder)
        read_csv = partial(
            read_csv_files, files, self.layout, self.date_pattern, self.separator
        )
        (valid_df, rejected_df), unread_df = run_concurrently(
            spark, [read_csv, files.unread]
        )
        facts_df = daily_sums(valid_df, spec)
        decimal_cols = [
            field.name
            for field in facts_df.schema
            if isinstance(field.dataType, DecimalType)
        ]
        return Extract(
            cast_columns(facts_df, decimal_cols, _MONEY_TYPE),
            stack([rejected_df, unread_df]),
        )


@dataclass(frozen=True)
class DelimitedFacts:
    """Facts from fixed-schema delimited files, such as another job's export. ``schema`` types the date as a string."""

    folder: str
    schema: str
    date_pattern: str = "yyyy-MM-dd"
    separator: str = ","
    line_breaks: bool = True

    def extract(
        self, spark: SparkSession, spec: FactSpec, run_date: dt.date
    ) -> Extract:
        """Aggregate all files, dropping rows with a null or empty key and rejecting rows with an unparseable date."""
        df = read_delimited(
            spark,
            self.folder,
            self.schema,
            self.separator,
            line_breaks=self.line_breaks,
        )
        return _sum_by_date_string(df.replace("", None), spec, self.date_pattern)


@dataclass(frozen=True)
class WorkbookFacts:
    """Facts from one sheet of every workbook in a folder. Rows with a null key are dropped."""

    folder: str
    layout: Layout
    sheet: str | None = None
    date_pattern: str | None = None
    """Date format for sheets that store dates as text. The layout must then declare the date as a string."""

    def extract(
        self, spark: SparkSession, spec: FactSpec, run_date: dt.date
    ) -> Extract:
        """Aggregate all workbooks with no date filter. Invalid files and unparseable date strings are rejected."""
        files = list_files(spark, self.folder)
        parsed_df = materialize(
            parse_workbooks(files.contents(), [Sheet(self.layout, self.sheet)])
        )
        sheet_df = get_sheet_rows(parsed_df)
        skipped_df = stack([skipped_workbooks(parsed_df), files.unread()])
        if not self.date_pattern:
            return Extract(daily_sums(sheet_df, spec), skipped_df)
        return _sum_by_date_string(sheet_df, spec, self.date_pattern).also_set_aside(
            skipped_df
        )


@dataclass(frozen=True)
class MixedFacts:
    """Facts from a landing folder. Files whose name contains ``.xlsx`` are read as workbooks and the rest as CSV.

    Each format has its own header layout, and the rows are unioned by column name. Two extra measures, ``csv_rows``
    and ``workbook_rows``, are available to count the rows from each format.
    """

    folder: str
    csv_layout: Layout
    workbook_layout: Layout
    sheet: str | None = None
    date_pattern: str = "d/M/yyyy"
    """Date format for CSV files, and for workbooks whose layout declares the date as a string."""
    separator: str = ","

    def extract(
        self, spark: SparkSession, spec: FactSpec, run_date: dt.date
    ) -> Extract:
        """Aggregate all files with no date filter, rejecting unrelated files, invalid rows and rows with a null key."""
        files = list_files(spark, self.folder)
        csv_files = files.named(lambda name: ~name.contains(WORKBOOK_EXTENSION))
        workbooks_df = files.named(
            lambda name: name.contains(WORKBOOK_EXTENSION)
        ).contents()
        read_jobs = [
            lambda: read_csv_files(
                csv_files, self.csv_layout, self.date_pattern, self.separator
            ),
            lambda: materialize(
                parse_workbooks(workbooks_df, [Sheet(self.workbook_layout, self.sheet)])
            ),
            files.unread,
        ]
        (csv_df, rejected_df), parsed_df, unread_df = run_concurrently(spark, read_jobs)

        sheet_df = get_sheet_rows(parsed_df)
        for df, description in (
            (csv_df, "the CSV layout"),
            (sheet_df, "the workbook layout"),
        ):
            require_columns(df, spec.keys, description)
        if dict(sheet_df.dtypes)[spec.date] == "string":
            sheet_df = sheet_df.withColumn(
                spec.date, parse_date(spec.date, self.date_pattern)
            )
        combined_df = stack(
            [
                csv_df.withColumn("csv_rows", F.lit(1)),
                sheet_df.withColumn("workbook_rows", F.lit(1)),
            ]
        )
        valid_df, null_key_df = split_rows(combined_df, all_not_null(spec.keys))
        missing_keys = F.concat_ws(
            ", ", *(F.when(column(key).isNull(), key) for key in spec.keys)
        )
        null_key_df = null_key_df.select(
            "path", "row_number", F.concat(F.lit("no "), missing_keys).alias("reason")
        )
        return Extract(
            daily_sums(valid_df, spec),
            stack([rejected_df, null_key_df, skipped_workbooks(parsed_df), unread_df]),
        )


def _sum_by_date_string(df: DataFrame, spec: FactSpec, pattern: str) -> Extract:
    """Aggregate rows whose date is a string. Rows with an unparseable date are summed by its raw value and rejected."""
    require_columns(df, spec.columns, "the fact table")
    totals_df = materialize(
        sum_by(df.filter(all_not_null(spec.keys)), spec.keys, spec.measures.names)
    )
    parsed_date = parse_date(spec.date, pattern)
    invalid_date_df = totals_df.filter(parsed_date.isNull()).withColumn(
        "reason", F.lit(f"not a date in the pattern {pattern}")
    )
    return Extract(
        daily_sums(totals_df.withColumn(spec.date, parsed_date), spec), invalid_date_df
    )
