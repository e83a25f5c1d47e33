"""Reports: sets of related named tables stored in one timestamped directory."""

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from itertools import chain, count, filterfalse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediatally.operators.ranking import Order
from mediatally.operators.rows import stack
from mediatally.session import run_concurrently
from mediatally.sources.spreadsheets import (
    FORMATS,
    ROWS_PER_WORKBOOK,
    write_spreadsheets,
)
from mediatally.sources.storage import Folder

_MANIFEST_FILE = "_contents.json"


class Report:
    """A report stored as one Parquet dataset per table. It is complete once ``finish`` has written the manifest."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.origins: dict[str, str] = {}
        """Maps each table name to its origin: ``fresh`` or ``template``."""
        self._folder = Folder(spark, path)
        self._tables: dict[str, DataFrame] = {}

    @classmethod
    def start(
        cls,
        spark: SparkSession,
        base_dir: str,
        prefix: str,
        run_time: dt.datetime | None = None,
    ) -> "Report":
        """Start a report under ``base_dir``, named after the prefix and run time (default: the current UTC time).

        An existing report with the same name, complete or not, is never overwritten; the new one gets a numeric suffix.
        """
        name = f"{prefix}_{run_time or dt.datetime.now(dt.UTC):%Y%m%d_%H%M%S}"
        candidate_names = chain([name], (f"{name}_{attempt}" for attempt in count(2)))
        return cls(
            spark,
            f"{base_dir}/{next(filterfalse(Folder(spark, base_dir).exists, candidate_names))}",
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Report":
        """Open a complete report."""
        report = cls(spark, path)
        if not report._folder.exists(_MANIFEST_FILE):
            raise FileNotFoundError(f"no complete report at {path}")
        report.origins = report._folder.read_json(_MANIFEST_FILE)
        return report

    @property
    def path(self) -> str:
        """The report directory."""
        return self._folder.path

    def write(self, name: str, df: DataFrame, origin: str = "fresh") -> DataFrame:
        """Write a table and read it back, so that downstream steps do not recompute it."""
        if (
            not name
            or name[0] in "._"
            or name in FORMATS
            or "/" in name
            or "\\" in name
        ):
            raise ValueError(f"{name!r} cannot name a table")
        path = f"{self.path}/{name}"
        df.write.parquet(path)
        self.origins[name] = origin
        self._tables[name] = self.spark.read.schema(df.schema).parquet(path)
        return self._tables[name]

    def write_all(
        self, tables: Mapping[str, DataFrame], origin: str = "fresh"
    ) -> "Report":
        """Write independent tables concurrently."""
        self.origins.update(dict.fromkeys(tables, origin))
        run_concurrently(
            self.spark,
            (partial(self.write, name, df, origin) for name, df in tables.items()),
        )
        return self

    def carry_over(self, template: "Report", names: Iterable[str]) -> "Report":
        """Copy the named tables from a template report, skipping any that this report already has."""
        return self.write_all(
            {name: template.read(name) for name in names if name not in self.origins},
            "template",
        )

    def read(self, name: str) -> DataFrame:
        """Read a table from the report."""
        if name not in self.origins:
            raise KeyError(
                f"the report at {self.path} has no table {name!r}; it has {list(self.origins)}"
            )
        if name not in self._tables:
            self._tables[name] = self.spark.read.parquet(f"{self.path}/{name}")
        return self._tables[name]

    def export(
        self,
        formats: Sequence[str] = FORMATS,
        order: Mapping[str, Order] | None = None,
        rows_per_workbook: int = ROWS_PER_WORKBOOK,
    ) -> "Report":
        """Export all tables written so far as spreadsheets, in the report's ``xlsx`` and ``csv`` subdirectories."""
        tables = {name: self.read(name) for name in self.origins}
        write_spreadsheets(tables, self.path, formats, order, rows_per_workbook)
        return self

    def finish(self) -> "Report":
        """Write the manifest, marking the report as complete."""
        self._folder.publish_json(_MANIFEST_FILE, self.origins)
        return self

    def contents(self) -> DataFrame:
        """Return one row per table with its ``table_name``, ``origin`` and stored ``row_count``."""
        row_count = F.count("*").alias("row_count")
        return stack(
            self.read(name).agg(
                F.lit(name).alias("table_name"),
                F.lit(origin).alias("origin"),
                row_count,
            )
            for name, origin in self.origins.items()
        )
