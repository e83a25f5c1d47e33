"""File ingestion: write email attachments to a landing zone and stage workbook sheets."""

import datetime as dt
import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mediatally.facts import FactSpec
from mediatally.functions.files import FOLDER_DIGITS, storage_path
from mediatally.layouts import Sheet
from mediatally.operators.rows import stack
from mediatally.session import spread
from mediatally.sources.blobs import save_files
from mediatally.sources.facts import WORKBOOK_EXTENSION, Extract, FactSource
from mediatally.sources.folders import list_files
from mediatally.sources.stored import stage, store
from mediatally.sources.workbooks import (
    get_sheet_rows,
    skipped_workbooks,
    parse_workbooks,
)


@dataclass(frozen=True)
class LandingZone:
    """A folder of landed files and a persisted listing of all input files, including those that failed to land."""

    folder: str
    listing: DataFrame

    @property
    def saved(self) -> DataFrame:
        """Successfully written files, with their ``saved_path``, ``byte_count`` and ``content_sha256``."""
        return self.listing.filter("byte_count IS NOT NULL").drop("reason")

    @property
    def unusable(self) -> DataFrame:
        """Files that could not be written and are missing from the folder, with the failure ``reason``."""
        return self.listing.filter("reason IS NOT NULL").drop(
            "saved_path", "byte_count", "content_sha256"
        )


@dataclass(frozen=True)
class LandedFacts:
    """Wraps a fact source that reads a landing zone, adding files that failed to land to its rejected records."""

    landing: LandingZone
    source: FactSource

    def extract(
        self, spark: SparkSession, spec: FactSpec, run_date: dt.date
    ) -> Extract:
        """Extract from the wrapped source and record landing failures as rejected."""
        return self.source.extract(spark, spec, run_date).also_set_aside(
            self.landing.unusable
        )


def land_files(
    files: DataFrame,
    output_folder: str,
    folder_digits: int = FOLDER_DIGITS,
    name: Column | str = "file_name",
) -> LandingZone:
    """Write each attachment's ``content`` to a unique path under ``files`` and record it in ``file_list``.

    Idempotent: reruns overwrite the same paths instead of creating duplicates.
    """
    folder = f"{output_folder}/files"
    path = storage_path("attachment_id", name, folder_digits)
    with_paths_df = spread(files, "attachment_id").withColumn("saved_path", path)
    reason = F.when(F.col("byte_count").isNull(), "not valid base64")
    return LandingZone(
        folder,
        store(
            save_files(with_paths_df, folder).withColumn("reason", reason),
            f"{output_folder}/file_list",
        ),
    )


def land_fact_files(files: DataFrame, output_folder: str) -> LandingZone:
    """Land attachments for ``MixedFacts``, ensuring each has the extension inferred from its untruncated name."""
    name = F.coalesce("file_name", F.lit(""))
    extension = F.when(name.contains(WORKBOOK_EXTENSION), WORKBOOK_EXTENSION).otherwise(
        ".csv"
    )
    name_with_extension = F.when(name.endswith(extension), name).otherwise(
        F.concat(name, extension)
    )
    return land_files(files, output_folder, name=name_with_extension)


def ingest_workbooks(
    spark: SparkSession,
    source: DataFrame | str,
    sheets: Sequence[Sheet],
    staging_folder: str,
    refresh: bool = False,
) -> tuple[list[DataFrame], DataFrame]:
    """Read workbooks from a folder or ``content`` column, returning one DataFrame per sheet and the skipped files.

    Workbooks are parsed on first use or on refresh; other runs read the staged cells.
    """

    def parse_source() -> DataFrame:
        if isinstance(source, str):
            files = list_files(spark, source)
            return stack([parse_workbooks(files.contents(), sheets), files.unread()])
        return parse_workbooks(spread(source, *source.drop("content").columns), sheets)

    # Key the staging path by layout so that data staged for different sheets or columns is never reused.
    layout_hash = hashlib.sha256(repr(list(sheets)).encode()).hexdigest()[:12]
    parsed_df = stage(
        spark, f"{staging_folder}/workbook_cells_{layout_hash}", parse_source, refresh
    )
    return [
        get_sheet_rows(parsed_df, index) for index in range(len(sheets))
    ], skipped_workbooks(parsed_df)
