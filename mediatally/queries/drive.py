"""Queries for drives, items and links, built from recorded drive API responses."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediatally.functions.dates import utc_literal
from mediatally.operators import drive
from mediatally.operators.mail import MessageSearch, search_messages
from mediatally.operators.records import flatten_json, to_wide_format
from mediatally.plans import drive as jobs
from mediatally.plans.downloads import download_links_and_images
from mediatally.plans.gallery import assign_image_names
from mediatally.plans.mirror import DriveMirror
from mediatally.queries.agency import DIRECT_LINK_PREFIX, RESULT_CARDS
from mediatally.session import materialize, materialize_all, spread, new_scratch_path
from mediatally.sources.downloads import ReplayDownloader
from mediatally.sources.tables import read_table

FIRST_MIRROR_RUN = dt.datetime(2025, 1, 26)


def list_drives(spark: SparkSession, folder: str) -> DataFrame:
    """List all drives with their owner and quota."""
    return drive.list_drives(drive.parse_responses(_read_responses(spark, folder)))


def list_drive_items(spark: SparkSession, folder: str) -> DataFrame:
    """List the current files and folders, resolving shortcuts to their targets."""
    report = jobs.list_drive_items(
        _read_responses(spark, folder), new_scratch_path(spark, "drive")
    )
    return report.read("items").drop("listed_drive_id")


def drive_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the files under each drive's root, with their folder paths."""
    return jobs.take_inventory(
        _read_responses(spark, folder), new_scratch_path(spark, "drive")
    ).read("inventory")


def shared_folder_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the files in each shared folder with their relative paths, without following shortcuts."""
    parsed_df = jobs.parse_and_materialise(_read_responses(spark, folder))
    root_folders_df = (
        drive.list_shares(parsed_df)
        .filter("download_url IS NULL")
        .select("item_id")
        .distinct()
    )
    return drive.build_file_inventory(
        *materialize_all(drive.list_items(parsed_df), root_folders_df)
    )


def shared_folder_files(spark: SparkSession, folder: str) -> DataFrame:
    """List all files accessible through each shared folder link."""
    parsed_df = jobs.parse_and_materialise(_read_responses(spark, folder))
    return drive.list_shared_folder_files(
        drive.list_items(parsed_df), drive.list_shares(parsed_df)
    )


def shared_link_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Build a manifest with the target file and timestamped output name of each emailed shared link."""
    links_df = read_table(spark, folder, "mail_attachments")
    return jobs.write_link_manifest(
        links_df, _read_responses(spark, folder), new_scratch_path(spark, "drive")
    ).read("manifest")


def resolve_item_links(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each emailed link to its drive item."""
    parsed_df = jobs.parse_and_materialise(_read_responses(spark, folder))
    links_df = read_table(spark, folder, "mail_attachments").select(
        "attachment_id", "source_url"
    )
    resolved_df = drive.resolve_links(
        links_df,
        drive.list_items(parsed_df),
        drive.list_shares(parsed_df),
        DIRECT_LINK_PREFIX,
    )
    return resolved_df.drop("source_url")


def mailed_link_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """List the drive files linked from inbox messages with message and file metadata, expanding linked folders."""
    search = MessageSearch(fields=["has_attachments", "subject", "body_content"])
    file_fields = ["file_name", "created", "created_by", "size"]
    messages_df, folders_df, attachments_df = (
        read_table(spark, folder, f"mail_{name}")
        for name in ("messages", "folders", "attachments")
    )
    input_dfs = (
        search_messages(messages_df, folders_df, search),
        attachments_df,
        _read_responses(spark, folder),
    )
    report = jobs.catalogue_links(
        *input_dfs, DIRECT_LINK_PREFIX, new_scratch_path(spark, "drive"), file_fields
    )
    keys = ["attachment_id", "file_id", "mailbox", "message_id"]
    return report.read("catalog").select(*keys, *search.fields, *file_fields)


def download_linked_files(spark: SparkSession, folder: str) -> DataFrame:
    """Download emailed shared files and remote card images from recorded HTTP responses, and return the log."""
    shares_df = drive.list_shares(drive.parse_responses(_read_responses(spark, folder)))
    links_df = drive.resolve_shared_links(
        read_table(spark, folder, "mail_attachments"), shares_df
    )
    images_df = assign_image_names(
        read_table(spark, folder, "gallery_pages"), ["page_id"], RESULT_CARDS
    )
    return download_links_and_images(
        links_df,
        images_df,
        new_scratch_path(spark, "downloads"),
        _load_recorded_web(spark, folder),
    )


def mirror_drive_files(spark: SparkSession, folder: str) -> DataFrame:
    """Mirror all drives as of ``FIRST_MIRROR_RUN``, then sync to the latest state and return that sync's actions."""
    parsed_df = jobs.parse_and_materialise(_read_responses(spark, folder))
    downloader = _load_recorded_web(spark, folder)
    mirror = DriveMirror(spark, new_scratch_path(spark, "mirror"))
    first_run_df = parsed_df.filter(F.col("fetched_at") < utc_literal(FIRST_MIRROR_RUN))
    mirror.update(
        drive.build_file_inventory(drive.list_items(first_run_df)), downloader
    )
    return mirror.update(
        drive.build_file_inventory(drive.list_items(parsed_df)), downloader
    )


def flatten_api_records(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten JSON records of any schema to one row per leaf value. Also writes a wide-format table."""
    return jobs.flatten_responses(
        _read_responses(spark, folder), new_scratch_path(spark, "drive")
    ).read("long")


def records_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot the API records to one row per record and one column per distinct key."""
    flattened_df = flatten_json(
        spread(_read_responses(spark, folder), "response_id"),
        ["response_id"],
        "payload",
    )
    return to_wide_format(materialize(flattened_df))


def _read_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "drive_responses")


def _load_recorded_web(spark: SparkSession, folder: str) -> ReplayDownloader:
    return ReplayDownloader(read_table(spark, folder, "web_responses"))
