"""Jobs that process stored drive API responses. Each job parses the payloads once for all of its output tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediatally.operators import drive
from mediatally.operators.joins import splittable
from mediatally.operators.records import flatten_json, to_long_format, to_wide_format
from mediatally.operators.rows import split_rows
from mediatally.session import materialize, materialize_all, run_concurrently, spread
from mediatally.sources.reports import Report


def parse_and_materialise(responses: DataFrame) -> DataFrame:
    """Parse the responses and materialize the result for reuse downstream."""
    return materialize(drive.parse_responses(spread(responses, "response_id")))


def list_drive_items(responses: DataFrame, output_folder: str) -> Report:
    """Write the current ``items`` and split them into ``files`` and ``folders`` tables."""
    parsed_df = parse_and_materialise(responses)
    report = Report.start(responses.sparkSession, output_folder, "drive_items")
    files, folders = split_rows(
        report.write("items", drive.list_items(parsed_df)), F.col("kind") == "file"
    )
    report.write_all(
        {
            "files": files,
            "folders": folders,
            "set_aside": drive.filter_invalid_responses(parsed_df),
        }
    )
    return report.finish()


def take_inventory(responses: DataFrame, output_folder: str) -> Report:
    """Write an ``inventory`` of all files under each drive's root."""
    parsed_df = parse_and_materialise(responses)
    report = Report.start(responses.sparkSession, output_folder, "drive_inventory")
    report.write_all(
        {
            "items": drive.list_items(parsed_df),
            "set_aside": drive.filter_invalid_responses(parsed_df),
        }
    )
    report.write("inventory", drive.build_file_inventory(report.read("items")))
    return report.finish()


def write_link_manifest(
    links: DataFrame,
    responses: DataFrame,
    output_folder: str,
    name: str | None = None,
    stamp: bool = True,
) -> Report:
    """Write a ``manifest`` of the files that shared links resolve to, and the remaining links as ``unresolved``.

    Target file names use ``name`` if given, otherwise the original name, plus the modification time if ``stamp`` is set.
    """
    link_files_df = drive.resolve_shared_links(
        links, drive.list_shares(drive.parse_responses(responses)), name, stamp
    )
    resolved_df, unresolved_df = split_rows(
        materialize(link_files_df), F.col("download_url").isNotNull()
    )
    report = Report.start(responses.sparkSession, output_folder, "shared_links")
    return report.write_all(
        {
            "manifest": resolved_df,
            "unresolved": unresolved_df.select("source_url", "item_id"),
        }
    ).finish()


def catalogue_links(
    messages: DataFrame,
    attachments: DataFrame,
    responses: DataFrame,
    direct_prefix: str,
    output_folder: str,
    file_fields: Sequence[str] = (),
) -> Report:
    """Write a ``catalog`` of all files linked from the messages, and the ``unresolved`` links.

    ``messages`` is the result of a mail search, whose ``fields`` determine the message columns included.
    ``file_fields`` selects from the fields supported by ``select_item_fields``; leave it empty to include all of them.
    The catalog has one row per attachment and file.
    """
    parsed_df = parse_and_materialise(responses)
    items, messages = materialize_all(drive.list_items(parsed_df), messages)
    links = attachments.select("attachment_id", "message_id", "source_url").join(
        messages, "message_id", "semi"
    )
    resolved_df = materialize(
        drive.resolve_links(links, items, drive.list_shares(parsed_df), direct_prefix)
    )
    files = drive.expand_links_to_files(
        resolved_df.select("attachment_id", "message_id", "item_id"), items
    )
    enriched_df = files.join(
        splittable(drive.select_item_fields(parsed_df, file_fields)), "file_id", "left"
    )
    tables = {
        "catalog": enriched_df.join(messages, "message_id"),
        "unresolved": resolved_df.filter("item_id IS NULL").select(*links.columns),
    }
    return (
        Report.start(responses.sparkSession, output_folder, "mailed_links")
        .write_all(tables)
        .finish()
    )


def flatten_responses(responses: DataFrame, output_folder: str) -> Report:
    """Flatten the JSON payloads and write all fields in both ``long`` and ``wide`` format."""
    records = materialize(
        flatten_json(spread(responses, "response_id"), ["response_id"], "payload")
    )
    report = Report.start(responses.sparkSession, output_folder, "api_records")
    write_tasks = [
        lambda: report.write("long", to_long_format(records)),
        lambda: report.write("wide", to_wide_format(records)),
        lambda: report.write(
            "set_aside", records.filter("reason IS NOT NULL").drop("leaves")
        ),
    ]
    run_concurrently(report.spark, write_tasks)
    return report.finish()
