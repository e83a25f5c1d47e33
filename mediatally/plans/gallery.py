"""Image job: extract image files and a manifest from stored result pages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from mediatally.functions.files import FOLDER_DIGITS, hash_prefixed_path
from mediatally.operators.naming import deduplicate_names_by_key
from mediatally.operators.pages import CardLayout, extract_card_images, extract_cards
from mediatally.session import repartition_by_size, materialize, spread
from mediatally.sources.blobs import save_files
from mediatally.sources.delimited import write_delimited
from mediatally.sources.reports import Report


def assign_image_names(
    pages: DataFrame, keys: Sequence[str], layout: CardLayout
) -> DataFrame:
    """Extract the image from each complete card and assign it a unique ``file_name``."""
    images = materialize(
        extract_card_images(extract_cards(spread(pages, *keys), keys, layout))
    )
    return deduplicate_names_by_key(
        images, [*keys, "card_number"], "base_name", "file_name"
    )


def export_images(
    pages: DataFrame,
    keys: Sequence[str],
    layout: CardLayout,
    output_folder: str,
    folder_digits: int = FOLDER_DIGITS,
) -> Report:
    """Save inline images to their ``saved_path`` under ``images``, and write the ``cards`` table and ``manifest``.

    Reruns overwrite the same files. Remote images are only listed; use ``download_links_and_images`` to fetch them.
    """
    images_df = repartition_by_size(
        assign_image_names(pages, keys, layout), "file_name"
    )
    with_paths_df = images_df.withColumn(
        "saved_path", hash_prefixed_path("file_name", folder_digits)
    )
    report = Report.start(pages.sparkSession, output_folder, "gallery")
    cards_df = report.write(
        "cards", save_files(with_paths_df, f"{output_folder}/images")
    )
    write_delimited(
        cards_df.select("file_name", "title", "link"), f"{report.path}/manifest"
    )
    return report.finish()
