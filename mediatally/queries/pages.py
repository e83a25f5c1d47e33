"""Queries that extract HTML elements, cards and images from the stored web pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediatally.operators import pages
from mediatally.operators.pages import Selector
from mediatally.operators.rows import stack
from mediatally.plans.gallery import export_images, assign_image_names
from mediatally.queries.agency import RESULT_CARDS
from mediatally.session import spread, new_scratch_path
from mediatally.sources.tables import read_table


def extract_elements(spark: SparkSession, folder: str) -> DataFrame:
    """Extract headings, links, images with alt text and ad blocks from both page tables."""
    selectors = {
        "h1": Selector("h1"),
        "a[href]": Selector("a", "href"),
        "img[alt]": Selector("img", "alt"),
        "div.ad": Selector("div", "class", "ad"),
    }
    pages_df = stack(
        read_table(spark, folder, table).select(
            F.lit(table).alias("page_table"), "page_id", "html"
        )
        for table in ("pages", "gallery_pages")
    )
    return pages.extract_elements(
        spread(pages_df, "page_id"), ["page_table", "page_id"], selectors
    )


def extract_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the title, link and image of each card on the gallery pages."""
    return pages.extract_cards(
        spread(read_table(spark, folder, "gallery_pages"), "page_id"),
        ["page_id"],
        RESULT_CARDS,
    )


def gallery_image_harvest(spark: SparkSession, folder: str) -> DataFrame:
    """Save the gallery's inline images, write their manifest and return all complete cards."""
    pages_df = read_table(spark, folder, "gallery_pages")
    report = export_images(
        pages_df, ["page_id"], RESULT_CARDS, new_scratch_path(spark, "gallery")
    )
    return report.read("cards").select(
        "page_id",
        "card_number",
        "title",
        "link",
        "base_name",
        "file_name",
        "status",
        "image_url",
        "byte_count",
        "content_sha256",
    )


def image_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the file name, title and link of each card's image without writing any files."""
    images_df = assign_image_names(
        read_table(spark, folder, "gallery_pages"), ["page_id"], RESULT_CARDS
    )
    return images_df.select("file_name", "title", "link")
