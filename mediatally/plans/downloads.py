"""Download job: fetch the shared-link files and remote card images listed in manifests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediatally.functions.files import FOLDER_DIGITS, hash_prefixed_path, id_folder_path
from mediatally.operators.rows import stack
from mediatally.schema import quote_names
from mediatally.sources.downloads import HttpDownloader, Downloader
from mediatally.sources.stored import store


def download_links_and_images(
    links: DataFrame,
    images: DataFrame,
    output_folder: str,
    downloader: Downloader = HttpDownloader(),
    folder_digits: int = FOLDER_DIGITS,
    page_keys: Sequence[str] = ("page_id",),
) -> DataFrame:
    """Download ``resolve_shared_links`` files to ``shared`` and remote ``assign_image_names`` images to ``images``.

    Returns the persisted ``download_log``. Each link or card gets its own file and log row, which holds ``source_url``
    or the page keys and ``card_number``, the ``url``, and either ``saved_path``, ``byte_count`` and ``content_sha256``
    or an ``error``. Paths end in the manifest's file name unless that name is invalid. Errors are also written to
    ``failed_downloads``.
    """
    link_path = F.concat(
        F.lit("shared/"), id_folder_path("source_url", "stamped_name", folder_digits)
    )
    shared_files_df = links.filter("download_url IS NOT NULL").withColumn(
        "saved_path", link_path
    )
    image_path = F.concat(
        F.lit("images/"), hash_prefixed_path("file_name", folder_digits)
    )
    remote_images_df = images.filter("status = 'remote'").withColumn(
        "saved_path", image_path
    )
    card_keys = [*quote_names(page_keys), "card_number"]
    request_dfs = [
        shared_files_df.selectExpr("source_url", "download_url AS url", "saved_path"),
        remote_images_df.selectExpr(*card_keys, "image_url AS url", "saved_path"),
    ]
    results_df = downloader.download(
        stack(request_dfs).select("source_url", *card_keys, "url", "saved_path"),
        output_folder,
    )
    results_df = results_df.withColumn(
        "saved_path", F.expr("IF(error IS NULL, saved_path, NULL)")
    )
    log_df = store(results_df, f"{output_folder}/download_log")
    failed_df = log_df.filter("error IS NOT NULL").select(
        "source_url", *card_keys, "url", "error"
    )
    store(failed_df, f"{output_folder}/failed_downloads")
    return log_df
