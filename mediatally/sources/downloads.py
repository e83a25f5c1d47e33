"""Bulk downloads, either over HTTP or replayed from a table of responses recorded by a crawler."""

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from http.client import HTTPException, HTTPResponse, IncompleteRead
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediatally.batches import expand_rows
from mediatally.functions.files import decode_base64
from mediatally.operators.trees import CYCLIC, resolve_hierarchy
from mediatally.session import repartition_by_size
from mediatally.sources.blobs import save_files
from mediatally.sources.file_store import FileStore

_TIMEOUT_SECONDS = 60
_CHUNK_BYTES = 1 << 20
# Retryable HTTP statuses: timeouts, throttling and transient server errors.
_TRANSIENT_STATUSES = (408, 429, 500, 502, 503, 504)
_REDIRECT_STATUSES = (301, 302, 303, 307, 308)


class Downloader(Protocol):
    """Interface for fetching files. A failed download sets the row's ``error`` instead of failing the job."""

    def fetch_all(self, requests_df: DataFrame) -> DataFrame:
        """Add the ``content`` of each row's ``url``, or an ``error`` if it cannot be fetched."""

    def download(self, manifest_df: DataFrame, folder: str) -> DataFrame:
        """Download each row's ``url`` to its ``saved_path``, adding ``byte_count``, ``content_sha256`` and ``error``.

        Files may be written lazily, so callers should materialize the result.
        """


def fetch_url(url: str) -> Iterator[bytes]:
    """Stream an HTTP(S) URL in chunks. Other schemes are rejected so input data cannot point a task at local files."""
    if not url.lower().startswith(("https://", "http://")):
        raise ValueError("not a web address")
    return _iter_chunks(urllib.request.urlopen(url, timeout=_TIMEOUT_SECONDS))


def _iter_chunks(response: HTTPResponse) -> Iterator[bytes]:
    with response:
        while chunk := response.read(_CHUNK_BYTES):
            yield chunk
        if response.length:
            raise IncompleteRead(b"", response.length)


class _FetchError(Exception):
    """Wraps a fetch failure to distinguish it from a storage failure, which must fail the job."""


@dataclass(frozen=True)
class HttpDownloader:
    """Fetch URLs on executors, retrying transient failures with the backoff delays in ``pauses`` (seconds).

    ``fetch`` returns the content as bytes or as an iterable of chunks. At most ``connections`` downloads run
    concurrently, by default one per core.
    """

    fetch: Callable[[str], bytes | Iterable[bytes]] = fetch_url
    connections: int | None = None
    pauses: tuple[float, ...] = (1, 2, 4, 8)

    def fetch_all(self, requests_df: DataFrame) -> DataFrame:
        """Fetch each URL lazily, when the result is evaluated."""

        def fetch_content(url: str | None) -> Iterator[tuple]:
            yield self._get(url, b"".join)

        return expand_rows(
            self._dealt(requests_df),
            requests_df.columns,
            ["url"],
            fetch_content,
            "content binary, error string",
            8,
        )

    def download(self, manifest_df: DataFrame, folder: str) -> DataFrame:
        """Stream files to the store, skipping those that already exist so that an interrupted job can resume."""
        store = FileStore.at(manifest_df.sparkSession, folder)

        def write_chunks(path: str, chunks: Iterable[bytes]) -> None:
            with store.create(path) as stream:
                stream.writelines(chunks)

        def download_file(url: str | None, path: str) -> Iterator[tuple]:
            _, error = (
                (None, None)
                if store.exists(path)
                else self._get(url, partial(write_chunks, path))
            )
            yield (None, None, error) if error else (*store.describe(path), None)

        result_schema = "byte_count bigint, content_sha256 string, error string"
        return expand_rows(
            self._dealt(manifest_df),
            manifest_df.columns,
            ["url", "saved_path"],
            download_file,
            result_schema,
        )

    def _dealt(self, df: DataFrame) -> DataFrame:
        return df.repartition(
            self.connections or df.sparkSession.sparkContext.defaultParallelism
        )

    def _get(
        self, url: str | None, consume: Callable[[Iterable[bytes]], bytes | None]
    ) -> tuple[bytes | None, str | None]:
        for delay in (*self.pauses, None):
            try:
                return consume(self._pieces(url or "")), None
            except _FetchError as exc:
                cause = exc.__cause__
                is_permanent = (
                    isinstance(cause, urllib.error.HTTPError)
                    and cause.code not in _TRANSIENT_STATUSES
                )
                if delay is None or is_permanent or isinstance(cause, ValueError):
                    return None, f"{type(cause).__name__}: {cause}"
                time.sleep(delay)

    def _pieces(self, url: str) -> Iterator[bytes]:
        try:
            content = self.fetch(url)
            yield from [content] if isinstance(content, bytes) else content
        except (OSError, HTTPException, ValueError) as exc:
            raise _FetchError from exc


@dataclass(frozen=True)
class ReplayDownloader:
    """Replay recorded responses with columns ``response_id``, ``url``, ``status``, ``location`` and base64 ``body``.

    Each URL resolves to its first response, by id, that is neither a connection error nor a transient failure.
    Redirects are followed without a hop limit. Only status 200 with a valid body yields a file; otherwise ``error`` is
    ``no answer``, ``redirect loop``, ``bad body`` or ``bad status``. Redirect chains are resolved by pointer doubling
    on a narrow projection, and only the requested bodies are decoded.
    """

    responses: DataFrame

    def fetch_all(self, requests_df: DataFrame) -> DataFrame:
        """Join each request to its final response after redirects."""
        responses_df = self.responses.selectExpr("response_id", "status", "body")
        joined_df = requests_df.join(self._endings, "url", "left").join(
            responses_df, "response_id", "left"
        )
        error = (
            F.when(F.col("_loops"), "redirect loop")
            .when(F.col("response_id").isNull(), "no answer")
            .when(F.col("status") != 200, "bad status")
            .when(F.col("content").isNull(), "bad body")
        )
        decoded_df = joined_df.withColumn("content", decode_base64("body")).withColumn(
            "error", error
        )
        return decoded_df.select(
            *requests_df.columns,
            F.expr("IF(error IS NULL, content, NULL) AS content"),
            "error",
        )

    def download(self, manifest_df: DataFrame, folder: str) -> DataFrame:
        """Save the recorded response bodies as files. A rerun overwrites the same files."""
        saved_df = save_files(
            repartition_by_size(self.fetch_all(manifest_df), "saved_path"), folder
        )
        return saved_df.select(
            *manifest_df.columns, "byte_count", "content_sha256", "error"
        )

    @cached_property
    def _endings(self) -> DataFrame:
        """Map each ``url`` that has a response to its final ``response_id``, flagging redirect loops in ``_loops``."""
        non_transient_df = self.responses.filter(
            ~F.col("status").isin(*_TRANSIENT_STATUSES)
        )
        redirect_target = F.when(
            F.col("status").isin(*_REDIRECT_STATUSES), F.col("location")
        )
        first_response_df = non_transient_df.groupBy("url").agg(
            F.min("response_id").alias("response_id"),
            F.min_by(redirect_target, "response_id").alias("leads_to"),
        )
        chains_df = resolve_hierarchy(first_response_df, "url", "leads_to")
        terminal_df = chains_df.filter("leads_to IS NULL").selectExpr(
            "url AS root_id", "response_id"
        )
        is_cyclic = (F.col("status") == CYCLIC).alias("_loops")
        return (
            chains_df.select("url", "root_id", is_cyclic)
            .join(terminal_df, "root_id", "left")
            .drop("root_id")
        )
