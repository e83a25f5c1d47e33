"""File-level I/O on shared storage from Python tasks.

Python workers cannot use Spark's Hadoop file systems, so they access storage through PyArrow. The driver resolves the
directory first: a ``viewfs`` mount is resolved to its target, and schemes that PyArrow does not support are rejected.
Spark configs of the form ``spark.mediatally.store.<scheme>.<option>`` are passed to PyArrow as options, for example
``spark.mediatally.store.s3.endpoint_override``. Credentials come from the executor environment.
"""

import hashlib
import os
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from typing import BinaryIO
from urllib.parse import urlencode, urlsplit

from pyarrow import fs
from pyspark.sql import SparkSession

from mediatally.sources.storage import Folder

# Spark and Hadoop readers skip directories whose names begin with an underscore.
STAGING_DIR = "_drafts"

# Maps each supported Hadoop URI scheme to its PyArrow equivalent.
_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "s3n": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
}
_OPTION_PREFIX = "spark.mediatally.store"
_READ_BYTES = 1 << 20


class UnsupportedStoreError(ValueError):
    """Raised when Python tasks cannot access a directory's file system."""


class FileStore:
    """Task-side access to the files under a root directory. Writes are atomic, so tasks are safe to retry."""

    def __init__(self, uri: str) -> None:
        self.uri = uri
        self._opened: tuple[fs.FileSystem, str] | None = None
        self._folders: set[str] = set()

    @classmethod
    def at(cls, spark: SparkSession, directory: str) -> "FileStore":
        """Create a store for a directory, resolved using the session's configuration. Does not trigger a Spark job."""
        uri = str(directory)
        if urlsplit(uri).scheme in ("", "file", "hdfs", "viewfs"):
            uri = Folder(spark, uri).create().resolved_uri
        scheme, _, location = uri.partition(":")
        if scheme not in _SCHEMES:
            raise UnsupportedStoreError(
                f"files cannot be saved to {uri}; the schemes that can are {', '.join(_SCHEMES)}"
            )
        prefix = f"{_OPTION_PREFIX}.{_SCHEMES[scheme]}."
        settings = sorted(spark.conf.getAll.items())
        options = {
            key.removeprefix(prefix): value
            for key, value in settings
            if key.startswith(prefix)
        }
        return cls(
            f"{_SCHEMES[scheme]}:{location}?{urlencode(options)}".removesuffix("?")
        )

    @contextmanager
    def create(self, path: str) -> Iterator[BinaryIO]:
        """Open an output stream that is committed to the relative path if the block exits without an error."""
        with self._draft_of(path) as staging_name, self.open_draft(
            staging_name
        ) as stream:
            yield stream

    def write(self, path: str, content: bytes) -> None:
        """Write the content to a relative path."""
        with self.create(path) as stream:
            stream.write(content)

    def copy(self, source: str, path: str) -> None:
        """Copy a file within the store, using a hard link where possible and a file system copy otherwise."""
        with self._draft_of(path) as staging_name:
            target = self._make_room(f"{STAGING_DIR}/{staging_name}")
            if isinstance(self._files, fs.LocalFileSystem):
                with suppress(OSError):
                    return os.link(self._locate(source), target)
            self._files.copy_file(self._locate(source), target)

    def read(self, path: str) -> bytes:
        """Read the full content of a file."""
        with self._files.open_input_file(self._locate(path)) as stream:
            return stream.read()

    def exists(self, path: str) -> bool:
        """Return whether a file exists at the relative path."""
        return self._files.get_file_info(self._locate(path)).is_file

    def entries(self, directory: str = "") -> Iterator[tuple[str, int | None]]:
        """Yield the relative path and size (None for directories) of each entry in a directory, by default the root."""
        for entry in self._files.get_file_info(
            fs.FileSelector(posixpath.join(self._connect()[1], directory))
        ):
            if entry.is_file or entry.type == fs.FileType.Directory:
                yield posixpath.join(directory, posixpath.basename(entry.path)), (
                    entry.size if entry.is_file else None
                )

    def describe(self, path: str) -> tuple[int, str]:
        """Read a file back from storage and return its size and SHA-256 checksum."""
        digest = hashlib.sha256()
        with self._files.open_input_file(self._locate(path)) as stream:
            while chunk := stream.read(_READ_BYTES):
                digest.update(chunk)
            return stream.tell(), digest.hexdigest()

    def open_draft(self, staging_name: str) -> BinaryIO:
        """Open a new staging file, hidden from readers. Name the file or its directory with ``new_staging_name``."""
        return self._files.open_output_stream(
            self._make_room(f"{STAGING_DIR}/{staging_name}"), compression=None
        )

    def publish(self, staging_name: str, path: str) -> None:
        """Move a staging file to its final relative path. Idempotent, so a retried task can safely repeat it."""
        try:
            self._files.move(
                self._locate(f"{STAGING_DIR}/{staging_name}"), self._make_room(path)
            )
        except OSError:
            if self.exists(f"{STAGING_DIR}/{staging_name}") or not self.exists(path):
                raise

    def discard(self, staging_subdir: str) -> None:
        """Recursively delete a staging subdirectory created by this run."""
        with suppress(OSError):
            self._files.delete_dir(self._locate(f"{STAGING_DIR}/{staging_subdir}"))

    @contextmanager
    def _draft_of(self, path: str) -> Iterator[str]:
        self._locate(path)
        staging_name = new_staging_name()
        try:
            yield staging_name
        except BaseException:
            with suppress(OSError):
                self._files.delete_file(self._locate(f"{STAGING_DIR}/{staging_name}"))
            raise
        self.publish(staging_name, path)

    def _make_room(self, path: str) -> str:
        full_path = self._locate(path)
        if (parent_dir := posixpath.dirname(full_path)) not in self._folders:
            self._files.create_dir(parent_dir)
            self._folders.add(parent_dir)
        return full_path

    def _locate(self, path: str) -> str:
        if not path or "\\" in path or {"", ".", ".."} & set(path.split("/")):
            raise ValueError(f"{path!r} is not a path inside the output folder")
        return posixpath.join(self._connect()[1], path)

    @property
    def _files(self) -> fs.FileSystem:
        return self._connect()[0]

    def _connect(self) -> tuple[fs.FileSystem, str]:
        if self._opened is None:
            self._opened = fs.FileSystem.from_uri(self.uri)
        return self._opened


def new_staging_name() -> str:
    """Generate a staging file or directory name that is unique across jobs and task attempts."""
    return uuid.uuid4().hex
