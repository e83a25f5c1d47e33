"""Read and write small metadata files through the Hadoop FileSystem API, using the cluster's configuration."""

import json
import re
import uuid
from collections.abc import Container, Iterator
from typing import Any

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape brackets, braces and wildcards so that Spark readers treat the path as a literal, not a glob."""
    return re.sub(r"[\[\]{}*?\\]", r"\\\g<0>", str(path))


class Folder:
    """A directory on any file system that Spark can access."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        self._files = self._locate("").getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, using the cluster's default file system if the path has no scheme."""
        return self._files.makeQualified(self._locate("")).toUri().toASCIIString()

    @property
    def resolved_uri(self) -> str:
        """The fully qualified URI with mount points resolved. The directory must exist."""
        return self._files.resolvePath(self._locate("")).toUri().toASCIIString()

    def create(self) -> "Folder":
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._locate(""))
        return self

    def exists(self, name: str = "") -> bool:
        """Return whether the directory, or the named entry under it, exists."""
        return self._files.exists(self._locate(name))

    def list(self, name: str = "") -> list[str]:
        """Return the sorted entry names in the directory, or in the named subdirectory."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._locate(name))
        )

    def count_files(self) -> int:
        """Count the files recursively."""
        return self._files.getContentSummary(self._locate("")).getFileCount()

    def holds_more_than(self, limit: int) -> bool:
        """Return whether the recursive count of files and directories exceeds ``limit``, stopping once it does."""
        directories = [self._locate("")]
        for directory in directories:
            statuses = self._files.listStatusIterator(directory)
            while statuses.hasNext():
                if (limit := limit - 1) < 0:
                    return True
                if (status := statuses.next()).isDirectory():
                    directories.append(status.getPath())
        return False

    def files_besides(self, known_paths: Container[str]) -> Iterator[str]:
        """Recursively yield relative file paths not in ``known_paths``. Known files incur no extra JVM calls."""
        to_paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths
        to_seq = self._jvm.scala.Predef.genericWrapArray
        directories = [""]
        for directory in directories:
            statuses = self._files.listStatus(self._locate(directory))
            for i, uri in enumerate(
                filter(None, to_seq(to_paths(statuses)).mkString("\0").split("\0"))
            ):
                if (path := directory + uri.rpartition("/")[2]) in known_paths:
                    continue
                if statuses[i].isDirectory():
                    directories.append(f"{path}/")
                else:
                    yield path

    def read_json(self, name: str) -> Any:
        """Read and parse a JSON file."""
        stream = self._files.open(self._locate(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def publish_json(self, name: str, content: Any) -> None:
        """Atomically create a JSON file, raising ``FileExistsError`` if it already exists.

        This detects an earlier writer but is not a lock: where rename overwrites, concurrent writers may both succeed.
        """
        staging_path = self._locate(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(staging_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(
            staging_path, self._locate(name)
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def _locate(self, name: str) -> Any:
        return self._hadoop_path(f"{self.path}/{name}")
