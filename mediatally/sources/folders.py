"""Read directories of files from many senders with Spark's file sources, on any storage the session can access.

Spark's file sources silently skip empty and hidden files. Here every file is either read or reported with a reason.

They also collect all file metadata on the driver, which does not scale to very many small files. Directories with many
entries are therefore listed into a table by the executors, which also read the small files, leaving only the large ones
to Spark's file sources. This requires storage that ``FileStore`` supports; otherwise Spark's sources read all files.
"""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mediatally.batches import expand_rows
from mediatally.session import AppendOnlyStore, repartition_by_size, materialize
from mediatally.sources.file_store import STAGING_DIR, FileStore, UnsupportedStoreError
from mediatally.sources.storage import Folder, escape_glob

_log = logging.getLogger(__name__)

# Directories with more entries than this use distributed listing.
_FEW_ENTRIES = 1_000
_SMALL_FILE_BYTES = 512 << 10
# Estimated cost of opening a file, as the number of bytes a task could process in the same time.
_OPEN_COST_BYTES = 8 << 10
_IGNORED_PATH_PATTERN = r"(^|/)(\.|_[^/=]*\z|_(?!metadata|common_metadata)[^/=]*/)|\._COPYING_(/|\z)|:[^/]*\z"
_SKIP_REASON_SQL = rf"""CASE WHEN path RLIKE r'(^|/)({STAGING_DIR}|_temporary)/|\._COPYING_(/|$)' THEN 'unfinished write'
    WHEN path RLIKE r'(^|/)(_SUCCESS|\.[^/]+\.crc)$' THEN 'file system marker'
    WHEN path RLIKE r'(^|/)(\.|_[^/=]*(/|$))' THEN 'hidden name'
    WHEN path RLIKE ':[^/]*$' THEN 'colon in the name'
    ELSE 'empty file' END"""


@dataclass(frozen=True)
class Files:
    """The files that Spark reads recursively under a directory, each identified by its relative ``path``."""

    folder: Folder
    _roots: list[str]
    _scan: DataFrame
    _chosen: Column

    @property
    def spark(self) -> SparkSession:
        """The session that reads the files."""
        return self._scan.sparkSession

    def named(self, predicate: Callable[[Column], Column]) -> "Files":
        """Filter by file name. Non-matching files are pruned during listing and never opened."""
        return replace(
            self,
            _chosen=self._chosen & predicate(_decode_uri(F.col("_metadata.file_name"))),
        )

    def listing(self) -> DataFrame:
        """Return each file's ``path`` and ``address`` (the join key for ``placed`` rows) without opening any file."""
        return self._scan.filter(self._chosen).select(
            self._path, self._address.alias("address")
        )

    def contents(self) -> DataFrame:
        """Return each file's ``path`` and full ``content``, which is null if the file exceeds the binary size limit."""
        files_df = self._scan.filter(self._chosen)
        max_length = self.spark.conf.get("spark.sql.sources.binaryFile.maxLength")
        oversized_df = files_df.filter(F.col("length") > int(max_length)).select(
            self._path, F.lit(None)
        )
        return (
            files_df.filter(F.col("length") <= int(max_length))
            .select(self._path, "content")
            .union(oversized_df)
        )

    def lines(self) -> DataFrame:
        """Return each line as ``value``, with the columns added by ``placed``. Large files are split across tasks."""
        return self.placed(
            self.spark.read.text(self._roots, recursiveFileLookup=True).filter(
                self._chosen
            )
        )

    def placed(self, scan_df: DataFrame) -> DataFrame:
        """Add each row's source file (``address``), block offset (``_block``) and order in the block (``_place``)."""
        block_start = F.col("_metadata.file_block_start")
        row_id = F.monotonically_increasing_id()
        return scan_df.select(
            "*",
            self._address.alias("address"),
            block_start.alias("_block"),
            row_id.alias("_place"),
        )

    @property
    def packed(self) -> DataFrame | None:
        """The materialized ``address`` and ``content`` of the small files, or None without distributed listing."""
        return None

    def unread(self) -> DataFrame:
        """Return the ``path`` and ``reason`` of every file that Spark skips, regardless of any file name filter.

        The directory is searched only if its file count shows that some files were skipped. The search runs on the
        driver, which also holds Spark's own file listing.
        """
        readable_df = (
            replace(self, _chosen=_is_readable_path()).listing().select("path")
        )
        skipped_paths = []
        if readable_df.count() < self.folder.count_files():
            skipped_paths = list(
                self.folder.files_besides(
                    set(readable_df.toArrow()["path"].to_pylist())
                )
            )
        skipped_df = self.spark.createDataFrame(
            pa.table({"path": pa.array(skipped_paths, pa.string())})
        )
        return skipped_df.withColumn("reason", F.expr(_SKIP_REASON_SQL))

    @property
    def _address(self) -> Column:
        return F.col("_metadata.file_path")

    @property
    def _path(self) -> Column:
        root_path = unquote(urlsplit(self.folder.uri).path).rstrip("/")
        full_path = _decode_uri(
            F.regexp_replace("_metadata.file_path", "^[^/]+:(//[^/]*)?", "")
        )
        return F.substr(full_path, F.lit(len(root_path) + 2)).alias("path")


@dataclass(frozen=True)
class _DistributedFiles(Files):
    """A Spark scan of the large files, plus DataFrames with the ``path`` and ``length`` of small and skipped files."""

    _store: FileStore
    _small: DataFrame
    _unread: DataFrame

    def named(self, predicate: Callable[[Column], Column]) -> "Files":
        return replace(
            super().named(predicate),
            _small=self._small.filter(predicate(F.substring_index("path", "/", -1))),
        )

    def listing(self) -> DataFrame:
        return super().listing().union(self._small.select("path", "path"))

    def contents(self) -> DataFrame:
        return super().contents().union(self._read_small())

    def lines(self) -> DataFrame:
        # Latin-1 maps each byte to one character, so lines round-trip even if they are not valid UTF-8.
        text = F.regexp_replace(
            F.decode("content", "ISO-8859-1"), r"\A\xEF\xBB\xBF", ""
        )
        line_array = F.regexp_extract_all(
            text, F.lit(r"(?!\z)([^\r\n]*+)(?:\r\n|\r|\n|\z)")
        )
        lines_df = self.packed.select("address", F.posexplode(line_array))
        return (
            super()
            .lines()
            .union(
                lines_df.selectExpr(
                    "string(encode(col, 'ISO-8859-1'))", "address", "0L", "pos"
                )
            )
        )

    @cached_property
    def packed(self) -> DataFrame:
        return materialize(self._read_small().withColumnRenamed("path", "address"))

    def unread(self) -> DataFrame:
        return self._unread.select("path", F.expr(_SKIP_REASON_SQL).alias("reason"))

    @property
    def _address(self) -> Column:
        return self._path

    def _read_small(self) -> DataFrame:
        store = self._store
        cost_bytes = self._small.agg(F.sum(F.col("length") + _OPEN_COST_BYTES)).first()[
            0
        ]
        partitioned_df = repartition_by_size(self._small, "path", size=cost_bytes or 0)
        return expand_rows(
            partitioned_df,
            ["path"],
            ["path"],
            lambda path: [(store.read(path),)],
            "content binary",
            64,
        )


def list_files(spark: SparkSession, folder: str) -> Files:
    """Recursively list the files under a directory. The path is treated as a literal, not a glob."""
    root_dir = Folder(spark, folder)
    if not root_dir.exists():
        raise FileNotFoundError(f"the folder {folder} does not exist")
    if root_dir.holds_more_than(_FEW_ENTRIES):
        try:
            return _list_files_distributed(
                spark, root_dir, FileStore.at(spark, root_dir.path)
            )
        except UnsupportedStoreError:
            _log.warning(
                "tasks cannot list %s, so the driver holds the list of all its files",
                folder,
            )
    scan_paths = [escape_glob(root_dir.path)]
    return Files(root_dir, scan_paths, _scan(spark, scan_paths), _is_readable_path())


def _list_files_distributed(
    spark: SparkSession, root_dir: Folder, store: FileStore
) -> Files:
    files_df = _walk_directories(spark, store)
    length = F.col("length")
    is_skipped = (length == 0) | F.col("path").rlike(_IGNORED_PATH_PATTERN)
    size_limits = spark._jconf.filesMaxPartitionBytes(), int(
        spark.conf.get("spark.sql.sources.binaryFile.maxLength")
    )
    # FileStore rejects paths that contain a backslash.
    is_small = (length <= min(_SMALL_FILE_BYTES, *size_limits)) & ~F.col(
        "path"
    ).contains("\\")
    large_files = files_df.filter(~is_skipped & ~is_small).select("path").collect()
    scan_paths = [escape_glob(f"{root_dir.path}/{row.path}") for row in large_files]
    small_df = files_df.filter(~is_skipped & is_small)
    skipped_df = files_df.filter(is_skipped)
    return _DistributedFiles(
        root_dir,
        scan_paths,
        _scan(spark, scan_paths),
        _is_readable_path(),
        store,
        small_df,
        skipped_df,
    )


def _walk_directories(spark: SparkSession, store: FileStore) -> DataFrame:
    """Return the ``path`` and ``length`` of all files, listing each directory level in parallel."""

    def list_entries(folder: str) -> Iterator[tuple]:
        try:
            yield from store.entries(folder)
        except (OSError, pa.ArrowException):
            if folder:
                raise

    all_entries = AppendOnlyStore(spark)
    dirs_df = spark.sql("SELECT '' AS path")
    pending_dirs = 1
    while pending_dirs:
        entries_df = expand_rows(
            dirs_df, [], ["path"], list_entries, "path string, length bigint"
        )
        entries_df, pending_dirs = all_entries.add(entries_df, F.col("length").isNull())
        dirs_df = repartition_by_size(entries_df.filter("length IS NULL"), "path")
    if all_entries.read().isEmpty():
        raise UnsupportedStoreError(f"tasks cannot reach {store.uri}")
    files_df = all_entries.read().filter("length IS NOT NULL")
    # Hadoop's local file system omits its checksum files from listings, so exclude them here too.
    return (
        files_df.filter(~F.col("path").rlike(r"(^|/)\.[^/]*\.crc\z"))
        if store.uri.startswith("file:")
        else files_df
    )


def _scan(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.read.load(paths, "binaryFile", recursiveFileLookup=True)


def _is_readable_path() -> Column:
    """Exclude file names with a colon: Hadoop lists such files, but parses the name as a URI when opening them."""
    return ~F.col("_metadata.file_name").contains(":")


def _decode_uri(uri: Column) -> Column:
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
