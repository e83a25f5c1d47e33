"""An incremental mirror of drive files that preserves their folder structure and downloads only new or changed files."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediatally.batches import expand_rows
from mediatally.operators.naming import assign_unique_paths
from mediatally.operators.rows import split_rows, stack
from mediatally.session import repartition_by_size, materialize
from mediatally.sources.downloads import Downloader
from mediatally.sources.file_store import FileStore
from mediatally.sources.folders import list_files
from mediatally.sources.storage import Folder
from mediatally.sources.stored import VersionedTable

_TREES_DIR = "trees"
_COPY_SCHEMA = "last_modified string, tree string, saved_path string, byte_count bigint, content_sha256 string"


class DriveMirror:
    """Maintain the ``copies`` table: each file's ``item_id``, ``last_modified``, ``tree``, ``saved_path``, size and hash.

    Each run writes new, changed or moved files to its own directory tree, then commits by updating ``copies``.
    All other files stay in their existing trees, so a run with no changes writes no files. An interrupted run cannot
    corrupt existing copies, files can safely swap paths, and rerunning the same inventory resumes the same tree.
    ``failures`` lists the last run's failed downloads with their ``error``.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.copies = VersionedTable(spark, f"{folder}/copies")
        self.failures = VersionedTable(spark, f"{folder}/failures")
        self._folder = Folder(spark, folder)

    def update(
        self, inventory: DataFrame, downloader: Downloader, consolidate: bool = False
    ) -> DataFrame:
        """Sync the mirror with a ``build_file_inventory`` result and return each file's ``action`` and resulting copy.

        A listed file is downloaded if it has no copy or its ``last_modified`` differs from the copy's. Its action is
        then ``added``, ``replaced`` or ``failed``; a failure preserves any existing copy. Other listed files are
        ``kept``. Files from the previous run that are no longer listed are ``removed``. With ``consolidate``, all files
        go into this run's tree for easy browsing, as hard links if the file system supports them and otherwise as copies.
        """
        listed = materialize(inventory).withColumn("is_listed", F.lit(True))
        files = listed.join(self._last_copies(), "item_id", "full")
        has_copy = F.col("last.saved_path").isNotNull()
        is_current = has_copy & F.col("last_modified").eqNullSafe(
            F.col("last.last_modified")
        )
        files = materialize(
            files.withColumn("is_due", F.col("is_listed").isNotNull() & ~is_current)
        )

        downloads = materialize(
            downloader.fetch_all(
                files.filter("is_due").selectExpr("item_id", "download_url AS url")
            )
        )
        files = files.join(
            downloads.selectExpr("item_id", "error IS NULL AS is_fetched"),
            "item_id",
            "left",
        )
        action = F.when(F.col("is_listed").isNull(), "removed").when(
            ~F.col("is_due"), "kept"
        )
        action = (
            action.when(~F.col("is_fetched"), "failed")
            .when(has_copy, "replaced")
            .otherwise("added")
        )
        files = materialize(files.withColumn("action", action))

        available = files.filter(F.col("is_listed") & (has_copy | F.col("is_fetched")))
        with_paths = available.join(
            assign_unique_paths(
                available, "item_id", "root_id", "folder_path", "file_name"
            ),
            "item_id",
        )
        can_skip_write = F.expr(
            "is_fetched IS NOT TRUE AND saved_path = last.saved_path"
        ) & F.lit(not consolidate)
        unchanged, to_write = split_rows(materialize(with_paths), can_skip_write)
        to_write = to_write.join(
            downloads.select("item_id", "content"), "item_id", "left"
        )
        written = self._lay_out(to_write, self._tree_for(files))
        failed_without_copy = files.filter(
            (F.col("action") == "failed") & ~has_copy
        ).select("item_id")
        self.copies.replace(
            stack([written, unchanged.select("item_id", "last.*"), failed_without_copy])
        )
        self.failures.replace(downloads.filter("error IS NOT NULL").drop("content"))
        copies = self.copies.read().drop("last_modified", "tree")
        return files.select("item_id", "action").join(copies, "item_id", "left")

    def superseded_trees(self) -> list[str]:
        """Return the directory trees that contain no current copy. Delete them only while no run is in progress."""
        active_trees = {
            row.tree for row in self.copies.read().select("tree").distinct().collect()
        }
        trees = (f"{_TREES_DIR}/{name}" for name in self._folder.list(_TREES_DIR))
        return [
            f"{self._folder.path}/{tree}" for tree in trees if tree not in active_trees
        ]

    def superseded_files(self) -> DataFrame:
        """Return each stale file's ``path`` relative to the mirror folder. Delete them only while no run is in progress."""
        files = list_files(
            self.copies.spark,
            Folder(self.copies.spark, f"{self._folder.path}/{_TREES_DIR}")
            .create()
            .path,
        )
        stored_paths = stack([files.listing(), files.unread()]).select(
            F.concat(F.lit(f"{_TREES_DIR}/"), "path").alias("path")
        )
        return stored_paths.join(
            self.copies.read().selectExpr("tree || '/' || saved_path AS path"),
            "path",
            "anti",
        )

    def _last_copies(self) -> DataFrame:
        if not self.copies.exists():
            return self.copies.spark.createDataFrame(
                [], f"item_id string, last struct<{_COPY_SCHEMA}>"
            )
        return self.copies.read().selectExpr(
            "item_id", "struct(* EXCEPT (item_id)) AS last"
        )

    def _tree_for(self, files: DataFrame) -> str:
        """Return a deterministic tree name, so a rerun reuses the tree only if it has the same files to write."""
        digest = files.agg(F.hex(F.bit_xor(F.xxhash64(*files.columns)))).first()[0]
        return f"{_TREES_DIR}/{self.copies.version + 1:06d}-{digest}"

    def _lay_out(self, files: DataFrame, tree: str) -> DataFrame:
        """Write each file's new ``content`` to the tree, or link or copy its ``last`` version without loading it."""
        store = FileStore.at(files.sparkSession, self._folder.path)

        def write_file(
            saved_path: str,
            modified: str | None,
            content: bytes | None,
            previous: dict | None,
        ) -> Iterator[tuple]:
            path = f"{tree}/{saved_path}"
            if content is not None:
                store.write(path, content)
                yield modified, tree, saved_path, *store.describe(path)
                return
            if not store.exists(path):
                store.copy(f"{previous['tree']}/{previous['saved_path']}", path)
            yield previous["last_modified"], tree, saved_path, previous[
                "byte_count"
            ], previous["content_sha256"]

        input_columns = ["saved_path", "last_modified", "content", "last"]
        return expand_rows(
            repartition_by_size(files, "item_id"),
            ["item_id"],
            input_columns,
            write_file,
            _COPY_SCHEMA,
        )
