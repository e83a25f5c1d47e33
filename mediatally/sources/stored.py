"""Versioned Parquet tables with atomic updates, for clusters without a transactional table format.

Overwriting Parquet in place loses the table if the job fails midway. Here every update writes new directories and then
commits a versioned manifest of the directories that make up the table. Readers use the latest manifest, so updates are
atomic. A table supports one writer at a time, and nothing is ever deleted.
"""

import datetime as dt
import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mediatally.schema import SchemaError, column
from mediatally.sources.storage import Folder

_VERSIONS_DIR = "_versions"
_PARTITION_COLUMN = "_part"
_UNDATED_PARTITION = "undated"


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: dict | None = None
    folders: Mapping[str, list[str]] = field(default_factory=dict)
    batch_id: int = -1
    cut: str = ""
    tiers: Mapping[str, int] = field(default_factory=dict)
    """The compaction tier of each compacted directory: how many times its rows have been compacted."""


class VersionedTable:
    """A versioned table, optionally partitioned by date range so that updates rewrite only the affected partitions.

    Writes take an optional ``batch_id`` and are skipped unless it is greater than the last committed one, which makes
    replaying a streaming batch idempotent.
    """

    folders_per_merge = 8

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        date: str | None = None,
        days_per_part: int = 7,
    ) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)
        self._cut_by = date
        self._days_per_part = days_per_part
        self._cut = f"parts of {days_per_part} days by {date}" if date else "one part"
        self._last_seen = 0

    @property
    def version(self) -> int:
        """The latest version number, which equals the number of committed updates."""
        if not self._last_seen:
            manifest_files = [
                name
                for name in self._folder.list(_VERSIONS_DIR)
                if name.endswith(".json")
            ]
            self._last_seen = (
                int(manifest_files[-1].removesuffix(".json")) if manifest_files else 0
            )
        while self._folder.exists(_version_file(self._last_seen + 1)):
            self._last_seen += 1
        return self._last_seen

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.version > 0

    def read(
        self, parts: Collection[str] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the table, or the given partitions, as of the given version (default: the latest)."""
        manifest = self._load(version)
        if manifest.schema is None:
            raise FileNotFoundError(f"no complete table at {self._folder.path}")
        return self._read(manifest, _get_partition_dirs(manifest, parts))

    def parts_of(self, df: DataFrame) -> list[str]:
        """Collect the partitions that ``df`` touches. Their number is bounded by the date range or bucket count."""
        if self._cut_by is None:
            return [_UNDATED_PARTITION]
        return [
            row[0]
            for row in self._labelled(df).select(_PARTITION_COLUMN).distinct().collect()
        ]

    def replace(
        self,
        df: DataFrame,
        parts: Collection[str] | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Overwrite the whole table, or only the given partitions, with ``df``."""
        manifest = self._load()
        self._update(
            manifest, df, _get_partition_dirs(manifest, parts), batch_id, tiers={}
        )

    def replace_days(self, df: DataFrame, days: Collection[dt.date]) -> None:
        """Overwrite the given days with ``df``. The table must be partitioned by day."""
        if self._cut_by is None or self._days_per_part != 1:
            raise ValueError(
                "single days can be replaced only in a table with one part per day"
            )
        self.replace(df, {day.isoformat() for day in days})

    def append(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        already_combined: bool = False,
    ) -> None:
        """Append ``df``, reduced by ``combine`` if given. With ``already_combined``, reduce only during compaction.

        If the last ``folders_per_merge`` directories of a partition share a tier, the same update compacts them into
        one directory of the next tier. Both the directory count and write amplification thus grow logarithmically.
        """
        manifest = self._load()
        fan_in = self.folders_per_merge
        tail_tiers = {
            part: [manifest.tiers.get(name, 0) for name in names[-fan_in:]]
            for part, names in manifest.folders.items()
        }
        tiers = {
            part: tail[0] + 1
            for part, tail in tail_tiers.items()
            if tail == tail[:1] * fan_in
        }
        dirs_to_compact = [
            name for part in tiers for name in manifest.folders[part][-fan_in:]
        ]
        df = (
            self._read(manifest, dirs_to_compact).unionByName(df)
            if dirs_to_compact
            else df
        )
        if combine:
            reduced_df = combine(df)
            # Combining may widen a column type, and all updates must share the same schema.
            df = (
                _cast_to_schema(df, reduced_df.schema)
                if already_combined and not dirs_to_compact
                else reduced_df
            )
        self._update(manifest, df, dirs_to_compact, batch_id, tiers)

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> list[str]:
        """Rewrite and return the partitions ``df`` touches, applying ``combine`` to their existing and new rows."""
        parts = self.parts_of(df)
        self.replace(
            combine(self.read(parts).unionByName(df) if self.exists() else df),
            parts,
            batch_id,
        )
        return parts

    def superseded_folders(self) -> list[str]:
        """List directories that the latest version does not reference. Delete them only while no job uses the table."""
        referenced_dirs = {
            name for names in self._load().folders.values() for name in names
        }
        update_dirs = [
            name for name in self._folder.list() if name.startswith("update-")
        ]
        data_dirs = [
            name
            for update_dir in update_dirs
            for name in self._part_folders(update_dir).values()
        ]
        return [
            f"{self._folder.path}/{name}"
            for name in data_dirs
            if name not in referenced_dirs
        ]

    def _read(self, manifest: _Version, data_dirs: Collection[str]) -> DataFrame:
        paths = (f"{self._folder.path}/{name}" for name in data_dirs)
        return self.spark.read.schema(StructType.fromJson(manifest.schema)).parquet(
            *paths
        )

    def _update(
        self,
        manifest: _Version,
        df: DataFrame,
        replaced_dirs: Collection[str],
        batch_id: int | None,
        tiers: Mapping[str, int],
    ) -> None:
        if batch_id is not None and batch_id <= manifest.batch_id:
            return
        replaced_dirs = set(replaced_dirs)
        retained_dirs = {
            part: [name for name in names if name not in replaced_dirs]
            for part, names in manifest.folders.items()
        }
        partition_dirs = {part: names for part, names in retained_dirs.items() if names}
        if partition_dirs:
            self._require_fit(df, manifest)
        next_version = manifest.number + 1
        update_dir = f"update-{next_version:09d}-{uuid.uuid4().hex[:12]}"
        self._write(df, f"{self._folder.path}/{update_dir}")
        dir_tiers = {
            name: tier
            for name, tier in manifest.tiers.items()
            if name not in replaced_dirs
        }
        for part, name in self._part_folders(update_dir).items():
            partition_dirs.setdefault(part, []).append(name)
            if part in tiers:
                dir_tiers[name] = tiers[part]
        latest_batch_id = manifest.batch_id if batch_id is None else batch_id
        new_manifest = _Version(
            next_version,
            df.schema.jsonValue(),
            partition_dirs,
            latest_batch_id,
            self._cut,
            dir_tiers,
        )
        self._folder.publish_json(_version_file(next_version), asdict(new_manifest))

    def _require_fit(self, df: DataFrame, manifest: _Version) -> None:
        if (
            StructType.fromJson(manifest.schema).simpleString()
            != df.schema.simpleString()
        ):
            raise SchemaError(
                f"rows of {df.schema.simpleString()} do not fit the table at {self._folder.path}"
            )
        if manifest.cut != self._cut:
            raise SchemaError(
                f"the table at {self._folder.path} is kept in {manifest.cut}, not in {self._cut}"
            )

    def _write(self, df: DataFrame, path: str) -> None:
        if self._cut_by is None:
            df.write.parquet(path)
        else:
            # Rebalance to write a few evenly sized files per partition and to split skewed partitions across tasks.
            self._labelled(df).hint("rebalance", _PARTITION_COLUMN).write.partitionBy(
                _PARTITION_COLUMN
            ).parquet(path)

    def _part_folders(self, update_dir: str) -> dict[str, str]:
        if self._cut_by is None:
            return {_UNDATED_PARTITION: update_dir}
        prefix = f"{_PARTITION_COLUMN}="
        names = [
            name for name in self._folder.list(update_dir) if name.startswith(prefix)
        ]
        return {name.removeprefix(prefix): f"{update_dir}/{name}" for name in names}

    def _labelled(self, df: DataFrame) -> DataFrame:
        """Add the partition column, which holds the start date of each row's partition."""
        date_col = column(self._cut_by)
        start_date = F.date_sub(
            date_col, F.pmod(F.unix_date(date_col), F.lit(self._days_per_part))
        )
        return df.withColumn(
            _PARTITION_COLUMN,
            F.coalesce(start_date.cast("string"), F.lit(_UNDATED_PARTITION)),
        )

    def _load(self, version: int | None = None) -> _Version:
        version_number = self.version if version is None else version
        return (
            _Version(**self._folder.read_json(_version_file(version_number)))
            if version_number
            else _Version()
        )


class HashPartitionedTable(VersionedTable):
    """A versioned table hash-partitioned by key into a fixed number of buckets, so lookups can prune partitions."""

    def __init__(self, spark: SparkSession, path: str, key: str, parts: int) -> None:
        super().__init__(spark, path)
        self._cut_by = key
        self._cut = f"{parts} parts by a hash of {key}"
        self._parts = parts

    def _labelled(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            _PARTITION_COLUMN,
            F.pmod(F.xxhash64(column(self._cut_by)), F.lit(self._parts)).cast("string"),
        )


def store(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    table = VersionedTable(df.sparkSession, path)
    table.replace(df)
    return table.read()


def stage(
    spark: SparkSession, path: str, load: Callable[[], DataFrame], refresh: bool = False
) -> DataFrame:
    """Save an expensive source on first use and read the saved copy afterwards. Partial writes are never read."""
    table = VersionedTable(spark, path)
    return table.read() if table.exists() and not refresh else store(load(), path)


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(*(column(f.name).cast(f.dataType).alias(f.name) for f in schema))


def _get_partition_dirs(manifest: _Version, parts: Collection[str] | None) -> list[str]:
    return [
        name
        for part, names in manifest.folders.items()
        if parts is None or part in parts
        for name in names
    ]


def _version_file(version: int) -> str:
    return f"{_VERSIONS_DIR}/{version:09d}.json"
