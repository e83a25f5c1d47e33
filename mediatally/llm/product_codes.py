"""Product quantization of vectors, with codebooks trained on all rows by incremental k-means (Lloyd's algorithm).

A point is split into equal-length subvectors (``parts``). Each subspace (``position``) has a codebook, and a subvector
is encoded as its nearest centroid (``entry``). During training, subvectors are grouped by position, current entry and
salt. The salt identifies a range of input rows, which bounds the group size even if all points are identical.

Group membership is stored in a changelog table bucketed by the group key, so each iteration reads it without a shuffle.
Each group reassigns its members, sums those that stay, and records the others as deleted. Only reassigned subvectors
are shuffled and appended to their new groups. The rest are never moved or rewritten, and they survive executor loss.
"""

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from mediatally.llm.arrays import to_list_array, records
from mediatally.llm.vectors import (
    points_to_matrix,
    take_ordered_points,
    update_centroids,
    apply_point_udf,
)
from mediatally.schema import column, require_columns
from mediatally.session import materialize, new_scratch_path
from mediatally.sources.catalog import Buckets, CatalogTable

_PARTITION_KEYS = ("position", "entry", "salt")
# A slot identifies a subvector within its group: it is the row's offset in the row range of its salt.
_SLOT_DTYPE = np.dtype("<u2")
_CHANGELOG_SCHEMA = pa.schema(
    dict.fromkeys([*_PARTITION_KEYS, "round", "members"], pa.int64())
    | {"total": pa.list_(pa.int64())}
    | dict.fromkeys(["gone", "arrived", "parts"], pa.binary())
)


@dataclass(frozen=True)
class ProductQuantizerConfig:
    """Settings for codes of ``parts`` bytes, with ``entries`` centroids per codebook and up to ``rounds`` iterations.

    ``rows_per_salt`` limits the size of a training group and does not affect the result.
    """

    parts: int = 8
    entries: int = 16
    rounds: int = 6
    rows_per_salt: int = 1 << 16

    def __post_init__(self) -> None:
        if (
            self.parts < 1
            or self.rounds < 0
            or not 1 <= self.entries <= 256
            or not 1 <= self.rows_per_salt <= 1 << 16
        ):
            raise ValueError(
                "codes need a part, 1 to 256 entries, 1 to 65,536 rows per salt, and no negative rounds"
            )


@dataclass(frozen=True)
class Codebooks:
    """The centroids of all codebooks. ``entries`` has shape (subspaces, centroids, subvector length)."""

    entries: np.ndarray

    @property
    def dimensions(self) -> int:
        """The number of dimensions of a full vector."""
        return self.entries.shape[0] * self.entries.shape[2]

    def cut(self, points: np.ndarray) -> list[np.ndarray]:
        """Split the points into one matrix of subvectors per subspace."""
        return np.hsplit(points, len(self.entries))

    def nearest(
        self, position: int, subvectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each subvector's nearest centroid id and exact squared distance. Ties go to the lowest id."""
        centroids = self.entries[position]
        partial_distances = (centroids * centroids).sum(axis=1) - 2 * (
            subvectors @ centroids.T
        )
        return partial_distances.argmin(axis=1), partial_distances.min(axis=1) + (
            subvectors * subvectors
        ).sum(axis=1)


def get_most_common_length(points: DataFrame, num_subvectors: int) -> int:
    """Return the most common vector length that is divisible by ``num_subvectors``. Ties go to the greatest length."""
    length_counts = (
        points.groupBy(F.size("point").alias("length"))
        .count()
        .where(F.col("length") % num_subvectors == 0)
    )
    return (
        length_counts.agg(F.max_by("length", F.struct("count", "length"))).first()[0]
        or num_subvectors
    )


def train_codebooks(
    points: DataFrame, config: ProductQuantizerConfig = ProductQuantizerConfig()
) -> Codebooks:
    """Fit codebooks to all rows of ``vec_id`` and ``point``. Points must share a length divisible by ``config.parts``.

    Centroids are initialized from the points with the smallest ids, null ids last. Each iteration assigns every
    subvector to its nearest centroid and updates each centroid to the mean of its subvectors, rounded down; the
    centroid of an empty cluster is unchanged. Duplicate rows are all counted. With fewer than ``config.entries``
    points there are fewer centroids, and empty input yields none.
    """
    require_columns(points, ["vec_id", "point"], "the points")
    # Materialize the row ids so that a retried task computes the same salts and slots.
    indexed_df = materialize(
        points.select("vec_id", "point", F.monotonically_increasing_id().alias("row"))
    )
    seed_points = take_ordered_points(indexed_df, F.col("vec_id"), config.entries)
    if seed_points.shape[1] % config.parts:
        raise ValueError(
            f"points of {seed_points.shape[1]} coordinates cannot be cut into {config.parts} equal parts"
        )
    books = Codebooks(np.stack(np.hsplit(seed_points, config.parts)))
    if not len(seed_points) or not config.rounds:
        return books

    spark = points.sparkSession
    table_name = f"code_owners_{uuid.uuid4().hex}"
    changelog = CatalogTable(
        spark,
        table_name,
        new_scratch_path(spark, "owners"),
        Buckets.sized_for(_PARTITION_KEYS, indexed_df),
    )
    assign_initial = partial(_assign_initial_entries, books, config.rows_per_salt)
    changelog.replace(
        indexed_df.select("row", "point").mapInArrow(
            assign_initial, from_arrow_schema(_CHANGELOG_SCHEMA)
        )
    )
    try:
        for iteration in range(config.rounds):
            if iteration:
                changelog.append(
                    _compute_reassignments(changelog.read(), books, iteration)
                )
            previous_books, books = books, _update_codebooks(
                books, changelog.read().where(F.col("round") == iteration)
            )
            if np.array_equal(previous_books.entries, books.entries):
                break
    finally:
        changelog.forget()
    return books


def encode(points: DataFrame, books: Codebooks) -> DataFrame:
    """Add or replace the columns ``code`` (one byte per subvector) and ``error`` (squared quantization error)."""

    def encode_batch(matrix: np.ndarray) -> pa.Array:
        centroid_ids, errors = zip(
            *(
                books.nearest(position, subvectors)
                for position, subvectors in enumerate(books.cut(matrix))
            )
        )
        codes = np.column_stack(centroid_ids).astype(np.uint8)
        packed = pa.Array.from_buffers(
            pa.binary(codes.shape[1]), len(codes), [None, pa.py_buffer(codes)]
        )
        return records(code=packed.cast(pa.binary()), error=np.sum(errors, axis=0))

    encoded_df = points.withColumn(
        "code",
        apply_point_udf(
            encode_batch, books.dimensions, "struct<code: binary, error: long>"
        ),
    )
    return encoded_df.withColumns(
        {name: F.col("code")[name] for name in ("code", "error")}
    )


def decode_point(code: Column | str, books: Codebooks) -> Column:
    """Reconstruct the approximate point from its code. Return null for a null code."""

    def decode_batch(codes: pa.Array) -> pa.Array:
        centroid_ids = np.frombuffer(
            b"".join(codes.drop_null().to_pylist()), np.uint8
        ).reshape(-1, len(books.entries))
        coordinates = books.entries[np.arange(len(books.entries)), centroid_ids].ravel()
        is_valid = codes.is_valid().to_numpy(zero_copy_only=False)
        points = to_list_array(
            np.full(len(centroid_ids), books.dimensions), coordinates
        )
        return points.take(pa.array(is_valid.cumsum() - 1, mask=~is_valid))

    return F.arrow_udf(decode_batch, "array<long>")(column(code))


class _ChangelogRow(NamedTuple):
    """A changelog row. Summing ``members`` over a group's rows for one iteration gives its size after that iteration."""

    position: int
    entry: int
    salt: int
    round: int
    members: int
    total: np.ndarray
    gone: bytes = b""
    arrived: bytes = b""
    parts: bytes = b""


def _assign_initial_entries(
    books: Codebooks, rows_per_salt: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign every subvector to its nearest initial centroid and yield the changelog rows for iteration 0."""
    for batch in batches:
        salts, slots = np.divmod(batch["row"].to_numpy(), rows_per_salt)
        points = points_to_matrix(batch["point"], books.dimensions)
        rows = []
        for salt in np.unique(salts):
            for position, subvectors in enumerate(books.cut(points[salts == salt])):
                centroid_ids, _ = books.nearest(position, subvectors)
                rows += _build_insert_rows(
                    position, centroid_ids, salt, 0, slots[salts == salt], subvectors
                )
        yield from _to_changelog_table(rows).to_batches()


def _compute_reassignments(
    changelog_df: DataFrame, books: Codebooks, iteration: int
) -> DataFrame:
    """Return the changelog rows for one iteration. The input is bucketed by the group key, which avoids a shuffle."""

    def reassign(history: pa.Table) -> pa.Table:
        position, centroid_id, salt = (
            history[name][0].as_py() for name in _PARTITION_KEYS
        )
        slots, subvectors = _get_current_members(history, books.entries.shape[2])
        new_ids, _ = books.nearest(position, subvectors)
        unchanged = new_ids == centroid_id
        summary_row = _ChangelogRow(
            position,
            centroid_id,
            salt,
            iteration,
            unchanged.sum(),
            subvectors[unchanged].sum(axis=0),
            slots[~unchanged].tobytes(),
        )
        return _to_changelog_table(
            [
                summary_row,
                *_build_insert_rows(
                    position,
                    new_ids[~unchanged],
                    salt,
                    iteration,
                    slots[~unchanged],
                    subvectors[~unchanged],
                ),
            ]
        )

    grouped = changelog_df.select(*_PARTITION_KEYS, "gone", "arrived", "parts").groupBy(
        *_PARTITION_KEYS
    )
    return grouped.applyInArrow(reassign, from_arrow_schema(_CHANGELOG_SCHEMA))


def _get_current_members(
    history: pa.Table, subvector_dim: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the slots and subvectors of a group's current members, i.e. those with more inserts than deletes."""
    inserts, deletes, payloads = (
        history[name].to_pylist() for name in ("arrived", "gone", "parts")
    )
    blocks = [
        np.frombuffer(
            payload,
            f"<i{len(payload) * _SLOT_DTYPE.itemsize // (len(slot_bytes) * subvector_dim)}",
        )
        for slot_bytes, payload in zip(inserts, payloads)
        if slot_bytes
    ]
    slots, first_indices, insert_counts = np.unique(
        np.frombuffer(b"".join(inserts), _SLOT_DTYPE),
        return_index=True,
        return_counts=True,
    )
    is_member = insert_counts > np.bincount(
        np.searchsorted(slots, np.frombuffer(b"".join(deletes), _SLOT_DTYPE)),
        minlength=len(slots),
    )
    return slots[is_member], np.concatenate(blocks).reshape(-1, subvector_dim)[
        first_indices[is_member]
    ].astype(np.int64)


def _build_insert_rows(
    position: int,
    centroid_ids: np.ndarray,
    salt: int,
    iteration: int,
    slots: np.ndarray,
    subvectors: np.ndarray,
) -> Iterator[_ChangelogRow]:
    """Yield one insert row per target group, with its subvectors packed in the narrowest integer type that fits."""
    for centroid_id in np.unique(centroid_ids):
        member_slots = slots[centroid_ids == centroid_id].astype(_SLOT_DTYPE)
        members = subvectors[centroid_ids == centroid_id]
        packed = members.astype(
            np.min_scalar_type(-1 - np.abs(members).max()).newbyteorder("<")
        ).tobytes()
        yield _ChangelogRow(
            position,
            centroid_id,
            salt,
            iteration,
            len(members),
            members.sum(axis=0),
            arrived=member_slots.tobytes(),
            parts=packed,
        )


def _update_codebooks(books: Codebooks, changelog_df: DataFrame) -> Codebooks:
    """Recompute the centroids from the per-group counts and sums of one iteration."""
    _, num_centroids, subvector_dim = books.entries.shape
    partial_sums_df = changelog_df.select(
        (F.col("position") * num_centroids + F.col("entry")).alias("centre"),
        "members",
        "total",
    )
    return Codebooks(
        update_centroids(
            books.entries.reshape(-1, subvector_dim), partial_sums_df
        ).reshape(books.entries.shape)
    )


def _to_changelog_table(rows: list[_ChangelogRow]) -> pa.Table:
    return pa.table(list(map(list, zip(*rows))), schema=_CHANGELOG_SCHEMA)
