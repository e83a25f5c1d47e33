"""Store a corpus as binary files of token ids, indexed by Elias-Fano sequences instead of offset tables.

All documents form one array of token ids, ordered by ``doc_id``. It is split at document boundaries into *shards*, each
a file named after its global token offset, such as ``00000000000016777216.tokens``. A shard is little-endian and holds

1. a header: ``EFT1``, the bytes per token id (32 bits), the token count and the first ``doc_id`` (64 bits each);
2. the token ids, 16 bits each if the vocabulary allows and 32 bits otherwise;
3. the start offset of each document and the end offset of the last one, as an Elias-Fano sequence;
4. each ``doc_id`` minus the first, as another Elias-Fano sequence. Null ids sort last and are omitted from it.

A document of a thousand tokens thus needs about 14 bits of index instead of 128. ``_corpus.json`` is written last and
marks the folder as complete. The texts are shuffled once, to range-partition them by ``doc_id``; the token ids are
never shuffled.
"""

import hashlib
import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mediatally.llm.arrays import counts_to_offsets, to_list_array
from mediatally.llm.elias_fano import EliasFano
from mediatally.llm.tokenizing import SharedTokenizer
from mediatally.operators.aggregate import build_sum_exprs
from mediatally.operators.ranking import add_running_total
from mediatally.schema import require_columns
from mediatally.session import input_bytes, materialize, num_tasks_for_bytes
from mediatally.sources.blobs import StagedFiles, drafting
from mediatally.sources.storage import Folder, escape_glob

SHARD_TOKENS = 1 << 22

_HEADER_FORMAT = "<4sIQq"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_MAGIC = b"EFT1"
_SUFFIX = ".tokens"
_METADATA_FILE = "_corpus.json"
_BYTES_PER_BATCH = 4 << 20
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class Shard:
    """The documents in one shard file. Reads are zero-copy, so a training data loader can pass a memory map."""

    ids: np.ndarray
    bounds: EliasFano
    first_doc_id: int
    doc_id_steps: EliasFano

    @classmethod
    def of(cls, ids: np.ndarray, counts: np.ndarray, doc_ids: np.ndarray) -> "Shard":
        """Build a shard from token ids, per-document token counts and the leading documents' ascending ``doc_ids``."""
        doc_id_offsets = EliasFano.encode((doc_ids - doc_ids[:1]).view(np.uint64))
        return cls(
            ids,
            EliasFano.encode(counts_to_offsets(counts)),
            int(doc_ids[:1].sum()),
            doc_id_offsets,
        )

    @classmethod
    def view(cls, content: bytes | memoryview) -> "Shard":
        """Parse a shard from a file's content. Raise ``ValueError`` if it is invalid or truncated."""
        try:
            magic, bytes_per_id, n_tokens, first_doc_id = struct.unpack_from(
                _HEADER_FORMAT, content
            )
            if magic != _MAGIC:
                raise ValueError(f"it starts with {magic!r}")
            ids = np.frombuffer(content, f"<u{bytes_per_id}", n_tokens, _HEADER_BYTES)
            offsets = EliasFano.view(content, _HEADER_BYTES + ids.nbytes)
            return cls(
                ids,
                offsets,
                first_doc_id,
                EliasFano.view(content, _HEADER_BYTES + ids.nbytes + offsets.nbytes),
            )
        except (struct.error, ValueError) as error:
            raise ValueError(f"not a whole token shard: {error}") from error

    def document(self, index: int) -> np.ndarray:
        """Return the token ids of the document at the given index in the shard."""
        return self.ids[slice(*self.bounds.select([index, index + 1]).tolist())]

    def doc_ids(self, indexes: np.ndarray) -> pa.Array:
        """Return the ``doc_id`` of the documents at the given indexes, or null for those without one."""
        has_id = indexes < len(self.doc_id_steps)
        doc_ids = np.zeros(len(indexes), np.int64)
        doc_ids[has_id] = (
            self.doc_id_steps.select(indexes[has_id]).view(np.int64) + self.first_doc_id
        )
        return pa.array(doc_ids, mask=~has_id)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __bytes__(self) -> bytes:
        header = struct.pack(
            _HEADER_FORMAT, _MAGIC, self.ids.itemsize, len(self.ids), self.first_doc_id
        )
        return b"".join(
            [header, self.ids.data, bytes(self.bounds), bytes(self.doc_id_steps)]
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = 0,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, write the shards to a new folder and return their manifest.

    The manifest has each shard's ``saved_path``, ``start``, ``n_documents``, ``n_tokens``, ``byte_count`` and
    ``content_sha256``. A shard ends with the document that reaches ``shard_tokens``, so long texts are never split.
    ``tokenizer_file`` is a definition for the ``tokenizers`` library and is read only on the driver.

    A null or empty text yields only ``end_id``. Rows are not deduplicated: those with the same ``doc_id`` are ordered
    by text hash, and those with a null ``doc_id`` come last. An empty corpus produces a folder without shards. Columns
    other than ``doc_id`` and ``text`` are ignored.
    """
    require_columns(docs, ["doc_id", "text"], "the corpus")
    if not 0 <= end_id < 1 << 31 or shard_tokens < 1:
        raise ValueError("the end id must fit 31 bits, and a shard must hold a token")
    spark = docs.sparkSession
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    target = Folder(spark, folder)
    if any(name == _METADATA_FILE or name.endswith(_SUFFIX) for name in target.list()):
        raise FileExistsError(f"{folder} already holds token files")
    bytes_per_id = (
        2
        if max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) < 1 << 16
        else 4
    )

    order = F.col("doc_id").asc_nulls_last(), F.xxhash64("text")
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text"),
    )
    texts = texts.repartitionByRange(
        num_tasks_for_bytes(spark, input_bytes(docs)), *order
    ).sortWithinPartitions(*order)
    tokenizer = SharedTokenizer(spark, definition)
    with drafting(spark, folder) as staging:
        write_shards = partial(
            _write_partition_shards,
            staging,
            tokenizer,
            end_id,
            np.dtype(f"<u{bytes_per_id}"),
            shard_tokens,
        )
        staged_shards = texts.mapInArrow(
            write_shards, "n_documents long, n_tokens long, _draft string"
        )
        # A shard's file name depends on the token counts of all preceding shards, so it is assigned after the write.
        staged_shards = materialize(
            staged_shards.withColumn("place", F.monotonically_increasing_id())
        )
        with_offsets = add_running_total(
            staged_shards, [], ["place"], "n_tokens", "start"
        ).drop("place")
        with_offsets = with_offsets.withColumn(
            "start", F.col("start") - F.col("n_tokens")
        )
        manifest = staging.publish(
            with_offsets.withColumn(
                "saved_path", F.format_string(f"%020d{_SUFFIX}", "start")
            )
        )

    totals = manifest.agg(
        F.count("*").alias("n_shards"),
        *build_sum_exprs(manifest, ["n_documents", "n_tokens"], nulls_as_zero=True),
    )
    tokenizer_metadata = {
        "tokenizer_sha256": hashlib.sha256(definition.encode()).hexdigest(),
        "end_id": end_id,
    }
    target.publish_json(_METADATA_FILE, tokenizer_metadata | totals.first().asDict())
    return manifest.select(
        "saved_path", "start", "n_documents", "n_tokens", "byte_count", "content_sha256"
    )


def describe_token_files(spark: SparkSession, folder: str) -> dict[str, Any]:
    """Return a complete folder's ``tokenizer_sha256``, ``end_id``, ``n_shards``, ``n_documents`` and ``n_tokens``."""
    if not Folder(spark, folder).exists(_METADATA_FILE):
        raise FileNotFoundError(f"{folder} holds no complete set of token files")
    return Folder(spark, folder).read_json(_METADATA_FILE)


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``.

    ``ids`` includes the end id. It is an array or, with ``as_bytes``, packed little-endian 32-bit integers. No shuffle
    is needed. Raise ``FileNotFoundError`` if the folder is incomplete or a shard is missing.
    """
    expected_count = describe_token_files(spark, folder)["n_shards"]
    files = spark.read.load(
        escape_glob(folder), "binaryFile", pathGlobFilter=f"*{_SUFFIX}"
    )
    if (actual_count := files.count()) != expected_count:
        raise FileNotFoundError(
            f"{folder} holds {actual_count} token shards instead of {expected_count}"
        )
    start = F.regexp_extract("path", r"(\d+)\.\w+$", 1).cast("long")
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if as_bytes else 'array<int>'}"
    return files.select(start.alias("start"), "content").mapInArrow(
        partial(_decode_shards, as_bytes), schema
    )


class _Run(NamedTuple):
    """Consecutive tokenized documents, with fields in the argument order of ``Shard.of``."""

    ids: np.ndarray
    counts: np.ndarray
    doc_ids: np.ndarray

    def split(self, n_documents: int) -> tuple["_Run", "_Run"]:
        n_tokens = self.counts[:n_documents].sum()
        head = _Run(
            self.ids[:n_tokens], self.counts[:n_documents], self.doc_ids[:n_documents]
        )
        return head, _Run(
            self.ids[n_tokens:], self.counts[n_documents:], self.doc_ids[n_documents:]
        )


def _write_partition_shards(
    staging: StagedFiles,
    tokenizer: SharedTokenizer,
    end_id: int,
    id_dtype: np.dtype,
    shard_tokens: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a partition's documents as shards and yield a metadata row for each. Buffers one shard at a time."""
    buffered_runs, capacity_left = [], shard_tokens
    for chunk in (chunk for batch in batches for chunk in _split_batch(batch)):
        ids, counts = tokenizer.get().encode(chunk["text"])
        pa.default_memory_pool().release_unused()
        terminated_ids = np.insert(ids.astype(id_dtype), counts.cumsum(), end_id)
        remainder = _Run(
            terminated_ids, counts + 1, chunk["doc_id"].drop_null().to_numpy().copy()
        )
        while len(remainder.ids) >= capacity_left:
            last_run, remainder = remainder.split(
                np.searchsorted(remainder.counts.cumsum(), capacity_left) + 1
            )
            yield _write_shard(staging, [*buffered_runs, last_run])
            buffered_runs, capacity_left = [], shard_tokens
        buffered_runs = [*buffered_runs, remainder]
        capacity_left = capacity_left - len(remainder.ids)
    if capacity_left < shard_tokens:
        yield _write_shard(staging, buffered_runs)


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    chunk_ids = (
        np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // _BYTES_PER_BATCH
    )
    boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(batch)]
    return (batch[start:stop] for start, stop in pairwise(boundaries))


def _write_shard(staging: StagedFiles, runs: list[_Run]) -> pa.RecordBatch:
    shard = Shard.of(*map(np.concatenate, zip(*runs)))
    staged_file = staging.write(bytes(shard))
    return pa.record_batch(
        {
            "n_documents": [len(shard)],
            "n_tokens": [len(shard.ids)],
            "_draft": [staged_file],
        }
    )


def _decode_shards(
    as_bytes: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for start, content in (
        file for batch in batches for file in zip(batch["start"], batch["content"])
    ):
        shard = Shard.view(memoryview(content.as_buffer()))
        for first_index in range(0, len(shard), _ROWS_PER_BATCH):
            indexes = np.arange(
                first_index, min(first_index + _ROWS_PER_BATCH, len(shard)) + 1
            )
            offsets = shard.bounds.select(indexes).astype(np.int64)
            ids = shard.ids[offsets[0] : offsets[-1]].astype("<i4")
            counts = np.diff(offsets)
            columns = {
                "doc_id": shard.doc_ids(indexes[:-1]),
                "start": start.as_py() + offsets[:-1],
                "n_tokens": counts,
            }
            yield pa.record_batch(
                columns
                | {
                    "ids": (
                        _to_binary_array(counts, ids)
                        if as_bytes
                        else to_list_array(counts, ids)
                    )
                }
            )


def _to_binary_array(counts: np.ndarray, ids: np.ndarray) -> pa.Array:
    offsets = pa.array(counts_to_offsets(counts) * ids.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(counts), [None, offsets.buffers()[1], pa.py_buffer(ids)]
    )
