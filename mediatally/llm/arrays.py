"""Vectorized tokenization of Arrow string batches with NumPy, which avoids creating a Python object per word."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Process texts in chunks that fit in the CPU cache, which also bounds memory use per task.
_CHUNK_BYTES = 1 << 19
_ROW_BYTES = 256
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
# Separates consecutive texts and keeps an 8-byte read from any word within the buffer.
_PADDING = " " * 8
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, chunk_bytes: int = _CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on chunks of texts and any extra columns. Null texts become empty.

    Also sets a small Arrow batch size on the session unless one is already configured. The JVM and Python each hold
    several copies of a batch, which adds up to hundreds of megabytes per task at Spark's default size.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)

    def process_batch(*columns: pa.Array) -> pa.Array:
        texts = pc.fill_null(columns[0], "")
        chunks = _iter_chunk_slices(texts, chunk_bytes)
        return pa.concat_arrays(
            [func(*(col[chunk] for col in (texts, *columns[1:]))) for chunk in chunks]
        )

    # The UDF is deterministic, but marking it nondeterministic stops Spark from re-evaluating it for each filter on it.
    return F.arrow_udf(process_batch, return_type).asNondeterministic()


def text_bytes(texts: pa.Array, padding: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a UTF-8 buffer of all texts, each followed by ``padding``, and their start offsets plus the end offset."""
    texts = texts.cast(pa.large_string())
    suffix = pa.scalar(padding, pa.large_string())
    _, offsets, data = pc.binary_join_element_wise(
        texts, suffix, pa.scalar("", pa.large_string())
    ).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, stored as offsets into one contiguous byte buffer.

    Word ``w`` is ``data[starts[w]:ends[w]]``. Text ``t`` covers the word indices ``bounds[t]:bounds[t + 1]``, and
    ``extents[:, t]`` holds its start and end byte offsets.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    extents: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace, without normalization."""
        data, offsets = text_bytes(texts, _PADDING)
        return cls._runs(
            data, offsets, (data != ord(" ")) & ~_in_char_range(data, "\t", "\r")
        )

    @classmethod
    def normalised(cls, texts: pa.Array) -> "Words":
        """Tokenize into lowercase runs of letters and digits."""
        data, offsets = text_bytes(pc.utf8_lower(texts), _PADDING)
        word_mask = (
            _in_char_range(data, "a", "z")
            | _in_char_range(data, "0", "9")
            | (data >= 0x80)
        )
        # Exclude the symbols and punctuation in U+0080 to U+00BF and U+2000 to U+2FFF by their UTF-8 lead bytes.
        for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
            word_mask[
                np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)
            ] = False
        return cls._runs(data, offsets, word_mask)

    @classmethod
    def _runs(
        cls, data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
    ) -> "Words":
        starts, ends = (
            np.flatnonzero(np.diff(word_mask, prepend=False)).reshape(-1, 2).T.copy()
        )
        extents = np.stack([offsets[:-1], offsets[1:] - len(_PADDING)])
        return cls(data, starts, ends, np.searchsorted(starts, offsets), extents)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_bytes`` bytes if given."""
        lengths = (self.ends - self.starts).clip(max=prefix_bytes)
        hashes = mix(
            self._eight_bytes(self.starts, lengths) + lengths.astype(np.uint64) * _BASE
        )
        long_idx = np.flatnonzero(lengths > 8)
        n_blocks = (lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, n_blocks)
        offsets = 8 * concat_ranges(np.ones_like(n_blocks), n_blocks)
        blocks = self._eight_bytes(
            self.starts[word_idx] + offsets, lengths[word_idx] - offsets
        )
        np.add.at(hashes, word_idx, mix(mix(blocks) + offsets.astype(np.uint64)))
        return hashes

    def _eight_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        return blocks[starts] << (64 - 8 * lengths.clip(max=8)).astype(np.uint64)


def make_phrase_hasher(
    word_hashes: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray | int], np.ndarray]:
    """Return a rolling hash function that hashes word n-grams, given by start index and length, in O(1) each."""
    powers, inverses = (
        np.cumprod(np.full(len(word_hashes), base, np.uint64))
        for base in (_BASE, _INVERSE_BASE)
    )
    prefix_sums = counts_to_offsets(word_hashes * powers)
    return lambda starts, lengths: mix(
        (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverses[starts]
    )


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive groups to their start offsets, followed by the end offset of the last group."""
    return np.insert(np.cumsum(counts), 0, 0)


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given start values and lengths."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def look_up(
    vocabulary: np.ndarray | pa.Array, values: np.ndarray | pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the values found in ``vocabulary`` and their corresponding vocabulary indices."""
    vocab_idx = pc.fill_null(pc.index_in(values, pa.array(vocabulary)), -1).to_numpy()
    matched_idx = np.flatnonzero(vocab_idx >= 0)
    return matched_idx, vocab_idx[matched_idx]


def records(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(counts: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` into lists of the given sizes."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts), values)


def _in_char_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))


def _iter_chunk_slices(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy() + _ROW_BYTES) // chunk_bytes
    )
    return (
        slice(*edges)
        for edges in pairwise(
            [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(texts)]
        )
    )
