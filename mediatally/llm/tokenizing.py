"""Encode batches of texts as token ids, using a tokenizer file from the ``tokenizers`` library."""

import json
import os
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from mediatally.llm.arrays import counts_to_offsets, look_up, text_bytes

_MAX_KNOWN_BYTES = 48 << 20
_PIECES_PER_CALL = 2_048
# UTF-8 lead bytes of non-ASCII whitespace. Other characters share these lead bytes too.
_WHITESPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


class BatchTokenizer:
    """Produces the same token ids as the library does for each full text, without adding special tokens.

    A plain byte-level tokenizer splits a text into words before applying any merges. For such tokenizers, this class
    splits texts at word boundaries and caches the ids, so the library encodes each distinct word only once. That is
    several times faster, and a very long text needs no more memory than many short ones. Other tokenizers receive the
    full texts.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._cutter = _Cutter.of(json.loads(definition))
        self._tokenizer: Tokenizer | None = None
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text. Null texts are treated as empty."""
        data, text_offsets = text_bytes(pc.fill_null(texts, ""), "")
        split_offsets = (
            self._cutter.cuts(data, text_offsets)
            if self._cutter
            else np.unique(text_offsets)
        )
        pieces = pa.LargeStringArray.from_buffers(
            len(split_offsets) - 1, pa.py_buffer(split_offsets), pa.py_buffer(data)
        )
        pieces = pieces.dictionary_encode()
        ids = self._ids_of(pieces.dictionary).take(pieces.indices)
        token_offsets = counts_to_offsets(ids.value_lengths().to_numpy())[
            np.searchsorted(split_offsets, text_offsets)
        ]
        return ids.flatten().to_numpy(), np.diff(token_offsets)

    def _ids_of(self, pieces: pa.Array) -> pa.ListArray:
        if self._known.nbytes + self._known_ids.nbytes > _MAX_KNOWN_BYTES:
            self._forget()
        matched_entries, hits = look_up(pieces, self._known)
        cache_indexes = np.full(len(pieces), -1)
        cache_indexes[hits] = matched_entries
        misses = np.flatnonzero(cache_indexes < 0)
        cache_indexes[misses] = len(self._known) + np.arange(len(misses))
        new_ids = [
            self._call_library(batch)
            for batch in batched(pieces.take(misses).to_pylist(), _PIECES_PER_CALL)
        ]
        self._known = pa.concat_arrays([self._known, pieces.take(misses)])
        self._known_ids = pa.concat_arrays([self._known_ids, *new_ids])
        return self._known_ids.take(cache_indexes)

    def _call_library(self, pieces: tuple[str, ...]) -> pa.ListArray:
        if self._tokenizer is None:
            # Disable the library's parallelism by default, since Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        encodings = self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], self._known_ids.type)

    def _forget(self) -> None:
        self._known, self._known_ids = pa.array([], pa.large_string()), pa.array(
            [], pa.list_(pa.uint32())
        )


class SharedTokenizer:
    """Holds one ``BatchTokenizer`` per Python worker, so that all of the worker's tasks reuse its word cache."""

    def __init__(self, spark: SparkSession, definition: str) -> None:
        # A worker keeps its copy of a broadcast variable across tasks. Broadcast only built-in types, because the
        # worker would need this package to deserialize anything else.
        self._state = spark.sparkContext.broadcast({"definition": definition})

    def get(self) -> BatchTokenizer:
        """Return this worker's tokenizer, creating it on first use."""
        state = self._state.value
        if "tokenizer" not in state:
            state["tokenizer"] = BatchTokenizer(state["definition"])
        return state["tokenizer"]


class _Cutter:
    """Finds the byte offsets at which a plain byte-level tokenizer always splits, regardless of context.

    These are the end of an ASCII alphanumeric run followed by another ASCII character, and the start of the last space
    or line feed before a non-whitespace character. A space joins the following piece; a line feed is its own piece.
    """

    def __init__(self, added_tokens: list[str]) -> None:
        byte_values = np.arange(256)
        # Added tokens are extracted before pre-tokenization, so never split before a byte that could belong to one.
        not_in_added_token = ~np.isin(byte_values, list("".join(added_tokens).encode()))
        is_safe_start = ~np.isin(
            byte_values,
            [*_WHITESPACE_LEAD_BYTES, *(token.encode()[0] for token in added_tokens)],
        )
        self._ends_a_word = not_in_added_token & (byte_values < 128)
        self._ends_a_gap = is_safe_start & (byte_values > ord(" "))

    @classmethod
    def of(cls, definition: dict) -> "_Cutter | None":
        pre_tokenizer = definition.get("pre_tokenizer") or {}
        added_tokens = definition.get("added_tokens", [])
        if (
            pre_tokenizer.get("type") != "ByteLevel"
            or not pre_tokenizer.get("use_regex", True)
            or pre_tokenizer["add_prefix_space"]
        ):
            return None
        if definition.get("normalizer") or definition["model"].get("dropout"):
            return None
        is_context_sensitive = any(
            token[option]
            for token in added_tokens
            for option in ("lstrip", "rstrip", "single_word")
        )
        contents = [token["content"] for token in added_tokens]
        return (
            None
            if is_context_sensitive or {" ", "\n"} & set("".join(contents))
            else cls(contents)
        )

    def cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of the text boundaries and of all safe split points between them."""
        is_split = np.zeros(len(data) + 1, bool)
        is_split[text_offsets] = True
        separators = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
        separators = separators[
            self._ends_a_gap[data[separators + 1]] & ~is_split[separators + 1]
        ]
        is_alnum = ((data | 32) - ord("a") < 26) | (data - ord("0") < 10)
        word_ends = np.flatnonzero(is_alnum[:-1] & ~is_alnum[1:]) + 1
        is_split[word_ends[self._ends_a_word[data[word_ends]]]] = is_split[
            separators
        ] = is_split[separators[data[separators] != ord(" ")] + 1] = True
        return np.flatnonzero(is_split)
