"""Licence detection using the Dice coefficient of word bigrams, with length filtering to prune templates.

A licence is often a small part of a document, so templates are compared with *passages*: spans of whole sentences or
lines, or arbitrary word spans for short notices. Text is normalised to lowercase alphanumeric tokens, which removes
punctuation, line wrapping and comment markers.

Sets of sizes ``a`` and ``b`` can reach a coefficient ``t`` only if the smaller is at least ``t / (2 - t)`` the size of
the larger. This bound is applied twice. First, a template is a candidate only if the text contains that fraction of its
bigrams and all its required phrases (``marks``), a check that is vectorised over the whole batch. Second, a candidate
is compared only with passages of a compatible length. No shuffle is required.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediatally.llm.arrays import (
    Words,
    counts_to_offsets,
    look_up,
    mix,
    counts_to_group_ids,
    concat_ranges,
    make_text_udf,
)
from mediatally.llm.license_templates import TEMPLATES, LicenseTemplate
from mediatally.schema import column

# Maps each spelling variant to its canonical form.
_SPELLING_VARIANTS = {
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "https": "http",
}
_SENTENCE_END = re.compile(rb"[.!?](?!\w)|\n")
_NEGATIONS = ["not", "never", "longer", "isn", "aren"]
# A notice is ignored if a negation occurs within this many words before it in the same sentence.
_NEGATION_WINDOW = 3
# Templates with at most this many bigrams may match part of a sentence.
_NOTICE_BIGRAMS = 48
_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "license_id": pa.string(),
            "dice": pa.float64(),
            "start": pa.int64(),
            "end": pa.int64(),
        }
    )
)


def scan_licenses(
    docs: DataFrame,
    text: str = "text",
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Add ``licenses``, the passages whose Dice coefficient with a template meets the threshold, and ``license_id``.

    Each entry has ``license_id``, ``dice``, ``start`` and ``end`` (zero-based offsets in normalised words, ``end``
    exclusive). When passages overlap, only the best is kept. Matches are ranked by shared minus unshared bigrams, with
    ties broken by position and then template order. Entries are sorted by this ranking, and the ``license_id`` column
    comes from the first entry.

    Texts without a licence, including null and empty texts, get an empty list and a null id, as do texts that name a
    licence or version with no template. Rows are scanned independently and without truncation, and empty input yields
    empty output.
    """
    if not 0 < threshold <= 1 or not templates:
        raise ValueError("a licence scan needs templates and a threshold in (0, 1]")
    result_type = (
        "array<struct<license_id: string, dice: double, start: long, end: long>>"
    )
    matches = make_text_udf(_LicenseScanner(templates, threshold).scan, result_type)(
        column(text)
    )
    return docs.withColumn("licenses", matches).withColumn(
        "license_id", F.get("licenses", 0)["license_id"]
    )


class _Match(NamedTuple):
    """A passage that matches a template. Fields are ordered so that the best match sorts first."""

    deficit: int
    start: int
    end: int
    template: int
    dice: float


class _PassageBoundaries(NamedTuple):
    """Word offsets in one text at which a passage may start or end. The last boundary equals the word count."""

    sentences: np.ndarray
    words: np.ndarray
    """Word boundaries except those inside compound tokens, since ``2.1`` is not version 2 and ``MIT-0`` is not MIT."""
    denied: np.ndarray


class _LicenseScanner:
    """Matches texts against template bigram sets, using an inverted index from bigrams to templates."""

    def __init__(self, templates: Sequence[LicenseTemplate], threshold: float) -> None:
        self._ids = [template.license_id for template in templates]
        self._threshold = threshold
        self._least_share = threshold / (2 - threshold) - 1e-9
        self._variants, self._standards, self._negations = (
            Words.normalised(pa.array(list(words))).hashes()
            for words in (_SPELLING_VARIANTS, _SPELLING_VARIANTS.values(), _NEGATIONS)
        )
        self._sets = [self._bigram_set([template.text]) for template in templates]
        self._marks = [self._bigram_set(template.marks) for template in templates]
        self._sizes, self._mark_counts = (
            np.array(list(map(len, sets))) for sets in (self._sets, self._marks)
        )
        is_required = np.concatenate(list(map(np.isin, self._sets, self._marks)))
        if not self._sizes.all() or is_required.sum() < self._mark_counts.sum():
            raise ValueError(
                "every licence template needs at least two words, and must hold its own marks"
            )
        order = np.argsort(all_bigrams := np.concatenate(self._sets))
        self._vocabulary, self._holder_counts = np.unique(
            all_bigrams, return_counts=True
        )
        self._holders = counts_to_group_ids(self._sizes)[order]
        self._is_mark = is_required[order]

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the licence matches for each text."""
        words = Words.normalised(texts)
        hashes = words.hashes()
        bigrams, counts = self._bigrams(words, hashes)
        candidates = self._candidates(bigrams, counts)
        offsets = counts_to_offsets(counts)
        results = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(candidates.any(axis=1)):
            row_bigrams, boundaries = bigrams[
                offsets[row] : offsets[row + 1]
            ], self._edges(words, hashes, row)
            matches = [
                match
                for i in np.flatnonzero(candidates[row])
                for match in self._compare(row_bigrams, boundaries, i)
            ]
            is_covered = np.zeros(len(row_bigrams) + 1, bool)
            for match in sorted(matches):
                if not is_covered[match.start : match.end].any():
                    is_covered[match.start : match.end] = True
                    if match.start not in boundaries.denied:
                        results[row].append(
                            (
                                self._ids[match.template],
                                match.dice,
                                match.start,
                                match.end,
                            )
                        )
        return pa.array(results, _MATCHES_TYPE)

    def _bigram_set(self, phrases: Sequence[str]) -> np.ndarray:
        words = Words.normalised(pa.array(["", *phrases]))
        return np.unique(self._bigrams(words, words.hashes())[0])

    def _bigrams(
        self, words: Words, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        counts = (words.counts - 1).clip(min=0)
        for variant, canonical in zip(self._variants, self._standards):
            hashes[hashes == variant] = canonical
        starts = concat_ranges(words.bounds[:-1], counts)
        return mix(hashes[starts]) + hashes[starts + 1], counts

    def _candidates(self, bigrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return a text-by-template mask of pairs where the text has all required bigrams and enough total overlap."""
        in_vocab, vocab_ids = look_up(self._vocabulary, bigrams)
        rows, vocab_ids = np.divmod(
            np.unique(counts_to_group_ids(counts)[in_vocab] << 32 | vocab_ids), 1 << 32
        )
        posting_counts = self._holder_counts[vocab_ids]
        shape = (len(counts), len(self._sets))
        postings = concat_ranges(
            counts_to_offsets(self._holder_counts)[vocab_ids], posting_counts
        )
        pair_ids = np.repeat(rows, posting_counts) * shape[1] + self._holders[postings]
        overlap, required_hits = (
            np.bincount(ids, minlength=np.prod(shape))
            for ids in (pair_ids, pair_ids[self._is_mark[postings]])
        )
        return (overlap.reshape(shape) >= self._least_share * self._sizes) & (
            required_hits.reshape(shape) == self._mark_counts
        )

    def _compare(
        self, bigrams: np.ndarray, boundaries: _PassageBoundaries, template_idx: int
    ) -> Iterator[_Match]:
        """Yield the passages matching a template. Each starts at the last boundary before one of its bigrams."""
        template_size = self._sizes[template_idx]
        offsets = (
            boundaries.words
            if template_size <= _NOTICE_BIGRAMS
            else boundaries.sentences
        )
        # One mask per row: all bigrams, bigrams in the template, and required bigrams.
        masks = np.ones((3, len(bigrams)), bool)
        masks[1:] = np.isin(bigrams, self._sets[template_idx]), np.isin(
            bigrams, self._marks[template_idx]
        )
        for start in np.unique(
            offsets[np.searchsorted(offsets, np.flatnonzero(masks[1]), "right") - 1]
        ).tolist():
            ends = offsets[
                slice(
                    *np.searchsorted(
                        offsets,
                        start
                        + 1
                        + template_size * self._least_share ** np.array([1, -1]),
                    )
                )
            ]
            window = slice(start, ends.max(initial=start + 1) - 1)
            is_first_seen = np.zeros(window.stop - start, bool)
            is_first_seen[np.unique(bigrams[window], return_index=True)[1]] = True
            passage_sizes, overlap, required_hits = (
                masks[:, window] & is_first_seen
            ).cumsum(axis=1)[:, ends - start - 2]
            dice = 2 * overlap / (passage_sizes + template_size)
            # A name with an extra suffix, such as BSD-3-Clause-Clear, identifies a different licence.
            is_name_match = (required_hits == self._mark_counts[template_idx]) & (
                masks[1, ends - 2] | (required_hits == 0)
            )
            for i in np.flatnonzero((dice >= self._threshold) & is_name_match):
                yield _Match(
                    passage_sizes[i] + template_size - 3 * overlap[i],
                    start,
                    ends[i],
                    template_idx,
                    dice[i],
                )

    def _edges(self, words: Words, hashes: np.ndarray, row: int) -> _PassageBoundaries:
        row_slice = slice(words.bounds[row], words.bounds[row + 1])
        starts = words.starts[row_slice]
        ends = words.ends[row_slice]
        sentence_breaks = [
            match.start()
            for match in _SENTENCE_END.finditer(words.data, starts[0], starts[-1])
        ]
        sentence_bounds = np.unique(
            [0, *np.searchsorted(starts, sentence_breaks), len(starts)]
        )
        in_compound = (starts[1:] == ends[:-1] + 1) & np.isin(
            words.data[ends[:-1]], list(b".-")
        )

        negations = np.flatnonzero(np.isin(hashes[row_slice], self._negations))[:, None]
        windows = negations + np.arange(_NEGATION_WINDOW + 1)
        negated = windows[
            windows
            < sentence_bounds[np.searchsorted(sentence_bounds, negations, "right")]
        ]
        return _PassageBoundaries(
            sentence_bounds, np.flatnonzero(~np.pad(in_compound, 1)), negated
        )
