"""MinHash signatures of word shingles, stored as LSH band keys to find candidates and an odd sketch to filter them.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit per sample. Samples that two texts share cancel in the
XOR of their sketches, so its population count reflects only the samples in which they differ. This makes a small
sketch most accurate when similarity is high.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mediatally.llm.arrays import (
    Words,
    counts_to_offsets,
    to_list_array,
    mix,
    counts_to_group_ids,
    make_phrase_hasher,
    concat_ranges,
    records,
)

SIGNATURE_SCHEMA = "struct<n_shingles: long, set_key: array<long>, bands: array<long>, sketch: array<long>>"


@dataclass(frozen=True)
class MinHash:
    """MinHash parameters and signature computation for near-duplicate detection.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text's shingle set holds the 64-bit hashes of its
    distinct n-grams of ``shingle_words`` words; a shorter text is a single shingle. Two texts are near-duplicates if
    the Jaccard similarity of their sets is at least ``threshold``. The band width is the largest for which a pair
    exactly at the threshold shares no band with a probability of at most ``miss_rate``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    samples: int = 240
    sketch_bits: int = 1024
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or self.shingle_words < 1
            or self.sketch_bits % 64
        ):
            raise ValueError(
                "MinHash needs a threshold in (0, 1], a word per shingle and a multiple of 64 sketch bits"
            )
        if self._band_miss_rate(1) > self.miss_rate:
            raise ValueError(
                f"{self.samples} samples are too few for a threshold of {self.threshold}"
            )

    @property
    def band_width(self) -> int:
        """The number of samples in a band."""
        return max(
            width
            for width in range(1, self.samples + 1)
            if self._band_miss_rate(width) <= self.miss_rate
        )

    @property
    def exact_threshold(self) -> tuple[int, int]:
        """The threshold as a numerator and a denominator, for comparisons without rounding errors."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    @property
    def least_estimate(self) -> float:
        """The minimum estimated similarity for a candidate pair: six standard errors below the threshold."""
        expected_diff = 2 * self.samples * (1 - self.threshold)
        num_bits = self.sketch_bits
        sketch_variance = (
            num_bits / 4 * math.expm1(4 * expected_diff / num_bits) - expected_diff
        ) / (2 * self.samples) ** 2
        return self.threshold - 6 * math.sqrt(
            self.threshold * (1 - self.threshold) / self.samples + sketch_variance
        )

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenation of each text's sorted, distinct shingle hashes, and the set size per text."""
        words = Words.between_spaces(pc.ascii_lower(texts))
        widths = words.counts.clip(1, self.shingle_words)
        counts = words.counts - widths + 1
        text_indices = counts_to_group_ids(counts)
        hashes = make_phrase_hasher(words.hashes())(
            concat_ranges(words.bounds[:-1], counts), widths[text_indices]
        )
        for start, stop in pairwise(counts_to_offsets(counts).tolist()):
            hashes[start:stop].sort()
        is_distinct = np.ones(len(hashes), bool)
        is_distinct[1:] = (hashes[1:] != hashes[:-1]) | (
            text_indices[1:] != text_indices[:-1]
        )
        return hashes[is_distinct], np.bincount(
            text_indices[is_distinct], minlength=len(texts)
        )

    def sets(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle set as a list."""
        hashes, sizes = self.shingles(texts)
        return to_list_array(sizes, hashes.view(np.int64))

    def signatures(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle count, 128-bit shingle set digest, LSH band keys and odd sketch."""
        hashes, sizes = self.shingles(texts)
        non_empty = sizes > 0
        offsets = counts_to_offsets(sizes)[:-1][non_empty]
        digests = np.zeros((len(texts), 2), np.uint64)
        digests[non_empty] = np.stack(
            [np.add.reduceat(values, offsets) for values in (hashes, mix(hashes))],
            axis=1,
        )

        # Multiplying by an odd number permutes the hashes. Each sample is salted with its permutation's seed.
        seeds = mix(np.arange(1, self.samples + 1, dtype=np.uint64))
        hashes32 = hashes.astype(np.uint32)
        minima = np.zeros((len(texts), self.samples), np.uint64)
        minima[non_empty] = np.transpose(
            [
                np.minimum.reduceat(hashes32 * factor, offsets)
                for factor in seeds.astype(np.uint32) | 1
            ]
        )
        samples = mix(minima + seeds)
        width = self.band_width
        bands = (
            samples[:, : self.samples // width * width]
            .reshape(len(texts), -1, width)
            .sum(axis=2)
        )
        return records(
            n_shingles=sizes,
            set_key=_rows(digests),
            bands=_rows(bands),
            sketch=_rows(self._fold(samples)),
        )

    def estimate(
        self, left_sketches: np.ndarray, right_sketches: np.ndarray
    ) -> np.ndarray:
        """Estimate the pairwise Jaccard similarity matrix between two arrays of odd sketches."""
        hamming_distances = np.zeros(
            (len(left_sketches), len(right_sketches)), np.int32
        )
        for left_word, right_word in zip(
            left_sketches.view(np.uint64).T, right_sketches.view(np.uint64).T
        ):
            hamming_distances += np.bitwise_count(left_word[:, None] ^ right_word)
        parity_bias = (1 - 2 * hamming_distances / self.sketch_bits).clip(min=1e-9)
        return (1 + self.sketch_bits / (4 * self.samples) * np.log(parity_bias)).clip(
            min=0
        )

    def least_overlap(self, total_size: np.ndarray) -> np.ndarray:
        """Return the minimum intersection size for two sets whose sizes sum to ``total_size`` to meet the threshold."""
        numerator, denominator = self.exact_threshold
        return -(-total_size * numerator // (numerator + denominator))

    def _fold(self, samples: np.ndarray) -> np.ndarray:
        bit_indices = (samples % self.sketch_bits).astype(
            np.int64
        ) + self.sketch_bits * np.arange(len(samples))[:, None]
        flip_counts = np.bincount(
            bit_indices.ravel(), minlength=len(samples) * self.sketch_bits
        )
        return (
            np.packbits(flip_counts.astype(np.uint8) & 1)
            .view(np.uint64)
            .reshape(len(samples), -1)
        )

    def _band_miss_rate(self, width: int) -> float:
        return (1 - self.threshold**width) ** (self.samples // width)


def _rows(matrix: np.ndarray) -> pa.Array:
    return to_list_array(
        np.full(len(matrix), matrix.shape[1]), matrix.ravel().view(np.int64)
    )
