"""An FM-index built by each task over one shard of passages. Searches are vectorised across all queries."""

import numpy as np

from mediatally.llm.arrays import counts_to_offsets, counts_to_group_ids


class BitVector:
    """A packed bit vector that supports rank queries, using a cumulative popcount per 64-bit word."""

    def __init__(self, bits: np.ndarray) -> None:
        self._words = np.packbits(
            np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
        ).view("<u8")
        self._ones = counts_to_offsets(np.bitwise_count(self._words)).astype(np.int32)

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position (its rank)."""
        word_idx = positions >> 6
        low_mask = (1 << (positions & 63).view(np.uint64)) - 1
        return self._ones[word_idx] + np.bitwise_count(self._words[word_idx] & low_mask)


class WaveletTree:
    """A symbol sequence stored as one bit vector per level, in the wavelet matrix layout suited to large alphabets."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int) -> None:
        self._levels = []
        for level in range((alphabet_size - 1).bit_length()):
            bits = (symbols >> level & 1).astype(bool)
            self._levels.append((BitVector(bits), np.count_nonzero(~bits)))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count all smaller symbols plus equal symbols before each position: one backward search step (LF-mapping)."""
        for level, (bits, num_zeros) in enumerate(self._levels):
            num_ones = bits.ones_before(positions)
            positions = np.where(
                symbols >> level & 1, num_zeros + num_ones, positions - num_ones
            )
        return positions


class FmIndex:
    """An FM-index over sequences of symbols from 1 to ``alphabet_size - 1``, passed concatenated with their lengths.

    Neither the sequences nor the suffix array is retained. The index stores only the Burrows-Wheeler transform as a
    wavelet tree, the longest common prefix (LCP) array, and the first sequence containing each substring of
    ``threshold`` symbols.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        lengths: np.ndarray,
        alphabet_size: int,
        threshold: int,
    ) -> None:
        text = np.insert(symbols, np.cumsum(lengths), 0)
        suffix_array, lcp = _build_suffix_and_lcp_arrays(text)
        self._size = len(text)
        self._transform = WaveletTree(text[suffix_array - 1], alphabet_size)
        self._minima = _build_block_minima(lcp)
        is_run_start = lcp < threshold
        self._runs = BitVector(is_run_start)
        sequence_ids = counts_to_group_ids(lengths + 1).astype(
            np.min_scalar_type(len(lengths))
        )
        self._first_sequences = np.minimum.reduceat(
            sequence_ids[suffix_array], np.flatnonzero(is_run_start)
        )

    def matching_statistics(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length of the longest match starting at each query position, and a suffix array row for it."""
        longest, rows = np.zeros((2, len(symbols)), np.int64)
        offsets = counts_to_offsets(lengths)
        starts, positions = offsets[:-1], offsets[1:] - 1
        match_lengths = np.zeros(len(lengths), np.int64)
        intervals = np.stack([match_lengths, match_lengths + self._size])
        while len(active := np.flatnonzero(positions >= starts)):
            next_intervals = self._transform.sorted_rank(
                symbols[positions[active]], intervals.take(active, axis=1)
            )
            is_match = next_intervals[0] < next_intervals[1]
            matched = active[is_match]
            unmatched = active[~is_match]
            intervals[:, matched] = next_intervals[:, is_match]
            match_lengths[matched] += 1
            longest[positions[matched]], rows[positions[matched]] = (
                match_lengths[matched],
                next_intervals[0, is_match],
            )
            positions[active[is_match | (match_lengths[active] == 0)]] -= 1
            if len(to_retry := unmatched[match_lengths[unmatched] > 0]):
                intervals[:, to_retry], match_lengths[to_retry] = self._shorten(
                    *intervals[:, to_retry]
                )
        return longest, rows

    def first_sequence(self, rows: np.ndarray) -> np.ndarray:
        """Return the index of the first sequence that contains each row's prefix of ``threshold`` symbols."""
        return self._first_sequences[self._runs.ones_before(rows + 1) - 1]

    def _shorten(
        self, lows: np.ndarray, highs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Trim the end of each match until it has more occurrences. Return the parent intervals and new lengths."""
        lcp = self._minima[0]
        lengths = np.maximum(lcp[lows], lcp[highs])
        limits = lengths.clip(min=1)
        last_idx = len(lcp) - 1
        lows = last_idx - _find_next_below(
            [level[::-1] for level in self._minima], last_idx - lows, limits
        )
        highs = _find_next_below(self._minima, highs, limits)
        return np.where(lengths > 0, [lows, highs], [[0], [self._size]]), lengths


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, and the LCP of each suffix with its predecessor.

    Each 0 terminates a sequence and is treated as a unique symbol, so the number of iterations depends only on the
    longest sequence.
    """
    size, is_terminator = len(text), text == 0
    ranks = np.where(
        is_terminator,
        np.cumsum(is_terminator) - 1,
        text + np.count_nonzero(is_terminator),
    ).astype(np.int32)
    suffix_array, ranks_by_level = np.arange(size), []
    while True:
        shifted_ranks = np.roll(ranks, -(1 << len(ranks_by_level)))
        ranks_by_level.append(ranks)
        sort_keys = (ranks.astype(np.int64) << 32 | shifted_ranks)[suffix_array]
        order = np.argsort(sort_keys, kind="stable")
        suffix_array = suffix_array[order]
        is_new_key = np.diff(sort_keys[order]) != 0
        if is_new_key.all():
            break
        ranks = np.empty_like(ranks)
        ranks[suffix_array] = counts_to_offsets(is_new_key)
    lcp = np.zeros(size, np.int64)
    for level, ranks in reversed(list(enumerate(ranks_by_level))):
        lcp[1:] += (
            ranks[suffix_array[:-1] + lcp[1:]] == ranks[suffix_array[1:] + lcp[1:]]
        ) << level
    return suffix_array, lcp.astype(np.min_scalar_type(lcp.max()))


def _build_block_minima(values: np.ndarray) -> list[np.ndarray]:
    """Build a range-minimum tree: the zero-padded values, then the minima of aligned blocks of 2, 4, 8 and so on."""
    levels = [np.pad(values, (0, (1 << len(values).bit_length()) - len(values)))]
    while len(levels[-1]) > 1:
        levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
    return levels


def _find_next_below(
    minima: list[np.ndarray], positions: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Find the first index at or after each position with a value below its limit. Ascends the tree, then descends."""
    for level, blocks in enumerate(minima):
        positions = positions + (
            (positions >> level & 1 & (blocks[positions >> level] >= limits)) << level
        )
    for level, blocks in reversed(list(enumerate(minima))):
        positions = positions + ((blocks[positions >> level] >= limits) << level)
    return positions
