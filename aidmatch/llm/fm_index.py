"""An FM-index over one shard's word ids, with vectorized multi-pattern search.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications" (FOCS 2000). The
wavelet tree is laid out level by level, as in Claude and Navarro, "The Wavelet Matrix" (2012).
"""

from __future__ import annotations

import numpy as np

from aidmatch.llm.words import lengths_to_bounds, concat_ranges

NO_SYMBOL = -1


def _fast_argsort(keys: np.ndarray) -> np.ndarray:
    """Compute ``argsort``, using a much faster plain sort when key and index pack into an int64."""
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        return np.argsort(keys)
    return np.sort(keys << index_bits | np.arange(len(keys))) & (1 << index_bits) - 1


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. The last symbol must be the unique minimum.

    Each pass doubles the compared prefix length and sorts only the suffixes that are still tied.
    """
    n = len(symbols)
    order, tied = np.arange(n), np.arange(n)
    rank = symbols.astype(np.int64)
    base, prefix_len = max(n, int(rank.max()) + 1), 1
    while len(tied):
        suffixes = order[tied]
        keys = rank[suffixes] * base + rank.take(suffixes + prefix_len, mode="clip")
        by_key = _fast_argsort(keys)
        keys, suffixes = keys[by_key], suffixes[by_key]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        order[tied] = suffixes
        rank[suffixes] = np.maximum.accumulate(tied * is_boundary[:-1])
        tied = tied.compress(~(is_boundary[:-1] & is_boundary[1:]))
        prefix_len *= 2
    return order


class BitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        self._words = np.zeros(len(bits) // 64 + 1, dtype="<u8")
        packed = np.packbits(bits, bitorder="little")
        self._words.view(np.uint8)[: len(packed)] = packed
        self._before = lengths_to_bounds(np.bitwise_count(self._words))
        self.n_zeros = len(bits) - self._before[-1]

    def probe(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit at each position and the number of set bits before it."""
        word = self._words[positions >> 6]
        mask = np.uint64(1) << (positions & 63).astype(np.uint64)
        return word & mask != 0, self._before[positions >> 6] + np.bitwise_count(
            word & (mask - 1)
        )


class WaveletTree:
    """A symbol sequence stored as one bit vector per bit level."""

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        self._run_starts = np.zeros(int(symbols.max()) + 1, dtype=np.int64)
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(BitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        starts = np.flatnonzero(np.diff(symbols, prepend=NO_SYMBOL))
        self._run_starts[symbols[starts]] = starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position. Symbols must be in the sequence."""
        for level, bits in enumerate(self._levels):
            _, n_ones = bits.probe(positions)
            positions = np.where(
                symbols >> level & 1, bits.n_zeros + n_ones, positions - n_ones
            )
        return positions - self._run_starts[symbols]

    def access(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its rank (the number of earlier occurrences)."""
        symbols = np.zeros(len(positions), dtype=np.int64)
        for level, bits in enumerate(self._levels):
            is_set, n_ones = bits.probe(positions)
            symbols += is_set * (1 << level)
            positions = np.where(is_set, bits.n_zeros + n_ones, positions - n_ones)
        return symbols, positions - self._run_starts[symbols]


class FMIndex:
    """An FM-index over positive symbols that stores every ``sample_rate``-th suffix position."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = 8):
        text = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(text)
        self._preceding = WaveletTree(text[suffix_array - 1])
        self._first_rows = lengths_to_bounds(np.bincount(text))
        is_sampled = suffix_array % sample_rate == 0
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffix_array.compress(is_sampled)

    def search(self, patterns: np.ndarray) -> np.ndarray:
        """Return the half-open suffix array range matching each pattern, using backward search.

        Each pattern is a row of symbols that occur in the sequence, padded with ``NO_SYMBOL``.
        """
        rows = np.tile([[0], [self._first_rows[-1]]], len(patterns))
        for symbols in patterns.T[::-1]:
            active = np.flatnonzero((symbols != NO_SYMBOL) & (rows[0] < rows[1]))
            if len(active):
                ranks = self._preceding.rank(symbols[active], rows[:, active])
                rows[:, active] = self._first_rows[symbols[active]] + ranks
        return rows

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the start position of each row's suffix by LF-mapping to a sampled position."""
        starts = np.empty_like(rows)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled, sample_idx = self._is_sampled.probe(rows)
            starts[pending[is_sampled]] = self._samples[sample_idx[is_sampled]] + steps
            symbols, ranks = self._preceding.access(rows[~is_sampled])
            rows = self._first_rows[symbols] + ranks
            pending = pending[~is_sampled]
            steps = steps + 1
        return starts

    def occurrences(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the pattern index and start position of every match."""
        start, end = self.search(patterns)
        counts = end - start
        return np.repeat(np.arange(len(patterns)), counts), self.locate(
            concat_ranges(start, counts)
        )
