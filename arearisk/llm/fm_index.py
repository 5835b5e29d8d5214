"""An FM-index over a sequence of integer symbols (Ferragina and Manzini, FOCS 2000).

The Burrows-Wheeler transform is stored in a wavelet tree, laid out with one bit vector per level
(Claude and Navarro, SPIRE 2012). Levels process a symbol's bits least significant first, so the
leaves are in symbol order and a single descent yields the count of smaller symbols plus the rank,
which is one step of a backward search. All methods are vectorised over batches of queries.
"""

import numpy as np

from arearisk.llm.arrays import lengths_to_offsets, run_start_mask


class RankBitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._before[-1]

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_idx = positions >> 6
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[word_idx] + np.bitwise_count(
            self._words[word_idx] & low_mask
        )


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of the sorted suffixes. The last symbol must be unique.

    Uses prefix doubling, and each pass re-sorts only the suffixes that are still tied.
    """
    size = len(text)
    suffix_array = np.arange(size)
    slots = np.arange(size)
    rank = np.empty(size, np.int64)
    keys = text.astype(np.int64) * (int(text.max()) + 1) + np.roll(text, -1)
    prefix_len = 2
    while len(slots):
        key_order = np.argsort(keys)
        starts = suffix_array[slots] = suffix_array[slots][key_order]
        is_run_start = run_start_mask(keys[key_order])
        rank[starts] = np.maximum.accumulate(slots * is_run_start)
        tied = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
        slots, starts = slots[tied], starts[tied]
        keys = rank[starts] * size + rank[starts + prefix_len]
        prefix_len = 2 * prefix_len
    return suffix_array


class FMIndex:
    """A phrase search index over a text whose last symbol is unique. The text is not stored."""

    def __init__(self, text: np.ndarray, sample_every: int = 16):
        suffix_array = build_suffix_array(text)
        is_sampled = suffix_array % sample_every == 0
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]
        self._first_rows = lengths_to_offsets(np.bincount(text))
        self._levels = []
        symbols = text[suffix_array - 1]
        for depth in range(int(text.max()).bit_length()):
            bits = symbols & (1 << depth) != 0
            self._levels.append(RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def _step_back(
        self, rows: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Apply the LF mapping to the rows, prepending ``symbols`` or their own BWT symbols."""
        for depth, level in enumerate(self._levels):
            ranks = level.rank(rows)
            go_right = level[rows] if symbols is None else symbols & (1 << depth) != 0
            rows = np.where(go_right, level.zeros + ranks, rows - ranks)
        return rows

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first row and match count of each phrase, given as a slice of ``symbols``.

        A negative value denotes a symbol that does not occur in the text.
        """
        last_symbols = symbols[starts + lengths - 1]
        bounds = self._first_rows[np.stack([last_symbols, last_symbols + 1])] * (
            last_symbols >= 0
        )
        active = np.flatnonzero((bounds[0] < bounds[1]) & (lengths > 1))
        consumed = 1
        while len(active):
            consumed += 1
            symbol = symbols[starts[active] + lengths[active] - consumed]
            low, high = bounds[:, active] = self._step_back(
                bounds[:, active], symbol
            ) * (symbol >= 0)
            active = active[(low < high) & (lengths[active] > consumed)]
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row by stepping back to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            rows = self._step_back(rows[~is_sampled])
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions
