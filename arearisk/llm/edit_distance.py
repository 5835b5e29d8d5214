"""Fuzzy line matching by Levenshtein distance. All fast paths give exact results."""

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from os.path import commonprefix

import numpy as np

from arearisk.llm.arrays import lengths_to_offsets, run_start_mask

_ANCHOR_CHARS = 10
_ANCHOR_EVERY = 100
_LONGEST_STRETCH = 5000
_CONTEXT_WORDS = 24
# From this line length on, counting shared q-grams is faster than computing the full distance.
_WINDOW_CHARS, _COUNTED_FROM = 4, 64
_CELLS, _REMEMBERED_PAIRS = 1 << 19, 1 << 17
# A block holds one character per bit of a machine word. Below the minimum batch size, it is faster
# to compare pairs individually.
_PIECE_CHARS = 64
_LEAST_PAIRS = 64
_MOST_PAIRS = 1 << 12


def edit_distance(left: str, right: str, max_edits: float = math.inf) -> int:
    """Compute the Levenshtein distance with the bit-vector algorithm (Myers, JACM 1999).

    If the distance exceeds ``max_edits``, may exit early with a lower bound that also exceeds it.
    """
    char_masks: dict[str, int] = {}
    for i, char in enumerate(left):
        char_masks[char] = char_masks.get(char, 0) | 1 << i
    full_mask = (1 << len(left)) - 1
    # Bit vectors of the +1 and -1 vertical deltas in the current column of the DP matrix.
    v_pos, v_neg = full_mask, 0
    for offset in range(0, len(right), _PIECE_CHARS):
        # Costs are non-decreasing along the diagonal that ends at the last cell of the matrix.
        prefix_mask = (1 << max(0, offset + len(left) - len(right))) - 1
        if (
            lower_bound := offset
            + (v_pos & prefix_mask).bit_count()
            - (v_neg & prefix_mask).bit_count()
        ) > max_edits:
            return lower_bound
        for char in right[offset : offset + _PIECE_CHARS]:
            matches = char_masks.get(char, 0) | v_neg
            diag_zero = ((matches & v_pos) + v_pos) ^ v_pos | matches
            h_pos = (v_neg | full_mask ^ (diag_zero | v_pos)) << 1 | 1
            h_neg = (v_pos & diag_zero) << 1
            v_pos = (h_neg | full_mask ^ (diag_zero | h_pos)) & full_mask
            v_neg = h_pos & diag_zero & full_mask
    return len(right) + v_pos.bit_count() - v_neg.bit_count()


def _anchor_upper_bound(left: str, right: str) -> int:
    """Compute a linear-time upper bound on the distance by splitting at exact-match anchors."""
    anchors = [(0, 0)]
    for left_pos in range(_ANCHOR_EVERY, len(left), _ANCHOR_EVERY):
        gap = left_pos - anchors[-1][0]
        expected_pos = anchors[-1][1] + gap
        radius = min(gap, _LONGEST_STRETCH) // 2
        right_pos = right.find(
            left[left_pos : left_pos + _ANCHOR_CHARS],
            expected_pos - radius,
            expected_pos + radius,
        )
        if right_pos >= 0:
            anchors.append((left_pos, right_pos))
    cost = 0
    for (left_start, right_start), (left_end, right_end) in pairwise(
        [*anchors, (len(left), len(right))]
    ):
        left_segment = left[left_start:left_end]
        right_segment = right[right_start:right_end]
        if left_segment != right_segment:
            max_length = max(len(left_segment), len(right_segment))
            cost += (
                max_length
                if max_length > _LONGEST_STRETCH
                else edit_distance(left_segment, right_segment)
            )
    return cost


def _word_upper_bound(left: list[str], right: list[str]) -> int:
    """Compute a linear-time upper bound by aligning shared words and replacing the rest."""

    def replacement_cost(*segments: list[str]) -> int:
        return max(sum(map(len, words)) + len(words) for words in segments)

    cost = left_start = right_start = 0
    for left_pos, word in enumerate(left):
        right_pos = right_start + left_pos - left_start
        if right_pos >= len(right) or right[right_pos] != word:
            search_start = max(right_start, right_pos - _CONTEXT_WORDS)
            if word not in right[search_start : right_pos + _CONTEXT_WORDS]:
                continue
            right_pos = right.index(word, search_start)
            if left[left_pos : left_pos + 3] != right[right_pos : right_pos + 3]:
                continue
        if left_pos > left_start or right_pos > right_start:
            cost += replacement_cost(
                left[left_start:left_pos], right[right_start:right_pos]
            )
        left_start = left_pos + 1
        right_start = right_pos + 1
    return cost + replacement_cost(left[left_start:], right[right_start:])


def _distance_lower_bound(left: str, right: str) -> float:
    """Compute a q-gram lower bound on the distance: an edit affects only the q-grams containing it.

    Q-grams are compared by hash. Collisions can only lower the bound, so it remains valid.
    """
    qgram_hashes = []
    for line in (left, right):
        code_points = hashes = np.frombuffer(line.encode("utf-32-le"), np.uint32)
        for shift in range(1, _WINDOW_CHARS):
            hashes = hashes[:-1] * 257 + code_points[shift:]
        qgram_hashes.append(np.sort(hashes))
    shorter, longer = sorted(qgram_hashes, key=len)
    if not len(shorter):
        return len(longer) / _WINDOW_CHARS
    match_indices = (
        shorter.searchsorted(longer)
        + np.arange(len(longer))
        - longer.searchsorted(longer)
    )
    unmatched = (match_indices >= len(shorter)) | (
        shorter.take(match_indices, mode="clip") != longer
    )
    return np.count_nonzero(unmatched) / _WINDOW_CHARS


def _compute_block_deltas(
    match_masks: Iterator[np.ndarray], deltas_in: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Compute one block of the ``edit_distance`` DP matrix, vectorised over many pairs.

    ``deltas_in`` flags the +1 and -1 horizontal deltas in the row above the block. The result flags
    them for the last of the block's ``rows``. ``match_masks`` yields, for each column, a bitmask of
    the rows that match its character.
    """
    last_row_mask = np.uint64(1) << (rows - 1).astype(np.uint64)
    deltas_out = np.empty_like(deltas_in)
    v_neg = np.zeros_like(last_row_mask)
    v_pos = ~v_neg
    for matches, (h_pos_in, h_neg_in), column_out in zip(
        match_masks, deltas_in, deltas_out, strict=True
    ):
        matches |= h_neg_in
        diag_zero = ((matches & v_pos) + v_pos) ^ v_pos | matches | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        column_out[0], column_out[1] = h_pos & last_row_mask, h_neg & last_row_mask
        h_pos = h_pos + h_pos | h_pos_in
        h_neg = h_neg + h_neg | h_neg_in
        v_pos = h_neg | ~(diag_zero | h_pos)
        v_neg = h_pos & diag_zero
    return deltas_out


def alike(left: str, right: str, min_similarity_pct: int) -> bool:
    """Return whether similarity (1 - distance / longer length) is at least the given percentage.

    Upper bounds accept near-duplicates and a lower bound rejects unrelated lines, in roughly linear
    time. Only the remaining pairs need the full quadratic-time distance.
    """
    max_edits = max(len(left), len(right)) * (100 - min_similarity_pct) // 100
    if abs(len(left) - len(right)) > max_edits:
        return False
    if left.count(" ") == right.count(" "):
        word_pairs = zip(left.split(" "), right.split(" "), strict=True)
        if sum(max(len(a), len(b)) for a, b in word_pairs if a != b) <= max_edits:
            return True
    for _ in ("start", "end"):
        prefix_length = len(commonprefix([left, right]))
        left = left[prefix_length:][::-1]
        right = right[prefix_length:][::-1]
    if max(len(left), len(right)) <= max_edits:
        return True
    if _word_upper_bound(left.split(" "), right.split(" ")) <= max_edits:
        return True
    if len(left) >= _COUNTED_FROM and _distance_lower_bound(left, right) > max_edits:
        return False
    if len(left) > _LONGEST_STRETCH and _anchor_upper_bound(left, right) <= max_edits:
        return True
    return edit_distance(left, right, max_edits) <= max_edits


class LineMatcher:
    """Evaluates ``alike`` for batches of index pairs into a fixed list of lines."""

    def __init__(self, lines: list[str], min_similarity_pct: int):
        @lru_cache(_REMEMBERED_PAIRS)
        def is_similar(left_index: int, right_index: int) -> bool:
            return alike(lines[left_index], lines[right_index], min_similarity_pct)

        self._verdict = is_similar
        self._percent = min_similarity_pct
        self._lengths = np.fromiter(map(len, lines), np.int64)
        self._starts = lengths_to_offsets(self._lengths)
        code_points = np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32)
        in_alphabet = np.zeros(code_points.max(initial=0) + 1, bool)
        in_alphabet[code_points] = True
        self._letters = int(np.count_nonzero(in_alphabet))
        self._points = (in_alphabet.cumsum() - 1).astype(
            np.min_scalar_type(self._letters)
        )[code_points]

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a match flag for each pair of line indices.

        Large enough batches are vectorised, which is fastest for pairs with the same matrix shape.
        """
        rows = self._lengths[left]
        columns = self._lengths[right]
        max_edits = np.maximum(rows, columns) * (100 - self._percent) // 100
        shape_keys = rows << 32 | columns
        is_match = np.zeros(len(left), bool)
        order = np.argsort(shape_keys, kind="stable")
        order = order[(abs(rows - columns) <= max_edits)[order]]
        group_starts = np.flatnonzero(run_start_mask(shape_keys[order]))
        group_sizes = np.diff(group_starts, append=len(order))
        is_large_group = group_sizes > 10 * max_edits[order[group_starts]]
        for start, size in zip(
            group_starts[is_large_group], group_sizes[is_large_group], strict=True
        ):
            group = order[start : start + size]
            shape = divmod(int(shape_keys[group[0]]), 1 << 32)
            group_max_edits = int(max_edits[group[0]])
            for batch in np.array_split(
                group, min(size, size * max(shape) // _CELLS + 1)
            ):
                is_match[batch] = self._within(
                    left[batch], right[batch], *shape, group_max_edits
                )
        remaining = order[~is_large_group.repeat(group_sizes)]
        max_batch_size = min(_MOST_PAIRS, 8 * _CELLS // (self._letters + 1))
        for batch in np.array_split(remaining, len(remaining) // max_batch_size + 1):
            can_vectorise = (rows[batch] > 0) & (rows[batch] <= _LONGEST_STRETCH)
            can_vectorise &= np.count_nonzero(can_vectorise) >= _LEAST_PAIRS
            vectorised = batch[can_vectorise]
            fallback = batch[~can_vectorise]
            if len(vectorised):
                is_match[vectorised] = self._within_by_pieces(
                    left[vectorised], right[vectorised], max_edits[vectorised]
                )
            is_match[fallback] = [
                *map(self._verdict, left[fallback].tolist(), right[fallback].tolist())
            ]
        return is_match

    def _within_by_pieces(
        self, left: np.ndarray, right: np.ndarray, max_edits: np.ndarray
    ) -> np.ndarray:
        """Check distances with a banded bit-vector algorithm, one block of the left lines at a time.

        Costs are non-decreasing along the diagonal that ends at the last cell of the matrix, so a
        pair is pruned once its cost there exceeds ``max_edits``. Reads outside a line's bounds do
        not affect those costs. The last few pairs are compared individually.
        """
        rows = self._lengths[left]
        length_diff = self._lengths[right] - self._lengths[left]
        band_offset = (max_edits - length_diff) // 2
        row_starts = self._starts[left]
        column_starts = self._starts[right] - band_offset
        is_positive_delta = (
            np.arange(_PIECE_CHARS + max_edits.max())[:, None] >= band_offset
        )
        deltas = np.stack([is_positive_delta, ~is_positive_delta], axis=1)
        corner_costs = band_offset
        active = np.arange(len(left))
        is_match = np.zeros(len(left), bool)
        offset = 0

        def iter_mask_indices(starts: np.ndarray, count: int) -> Iterator[np.ndarray]:
            table_offsets = self._letters * np.arange(len(starts))
            return (
                table_offsets + self._points.take(starts + i, mode="clip")
                for i in range(count)
            )

        while len(active) >= _LEAST_PAIRS:
            char_masks = np.zeros(self._letters * len(active), np.uint64)
            for bit, mask_indices in enumerate(
                iter_mask_indices(row_starts[active] + offset, _PIECE_CHARS)
            ):
                char_masks[mask_indices] |= np.uint64(1 << bit)
            block_rows = np.minimum(rows[active] - offset, _PIECE_CHARS)
            match_masks = map(
                char_masks.take,
                iter_mask_indices(column_starts[active] + offset, len(deltas)),
            )
            deltas = _compute_block_deltas(match_masks, deltas, block_rows)
            delta_sums = np.cumsum(
                deltas[:, 0].view(np.int8) - deltas[:, 1], axis=0, dtype=np.int32
            )
            diagonal = block_rows - 1 + (length_diff + band_offset)[active], np.arange(
                len(active)
            )
            is_match[active] = (
                corner_costs + block_rows + delta_sums[diagonal] <= max_edits[active]
            )
            offset += _PIECE_CHARS
            still_active = is_match[active] & (rows[active] > offset)
            active = active[still_active]
            corner_costs = (corner_costs + block_rows + delta_sums[_PIECE_CHARS - 1])[
                still_active
            ]
            deltas = np.roll(
                deltas.compress(still_active, axis=2), -_PIECE_CHARS, axis=0
            )
            deltas[-_PIECE_CHARS:] = [[True], [False]]
        is_match[active] = [
            *map(self._verdict, left[active].tolist(), right[active].tolist())
        ]
        return is_match

    def _within(
        self,
        left: np.ndarray,
        right: np.ndarray,
        rows: int,
        columns: int,
        max_edits: int,
    ) -> np.ndarray:
        """Check distances with banded DP, filling only diagonals reachable within ``max_edits``."""
        left_chars, right_chars = (
            self._points[self._starts[line_indices] + np.arange(length)[:, None]]
            for line_indices, length in ((left, rows), (right, columns))
        )
        slack = (max_edits - abs(columns - rows)) // 2
        band_low = min(columns - rows, 0) - slack
        band_high = max(columns - rows, 0) + slack
        dtype = np.min_scalar_type(rows + columns + 1)
        costs = (
            np.arange(columns + 1, dtype=dtype).repeat(len(left)).reshape(-1, len(left))
        )
        for row in range(1, rows + 1):
            first = max(1, row + band_low)
            last = min(columns, row + band_high)
            substitution_costs = costs[first - 1 : last] + (
                right_chars[first - 1 : last] != left_chars[row - 1]
            )
            np.minimum(
                substitution_costs,
                costs[first : last + 1] + 1,
                out=costs[first : last + 1],
            )
            costs[first - 1] += 1
            for column in range(first, last + 1):
                np.minimum(costs[column], costs[column - 1] + 1, out=costs[column])
        return costs[columns] <= max_edits
