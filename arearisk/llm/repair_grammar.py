"""Minimum-cost repair of conversation role sequences, computed on a shared Re-Pair grammar.

A conversation is valid if a four-state automaton accepts it. A segment of messages is summarised by
its transfer matrix: the minimum edit cost between each pair of states. Adjacent segments combine by
the min-plus product. Re-Pair finds the segments that recur in a batch of sequences, so each matrix
is computed once, bottom-up, no matter how many conversations contain the segment.

Each entry's edit script (its audit string) is stored as a rope, by recording the split state between
a rule's two halves. A segment's edit scripts are prefix-free, so their ASCII order follows from the
ranks of their halves. Each entry stores its rank within its row, which breaks ties without
materialising the scripts.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, product
from typing import NamedTuple

import numpy as np

# One symbol per message role: system, user, assistant and other (uppercase if truncated). These are
# followed by the symbols for a blank message, a duplicate, and the end of the conversation.
SYMBOLS = "suaoSUAObd$"
START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = _STATES = range(4)

_INFINITE_COST = 1 << 55
_GAP = -1


class EditCosts(NamedTuple):
    """The cost of each edit. ``truncated`` is added for a truncated message that is not deleted."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


def _next_turn(state: int) -> tuple[str, int]:
    """Return the role expected in ``state`` and the state it transitions to."""
    return (
        ("assistant", _AFTER_ASSISTANT)
        if state == _AFTER_USER
        else ("user", _AFTER_USER)
    )


def _ways(symbol: str, state: int, costs: EditCosts) -> Iterator[tuple]:
    """Yield each transition that consumes a symbol, as (end state, cost, edit script, new roles).

    Insertions precede the message's own edit. At most two are tried, because a third would reach
    the same state as the first.
    """
    roles = ()
    penalty = costs.truncated * symbol.isupper()
    for n_inserts in range(3):
        cost, edits, (expected_role, next_state) = (
            n_inserts * costs.insert,
            "I" * n_inserts,
            _next_turn(state),
        )
        if symbol != "$":
            yield state, cost + costs.delete, edits + "D", roles
        elif state in (START, _AFTER_ASSISTANT):
            yield START, cost, edits, roles
        if symbol.lower() == expected_role[0]:
            yield next_state, cost + penalty, edits + "K", (*roles, None)
        elif symbol not in "bd$":
            yield next_state, cost + penalty + costs.rerole, edits + "R", (
                *roles,
                expected_role,
            )
        if symbol.lower() == "s" and state == START:
            yield _AFTER_SYSTEM, cost + penalty, edits + "K", (*roles, None)
        state, roles = next_state, (*roles, expected_role)


def min_plus_multiply(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the min-plus products of two batches of matrices, and each entry's split state.

    Entries are packed as ``4 * cost + rank``, where the rank orders the edit scripts within a row.
    """
    left = left[..., :, :, None]
    right = right[..., None, :, :]
    costs = (left >> 2) + (right >> 2)
    ranks = (left & 3) << 2 | right & 3
    best = (costs << 6 | ranks << 2 | np.array(_STATES)[:, None]).min(axis=-2)
    ranks = (best >> 2 & 15).argsort().argsort()
    return np.minimum(best >> 6, _INFINITE_COST) << 2 | ranks, best & 3


def re_pair(
    sequences: Iterable[Sequence[int]], first_rule_id: int
) -> tuple[list, list]:
    """Replace the most frequent adjacent pair with a new symbol until no pair occurs twice.

    Returns the rules, numbered from ``first_rule_id``, and the compressed sequences (Larsson and
    Moffat, 1999). Pairs never cross a sequence boundary. Sequences must be non-empty.
    """
    symbols = [symbol for sequence in sequences for symbol in (*sequence, _GAP)]
    prev_pos = list(range(-1, len(symbols)))
    next_pos = list(range(1, len(symbols) + 1))
    occurrences = defaultdict(set)
    rules = []
    heap = []

    def get_pairs_at(*starts: int) -> list[tuple[tuple[int, int], int]]:
        valid_starts = (
            pos
            for pos in starts
            if symbols[pos] != _GAP and symbols[next_pos[pos]] != _GAP
        )
        return [((symbols[pos], symbols[next_pos[pos]]), pos) for pos in valid_starts]

    def enqueue_repeated(pairs: Iterable[tuple[int, int]]) -> None:
        for pair in pairs:
            if len(occurrences[pair]) > 1:
                heapq.heappush(heap, (-len(occurrences[pair]), pair))

    for pair, pos in get_pairs_at(*range(len(symbols))):
        occurrences[pair].add(pos)
    enqueue_repeated(list(occurrences))
    while heap:
        neg_count, best_pair = heapq.heappop(heap)
        dirty_pairs = {best_pair}
        if -neg_count == len(occurrences[best_pair]):
            for pos in filter(
                occurrences[best_pair].__contains__, sorted(occurrences[best_pair])
            ):
                for pair, start in get_pairs_at(
                    prev_pos[pos], pos, removed_pos := next_pos[pos]
                ):
                    occurrences[pair].discard(start)
                symbols[pos], symbols[removed_pos] = first_rule_id + len(rules), None
                next_pos[pos], prev_pos[next_pos[removed_pos]] = (
                    next_pos[removed_pos],
                    pos,
                )
                for pair, start in get_pairs_at(prev_pos[pos], pos):
                    occurrences[pair].add(start)
                    dirty_pairs.add(pair)
            rules.append(best_pair)
        enqueue_repeated(dirty_pairs)
    remaining = (symbol for symbol in symbols if symbol is not None)
    return rules, [
        list(run) for is_gap, run in groupby(remaining, _GAP.__eq__) if not is_gap
    ]


class Grammar:
    """A grammar with each sequence's root in ``tops`` and each symbol's matrix in ``matrices``."""

    def __init__(self, leaf_matrices: np.ndarray, sequences: Iterable[Sequence[int]]):
        self._leaves = len(leaf_matrices)
        self.rules, compressed = re_pair(sequences, len(leaf_matrices))
        self.tops = [self._joined(sequence) for sequence in compressed]
        heights = [0] * len(leaf_matrices)
        for left, right in self.rules:
            heights.append(1 + max(heights[left], heights[right]))

        self.matrices = np.resize(leaf_matrices, (len(heights), 4, 4))
        self._middles = np.zeros(self.matrices.shape, np.int8)
        children = np.array(self.rules)
        order = np.argsort(heights)
        for level in np.split(order, np.cumsum(np.bincount(heights)))[1:-1]:
            factors = self.matrices[children[level - len(leaf_matrices)].T]
            self.matrices[level], self._middles[level] = min_plus_multiply(*factors)

    def _joined(self, symbols: Sequence[int]) -> int:
        if len(symbols) == 1:
            return symbols[0]
        mid = len(symbols) // 2
        self.rules.append((self._joined(symbols[:mid]), self._joined(symbols[mid:])))
        return self._leaves + len(self.rules) - 1

    def steps(
        self, symbol: int, start: int, end: int
    ) -> Iterator[tuple[int, int, int]]:
        """Expand a symbol, yielding each leaf in order with its start and end states."""
        stack = [(symbol, start, end)]
        while stack:
            symbol, start, end = step = stack.pop()
            if symbol < self._leaves:
                yield step
            else:
                (left, right), split_state = self.rules[
                    symbol - self._leaves
                ], self._middles.item(step)
                stack += [(right, split_state, end), (left, start, split_state)]


class SequenceRepairer:
    """Repairs batches of sequences encoded as strings of ``SYMBOLS``."""

    def __init__(self, costs: EditCosts):
        self._leaves = np.full((len(SYMBOLS), 4, 4), _INFINITE_COST << 2)
        self._ways = {}
        for (leaf, symbol), start in product(enumerate(SYMBOLS), _STATES):
            best = {
                end: transition
                for end, *transition in sorted(
                    _ways(symbol, start, costs), reverse=True
                )
            }
            for rank, end in enumerate(sorted(best, key=lambda end: best[end][1])):
                self._leaves[leaf, start, end] = best[end][0] << 2 | rank
                self._ways[leaf, start, end] = best[end]

    def grammar(self, sequences: Iterable[str]) -> Grammar:
        """Build one grammar shared by all the sequences."""
        return Grammar(
            self._leaves, ([*map(SYMBOLS.index, sequence)] for sequence in sequences)
        )

    def repairs(self, segments: Sequence[tuple[str, int, int]]) -> Iterator[tuple]:
        """Yield the cost, edit script and outline of each segment's minimum-cost repair.

        A segment is (sequence, start state, end state). The outline lists the repaired messages as
        pairs of original index (None if inserted) and new role (None if unchanged).
        """
        grammar = self.grammar(sequence for sequence, *_ in segments)
        for root, (_, start, end) in zip(grammar.tops, segments, strict=True):
            transitions = [self._ways[step] for step in grammar.steps(root, start, end)]
            outline = [
                (None if edit == "I" else index, role)
                for index, (_, edits, roles) in enumerate(transitions)
                for edit, role in zip(edits, roles, strict=False)
            ]
            yield sum(t[0] for t in transitions), "".join(
                t[1] for t in transitions
            ), outline
