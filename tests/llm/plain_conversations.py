"""Pure Python reference implementation of conversation repair that searches over edit scripts."""

import hashlib
import re
from collections import defaultdict
from itertools import pairwise

VALID_ROLE_SEQUENCE = re.compile("(s?(ua)+)?")
VALID_ROLE_PREFIX = re.compile("s?(ua)*u?")
ROLES = ("user", "assistant")


def find_faults(messages):
    seen = set()
    for role, text in messages:
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        if not last_char:
            yield "blank"
        elif (role, text) in seen:
            yield "duplicate"
        else:
            yield None if last_char in ".!?" else "truncated"
        seen.add((role, text))


def find_min_cost_repair(messages, faults):
    """Return the cost, audit string and repaired lines of the minimum-cost repair.

    After each message, only the best candidate for each final role is kept.
    """

    def prune(candidates):
        valid = (
            c
            for c in sorted(candidates, reverse=True)
            if VALID_ROLE_PREFIX.fullmatch(c[2])
        )
        return list({c[2][-1:]: c for c in valid}.values())

    def apply_edit(candidate, cost, edit, role, text):
        total_cost, audit, role_codes, lines = candidate
        role_codes = re.sub("(ua)+", "ua", role_codes + (role[:1] or "?"))
        return total_cost + cost, audit + edit, role_codes, (*lines, f"{role}:{text}")

    def with_insertions(candidates):
        for _ in range(3):
            inserted = [
                apply_edit(c, 5, "I", role, "") for c in candidates for role in ROLES
            ]
            candidates = candidates + [
                c for c in inserted if VALID_ROLE_PREFIX.fullmatch(c[2])
            ]
        return candidates

    candidates = [(0, "", "", ())]
    for (role, text), fault in zip(messages, faults, strict=True):
        candidates, penalty = with_insertions(candidates), 5 * (fault == "truncated")
        edits = [
            (penalty, "K", role),
            *((penalty + 1, "R", new_role) for new_role in ROLES),
        ]
        edits *= fault not in ("blank", "duplicate")
        deleted = [
            (total_cost + 2, audit + "D", *rest)
            for total_cost, audit, *rest in candidates
        ]
        candidates = prune(
            deleted + [apply_edit(c, *e, text) for c in candidates for e in edits]
        )
    cost, audit, _, lines = min(
        c for c in with_insertions(candidates) if VALID_ROLE_SEQUENCE.fullmatch(c[2])
    )
    return cost, audit, lines


def report(rows, conv_ids=()):
    """Yield the expected report rows, with digests, for (conv_id, turn, role, text) tuples."""
    rows_by_conv = defaultdict(list, {conv_id: [] for conv_id in conv_ids})
    for conv_id, turn, role, text in rows:
        rows_by_conv[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, conv_rows in rows_by_conv.items():
        messages = [row[2:] for row in sorted(conv_rows)]
        turns = {turn for has_turn, turn, *_ in conv_rows if has_turn}
        faults = list(find_faults(messages))
        transitions = [a[:1] + b[:1] for (a, _), (b, _) in pairwise(messages)]
        cost, audit, lines = find_min_cost_repair(messages, faults)
        yield (
            conv_id,
            max(turns) - min(turns) + 1 - len(turns) if turns else 0,
            *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(pair not in ("su", "ua", "au") for pair in transitions),
            cost,
            audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest(),
        )
