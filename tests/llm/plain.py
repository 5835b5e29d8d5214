"""Brute-force, pure Python reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict
from itertools import combinations

from xxhash import xxh64_intdigest


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def sliding_windows(sequence: list, size: int) -> list[tuple]:
    return [tuple(sequence[i : i + size]) for i in range(len(sequence) - size + 1)]


def quality_counts(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigram_counts = Counter(sliding_windows(tokens, 3))
    starts = [
        i
        for i, window in enumerate(sliding_windows(tokens, 3))
        if trigram_counts[window] > 1
    ]
    num_repeated = len({start + offset for start in starts for offset in range(3)})
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    counts = (
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
    )
    return (*counts, len(tokens) < 50 or 100 * num_repeated > 50 * len(tokens))


def bitwise_majority(hashes: list[int]) -> int:
    bit_columns = zip(*(f"{value:064b}" for value in hashes), strict=True)
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def simhash(text: str | None) -> int:
    tokens = words(lower(text))
    shingles = sliding_windows(tokens, min(3, len(tokens))) if tokens else []
    return bitwise_majority(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    )


def find_connected_components(items: list, has_edge) -> list[list[int]]:
    """Return, for each item, the sorted indices of all items in its connected component."""
    components = [[i] for i in range(len(items))]
    for left, right in combinations(range(len(items)), 2):
        if components[left] is not components[right] and has_edge(
            items[left], items[right]
        ):
            merged = sorted(components[left] + components[right])
            for i in merged:
                components[i] = merged
    return components


def find_near_duplicates(rows: list[tuple]) -> list[tuple]:
    """Return (doc_id, fingerprint, component ID) for each (doc_id, text) row."""
    fingerprints = [simhash(text) for _, text in rows]
    components = find_connected_components(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= 2
    )
    member_ids = [
        [rows[i][0] for i in component if rows[i][0] is not None]
        for component in components
    ]
    return [
        (row[0], fp, min(ids, default=None))
        for row, fp, ids in zip(rows, fingerprints, member_ids)
    ]


def contamination(
    rows: list[tuple], items: list[tuple], ngram_size: int = 13
) -> list[tuple]:
    """Return (doc_id, word count, matched word count, is_contaminated, item IDs) for each row.

    ``rows`` holds (doc_id, text) tuples and ``items`` holds benchmark (item_id, text) tuples.
    """
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        tokens = tokenize_words(text)
        for ngram in (
            sliding_windows(tokens, min(ngram_size, len(tokens))) if tokens else []
        ):
            item_ids_by_ngram[ngram].add("" if item_id is None else str(item_id))
    results = []
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        tokens = tokenize_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start, ngram in enumerate(sliding_windows(tokens, length)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(tokens)
        results.append(
            (
                doc_id,
                len(tokens),
                len(matched_positions),
                is_contaminated,
                sorted(matched_ids),
            )
        )
    return results


def edit_distance(left, right) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]
