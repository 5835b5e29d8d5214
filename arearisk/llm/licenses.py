"""Detect licence notices using dictionary compression against licence templates.

The text around any exact match of a template fragment forms a candidate block, a few times as long
as the template. Each block is compressed without a dictionary and then with every template of that
length as a raw Zstandard dictionary. A template that occurs in the block saves about as many bytes
as it does on its own text, so templates are ranked by the fraction of that saving they achieve.
Templates that reach the threshold are aligned with the block word by word. A match is confirmed if
few words differ and none of them is critical, such as a version, a negation or part of a licence
name. ``license_terms`` determines which findings are binding.

Each row is scanned independently and in full, regardless of its length or id, with no shuffle. Null
or empty text has no findings. Overlapping findings are resolved by the number of matching words,
then by rank. Other columns are preserved regardless of name, and empty input gives empty output.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    arrow_udf,
    exists,
    get,
    lit,
    sort_array,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from xxhash import xxh64_digest

from arearisk.llm.license_templates import CATEGORIES, TEMPLATES, LicenseTemplate
from arearisk.llm.license_terms import parse_spdx_expressions, override_rights_reserved

_FINDINGS_SCHEMA = """array<struct<license: string, category: string, start: long, end: long,
                            saving: double, differences: array<string>, binding: boolean>>"""

# Extra characters per block to allow for punctuation and indentation between a notice's words.
_LAYOUT_CHARS = 30
# Templates with fewer words, such as "License: MIT", cannot match across a sentence boundary.
_PHRASE_WORDS = 5

_WORD_PATTERN = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+")
_SENTENCE_BOUNDARY_PATTERN = re.compile(r"[.!?;]|\n\r?\n|[a-z][^\w\n]*\n\W*[A-Z]")
_SENTENCE_END_PATTERN = re.compile(r"\w\w[.!?]\s")
_NEGATIONS = frozenset({"not", "no", "non", "never", "neither"})
_QUALIFIERS = frozenset(
    {"lesser", "library", "affero", "mozilla", "documentation"}
    | {"noncommercial", "noderivatives", "noderivs", "sharealike"}
)


@dataclass(frozen=True)
class LicenseScanConfig:
    """Templates and thresholds for licence detection.

    ``least_saving`` is the minimum relative compression saving for a template to be a candidate.
    ``most_differing`` is the maximum fraction of its words that may differ in a match.
    """

    templates: Sequence[LicenseTemplate] = TEMPLATES
    least_saving: float = 0.4
    most_differing: float = 0.2


def _normalize_word(word: str) -> str:
    return word.lower().replace("licenc", "licens").removesuffix(".0")


def _words(text: str) -> list[str]:
    return [*map(_normalize_word, _WORD_PATTERN.findall(text))]


def _spelling_variants_pattern(word: str) -> str:
    """Return a regex for the spellings that ``_normalize_word`` maps to ``word``, case aside."""
    return (
        word.replace(".", r"\.").replace("licens", "licen[cs]")
        + r"(?:\.0)?" * word[0].isdigit()
    )


def _build_prefilter_pattern(rules: LicenseScanConfig) -> str:
    """Build a prefilter regex that matches every notice that could be confirmed.

    A template that allows k edits is split into k + 1 fragments, so at least one matches exactly.
    """
    fragments = set()
    for template in rules.templates:
        words = [*map(_spelling_variants_pattern, _words(template.text))]
        num_fragments = min(int(rules.most_differing * len(words)) + 1, len(words))
        boundaries = [len(words) * i // num_fragments for i in range(num_fragments + 1)]
        fragments |= {
            "[^a-z0-9]*".join(words[start:end]) for start, end in pairwise(boundaries)
        }
    # Group by first character so the regex engine can skip most fragments at each position.
    groups = groupby(sorted(fragments), lambda fragment: fragment[0])
    return "(?i)" + "|".join(
        f"{prefix}(?:{'|'.join(p[1:] for p in group)})" for prefix, group in groups
    )


def _is_negation(word: re.Match, next_word: re.Match) -> bool:
    """Return whether ``word`` is a negation in the same sentence as ``next_word``."""
    boundary = _SENTENCE_BOUNDARY_PATTERN.search(
        word.string, word.start(), next_word.start() + 1
    )
    return word[0].lower() in _NEGATIONS and not boundary


def _hash_words(words: list[str]) -> bytes:
    """Encode each word as an 8-byte hash.

    Plain text also compresses by letter frequency, and that noise can exceed the saving from a
    short notice. After hashing, only repeated words are compressible.
    """
    return b"".join(xxh64_digest(word.encode()) for word in words)


def _build_compressor(dictionary: bytes | None = None) -> zstandard.ZstdCompressor:
    raw_dict = dictionary and zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    # Lower levels keep only one match candidate per hash, so they miss some short notices.
    return zstandard.ZstdCompressor(level=6, dict_data=raw_dict)


def align_words(
    template_words: list[str], block: list[str]
) -> tuple[int, int, list[tuple[str, str]]]:
    """Find the span of ``block`` with the smallest word-level edit distance to the template.

    Return its start, end and edits. Each edit is an (expected, found) pair of words, either of
    which may be empty.
    """
    mismatch = np.array(template_words, object)[:, None] != np.array(block, object)
    col_indices = np.arange(len(block) + 1)
    cost = np.zeros((len(template_words) + 1, len(block) + 1), np.int64)
    for row, prev_row in enumerate(cost[:-1]):
        base_cost = np.append(
            row + 1, np.minimum(prev_row[:-1] + mismatch[row], prev_row[1:] + 1)
        )
        cost[row + 1] = np.minimum.accumulate(base_cost - col_indices) + col_indices
    row = len(template_words)
    end = int(cost[-1].argmin())
    edits = []
    col = end
    while row:
        if (
            col
            and cost[row, col] == cost[row - 1, col - 1] + mismatch[row - 1, col - 1]
        ):
            row, col = row - 1, col - 1
            edits += [(template_words[row], block[col])] * int(mismatch[row, col])
        elif cost[row, col] == cost[row - 1, col] + 1:
            row -= 1
            edits.append((template_words[row], ""))
        else:
            col -= 1
            edits.append(("", block[col]))
    return col, end, edits[::-1]


class _TemplateBucket:
    """Templates of similar length, each with its own dictionary compressor."""

    def __init__(self, rules: LicenseScanConfig, critical_words: frozenset[str]):
        self._rules = rules
        self._decisive = critical_words
        self._alone = _build_compressor()
        self._wordings = [_words(template.text) for template in rules.templates]
        hashed_texts = [*map(_hash_words, self._wordings)]
        # The padding lets the compressor index a dictionary up to its last word.
        self._helped = [
            _build_compressor(bytes(1) + text + bytes(8)) for text in hashed_texts
        ]
        pairs = zip(hashed_texts, self._helped, strict=True)
        self._full_savings = np.array(
            [max(1, *self._savings(text, [compressor])) for text, compressor in pairs]
        )
        self._reach = _LAYOUT_CHARS + 3 * max(map(len, hashed_texts)) // 2
        self._cue = re.compile(_build_prefilter_pattern(rules))

    def _blocks(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield spans of bounded length, so each prefilter match is in one with its full context."""
        start = end = None
        for match in self._cue.finditer(text):
            if start is not None and match.start() - start > self._reach:
                yield max(0, start - self._reach), end + self._reach
                start = None
            start = match.start() if start is None else start
            end = match.end()
        if start is not None:
            yield max(0, start - self._reach), end + self._reach

    def _savings(
        self, data: bytes, compressors: list[zstandard.ZstdCompressor]
    ) -> np.ndarray:
        # Append padding because the compressor does not search the final bytes for matches.
        data += bytes(range(1, 13))
        sizes = np.array([len(compressor.compress(data)) for compressor in compressors])
        return len(self._alone.compress(data)) - sizes

    def rank(self, block: list[str]) -> list[tuple[int, float]]:
        """Return (index, relative saving) for each template reaching the threshold, best first."""
        ratios = self._savings(_hash_words(block), self._helped) / self._full_savings
        order = np.argsort(-ratios, kind="stable").tolist()
        return [
            (i, float(ratios[i]))
            for i in order
            if ratios[i] >= self._rules.least_saving
        ]

    def _confirm(
        self, template_words: list[str], block: list[str]
    ) -> Iterator[tuple[int, int, list]]:
        """Yield each template match that is within the edit limit and alters no critical word."""
        block = list(block)
        max_edits = self._rules.most_differing * len(template_words)
        critical_words = self._decisive | {
            word for word in template_words if word[0].isdigit()
        }
        while (
            len(missing := set(template_words) - set(block)) <= max_edits
            and not missing & critical_words
        ):
            start, end, edits = align_words(template_words, block)
            if len(edits) > max_edits:
                return
            if not any(word in critical_words for edit in edits for word in edit):
                yield start, end, edits
            block[start:end] = ["-"] * (end - start)

    def candidates(self, text: str) -> Iterator[tuple[int, float, dict]]:
        """Yield (match score, saving, finding) per confirmed notice; negated ones are non-binding."""
        for block_start, block_end in self._blocks(text):
            # Skip words that touch a block boundary, as they may be truncated.
            words = _WORD_PATTERN.finditer(text, block_start, block_end)
            matches = [
                m
                for m in words
                if m.start() != (block_start or -1) and m.end() < block_end
            ]
            block = [_normalize_word(match[0]) for match in matches]
            for template_idx, saving in self.rank(block):
                template = self._rules.templates[template_idx]
                template_words = self._wordings[template_idx]
                for start_idx, end_idx, edits in self._confirm(template_words, block):
                    start = matches[start_idx].start()
                    end = matches[end_idx - 1].end()
                    if (
                        _SENTENCE_END_PATTERN.search(text, start, end)
                        and len(template_words) < _PHRASE_WORDS
                    ):
                        continue
                    finding = {
                        "license": template.license,
                        "category": template.category,
                        "start": start,
                        "end": end,
                        "saving": saving,
                        "differences": [
                            f"{expected}>{found}" for expected, found in edits
                        ],
                        "binding": not (
                            start_idx
                            and _is_negation(matches[start_idx - 1], matches[start_idx])
                        ),
                    }
                    yield len(template_words) - 2 * len(edits), saving, finding


class LicenseScanner:
    """Per-task scanner that holds the template compressors.

    Templates are bucketed by length because a short template's saving is too small to detect in a
    long block.
    """

    def __init__(self, rules: LicenseScanConfig):
        name_words = (
            word for template in rules.templates for word in _words(template.license)
        )
        critical_words = _NEGATIONS | _QUALIFIERS | set(filter(str.isalpha, name_words))
        by_length = defaultdict(list)
        for template in rules.templates:
            by_length[len(_hash_words(_words(template.text))).bit_length() // 2].append(
                template
            )
        self._shelves = [
            _TemplateBucket(replace(rules, templates=t), critical_words)
            for t in by_length.values()
        ]

    def _confirmed(self, text: str, spdx_findings: Sequence[dict] = ()) -> list[dict]:
        candidates = [
            candidate
            for bucket in self._shelves
            for candidate in bucket.candidates(text)
        ]
        ranked = [
            finding
            for *_, finding in sorted(candidates, key=lambda candidate: candidate[:2])
        ][::-1]
        covered, findings = np.zeros(len(text), bool), []
        for i, finding in enumerate([*spdx_findings, *ranked]):
            if not (span := covered[finding["start"] : finding["end"]]).any():
                span[:] = True
                findings += [finding] * (i < len(spdx_findings) or finding["binding"])
        return sorted(findings, key=lambda finding: finding["start"])

    def _spdx_id(self, license_id: str) -> dict | None:
        return next(
            iter(self._confirmed(f"SPDX-License-Identifier: {license_id}")), None
        )

    def scan(self, text: str) -> list[dict]:
        """Return the confirmed notices in ``text``, sorted by position."""
        spdx_findings = [
            finding
            for group in parse_spdx_expressions(text, self._spdx_id)
            for finding in group
        ]
        findings = self._confirmed(text, spdx_findings)
        override_rights_reserved(findings)
        return findings


def find_license_notices(
    text: Column | str, rules: LicenseScanConfig = LicenseScanConfig()
) -> Column:
    """Return an array of findings: licence, category, span, saving, differences and binding flag."""
    arrow_type = to_arrow_type(DataType.fromDDL(_FINDINGS_SCHEMA))
    prefilter = _build_prefilter_pattern(rules)

    @arrow_udf(_FINDINGS_SCHEMA)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = LicenseScanner(rules)
        for texts in batches:
            flagged = zip(
                texts,
                pc.match_substring_regex(texts, prefilter).to_pylist(),
                strict=True,
            )
            yield pa.array(
                [
                    scanner.scan(value.as_py()) if matched else []
                    for value, matched in flagged
                ],
                arrow_type,
            )

    # Mark as nondeterministic so the optimizer does not re-evaluate it for a filter on its result.
    return scan.asNondeterministic()(text)


def scan_licenses(
    docs: DataFrame, rules: LicenseScanConfig = LicenseScanConfig()
) -> DataFrame:
    """Return ``doc_id``, sorted ``licenses``, the strictest ``category`` and ``findings`` per row.

    The category considers only binding findings and is null if there are none.
    """
    findings_df = docs.select(
        "doc_id", find_license_notices("text", rules).alias("findings")
    )
    binding_findings = F.filter("findings", lambda finding: finding.binding)
    strictest_first = array_intersect(
        lit(list(reversed(CATEGORIES))), binding_findings.category
    )
    return findings_df.select(
        "doc_id",
        sort_array(array_distinct("findings.license")).alias("licenses"),
        get(strictest_first, 0).alias("category"),
        "findings",
    )


def drop_by_license_category(
    docs: DataFrame,
    categories: Sequence[str] = ("restricted", "proprietary"),
    rules: LicenseScanConfig = LicenseScanConfig(),
) -> DataFrame:
    """Drop rows with a binding licence in any of ``categories``. Other rows are unchanged."""
    findings = find_license_notices("text", rules)
    return docs.where(
        ~exists(
            findings,
            lambda finding: finding.binding & finding.category.isin(*categories),
        )
    )
