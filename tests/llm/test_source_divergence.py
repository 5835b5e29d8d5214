"""Tests for the divergence audit and its prefix refinement against a pure-Python reference."""

import re
from collections import Counter, defaultdict

import pytest

from arearisk.llm import frequent_terms, queries, source_divergence
from arearisk.llm.frequent_terms import refine_prefixes, compute_partial_term_counts
from arearisk.llm.source_divergence import AuditConfig, audit_sources
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    generate_text,
    read_table_rows,
)


def extract_terms(text):
    return re.findall(
        rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_divergence_audit(rows, config=AuditConfig()):
    by_lang = defaultdict(lambda: defaultdict(list))
    for text, lang, source in rows:
        by_lang[lang or ""][source or ""].append(extract_terms(text))
    for lang, sources in by_lang.items():
        all_docs = [terms for docs in sources.values() for terms in docs]
        doc_freqs = Counter(term for terms in all_docs for term in set(terms))
        vocabulary = [
            term
            for term, doc_freq in doc_freqs.items()
            if doc_freq >= config.least_documents
        ]

        def compute_shares(docs, vocabulary=vocabulary):
            counts = Counter(term for terms in docs for term in terms)
            total = sum(counts[term] + config.smoothing for term in vocabulary)
            return {
                term: 1 + 10**9 * (counts[term] + config.smoothing) // total
                for term in vocabulary
            }

        baseline, by_source = compute_shares(all_docs), {
            name: compute_shares(docs) for name, docs in sources.items()
        }
        for source, p in by_source.items():
            pair_scores = {
                other.encode(): sum(
                    (p[term] - q[term]) ** 2 // q[term] for term in vocabulary
                )
                for other, q in by_source.items()
                if other != source
            }
            source_terms = {
                term for terms in sources[source] for term in terms
            }.intersection(vocabulary)
            term_scores = {
                t: (p[t] - baseline[t]) ** 2 // baseline[t]
                for t in source_terms
                if p[t] > baseline[t]
            }
            for part, scores, limit in (
                ("pair", pair_scores, None),
                ("term", term_scores, config.top_terms),
            ):
                ranked = sorted((-value, item) for item, value in scores.items())[
                    :limit
                ]
                for rank, (value, item) in enumerate(ranked, 1):
                    yield lang, source, part, item.decode(), -value, rank


def test_sample_corpus_matches_reference(spark, tables):
    actual = queries.source_divergences(spark, tables)
    assert actual.dtypes[-2:] == [("value", "bigint"), ("rank", "int")]
    rows = read_table_rows(tables, "documents", "text", "lang", "source")
    assert sort_rows(actual) == sort_rows(reference_divergence_audit(rows))


def test_each_level_keeps_exactly_the_prefixes_meeting_min_document_frequency(
    spark, monkeypatch
):
    monkeypatch.setattr(frequent_terms, "_SLICE_BYTES", 60)
    texts = [
        "lonely lonelier loneliest",
        "internal interval",
        "Internet ab",
        "interned abcd ab",
    ]
    texts += [f"abcd ab9 ééé {'x' * 20}{end} {'y' * 16}" for end in "abc"]
    partial_counts = compute_partial_term_counts(
        make_documents_df(spark, texts).coalesce(2).selectExpr("*", "0 AS part")
    )
    levels = [
        {bytes(row.prefix) for row in level_df.collect()}
        for level_df in refine_prefixes(partial_counts, 3)
    ]
    for width, actual in zip((4, 8, 16, 32), levels, strict=True):
        counts = Counter(
            p for text in texts for p in {term[:width] for term in extract_terms(text)}
        )
        assert actual == {
            p for p, n in counts.items() if n >= 3 and len(p) >= width // 8 * 4
        }
    assert b"inte" in levels[0] and b"lone" not in levels[0]


@pytest.mark.parametrize(
    "rule", [AuditConfig(), AuditConfig(1, smoothing=3, top_terms=5)]
)
def test_edge_case_rows(odd, no_broadcasts, rule):
    input_df = odd.selectExpr("*", "1 AS part", "2 AS term", "3 AS rank")
    expected = reference_divergence_audit([row[1:] for row in EDGE_CASE_ROWS], rule)
    assert sort_rows(audit_sources(input_df, rule)) == sort_rows(expected)


def test_many_sources_across_multiple_tiles(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "_BAND_SOURCES", 3)
    monkeypatch.setattr(source_divergence, "_BLOCK_TERMS", 20)
    rows = [(generate_text(i % 9, 10 + i % 20), "en", f"s{i % 11}") for i in range(120)]
    rows += [("z" * 3000 + " ￮ \U0001f600", "en", "hot")] * 60 + [
        ("1 2 3", "en", "digits")
    ]
    rows += [
        ("seldom", "de", "a"),
        ("rare", "de", "b"),
        (None, None, None),
        ("", "", "other"),
    ]
    actual = audit_sources(
        make_documents_df(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])
    )
    assert sort_rows(actual) == sort_rows(reference_divergence_audit(rows))


def test_shares_stay_exact_beyond_64_bits(spark):
    counts = spark.sql(f"SELECT {10**13 + 6} AS n, {3 * 10**13} AS t, 7 AS vocabulary")
    (share,) = counts.select(AuditConfig().share("n", "t")).first()
    assert share == 1 + 10**9 * (10**13 + 7) // (3 * 10**13 + 7)


def test_empty_input(empty):
    assert audit_sources(empty).collect() == []
