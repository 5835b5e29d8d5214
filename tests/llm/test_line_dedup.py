"""Test fuzzy line deduplication against an all-pairs comparison."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from arearisk.llm import block_search, queries
from arearisk.llm.block_search import TILE_ROWS
from arearisk.llm.edit_distance import LineMatcher, alike, edit_distance
from arearisk.llm.line_dedup import LineDedupConfig, drop_duplicate_lines
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents_df,
    sort_rows,
    generate_text,
    read_table_rows,
)


def reference_line_dedup(rows, config=LineDedupConfig()):
    lines = [
        (
            doc_id,
            line_no,
            " ".join(tokens),
            Counter(plain.sliding_windows(" ".join(tokens), 3)),
        )
        for doc_id, text in sorted(rows)
        for line_no, line in enumerate(text.split("\n"))
        if (tokens := plain.tokenize_words(line))
    ]

    def is_similar(left, right):
        max_length = max(len(left[2]), len(right[2]))
        scaled_max_edits = (100 - config.least_similarity_percent) * max_length
        # Each edit changes the length by at most one and affects at most three trigrams.
        if 100 * abs(len(left[2]) - len(right[2])) > scaled_max_edits:
            return False
        if 100 * (max_length - 2 - (left[3] & right[3]).total()) > 3 * scaled_max_edits:
            return False
        return 100 * edit_distance(left[2], right[2]) <= scaled_max_edits

    duplicates = {
        lines[i][:2]
        for i, members in enumerate(plain.find_connected_components(lines, is_similar))
        if i != members[0]
    }
    return sort_rows(
        (
            doc_id,
            "\n".join(
                line
                for i, line in enumerate(text.split("\n"))
                if (doc_id, i) not in duplicates
            ),
        )
        for doc_id, text in rows
    )


@settings(deadline=None, database=None, max_examples=500)
@given(st.text("ab é", max_size=70), st.text("ab é", max_size=70), st.integers(0, 100))
def test_edit_distance(left, right, percent):
    distance = plain.edit_distance(left, right)
    assert edit_distance(left, right) == distance
    scaled_max_edits = (100 - percent) * max(len(left), len(right))
    assert alike(left, right, percent) == (100 * distance <= scaled_max_edits)


def add_typos(rng, line, count):
    chars = list(line)
    for i in rng.sample(range(len(line)), count):
        letter = rng.choice("abcdefghijklmnopqrstuvwxyz")
        chars[i] = rng.choice([letter, letter, "", letter + line[i]])
    return "".join(chars)


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_vectorized_matcher_agrees_with_scalar_comparison(percent):
    rng = random.Random(0)
    lines = [add_typos(rng, "abéab" * 3, rng.randint(0, 5)) for _ in range(150)]
    left, right = np.triu_indices(len(lines))
    expected = [alike(lines[i], lines[j], percent) for i, j in zip(left, right)]
    assert LineMatcher(lines, percent)(left, right).tolist() == expected


def test_sample_corpus_matches_reference(spark, small_tables):
    rows = read_table_rows(small_tables, "documents", "doc_id", "text")
    actual = queries.deduplicated_lines(spark, small_tables).collect()
    assert sort_rows((row.doc_id, row.text) for row in actual) == reference_line_dedup(
        rows
    )
    assert {row.doc_id for row in actual if row.n_removed} == {
        row.doc_id for row in actual if row.text != dict(rows)[row.doc_id]
    }


@pytest.mark.parametrize("rule", [LineDedupConfig(), LineDedupConfig(95, tile_rows=16)])
def test_removes_near_duplicates_and_keeps_lines_with_reordered_words(spark, rule):
    """Use synthetic variants of a few base lines: edited, reformatted or with words reordered."""
    rng = random.Random(1)
    lines = [generate_text(i, 60, 60) for i in range(4)]
    for i in range(200):
        words = rng.choice(lines[:4] if i % 2 else lines).split()
        if i % 10 == 0:
            rng.shuffle(words)
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [f"New{i}," if i % 3 else "--"]
        lines.append(" ".join(words))
    texts = ["\n\n".join(lines[offset::40]) for offset in range(40)]
    expected = reference_line_dedup(list(enumerate(texts)), rule)
    assert 20 < sum(len(text.split()) for _, text in expected) / 60 < 150
    result_df = drop_duplicate_lines(make_documents_df(spark, texts), rule)
    assert sort_rows(result_df.drop("lang", "source")) == [
        (n, t, len(t)) for n, t in expected
    ]


def test_removes_edited_lines_of_any_length(spark):
    """Pair each synthetic line with a copy that has substituted words or typos."""
    rng, texts = random.Random(2), []
    for i in range(150):
        line = generate_text(i, 2 + i % 50, 60)
        words, chars = line.split(), list(line)
        for pos in rng.sample(range(len(words)), 1 + len(words) // 20):
            words[pos] = "new"
        for pos in rng.sample(range(len(line)), 1 + len(line) // 50):
            chars[pos] = "z"
        texts += [line, " ".join(words) if i % 3 else "".join(chars)]
    expected = reference_line_dedup(list(enumerate(texts)))
    assert sum(not text for _, text in expected) > 135
    assert (
        sort_rows(
            drop_duplicate_lines(make_documents_df(spark, texts))["doc_id", "text"]
        )
        == expected
    )


@pytest.mark.parametrize("tile_rows", [TILE_ROWS, 1000])
def test_recall_is_at_least_90_percent_at_every_length(spark, tables, tile_rows):
    """Build lines from the sample vocabulary and pair each with a synthetic copy with typos."""
    rng, texts, cases = random.Random(4), [], []
    rows = read_table_rows(tables, "documents", "text")
    vocabulary = list(
        dict.fromkeys(word for (text,) in rows for word in plain.tokenize_words(text))
    )
    for case in product((32, 33, 96, 97, 400), (5, 10, 15, 20)):
        while cases.count(case) < 200:
            line = " ".join(rng.choices(vocabulary, k=100))[: case[0]].strip()
            variant = " ".join(add_typos(rng, line, case[0] * case[1] // 100).split())
            if line != variant and alike(line, variant, 80):
                texts, cases = [*texts, line, variant], [*cases, case]
    result_df = drop_duplicate_lines(
        make_documents_df(spark, texts), LineDedupConfig(tile_rows=tile_rows)
    )
    removed_ids = [row.doc_id for row in result_df.filter("text = ''").collect()]
    assert all(doc_id % 2 for doc_id in removed_ids)
    recall = {
        case: n / 200
        for case, n in sorted(Counter(cases[i // 2] for i in removed_ids).items())
    }
    print(recall)
    assert len(recall) == 20 and min(recall.values()) >= 0.9


def test_near_duplicate_candidates_come_only_from_fingerprints(spark, monkeypatch):
    line = generate_text(0, 12)
    docs = make_documents_df(
        spark, [line, line.upper().replace("É", "é"), f"new {line} end"]
    )
    assert sort_rows(
        drop_duplicate_lines(docs).filter("text = ''").select("doc_id")
    ) == [(1,), (2,)]
    monkeypatch.setattr(block_search, "_LEAST_AGREEMENT", 1)
    assert sort_rows(
        drop_duplicate_lines(docs).filter("text = ''").select("doc_id")
    ) == [(1,)]


def test_deduplicates_20k_templated_lines(spark):
    """Use synthetic order numbers. The last 1,000 differ from earlier ones in one character."""
    rng = random.Random(5)
    lines = [f"order number {rng.randrange(10**12):012}" for _ in range(19_000)]
    lines += [f"{line[:-1]}x" for line in lines[:1000]]
    deduped_rows = (
        drop_duplicate_lines(make_documents_df(spark, lines))
        .filter("text <> ''")
        .collect()
    )
    assert 1000 < len(deduped_rows) and max(row.doc_id for row in deduped_rows) < 19_000


def test_removes_megabyte_long_near_duplicate_line(spark):
    line = generate_text(0, 170_000).replace("\n", " ")
    variant = add_typos(random.Random(6), line, 5000)
    result_df = drop_duplicate_lines(
        make_documents_df(spark, [line, variant, generate_text(1, 170_000, 170_000)])
    )
    assert sort_rows(result_df.filter("text = ''").select("doc_id")) == [(1,)]


def test_edge_case_rows(odd, no_broadcasts):
    expected = [
        (None, "") if i == 4 else row[:2] for i, row in enumerate(EDGE_CASE_ROWS)
    ]
    assert assert_columns_preserved(drop_duplicate_lines(odd), odd) == sort_rows(
        expected
    )


def test_empty_input(empty):
    assert drop_duplicate_lines(empty, removed="value").collect() == []
