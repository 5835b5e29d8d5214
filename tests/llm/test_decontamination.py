"""Test the FM-index and benchmark contamination search against brute-force scans."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from arearisk.llm import decontamination, queries
from arearisk.llm.benchmark_blocks import WindowIndex, tokenize_items
from arearisk.llm.decontamination import (
    ContaminationConfig,
    decontaminate,
    find_contamination,
)
from arearisk.llm.fm_index import FMIndex, build_suffix_array
from arearisk.runtime import create_literal_df
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents_df,
    sort_rows,
    generate_text,
    read_table_rows,
)
from tests.support import track_job_metrics


def make_benchmark_df(spark, items):
    return create_literal_df(spark, items, "item_id long, text string")


@pytest.mark.parametrize(
    ("length", "alphabet"), [(0, 1), (63, 1), (127, 2), (500, 3), (500, 300)]
)
def test_fm_index_finds_all_occurrences(length, alphabet):
    rng = np.random.default_rng(length)
    text = np.append(rng.integers(1, alphabet + 1, length), 0)
    assert build_suffix_array(text).tolist() == sorted(
        range(length + 1), key=lambda i: [*text[i:]]
    )
    index = FMIndex(text, sample_every=5)
    symbols = np.append(text[:-1], [1, -1, 1, 1, 1, 1, 1])
    symbols[symbols > text.max()] = -1
    starts = rng.integers(0, length + 2, 60)
    lengths = rng.integers(1, 6, 60)
    for start, size, row, count in zip(
        starts, lengths, *index.search(symbols, starts, lengths)
    ):
        pattern = tuple(symbols[start : start + size])
        expected = [
            i
            for i, window in enumerate(plain.sliding_windows([*text], size))
            if window == pattern
        ]
        assert sorted(index.locate(np.arange(row, row + count))) == expected


def test_sample_corpus_matches_reference(spark, tables):
    rows = read_table_rows(tables, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            num_words,
            num_matched,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            flagged,
        )
        for doc_id, num_words, num_matched, flagged, ids in plain.contamination(
            rows, read_table_rows(tables, "benchmark", "item_id", "text")
        )
    ]
    assert any(row[-1] for row in expected)
    result_df = queries.benchmark_overlap(spark, tables).drop("removal_spans")
    assert sort_rows(result_df) == sort_rows(expected)


def test_result_is_independent_of_shard_and_block_size(spark):
    rng = random.Random(3)

    def random_text(max_words):
        words = rng.choices(
            ["a", "B", "b", "É", "é", "1", "ab"], k=rng.randint(0, max_words)
        )
        return "".join(word + rng.choice([" ", "_", ".\n", "\x00"]) for word in words)

    items = [(rng.choice([None, 2, 10, i]), random_text(9)) for i in range(25)] + [
        (99, None)
    ]
    texts = [random_text(60) for _ in range(80)]
    docs = make_documents_df(spark, texts).coalesce(2)
    benchmark_df = make_benchmark_df(spark, items)
    baseline_df = find_contamination(docs, benchmark_df, ContaminationConfig(4))
    expected = plain.contamination([*enumerate(texts)], items, 4)
    assert sort_rows(baseline_df.drop("spans")) == sort_rows(expected)
    sharded_df = find_contamination(
        docs, benchmark_df, ContaminationConfig(4, shard_bytes=300, block_bytes=300)
    )
    assert sort_rows(sharded_df) == sort_rows(baseline_df)


@pytest.mark.parametrize("size", [1, 2, 4, 13])
def test_each_window_maps_to_exactly_one_contained_seed(size):
    word_counts = range(45)
    items = pa.table(
        {
            "item_id": [*map(str, word_counts)],
            "text": [generate_text(0, n) for n in word_counts],
        }
    )
    index = WindowIndex(tokenize_items(items), size)
    actual = []
    for seed, (seed_start, seed_length) in enumerate(
        zip(index.seed_starts, index.seed_lengths)
    ):
        starts, lengths, item_ids = index.of_seeds(np.array([seed]))
        assert all(starts <= seed_start) and all(
            seed_start + seed_length <= starts + lengths
        )
        actual += zip(starts, lengths, item_ids)
    assert actual == [
        (sum(word_counts[:n]) + offset, min(n, size), str(n))
        for n in word_counts[1:]
        for offset in range(n - min(n, size) + 1)
    ]


def test_multiple_blocks_reuse_partition_index_in_single_pass(
    spark, odd, empty, monkeypatch
):
    def counting_fm_index(text):
        index_builds.add(1)
        return FMIndex(text)

    words = generate_text(1, 80).split()
    index_builds = spark.sparkContext.accumulator(0)
    items = [(i, " ".join(words[3 * i : 3 * i + 15])) for i in range(20)]
    benchmark_df = make_benchmark_df(
        spark, [*items, (9, generate_text(4, 30)), (None, None)]
    )
    expected = assert_columns_preserved(decontaminate(odd, benchmark_df), odd)
    monkeypatch.setattr(decontamination, "FMIndex", counting_fm_index)
    config = ContaminationConfig(block_bytes=200)
    result_df = decontaminate(odd, benchmark_df, config)
    with track_job_metrics(spark) as metrics:
        assert assert_columns_preserved(result_df, odd) == expected
    assert (index_builds.value, metrics.jobs, metrics.shuffled_rows) == (
        odd.rdd.getNumPartitions(),
        1,
        0,
    )
    assert find_contamination(empty, benchmark_df, config).collect() == []


def test_drops_contaminated_documents_and_removes_spans_below_threshold(spark):
    item = generate_text(0, 13)
    prefix, suffix = item.rsplit(" ", 1)
    texts = [
        f"{generate_text(1, 247)} {item}",
        f"😀 {generate_text(2, 246)} «x» {item}!",
        f"x {prefix}",
        suffix,
    ]
    result_df = decontaminate(
        make_documents_df(spark, texts).coalesce(1),
        make_benchmark_df(spark, [(0, item)]),
    )
    expected = [(1, texts[1].replace(item, "")), (2, texts[2]), (3, texts[3])]
    assert sort_rows(result_df.drop("lang", "source")) == [
        (n, t, len(t)) for n, t in expected
    ]


def test_edge_case_rows(spark, odd, empty):
    rows = [row[:2] for row in EDGE_CASE_ROWS]
    items = [(1, generate_text(1, 20)), (2, ""), (None, None)]
    expected = plain.contamination(rows, items)
    benchmark_df = make_benchmark_df(spark, items)
    assert sort_rows(find_contamination(odd, benchmark_df).drop("spans")) == sort_rows(
        expected
    )
    clean_rows = [
        row for row, result in zip(rows, expected, strict=True) if not result[3]
    ]
    assert assert_columns_preserved(decontaminate(odd, benchmark_df), odd) == sort_rows(
        clean_rows
    )
    assert decontaminate(odd, make_benchmark_df(spark, [])).count() == len(rows)
    assert find_contamination(empty, make_benchmark_df(spark, items)).collect() == []
