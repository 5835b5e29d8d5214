"""Tests for quality counts, sketches and adaptive thresholds. Low-quality texts are synthetic."""

import math
import re

import numpy as np
import pandas as pd
import pytest

from arearisk.llm import quality, quantile_sketch, queries
from arearisk.llm.quality import COUNT_COLUMNS, evaluate_quality, filter_by_quality
from arearisk.operators.skew import LookupTable
from arearisk.runtime import create_literal_df
from arearisk.sources.tables import read_table
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents_df,
    sort_rows,
    generate_text,
    read_table_rows,
)


def test_counts_and_verdicts_on_sample_corpus(spark, tables):
    rows = {
        row.doc_id: row for row in queries.quality_verdicts(spark, tables).collect()
    }
    texts = read_table_rows(tables, "documents", "doc_id", "text")
    assert {doc_id: row[1:7] for doc_id, row in rows.items()} == {
        doc_id: plain.quality_counts(text) for doc_id, text in texts
    }
    assert not any(row.kept for row in rows.values() if row.base_failed)
    labels = read_table_rows(tables, "labels", "doc_id", "quality")
    outcomes = [
        (is_good, rows[doc_id].kept)
        for doc_id, is_good in labels
        if not rows[doc_id].base_failed
    ]
    assert np.mean([is_kept for is_good, is_kept in outcomes if is_good]) > 0.99
    assert np.mean([is_kept for is_good, is_kept in outcomes if not is_good]) < 0.05


def test_overlapping_windows_and_base_rule_boundaries(spark):
    half_repeated = (
        f"{generate_text(1, 15)} {generate_text(2, 30)} {generate_text(1, 15)}"
    )
    texts = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "a\n \na\n \na \na",
        generate_text(0, 49),
        generate_text(0, 50),
    ]
    texts += [
        half_repeated,
        half_repeated.replace(generate_text(2, 30), generate_text(2, 29)),
    ]
    actual = (
        evaluate_quality(make_documents_df(spark, texts)).orderBy("doc_id").collect()
    )
    assert [row[1:7] for row in actual] == [*map(plain.quality_counts, texts)]
    assert [row.n_repeat_words for row in actual[:3]] == [0, 4, 6]
    assert [row.base_failed for row in actual[4:]] == [True, False, False, True]


def test_thresholds_adapt_per_group(spark):
    def generate_table_text(seed):
        return generate_text(seed, 100).replace(" ", " | ")

    rows = [(i, generate_text(i, 100), "en", "news") for i in range(40)]
    rows += [(100 + i, generate_table_text(0), "en", "news") for i in range(20)]
    rows += [(200 + i, generate_table_text(i), "en", "tables") for i in range(30)]
    rows += [(300 + i, generate_text(i, 100), "en", "books") for i in range(40)]
    rows += [
        (400, generate_table_text(1), "en", "rare"),
        (401, generate_text(1, 100), "en", "rare"),
    ]
    rejected = (
        evaluate_quality(make_documents_df(spark, rows)).where("NOT kept").collect()
    )
    assert sorted(row.doc_id for row in rejected) == [*range(100, 120), 400]
    assert all("symbols" in row.outliers for row in rejected)


def test_groups_with_same_median_but_different_spread_get_different_thresholds(spark):
    def generate_symbol_text(seed, num_symbols):
        return re.sub(r"\b\w", "#", generate_text(seed, 400), count=num_symbols)

    rows = [
        (i, generate_symbol_text(i, 196 + i % 9), "en", "steady") for i in range(200)
    ]
    rows += [
        (200 + i, generate_symbol_text(i, 120 + i % 9 * 20), "en", "varied")
        for i in range(200)
    ]
    rows += [
        (400, generate_symbol_text(0, 400), "en", "steady"),
        (401, generate_symbol_text(0, 400), "en", "varied"),
    ]
    rejected = evaluate_quality(make_documents_df(spark, rows)).where("NOT kept")
    assert sort_rows(rejected.select("doc_id", "outliers")) == [(400, ["symbols"])]


def test_verdicts_match_weighted_quantile_reference(spark, tables):
    docs = pd.read_parquet(f"{tables}/documents.parquet")
    docs[[*COUNT_COLUMNS, "failed"]] = [
        plain.quality_counts(text) for text in docs.text
    ]
    docs["n_capitals"] = [sum(map(str.isupper, text)) for text in docs.text]
    docs["n_lines"] = [
        len([*filter(plain.words, text.split("\n"))]) for text in docs.text
    ]
    docs, gamma, rejected_ids = docs.query("failed == 0"), 1.01 / 0.99, set()
    for signal in quality.QualityConfig().signals:
        for _, lang_docs in docs.groupby("lang"):
            lang_docs = lang_docs.assign(
                ratio=lang_docs[signal.count] / lang_docs[signal.per]
            ).sort_values("ratio")
            bucketed = [
                x and 0.99 * gamma ** math.ceil(math.log(x, gamma))
                for x in lang_docs.ratio
            ]
            for source, group in lang_docs.groupby("source"):
                weights = (lang_docs.source == source) + 20 / len(lang_docs)
                q1, median, q3, p99 = np.quantile(
                    bucketed,
                    [0.25, 0.5, 0.75, 0.99],
                    method="inverted_cdf",
                    weights=weights,
                )
                spread = (
                    p99 - median if signal.rare else 2 * min(q3 - median, median - q1)
                )
                deviation = (
                    abs(group.ratio - median)
                    if signal.two_sided
                    else group.ratio - median
                )
                error = signal.noise / group[signal.per] ** 0.5
                rejected_ids |= set(
                    group.doc_id[deviation > 4 * (max(spread, 0.02 * median) + error)]
                )
    accepted = queries.quality_verdicts(spark, tables).where("kept").collect()
    assert (
        {row.doc_id for row in accepted}
        == set(docs.doc_id) - rejected_ids
        != set(docs.doc_id)
    )


def test_merged_sketches_match_single_sketch_and_meet_error_bound(spark):
    values = np.append(np.random.default_rng(0).lognormal(0, 3, 3000), [0.0] * 1000)
    rows = [(0, i % 7, value) for i, value in enumerate(values)]
    df = create_literal_df(spark, rows, "k int, p int, v double")
    merged = quantile_sketch.merge(
        quantile_sketch.build_sketch(df, ["k", "p"], "v"), ["k"]
    )
    assert sort_rows(merged) == sort_rows(quantile_sketch.build_sketch(df, ["k"], "v"))
    probabilities = {"low": 0.1, "middle": 0.5, "high": 0.99}
    expected = np.quantile(values, list(probabilities.values()), method="inverted_cdf")
    actual = quantile_sketch.quantiles(merged, ["k"], probabilities).first()
    assert actual[1:] == pytest.approx(
        (4000, *expected), rel=quantile_sketch.RELATIVE_ERROR
    )


def test_edge_case_rows(odd, no_broadcasts):
    expected = [(row[0], *plain.quality_counts(row[1])) for row in EDGE_CASE_ROWS]
    assert sort_rows(
        evaluate_quality(odd).select("doc_id", *COUNT_COLUMNS, "base_failed")
    ) == sort_rows(expected)
    long_enough = [row[:2] for row in EDGE_CASE_ROWS if len(plain.words(row[1])) >= 50]
    assert assert_columns_preserved(filter_by_quality(odd), odd) == sort_rows(
        long_enough
    )


def test_large_rejection_set_gives_same_result_without_shuffling_text(
    spark, tables, monkeypatch, capsys
):
    docs = read_table(spark, tables, "documents")
    expected = sort_rows(
        docs.join(evaluate_quality(docs).where("kept"), "doc_id", "left_semi")
    )
    assert sort_rows(filter_by_quality(docs)) == expected
    monkeypatch.setattr(
        quality, "lookup_of", lambda table, key: LookupTable(table, [key], 0)
    )
    filtered_df = filter_by_quality(docs)
    assert sort_rows(filtered_df) == expected
    filtered_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out


def test_empty_input(empty):
    assert evaluate_quality(empty).collect() == []
