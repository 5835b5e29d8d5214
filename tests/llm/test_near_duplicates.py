"""Tests for SimHash fingerprints and the grid range join against an all-pairs reference."""

import random

import numpy as np
import pytest

from arearisk.llm import near_duplicates, queries
from arearisk.llm.hamming import majority_bits
from arearisk.llm.near_duplicates import (
    drop_near_duplicates,
    find_fingerprint_edges,
    grid_cells_sql,
    grid_point_sql,
    near_duplicate_groups,
)
from arearisk.operators.components import find_component_roots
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


@pytest.mark.parametrize("counts", [[], [0], [0, 1, 2, 0, 255, 256, 1000, 0]])
def test_majority_bits(counts):
    rng = random.Random(0)
    hash_groups = [
        [rng.getrandbits(64) | 0xFF for _ in range(count)] for count in counts
    ]
    actual = majority_bits(
        np.array(sum(hash_groups, []), np.uint64), np.array(counts, np.int64)
    )
    assert actual.view(np.uint64).tolist() == [
        *map(plain.bitwise_majority, hash_groups)
    ]


def test_sample_corpus_matches_reference(spark, tables):
    expected = plain.find_near_duplicates(
        read_table_rows(tables, "documents", "doc_id", "text")
    )
    assert len(expected) > len({group for *_, group in expected})
    actual = sort_rows(queries.simhash_groups(spark, tables))
    assert actual == sort_rows(
        (doc_id, f"{bits:016x}", group) for doc_id, bits, group in expected
    )


@pytest.mark.parametrize(
    ("max_bits", "part_rows", "segment_bits"),
    [(1, 1024, 4), (2, 1024, 4), (2, 8, 4), (3, 1024, 4), (2, 1024, 2), (2, 8, 2)],
)
def test_edges_preserve_connectivity_in_chains_and_dense_clusters(
    spark, max_bits, part_rows, segment_bits
):
    rng = random.Random(2)
    fingerprints = [0, -1, -(2**63), *(rng.getrandbits(64) - 2**63 for _ in range(20))]
    for _ in range(500):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        base = rng.choice([fingerprints[-1], fingerprints[3], rng.choice(fingerprints)])
        fingerprints.append(((base + 2**63) ^ flip_mask) - 2**63)
    fingerprints = sorted(set(fingerprints))
    components = plain.find_connected_components(
        fingerprints, lambda a, b: ((a ^ b) % 2**64).bit_count() <= max_bits
    )
    nodes = create_literal_df(
        spark, [(bits, bits) for bits in fingerprints], "node long, fingerprint long"
    )
    edges = find_fingerprint_edges(
        nodes, max_bits, part_rows, segment_bits
    ).checkpoint()
    expected = [
        (bits, fingerprints[members[0]])
        for bits, members in zip(fingerprints, components)
        if len(members) > 1
    ]
    assert sort_rows(find_component_roots(edges)) == sort_rows(expected)
    cluster_sizes = (
        edges.select("cluster", "node").distinct().groupBy("cluster").count().collect()
    )
    assert max(size for _, size in cluster_sizes) <= 4 * part_rows


def test_unrelated_fingerprints_rarely_collide_on_fine_grid(spark):
    def count_shared_cells(segment_bits):
        points = spark.range(20_000).selectExpr(
            f"{grid_point_sql('xxhash64(id)', segment_bits)} AS p"
        )
        cells = points.selectExpr(
            f"explode_outer({grid_cells_sql('p', 1, segment_bits)}) AS cell"
        )
        return cells.dropna().groupBy("cell").count().filter("count > 1").count()

    assert count_shared_cells(2) < 5 < 50 < count_shared_cells(4)


@pytest.mark.parametrize("coarse_grid_points", [1000, 0])
def test_chain_of_small_edits_forms_one_group(spark, monkeypatch, coarse_grid_points):
    monkeypatch.setattr(near_duplicates, "_COARSE_GRID_POINTS", coarse_grid_points)
    words, texts = generate_text(0, 3000).split(), []
    for i in range(40):
        words[70 * i] = "edited"
        texts += [" ".join(words), generate_text(i + 1, 30)]
    rows = [(100 - i, text, "en", "web") for i, text in enumerate(texts)]
    expected = plain.find_near_duplicates([row[:2] for row in rows])
    assert (
        len({bits for _, bits, _ in expected})
        > len({group for *_, group in expected}) + 5
    )
    actual = near_duplicate_groups(make_documents_df(spark, rows)).drop("fingerprint")
    assert sort_rows(actual) == sort_rows(
        (doc_id, group) for doc_id, _, group in expected
    )


def test_edge_case_rows(odd, no_broadcasts):
    rows = [row[:2] for row in EDGE_CASE_ROWS]
    actual = [
        (doc_id, bits % 2**64, group)
        for doc_id, bits, group in near_duplicate_groups(odd).collect()
    ]
    assert sort_rows(actual) == sort_rows(plain.find_near_duplicates(rows))
    expected_deduplicated = sort_rows(rows[i] for i in (0, 2, 3, 5, 8, 9))
    assert (
        assert_columns_preserved(drop_near_duplicates(odd), odd)
        == expected_deduplicated
    )


def test_empty_input(empty):
    assert near_duplicate_groups(empty).collect() == []
