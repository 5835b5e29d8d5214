"""Test exact deduplication against a reference implementation that groups by full text."""

import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit, spark_partition_id, struct, xxhash64

from arearisk.llm import exact_dedup, queries
from arearisk.llm.exact_dedup import (
    ExactDedupConfig,
    partition_by_range,
    drop_exact_duplicates,
    exact_duplicate_groups,
    normalize_case_and_whitespace,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents_df,
    sort_rows,
    generate_text,
    read_table_rows,
)


def reference_duplicate_groups(rows, select_id=min):
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = select_id(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        digest = hashlib.sha256(text.encode()).hexdigest()
        for i, doc_id in enumerate(ids):
            yield doc_id, keep_id, len(ids), i == ids.index(keep_id), digest


def test_sample_corpus_matches_reference(spark, tables):
    result_df = queries.exact_copies(spark, tables)
    assert result_df.columns == [
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        "text_sha256",
    ]
    expected = sort_rows(
        reference_duplicate_groups(
            read_table_rows(tables, "documents", "doc_id", "text"), max
        )
    )
    assert sort_rows(result_df) == expected
    assert not all(row[3] for row in expected)


@pytest.mark.parametrize("largest", [False, True])
def test_edge_case_rows(odd, no_broadcasts, largest):
    config = ExactDedupConfig(keep_largest=largest)
    expected = list(reference_duplicate_groups(EDGE_CASE_ROWS, max if largest else min))
    assert sort_rows(exact_duplicate_groups(odd, config)) == sort_rows(expected)
    deduped_rows = assert_columns_preserved(drop_exact_duplicates(odd, config), odd)
    assert Counter(doc_id for doc_id, _ in deduped_rows) == Counter(
        row[0] for row in expected if row[3]
    )


def test_large_group_and_common_prefix_do_not_skew_range_partitions(spark):
    prefix = generate_text(0, 40)
    rows = [
        (i, prefix + ("" if i % 3 else str(i % 1500)), "en", "web") for i in range(6000)
    ]
    docs = make_documents_df(spark, rows).repartition(4, "doc_id")
    config = ExactDedupConfig(range_bytes=100_000)
    partition_sizes = (
        partition_by_range(docs, config).groupBy(spark_partition_id()).count().collect()
    )
    assert len(partition_sizes) > 15
    assert max(row["count"] for row in partition_sizes) < 600
    expected = list(reference_duplicate_groups(rows))
    assert sort_rows(exact_duplicate_groups(docs, config)) == sort_rows(expected)
    deduped_df = drop_exact_duplicates(docs, config).select("doc_id")
    assert sort_rows(deduped_df) == sort_rows(row[:1] for row in expected if row[3])


def test_compares_full_text_on_hash_collision(spark, monkeypatch):
    def colliding_sort_key(config):
        return struct(lit(0).alias("text"), xxhash64("row.doc_id").alias("draw"))

    monkeypatch.setattr(exact_dedup, "_sort_key", colliding_sort_key)
    rows = [(i, "x" * 5000 + str(i % 7), "en", "web") for i in range(200)]
    assert sort_rows(
        exact_duplicate_groups(make_documents_df(spark, rows))
    ) == sort_rows(reference_duplicate_groups(rows))


def test_normalization_merges_groups_and_preserves_original_text(spark):
    docs = make_documents_df(
        spark, [" Ab\n\nC ", "ab c", "ab  c", "abc"]
    ).withColumnRenamed("text", "Text")
    docs = docs.selectExpr("*", "map(1, 2) AS range", "0 AS content")
    assert drop_exact_duplicates(docs).count() == 4
    deduped_df = drop_exact_duplicates(
        docs, ExactDedupConfig(normalize_case_and_whitespace)
    )
    assert sort_rows(deduped_df.select("doc_id", "Text")) == [
        (0, " Ab\n\nC "),
        (3, "abc"),
    ]


def test_plan_has_single_shuffle_and_no_python_udfs(odd, capsys):
    exact_dedup._mark_sorted_runs(odd, ExactDedupConfig()).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1
    assert "Python" not in plan and "Arrow" not in plan


def test_empty_input(empty):
    assert (
        exact_duplicate_groups(empty).collect()
        == drop_exact_duplicates(empty).collect()
        == []
    )
