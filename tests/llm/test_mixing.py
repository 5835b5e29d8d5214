"""Tests for per-source mixing targets and document resampling."""

from collections import Counter
from itertools import cycle

import pytest

from arearisk.llm import queries
from arearisk.llm.mixing import (
    MixConfig,
    cyclic_weights,
    mix_documents,
    named_weights,
    plan_mix,
)
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents_df,
    sort_rows,
    read_table_rows,
)
from tests.support import as_pandas


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    """Of 1,500 words, B and then b are capped at 20 and 440; the other 1,040 are split 1:3."""
    sizes = {"B": 10, "a": 370, "b": 220, None: 400}
    rows = [
        (doc_id, "w " * size, "en", source)
        for doc_id, (source, size) in enumerate(sizes.items())
    ]
    actual = (
        plan_mix(make_documents_df(spark, rows), queries.MIX_CONFIG)
        .select("source", "target")
        .collect()
    )
    assert dict(actual) == pytest.approx({"B": 20, "a": 260, "b": 440, None: 780})


def test_sources_are_numbered_across_partitions(spark):
    sources = spark.range(0, 500, 1, 5).selectExpr(
        "nullif(string(id * 7 % 500), '0') AS source"
    )
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        weights = dict(cyclic_weights([3, 1, 2])(sources).collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    names = [*sorted(map(str, range(1, 500))), None]
    assert [weights[name] for name in names] == ([3, 1, 2] * 167)[:500]


def test_copy_counts_meet_targets_regardless_of_partitioning(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "repeat('w ', 1 + id % 7) AS text",
        "string(least(id % 6, 3)) AS source",
    )
    config = MixConfig(named_weights({"0": 5, "1": 1, "3": 3}), most_repeats=4)
    plan = as_pandas(plan_mix(docs, config))
    sources = plan.groupby("source").agg(
        taken=("taken", "sum"), target=("target", "first")
    )
    assert (9 * sources.target / plan["size"].sum()).tolist() == pytest.approx(
        [5, 1, 0, 3]
    )
    assert sources.taken.tolist() == pytest.approx(sources.target.tolist(), rel=0.04)
    assert (plan.copies - plan.target // plan.source_size).isin([0, 1]).all()
    emitted = Counter(as_pandas(mix_documents(docs.repartition(3), config)).doc_id)
    assert emitted == Counter(dict(zip(plan.doc_id, plan.copies, strict=True)))


def test_mix_plan_on_sample_corpus(spark, tables):
    plan = as_pandas(queries.source_mix(spark, tables)).set_index("doc_id")
    texts = read_table_rows(tables, "documents", "doc_id", "text")
    assert plan["size"].to_dict() == {
        doc_id: len(plain.words(text)) for doc_id, text in texts
    }
    assert (plan.source_size == plan.groupby("source")["size"].transform("sum")).all()
    assert plan.groupby("source").target.first().sum() == pytest.approx(
        1.5 * plan["size"].sum()
    )
    assert plan.taken.sum() == pytest.approx(1.5 * plan["size"].sum(), rel=0.05)
    assert (plan.taken <= 2 * plan["size"]).all()


def test_source_targets_match_reference_redistribution(spark, tables):
    sizes = Counter()
    for source, text in read_table_rows(tables, "documents", "source", "text"):
        sizes[source] += len(plain.words(text))
    weights, targets = dict(zip(sorted(sizes), cycle([3, 1, 2]))), {}
    while weights:
        remaining = 1.5 * sizes.total() - sum(targets.values())
        shares = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped = {
            name: 2 * sizes[name] for name in shares if shares[name] > 2 * sizes[name]
        }
        targets |= capped or shares
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    for source, group in as_pandas(queries.source_mix(spark, tables)).groupby("source"):
        assert group.target.tolist() == pytest.approx([targets[source]] * len(group))
        base_copies, extra_prob = divmod(targets[source] / sizes[source], 1)
        assert group.copies.isin([base_copies, base_copies + 1]).all()
        stddev = (extra_prob * (1 - extra_prob) * (group["size"] ** 2).sum()) ** 0.5
        assert abs(group.taken.sum() - targets[source]) <= 4 * stddev


def test_edge_case_rows(odd, no_broadcasts):
    repeat_twice_config = MixConfig(cyclic_weights([1]), budget=3, most_repeats=2)
    expected = sort_rows(row[:2] for row in EDGE_CASE_ROWS * 2 if row[3] != "empty")
    assert (
        assert_columns_preserved(mix_documents(odd, repeat_twice_config), odd)
        == expected
    )
    sizes = [(row[0], len(plain.words(row[1]))) for row in EDGE_CASE_ROWS]
    assert sort_rows(
        plan_mix(odd, queries.MIX_CONFIG).select("doc_id", "size")
    ) == sort_rows(sizes)


def test_empty_input_and_null_text(spark, empty):
    assert plan_mix(empty, queries.MIX_CONFIG).collect() == []
    assert plan_mix(make_documents_df(spark, [None]), queries.MIX_CONFIG).first()[
        :5
    ] == (0, 0, 0, 0.0, 0)
