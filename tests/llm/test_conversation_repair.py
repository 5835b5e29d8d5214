"""Test conversation repair against the reference implementation. All chat turns are synthetic."""

import random
from itertools import pairwise, product

import pytest

from arearisk.llm import conversation_repair
from arearisk.llm.conversation_repair import repair_conversations
from arearisk.llm.repair_grammar import (
    START,
    SYMBOLS,
    EditCosts,
    SequenceRepairer,
    re_pair,
)
from arearisk.runtime import create_literal_df
from arearisk.sources.tables import read_table
from tests.llm import plain_conversations as plain
from tests.llm.corpus import sort_rows, read_table_rows, with_conflicting_columns

SCHEMA = "conv_id long, turn long, role string, text string"


def generate_messages(seed, conv_id, count):
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 3 + ["system", "agent", "tool", "", None]
    endings = [".", "!", "?\n", ". \x0b", "", " …"]
    texts = [f"line {rng.randrange(count)}{rng.choice(endings)}" for _ in range(count)]
    texts += ["", " \t", None]
    turns = [None, *range(-3, count)]
    return [(conv_id, *map(rng.choice, (turns, roles, texts))) for _ in range(count)]


def test_short_sequences_get_min_cost_repair_with_lexicographic_tie_break():
    sequences = [
        "".join(symbols) for n in range(5) for symbols in product("suaoSUAb", repeat=n)
    ]
    repairs = SequenceRepairer(EditCosts()).repairs(
        [(f"{seq}$", START, START) for seq in sequences]
    )
    for seq, (cost, audit, _) in zip(sequences, repairs, strict=True):
        faults = [
            "blank" if s == "b" else "truncated" if s.isupper() else None for s in seq
        ]
        assert (cost, audit) == plain.find_min_cost_repair(
            [(s, "") for s in seq.lower()], faults
        )[:2]


def test_re_pair_round_trips_and_leaves_no_repeated_pairs():
    rng = random.Random(0)
    sequences = [rng.choices(range(3), k=rng.randint(1, 40)) for _ in range(200)] + [
        [0] * 77
    ]
    rules, compressed = re_pair(sequences, 3)

    def expand(symbols):
        return [
            leaf for s in symbols for leaf in ([s] if s < 3 else expand(rules[s - 3]))
        ]

    assert list(map(expand, compressed)) == sequences
    pairs = [pair for seq in compressed for pair in pairwise(seq)]
    assert len(set(pairs)) == len(pairs)
    assert re_pair([[0, 1, 2], [1, 2, 0, 1, 2]], 3) == ([(1, 2), (0, 3)], [[4], [3, 4]])


def test_grammar_rules_are_shared_across_conversations():
    sequences = ["s" + "ua" * num_pairs + "$" for num_pairs in range(100, 200)]
    grammar = SequenceRepairer(EditCosts()).grammar(sequences)
    assert len(grammar.matrices) - len(SYMBOLS) < sum(map(len, sequences)) / 50


def test_repair_matches_hand_computed_example(spark):
    """KKDDDDK and KKDRDDD also cost 8, but sort later in ASCII order."""
    messages = [
        ("system", "Be brief."),
        ("user", "Hi?"),
        ("user", "Hi?"),
        ("user", "Hello."),
    ]
    messages += [("user", " "), ("user", "And"), ("assistant", "So.")]
    df = create_literal_df(
        spark, [(7, 2 * i, *message) for i, message in enumerate(messages)], SCHEMA
    )
    repairs = repair_conversations(df)
    assert sort_rows(repairs.report()) == [(7, 6, 1, 1, 1, 4, 8, "KDDKDDK")]
    assert [row[2:] for row in repairs.messages().orderBy("position").collect()] == [
        (0, "system", "Be brief.", "K"),
        (6, "user", "Hello.", "K"),
        (12, "assistant", "So.", "K"),
    ]
    insert_repairs = repair_conversations(
        df.filter("turn IN (2, 6)"), EditCosts(9, 9, insert=1)
    )
    assert [
        row[2:] for row in insert_repairs.messages().orderBy("position").collect()
    ] == [
        (2, "user", "Hi?", "K"),
        (None, "assistant", "", "I"),
        (6, "user", "Hello.", "K"),
        (None, "assistant", "", "I"),
    ]


def test_sample_conversations_match_reference(spark, tables):
    report_df = repair_conversations(read_table(spark, tables, "conversations")).report(
        digests=True
    )
    rows = read_table_rows(tables, "conversations", "conv_id", "turn", "role", "text")
    assert sort_rows(report_df) == sort_rows(plain.report(rows))


@pytest.mark.parametrize("segment_rows", [3, 256])
def test_edge_case_rows(spark, no_broadcasts, segment_rows):
    rows = [
        row for i in range(60) for row in generate_messages(i, i or None, 1 + i % 15)
    ]
    rows += rows[::7] + [
        (99, turn, "user", "very long " * 100_000 + ".") for turn in (1, 2**62)
    ]
    rows += [(98, None, None, None)]
    input_df = with_conflicting_columns(
        create_literal_df(spark, rows, SCHEMA)
    ).selectExpr("*", "1 AS conversation", "2 AS segment", "3 AS seen", "4 AS last")
    ids_df = spark.range(98, 102).toDF("conv_id")
    report_df = repair_conversations(input_df, segment_rows=segment_rows).report(
        ids_df, digests=True
    )
    assert sort_rows(report_df) == sort_rows(plain.report(rows, range(98, 102)))


def test_large_conversation_is_split_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "_ROWS_PER_TASK", (1, 400))
    rows = (
        generate_messages(1, 1, 2500)
        + generate_messages(2, 2, 40)
        + generate_messages(3, 3, 2)
    )
    repairs = repair_conversations(
        create_literal_df(spark, rows, SCHEMA), segment_rows=2
    )
    assert sort_rows(repairs.report(digests=True)) == sort_rows(plain.report(rows))
    assert repairs.cut.selectExpr("max(length(symbols))").first()[0] == 2
    repaired = repairs.messages().filter("conv_id = 1").orderBy("position").collect()
    assert plain.VALID_ROLE_SEQUENCE.fullmatch("".join(row.role[0] for row in repaired))


def test_empty_input(spark):
    repairs = repair_conversations(create_literal_df(spark, [], SCHEMA))
    assert repairs.report(digests=True).collect() == repairs.messages().collect() == []
