"""Repair conversations into an optional system message followed by user/assistant turn pairs.

Each message is a row of ``conv_id``, ``turn``, ``role`` and ``text``; roles are identified by their
first letter. A message is flagged with the first defect that applies: blank, duplicate (same role
and text as an earlier message) or truncated (does not end in '.', '!' or '?'). Each message is kept
(K), assigned a new role (R) or deleted (D), and empty messages may be inserted (I). Blanks and
duplicates are always deleted. The minimum-cost edit sequence is chosen, with ties broken by the
ASCII order of its edit codes (the audit string).

A conversation of typical length is shuffled once and repaired as a single segment. Longer ones are
split into segments and distributed across tasks. Only their transfer matrices are combined, in
groups of bounded size, to determine each segment's start and end state; both paths give the same
result. Message text stays in the JVM, and ``repair_grammar`` receives one symbol per message.

A null role or text is treated as empty, and null IDs form a single conversation. Null turns sort
first and ties are ordered by role and text, so a repeated row counts as a duplicate. Very long texts
are compared in full. Other columns are ignored regardless of name. Empty input gives empty output.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from arearisk.functions.values import prevent_recomputation
from arearisk.llm.joins import with_lookup_column, lookup_of
from arearisk.llm.repair_grammar import (
    START,
    SYMBOLS,
    EditCosts,
    Grammar,
    SequenceRepairer,
)
from arearisk.runtime import (
    batch_by_size,
    materialise,
    materialise_with_metrics,
    compute_num_tasks,
)

SEGMENT_ROWS = 256
_MAX_MATRICES_PER_GROUP = 1024
_ROWS_PER_TASK = (20_000, 200_000)

_WHITESPACE_SQL = r"' \t\n\u000B\u000C\r'"
_REPAIR_SCHEMA = (
    "cost long, audit string, outline array<struct<original: int, role: string>>"
)

# Report expressions over a conversation's ordered ``parts`` and their concatenated sequences.
_SEQUENCE_COLUMNS = ("symbols", "initials", "audit")
_DISTINCT_TURNS_SQL = """aggregate(parts.turns, 0L, (total, turns) -> total + turns)
    - size(filter(parts, (part, no) -> part.low = get(parts, no - 1).high))"""
_REPORT_EXPRS = (
    "conversation.conv_id",
    f"""try_cast(coalesce(CAST(array_max(parts.high) AS decimal(20)) - array_min(parts.low) + 1, 0)
        - ({_DISTINCT_TURNS_SQL}) AS bigint) AS gaps""",
    "bigint(regexp_count(symbols, 'b')) AS blank",
    "bigint(regexp_count(symbols, 'd')) AS duplicate",
    "bigint(regexp_count(symbols, '[A-Z]')) AS truncated",
    "bigint(regexp_count(initials, '(?!su|ua|au).(?=.)')) AS illegal",
    "cost",
    "audit",
)


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _group_into_segments(rows: DataFrame) -> DataFrame:
    """Group rows by ``conversation`` and ``segment`` into a sorted ``messages`` array."""
    last_char_sql = f"right(trim(TRAILING {_WHITESPACE_SQL} FROM text), 1)"
    role_code_sql = (
        "CASE left(role, 1) WHEN 's' THEN 1 WHEN 'u' THEN 2 WHEN 'a' THEN 3 ELSE 4 END"
    )
    symbol_sql = f"""CASE WHEN last = '' THEN 'b' WHEN seen THEN 'd'
        ELSE substr('{SYMBOLS}', kind + IF(last IN ('.', '!', '?'), 0, 4), 1) END"""
    message_sql = f"""struct(turn, role, text, seen,
        substr('{SYMBOLS}', kind, 1) AS initial, {symbol_sql} AS symbol)"""
    return (
        rows.selectExpr("*", f"{last_char_sql} AS last", f"{role_code_sql} AS kind")
        .selectExpr("conversation", "segment", f"{message_sql} AS message")
        .groupBy("conversation", "segment")
        .agg(sort_array(collect_list("message")).alias("messages"))
    )


def _encode_symbols(suffix: str) -> Column:
    """Encode ``messages`` as one symbol each, also flagging duplicates within the segment."""
    is_duplicate_sql = (
        "exists(slice(messages, 1, no), e -> e.text = m.text AND e.role = m.role)"
    )
    symbols_sql = f"transform(messages, (m, no) -> IF(m.symbol <> 'b' AND {is_duplicate_sql}, 'd', m.symbol))"
    return prevent_recomputation(expr(f"array_join({symbols_sql}, '') || '{suffix}'"))


def _build_unsplit_segments(rows: DataFrame) -> DataFrame:
    segments_df = _group_into_segments(
        rows.selectExpr("*", "0L AS segment", "false AS seen")
    )
    with_states_df = segments_df.withColumns(
        dict.fromkeys(("start", "end"), lit(START))
    )
    return with_states_df.withColumn("symbols", _encode_symbols("$"))


def _split_long_conversations(
    rows: DataFrame, count: int, segment_rows: int
) -> DataFrame:
    """Split long conversations into numbered segments, ending each with an empty sentinel segment."""
    sort_cols = ["conversation", "turn", "role", "text"]
    num_partitions = compute_num_tasks(rows.sparkSession, count, *_ROWS_PER_TASK)
    numbered_df = materialise(
        rows.withColumn("place", spark_partition_id())
        .repartitionByRange(num_partitions, *sort_cols, "place")
        .sortWithinPartitions(*sort_cols)
        .withColumn("place", monotonically_increasing_id())
        .withColumn("segment", expr(f"place DIV {segment_rows}"))
    )
    dedup_key = struct("conversation", "role", unhex(sha2("text", 256)).alias("text"))
    first_seen_df = numbered_df.groupBy(dedup_key).agg(
        when(F.count("*") > 1, F.min("place")).alias("first")
    )
    joined_df, first_seen_col = with_lookup_column(
        numbered_df, dedup_key, first_seen_df.where("first IS NOT NULL")
    )
    segments_df = _group_into_segments(
        joined_df.withColumn("seen", col("place") > col(first_seen_col))
    )
    sentinels_df = numbered_df.groupBy("conversation").agg(
        expr("max(segment) + 1 AS segment")
    )
    return segments_df.withColumn("symbols", _encode_symbols("")).union(
        sentinels_df.selectExpr("*", "array() AS messages", "'$' AS symbols")
    )


def _build_chain_grammar(matrices: list) -> Grammar:
    return Grammar(np.reshape(matrices, (-1, 4, 4)), [range(len(matrices))])


def _matrices_to_arrow(matrices: np.ndarray | list) -> pa.Array:
    return pa.array(np.reshape(matrices, (-1, 16)).tolist(), pa.list_(pa.int64()))


def _compute_boundary_states(parts: DataFrame) -> DataFrame:
    """Compute each segment's ``start`` and ``end`` state from its transfer ``matrix``.

    If a conversation has too many matrices for one group, each group is reduced to its matrix
    product and the groups are processed recursively as segments.
    """

    @arrow_udf("array<long>")
    def multiply_matrices(groups: pa.Array) -> pa.Array:
        chains = (_build_chain_grammar(group.as_py()) for group in groups)
        return _matrices_to_arrow([chain.matrices[chain.tops] for chain in chains])

    @arrow_udf("array<int>")
    def trace_states(groups: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        state_paths = []
        for group, start, end in zip(
            groups, starts.to_pylist(), ends.to_pylist(), strict=True
        ):
            chain = _build_chain_grammar(group.as_py())
            state_paths.append(
                [start, *(step[2] for step in chain.steps(chain.tops[0], start, end))]
            )
        return pa.array(state_paths, pa.list_(pa.int32()))

    parts = materialise(parts)
    key_cols = ["conversation", "segment"]
    fits_one_group = (
        parts.groupBy("conversation").count().agg(F.max("count")).first()[0]
        <= _MAX_MATRICES_PER_GROUP
    )
    group_id_sql = "0L" if fits_one_group else f"segment DIV {_MAX_MATRICES_PER_GROUP}"
    groups_df = (
        parts.selectExpr(
            "conversation",
            "struct(segment, matrix) AS part",
            f"{group_id_sql} AS segment",
        )
        .groupBy(*key_cols)
        .agg(sort_array(collect_list("part")).alias("parts"))
    )
    if fits_one_group:
        groups_df = groups_df.withColumns(dict.fromkeys(("start", "end"), lit(START)))
    else:
        group_states_df = _compute_boundary_states(
            groups_df.select(
                *key_cols, multiply_matrices("parts.matrix").alias("matrix")
            )
        )
        groups_df = groups_df.join(group_states_df, key_cols)
    return (
        groups_df.withColumn("states", trace_states("parts.matrix", "start", "end"))
        .selectExpr(
            "conversation", "states", "posexplode(parts.segment) AS (no, segment)"
        )
        .selectExpr(*key_cols, "states[no] AS start", "states[no + 1] AS end")
    )


def _with_boundary_states(
    segments_df: DataFrame, repairer: SequenceRepairer
) -> DataFrame:
    @arrow_udf("array<long>")
    def compute_transfer_matrices(symbols: pa.Array) -> pa.Array:
        grammar = repairer.grammar(symbols.to_pylist())
        return _matrices_to_arrow(grammar.matrices[grammar.tops])

    segments_df = materialise(segments_df)
    key_cols = ["conversation", "segment"]
    matrices_df = segments_df.select(
        *key_cols, compute_transfer_matrices("symbols").alias("matrix")
    )
    return segments_df.join(_compute_boundary_states(matrices_df), key_cols)


def _repair_segments(segments_df: DataFrame, repairer: SequenceRepairer) -> DataFrame:
    """Add each segment's ``cost``, ``audit`` and ``repaired`` messages."""
    schema = StructType.fromDDL(_REPAIR_SCHEMA)
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def repair_batch(*columns: pa.Array) -> pa.Array:
        segment_to_index: dict[tuple, int] = {}
        segments = zip(*(column.to_pylist() for column in columns), strict=True)
        indices = [
            segment_to_index.setdefault(segment, len(segment_to_index))
            for segment in segments
        ]
        return pa.array(
            list(repairer.repairs(list(segment_to_index))), arrow_type
        ).take(indices)

    repaired_sql = """transform(repair.outline, o -> struct(
        get(messages, o.original).turn AS turn,
        coalesce(o.role, get(messages, o.original).role) AS role,
        coalesce(get(messages, o.original).text, '') AS text,
        CASE WHEN o.original IS NULL THEN 'I' WHEN o.role IS NULL THEN 'K' ELSE 'R' END AS edit))"""
    return segments_df.withColumn(
        "repair", repair_batch("symbols", "start", "end")
    ).selectExpr(
        *("conversation", "segment", "symbols", "repair.cost", "repair.audit"),
        "array_join(messages.initial, '') AS initials",
        "array_compact(array_distinct(messages.turn)) AS turns",
        f"{repaired_sql} AS repaired",
    )


def _format_transcript() -> Column:
    return expr(
        r"array_join(transform(repaired, m -> concat(m.role, ':', m.text)), '\n')"
    )


def _compute_streaming_digests(segments_df: DataFrame) -> DataFrame:
    """Hash each transcript by streaming its segments in order, as SHA-256 digests cannot be merged."""
    schema = segments_df.selectExpr("conversation", "'' AS digest").schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        chunks = (row for batch in batches for row in batch.to_pylist())
        for conversation, group in groupby(chunks, lambda row: row["conversation"]):
            digest = hashlib.sha256(next(group)["piece"])
            for row in group:
                digest.update(b"\n" + row["piece"])
            yield {"conversation": conversation, "digest": digest.hexdigest()}

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batch_by_size(iter_digests(batches), 10_000):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return (
        segments_df.where("size(repaired) > 0")
        .select(
            "conversation",
            "segment",
            _format_transcript().cast("binary").alias("piece"),
        )
        .repartition("conversation")
        .sortWithinPartitions("conversation", "segment")
        .mapInArrow(hash_partition, schema)
    )


@dataclass(frozen=True)
class RepairResult:
    """Repaired segments of unsplit conversations (``whole``) and split ones, if any (``cut``)."""

    whole: DataFrame
    cut: DataFrame | None

    def messages(self) -> DataFrame:
        """Return the repaired messages, each with its ``edit`` code and original ``turn``.

        ``position`` is the sort key within a ``conv_id``: a struct of the segment number and the
        message's index in that segment.
        """
        return (
            _union_all(filter(None, (self.whole, self.cut)))
            .selectExpr(
                "conversation", "segment", "posexplode(repaired) AS (number, message)"
            )
            .selectExpr(
                "conversation.conv_id",
                "struct(segment, number) AS position",
                "message.*",
            )
        )

    def report(
        self, conv_ids_df: DataFrame | None = None, digests: bool = False
    ) -> DataFrame:
        """Return the defect counts, repair ``cost`` and ``audit`` string for each ``conv_id``.

        ``gaps`` counts missing turn numbers, and ``illegal`` counts invalid role transitions between
        adjacent messages. IDs in ``conv_ids_df`` with no messages get zeros and an empty audit.
        ``digests`` adds ``repaired_sha256``, computed over the ``role:text`` lines.

        The audit string has a code for every message, so these codes are collected per conversation.
        Message text never is, and ``messages`` performs no aggregation.
        """
        segment_summary_sql = """struct(segment, symbols, initials, audit, size(turns) AS turns,
            get(turns, 0) AS low, try_element_at(turns, -1) AS high) AS part"""
        columns = ("conversation", "cost", expr(segment_summary_sql))
        dfs = [
            self.whole.select(*columns, sha2(_format_transcript(), 256).alias("digest"))
        ]
        if self.cut:
            dfs.append(self.cut.select(*columns))
        if self.cut and digests:
            dfs.append(_compute_streaming_digests(self.cut))
        if conv_ids_df:
            dfs.append(
                conv_ids_df.select(struct("conv_id").alias("conversation")).distinct()
            )
        totals_df = (
            _union_all(dfs)
            .groupBy("conversation")
            .agg(
                sort_array(collect_list("part")).alias("parts"),
                expr("coalesce(sum(cost), 0) AS cost"),
                expr("coalesce(max(digest), sha2('', 256)) AS repaired_sha256"),
            )
            .withColumns(
                {name: array_join(f"parts.{name}", "") for name in _SEQUENCE_COLUMNS}
            )
        )
        return totals_df.selectExpr(*_REPORT_EXPRS, *["repaired_sha256"] * digests)


def repair_conversations(
    messages_df: DataFrame,
    costs: EditCosts = EditCosts(),
    segment_rows: int = SEGMENT_ROWS,
) -> RepairResult:
    """Repair all conversations. ``segment_rows`` limits task memory without affecting the result."""
    if min(costs) < 0 or segment_rows < 1:
        raise ValueError("Edit costs must not be negative, and a segment needs a row")
    repairer = SequenceRepairer(costs)
    normalised_df = messages_df.selectExpr(
        "struct(conv_id) AS conversation",
        "bigint(turn) AS turn",
        *(f"coalesce(string({name}), '') AS {name}" for name in ("role", "text")),
    )
    long_convs_df = (
        messages_df.groupBy("conv_id").count().where(col("count") > segment_rows)
    )
    long_convs_df, metrics = materialise_with_metrics(long_convs_df, rows="sum(count)")
    if not metrics["rows"]:
        return RepairResult(
            _repair_segments(_build_unsplit_segments(normalised_df), repairer), None
        )
    long_conv_lookup = lookup_of(
        long_convs_df.selectExpr("struct(conv_id) AS conversation"), "conversation"
    )
    split_df = _split_long_conversations(
        long_conv_lookup.onto(normalised_df, "left_semi"), metrics["rows"], segment_rows
    )
    return RepairResult(
        _repair_segments(
            _build_unsplit_segments(long_conv_lookup.onto(normalised_df, "left_anti")),
            repairer,
        ),
        materialise(
            _repair_segments(_with_boundary_states(split_df, repairer), repairer)
        ),
    )
