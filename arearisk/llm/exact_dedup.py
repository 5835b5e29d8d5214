"""Sort-based exact deduplication, using only built-in Spark functions.

Range bounds are sampled from the normalised texts so that partitions hold about equal bytes. Each
text is shuffled once, to its range partition, where an external sort makes equal texts adjacent. A
row is a duplicate if its full text equals the previous row's; hashes never decide equality. Each
run of equal texts keeps the row with the smallest id, or the largest if so configured.

Range bounds stay small regardless of text length: each consists of a text prefix, a hash that
separates texts sharing that prefix, and a salt that separates duplicates. A very large duplicate
group is thus spread over many ranges. Only the first row of each of its runs is shuffled again,
and those rows are also compared by full text.

Null texts are treated as empty, and all empty texts are duplicates of each other. Very long texts
are compared in full. Null ids rank last. Among rows with the same id and text, including identical
rows, exactly one is kept. Other columns are ignored whatever their names, and empty input produces
empty output.
"""

import math
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    collate,
    collect_list,
    count,
    expr,
    first,
    get,
    isnull,
    lag,
    lit,
    lower,
    octet_length,
    regexp_replace,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    trim,
    when,
    xxhash64,
)

from arearisk.llm.joins import join_table
from arearisk.runtime import materialise, materialise_with_metrics
from arearisk.schema import quote_identifier

_PREFIX_BYTES = 32
_ROW_OVERHEAD_BYTES = 100
# Together these cap the sample at about a million small rows.
_MOST_RANGES, _PROBES_PER_RANGE = 1 << 15, 32


def normalize_identity(text: Column) -> Column:
    """Return the text unchanged, so that only identical texts match."""
    return text


def normalize_case_and_whitespace(text: Column) -> Column:
    """Lowercase the text, then collapse and trim its whitespace."""
    return trim(regexp_replace(lower(text), r"\s+", " "))


@dataclass(frozen=True)
class ExactDedupConfig:
    """How texts are normalised and which row is kept. ``range_bytes`` only affects task size."""

    normalise: Callable[[Column], Column] = normalize_identity
    keep_largest: bool = False
    range_bytes: int = 32 << 20

    def content(self) -> Column:
        """Return the normalised text of the ``row`` struct, with binary collation."""
        text = coalesce(col("row.text").cast("string"), lit(""))
        return collate(coalesce(self.normalise(text), lit("")), "UTF8_BINARY")


def _sort_key(rule: ExactDedupConfig) -> Column:
    content = rule.content().cast("binary")
    text_key = struct(substring(content, 1, _PREFIX_BYTES), xxhash64(content)).alias(
        "text"
    )
    return struct(text_key, xxhash64("row.doc_id", spark_partition_id()).alias("draw"))


def _sample_range_bounds(rows: DataFrame, rule: ExactDedupConfig) -> tuple[Column, int]:
    """Return a sorted array of range bounds and the maximum number of ranges they define.

    Rows are sampled with probability proportional to their size, which balances ranges by bytes.
    """
    row_bytes = octet_length(rule.content()).cast("long") + _ROW_OVERHEAD_BYTES
    keys, metrics = materialise_with_metrics(
        rows.select(_sort_key(rule).alias("key"), row_bytes.alias("size")),
        bytes="sum(size)",
    )
    total_bytes = metrics["bytes"] or 1
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_ranges = min(
        max(shuffle_partitions, math.ceil(total_bytes / rule.range_bytes)), _MOST_RANGES
    )
    stride = math.ceil(total_bytes / num_ranges / _PROBES_PER_RANGE)
    sample = keys.filter(
        f"pmod(xxhash64(monotonically_increasing_id()), {stride}) < size"
    )
    bounds_expr = f"filter(keys, (key, no) -> no > 0 AND no * {num_ranges}L % size(keys) < {num_ranges})"
    bounds = sample.agg(sort_array(collect_list("key")).alias("keys")).selectExpr(
        bounds_expr
    )
    return materialise(bounds.toDF("splitters")).scalar(), num_ranges


def partition_by_range(docs: DataFrame, rule: ExactDedupConfig) -> DataFrame:
    """Wrap each document in a ``row`` struct and repartition by its ``range``.

    ``on_edge`` flags texts on a range boundary. Only those can have duplicates in another range.
    """
    rows = docs.select(struct("*").alias("row"))
    bounds, num_ranges = _sample_range_bounds(rows, rule)
    keyed = rows.withColumns({"key": _sort_key(rule), "range": lit(0)})
    range_id = col("range")
    for bit in reversed(range((num_ranges - 1).bit_length())):
        reaches_bound = get(bounds, range_id + (1 << bit) - 1) <= col("key")
        keyed = keyed.withColumn(
            "range", when(reaches_bound, range_id + (1 << bit)).otherwise(range_id)
        )
    on_lower, on_upper = (
        get(bounds, i).text.eqNullSafe(col("key.text"))
        for i in (range_id - 1, range_id)
    )
    flagged = keyed.select("range", (on_lower | on_upper).alias("on_edge"), "row")
    return flagged.repartitionById(num_ranges, "range")


def _mark_sorted_runs(docs: DataFrame, rule: ExactDedupConfig) -> DataFrame:
    """Range-partition and sort rows, adding a row number (``place``) and run start (``leads``)."""
    doc_id = col("row.doc_id")
    hashable_cols = [
        f"row.{quote_identifier(n)}"
        for n, dtype in docs.dtypes
        if not re.search("map<|variant", dtype)
    ]
    priority = struct(
        isnull(doc_id),
        bitwise_not(doc_id) if rule.keep_largest else doc_id,
        F.hash(*hashable_cols),
    )
    range_window = Window.partitionBy("range").orderBy("content", "priority")
    prev_content = lag("content").over(range_window)
    return (
        partition_by_range(docs, rule)
        .withColumns({"content": rule.content(), "priority": priority})
        .withColumn("leads", ~col("content").eqNullSafe(prev_content))
        .withColumn("place", row_number().over(range_window))
    )


def _cross_range_window() -> Window:
    """Return a window that ranks a text's run leaders by priority. Each range has at most one."""
    return Window.partitionBy("content").orderBy("priority", "range")


def exact_duplicate_groups(
    docs: DataFrame, rule: ExactDedupConfig = ExactDedupConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``kept`` flag, and its group's ``keep_id`` and ``group_size``.

    ``text_sha256`` is the digest of the normalised text, for matching against later corpora.
    """
    marked = _mark_sorted_runs(docs.select("doc_id", "text"), rule).selectExpr(
        *("range", "place", "leads", "priority", "row.doc_id"),
        "IF(leads, sha2(content, 256), NULL) AS text_sha256",
        "IF(leads AND on_edge, content, NULL) AS content",
    )
    run_start = expr(
        "max(IF(leads, place, 0)) OVER (PARTITION BY range ORDER BY place)"
    )
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    run_window = (
        Window.partitionBy("range", "start").orderBy("place").rowsBetween(*full_frame)
    )
    rows = materialise(
        marked.withColumn("start", run_start).select(
            *("range", "leads", "priority", "content", "doc_id"),
            struct("range", "start").alias("run"),
            first("doc_id").over(run_window).alias("keep_id"),
            count("*").over(run_window).alias("group_size"),
            first("text_sha256").over(run_window).alias("text_sha256"),
        )
    )
    boundary_runs = rows.filter("content IS NOT NULL").select(
        "run",
        first("keep_id").over(_cross_range_window()).alias("best_id"),
        F.sum("group_size")
        .over(_cross_range_window().rowsBetween(*full_frame))
        .alias("whole_size"),
        (row_number().over(_cross_range_window()) == 1).alias("wins"),
    )
    return join_table(rows, boundary_runs, "run").selectExpr(
        "doc_id",
        "coalesce(best_id, keep_id) AS keep_id",
        "coalesce(whole_size, group_size) AS group_size",
        "leads AND coalesce(wins, true) AS kept",
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, rule: ExactDedupConfig = ExactDedupConfig()
) -> DataFrame:
    """Return one unchanged row per distinct text. Other columns are carried along, with no join."""
    leaders = _mark_sorted_runs(docs, rule).filter("leads")
    candidates = materialise(
        leaders.withColumn("content", expr("IF(on_edge, content, NULL)"))
    )
    boundary_rows = candidates.filter("on_edge").withColumn(
        "place", row_number().over(_cross_range_window())
    )
    return (
        candidates.filter("NOT on_edge")
        .union(boundary_rows.filter("place = 1"))
        .select("row.*")
    )
