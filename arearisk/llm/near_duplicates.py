"""Find near-duplicate documents using SimHash and a segment-popcount embedding.

Each fingerprint maps to a point on a 16-dimensional grid, whose coordinates are the popcounts of
its 4-bit segments. Flipping a bit changes one coordinate by one, so the Manhattan distance between
two points is a lower bound on the Hamming distance between their fingerprints. For the range join,
each point is expanded to the cells within half the maximum distance, rounded up, so two points in
range always share a cell. Candidate pairs are then verified by exact Hamming distance. Identical
fingerprints are deduplicated before the join. In a very large corpus unrelated points would collide
too often, so a finer grid of 32 2-bit segments is used. Both grids produce the same edges.

Null or empty text has fingerprint zero, which is matched like any other. Repeated rows are treated
as ordinary duplicates, and rows that share an id are each grouped by their own text. A null id is
used as the component id only if the group has no other. Very long texts are hashed in full. Other
columns are preserved regardless of name, and empty input gives empty output.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, expr, isnull, struct
from xxhash import xxh64_intdigest

from arearisk.llm.arrays import slice_by_bytes
from arearisk.llm.hamming import ROWS_PER_CHUNK, find_hamming_clusters, majority_bits
from arearisk.llm.joins import (
    document_key,
    assign_group_leaders,
    join_table,
    with_lookup_column,
)
from arearisk.runtime import materialise, materialise_with_metrics

_SEED = 42
_SLICE_BYTES = 1 << 20

# Unrelated points collide with probability 2**-30 on the coarse grid and 2**-45 on the fine grid,
# which needs 50% more cells per point. Above this many points, the fine grid is cheaper overall.
_COARSE_GRID_POINTS = 1 << 28


def _shingle_hashes(text: bytes, shingle_size: int) -> np.ndarray:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_size, len(words)))),
        strict=False,
    )
    return np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )


def fingerprint(text: Column | str, shingle_size: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text's word shingles.

    A bit is set if it is set in over half of the shingles' XXH64 hashes, including repeats. ASCII
    letters are lower-cased and words are split on ASCII whitespace. A text with fewer than
    ``shingle_size`` words is treated as a single shingle.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        prints = np.zeros(len(texts), np.int64)
        for row_slice in slice_by_bytes(texts, _SLICE_BYTES):
            raw_texts = (
                texts[row_slice].fill_null("").cast(pa.large_binary()).to_pylist()
            )
            hashes = [_shingle_hashes(raw_text, shingle_size) for raw_text in raw_texts]
            prints[row_slice] = majority_bits(
                np.concatenate(hashes), np.array([*map(len, hashes)])
            )
        return pa.array(prints)

    return simhash(text)


def grid_point_sql(fingerprint_sql: str, segment_bits: int) -> str:
    """Build SQL for a fingerprint's grid point, packing each coordinate into its segment's bits."""
    low_bit_mask = sum(1 << shift for shift in range(0, 64, segment_bits))
    first, *rest = (
        f"(shiftright({fingerprint_sql}, {bit}) & {low_bit_mask})"
        for bit in range(segment_bits)
    )
    # The sum is unsigned, so flip the sign bit before and after adding to avoid signed overflow.
    sign_bit = "shiftleft(1L, 63)"
    return f"(({first} ^ {sign_bit}) + {' + '.join(rest)}) ^ {sign_bit}"


def grid_cells_sql(point: str, radius: int, segment_bits: int) -> str:
    """Build SQL for the cells within a Manhattan ``radius`` of ``point``; off-grid cells are null."""
    if radius == 0:
        return f"array({point})"
    if radius > 1:
        inner_cells = (
            f"array_compact({grid_cells_sql(point, radius - 1, segment_bits)})"
        )
        neighbors = grid_cells_sql("cell", 1, segment_bits)
        return f"array_distinct(flatten(transform({inner_cells}, cell -> {neighbors})))"
    cells = [point]
    for shift in range(0, 64, segment_bits):
        coordinate = f"(shiftright({point}, {shift}) & {(1 << segment_bits) - 1})"
        for bound, step in ((0, -1), (segment_bits, 1)):
            neighbor = (
                f"{point} ^ shiftleft({coordinate} ^ ({coordinate} + {step}), {shift})"
            )
            cells.append(f"IF({coordinate} = {bound}, NULL, {neighbor})")
    return f"array({', '.join(cells)})"


def find_fingerprint_edges(
    prints: DataFrame,
    max_distance: int,
    rows_per_chunk: int = ROWS_PER_CHUNK,
    segment_bits: int = 4,
) -> DataFrame:
    """Return ``node``/``other`` edges connecting rows with fingerprints within ``max_distance``."""
    points = prints.withColumn(
        "point", expr(grid_point_sql("fingerprint", segment_bits))
    )
    cells = grid_cells_sql("point", (max_distance + 1) // 2, segment_bits)
    return find_hamming_clusters(points, cells, max_distance, rows_per_chunk)


def _compute_fingerprints(docs: DataFrame, shingle_size: int) -> DataFrame:
    simhash = fingerprint("text", shingle_size)
    return materialise(
        docs.select(document_key().alias("key"), simhash.alias("fingerprint"))
    )


def _with_leaders(prints: DataFrame, max_distance: int) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and the key of its group's ``leader``, if any."""
    distinct_prints, metrics = materialise_with_metrics(
        prints.groupBy("fingerprint").agg(
            F.min("key").alias("first"), count("*").alias("rows")
        ),
        points="count(*)",
    )
    distinct_prints = distinct_prints.withColumn("node", col("fingerprint"))
    segment_bits = 4 if metrics["points"] <= _COARSE_GRID_POINTS else 2
    edges = find_fingerprint_edges(
        distinct_prints, max_distance, segment_bits=segment_bits
    )
    leaders = assign_group_leaders(distinct_prints, edges)
    return join_table(prints, leaders.select("fingerprint", "leader"), "fingerprint")


def near_duplicate_groups(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of each row.

    Fingerprints within a Hamming distance of ``max_distance`` are linked, and ``component_id`` is
    the smallest doc_id in the connected component.
    """
    return _with_leaders(
        _compute_fingerprints(docs, shingle_size), max_distance
    ).selectExpr(
        "key.doc_id", "fingerprint", "coalesce(leader, key).doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, unchanged.

    If several rows share that id and text, the one whose JSON representation sorts first is kept.
    """
    prints = _compute_fingerprints(docs, shingle_size)
    grouped = _with_leaders(prints, max_distance).filter("leader IS NOT NULL")
    key_counts = grouped.groupBy("key", expr("key = leader AS leads")).count()
    duplicates, metrics = materialise_with_metrics(
        key_counts.filter("count > 1 OR NOT leads"), leaders="count_if(leads)"
    )
    annotated, is_leader_col = with_lookup_column(
        docs, document_key(), duplicates.drop("count"), prints.select("key")
    )
    unique_docs = annotated.filter(isnull(is_leader_col)).drop(is_leader_col)
    if not metrics["leaders"]:
        return unique_docs
    repeated_leaders = (
        annotated.filter(is_leader_col)
        .drop(is_leader_col)
        .select(document_key(), struct("*"))
    )
    deduped_leaders = (
        repeated_leaders.toDF("key", "row")
        .groupBy("key")
        .agg(expr("min_by(row, to_json(row)) AS row"))
    )
    return unique_docs.union(deduped_leaders.select("row.*"))
