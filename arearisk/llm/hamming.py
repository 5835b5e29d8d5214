"""SimHash fingerprints and Hamming-distance search among rows that share a bucket.

Oversized buckets are split into chunks, and each pair of chunks forms a tile, so the work per task
is independent of bucket size. Tasks emit each tile's connected components, not the matching pairs.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from arearisk.llm.arrays import lengths_to_offsets, concat_ranges, mix_bits
from arearisk.llm.joins import join_table

ROWS_PER_CHUNK = 1024

# Bucket sizes are estimated from this many sampled rows per full chunk. The estimates only control
# how buckets are split and do not affect which matches are found.
_PROBES_PER_CHUNK = 32

_BYTE_LOW_BITS_MASK = np.uint64(0x0101010101010101)
_MAX_BYTE_COUNT = 255


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the bits set in over half the 64-bit hashes of each run, given the run lengths.

    Eight bit positions are counted at a time, each in one byte of a word, over blocks short enough
    to avoid overflow. An empty run yields zero.
    """
    num_blocks = -(-counts // _MAX_BYTE_COUNT)
    block_idx = concat_ranges(np.zeros_like(num_blocks), num_blocks)
    block_starts = (
        np.repeat(lengths_to_offsets(counts)[:-1], num_blocks)
        + _MAX_BYTE_COUNT * block_idx
    )
    non_empty = counts > 0
    first_blocks = lengths_to_offsets(num_blocks)[:-1][non_empty]
    result = np.zeros((len(counts), 8), np.uint8)
    for bit in range(8):
        sums = np.add.reduceat(
            (hashes >> np.uint64(bit)) & _BYTE_LOW_BITS_MASK, block_starts
        )
        votes = np.add.reduceat(
            sums.view(np.uint8).reshape(-1, 8), first_blocks, dtype=np.int64
        )
        result[non_empty] |= (2 * votes > counts[non_empty, None]).astype(
            np.uint8
        ) << bit
    return result.view(np.int64).ravel()


def assign_tiles(
    rows: DataFrame, buckets_expr: str, rows_per_chunk: int, *extra_cols: str
) -> DataFrame:
    """Replicate rows across tiles so that any two rows in the same bucket share a tile."""
    columns = ["node", "fingerprint", *extra_cols]

    def explode_buckets(df: DataFrame) -> DataFrame:
        return df.selectExpr(*columns, f"explode_outer({buckets_expr}) AS bucket")

    stride = max(1, rows_per_chunk // _PROBES_PER_CHUNK)
    sample_counts = (
        explode_buckets(rows.filter(f"pmod(hash(node), {stride}) = 0"))
        .groupBy("bucket")
        .count()
    )
    chunk_counts = sample_counts.selectExpr(
        "bucket", f"int(ceil(count * {stride} / {rows_per_chunk})) AS parts"
    )
    return (
        join_table(
            explode_buckets(rows).dropna(), chunk_counts.filter("parts > 1"), "bucket"
        )
        .fillna(1, ["parts"])
        .withColumn("own", expr("int(pmod(xxhash64(node), parts))"))
        .withColumn("met", expr("explode_outer(sequence(0, parts - 1))"))
        .selectExpr(
            "xxhash64(bucket, least(own, met), greatest(own, met)) AS tile", *columns
        )
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by ``key`` so that no key spans two batches."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        keys = buffer[key].to_numpy()
        if last_key_start := len(keys) and int(np.searchsorted(keys, keys[-1])):
            yield buffer[:last_key_start]
            buffer = buffer[last_key_start:]
    if buffer:
        yield buffer


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union each ``left`` and ``right`` pair of rows and return every row's updated root."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _cluster_tiles(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Cluster the rows of each tile, comparing all pairs at increasing row offsets."""
    tiles, nodes, fingerprints = (
        batch[name].to_numpy() for name in ("tile", "node", "fingerprint")
    )
    fingerprints = fingerprints.view(np.uint64)
    tile_ends = np.searchsorted(tiles, tiles, "right")
    roots = np.arange(len(tiles))
    left = np.arange(len(tiles))
    offset = 1
    while len(left := left[left + offset < tile_ends[left]]):
        matches = left[
            np.bitwise_count(fingerprints[left] ^ fingerprints[left + offset])
            <= max_distance
        ]
        roots = union_components(roots, matches, matches + offset)
        offset += 1
    cluster_ids = np.zeros(len(nodes), np.int64)
    np.add.at(cluster_ids, roots, mix_bits(nodes.view(np.uint64)).view(np.int64))
    members = pa.record_batch(
        {"cluster": cluster_ids[roots], "node": nodes, "other": nodes[roots]}
    )
    return members.filter(np.bincount(roots)[roots] > 1)


def find_hamming_clusters(
    rows: DataFrame,
    buckets_expr: str,
    max_distance: int,
    rows_per_chunk: int = ROWS_PER_CHUNK,
) -> DataFrame:
    """Return the rows within Hamming distance ``max_distance`` of another row in a shared bucket.

    ``rows`` must have a unique ``node`` and a ``fingerprint``. ``buckets_expr`` is a SQL expression
    for the array of a row's buckets; null elements are skipped. Each connected component within a
    tile forms a ``cluster``, identified by a hash of its members. The ``other`` column holds the
    cluster's representative node.
    """

    def cluster_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _cluster_tiles(batch, max_distance)
            for batch in rebatch_by_key(batches, "tile")
        )

    tiles = (
        assign_tiles(rows, buckets_expr, rows_per_chunk)
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return tiles.mapInArrow(cluster_partition, "cluster long, node long, other long")
