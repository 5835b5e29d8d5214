"""Tree node histograms, their aggregation across tasks, and the search for each node's best cut.

Histograms are stored sparsely as their non-empty cells. A cell is keyed by node ID, feature and
bin, and holds the total weight and the weighted target sum of its rows.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from arearisk.runtime import batch_by_size

_BIN_BITS, _FEATURE_BITS = 15, 7
_NODE_SHIFT = _BIN_BITS + _FEATURE_BITS
MOST_BINS = (1 << _BIN_BITS) - 1
MOST_FEATURES = 1 << _FEATURE_BITS

_MERGED_AT_ONCE, _BATCH_BYTES = 32 << 20, 1 << 20

CELL_DTYPE = np.dtype([("key", "i8"), ("weight", "i8"), ("total", "i8")])

# Bins up to and including the cut go left. A feature of -1 means no cut reduces the node's error.
CUT_DTYPE = np.dtype(
    [("node", "i8"), ("feature", "i1"), ("cut", "i2"), ("gain", "f8")]
    + [(name, "i8", (2,)) for name in ("weights", "totals")]
)

# Partial histograms. ``bundle`` is the partition key and is the same for all cells of a node.
HISTOGRAM_SCHEMA = StructType().add("bundle", "long").add("cells", "binary")


def mix_hash(values: np.ndarray, salt: int | np.ndarray = 0) -> np.ndarray:
    """Mix hashes or integers into uniform 64-bit values, using the SplitMix64 constants."""
    values = values.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(salt)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


def find_run_ends(values: np.ndarray) -> np.ndarray:
    """Return the index of the last element in each run of equal values."""
    return np.flatnonzero(np.append(values[1:] != values[:-1], len(values) > 0))


def encode_cell_keys(
    nodes: np.ndarray, features: np.ndarray, bins: np.ndarray
) -> np.ndarray:
    """Pack node, feature and bin into integer keys that sort in that order."""
    return nodes << _NODE_SHIFT | (features << _BIN_BITS | bins)


def decode_node_ids(keys: np.ndarray) -> np.ndarray:
    """Extract the node ID from each cell key."""
    return keys >> _NODE_SHIFT


def sum_cells_by_key(
    keys: np.ndarray, weights: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Sum weights and totals into one cell per distinct key. The keys must be sorted."""
    run_ends = find_run_ends(keys)
    sums = [
        np.diff(np.cumsum(values)[run_ends], prepend=0) for values in (weights, totals)
    ]
    return np.rec.fromarrays([keys[run_ends], *sums], CELL_DTYPE)


def pack_weighted_labels(labels: np.ndarray, weights: np.ndarray | int) -> np.ndarray:
    """Pack each row's weighted label and weight into a complex number, so one addition sums both.

    A node's sums are integers that are exactly representable as doubles.
    """
    packed = np.empty(len(labels), complex)
    packed.real, packed.imag = labels * weights, weights
    return packed


def build_histogram(
    bins: np.ndarray, weighted_labels: np.ndarray, num_bins: int
) -> np.ndarray:
    """Sum the packed weighted labels by feature and bin. ``bins`` has one row per feature."""
    histogram = np.zeros((len(bins), num_bins), complex)
    for feature_histogram, feature_bins in zip(histogram, bins, strict=True):
        np.add.at(feature_histogram, feature_bins.astype(np.intp), weighted_labels)
    return histogram


def extract_nonempty_cells(
    histogram: np.ndarray, features: np.ndarray, first_node: int = 0
) -> tuple:
    """Return sorted keys, weights and totals from a histogram of one or more consecutive nodes."""
    nonempty = np.flatnonzero(histogram.imag > 0)
    num_bins = histogram.shape[-1]
    nodes = first_node + np.arange(histogram.size // (len(features) * num_bins))
    key_offsets = encode_cell_keys(nodes[:, None], features, 0).ravel() - np.arange(
        0, histogram.size, num_bins
    )
    keys = key_offsets.take(nonempty // num_bins) + nonempty
    sums = histogram.take(nonempty)
    return keys, sums.imag.astype(np.int64), sums.real.astype(np.int64)


def find_best_cuts(
    keys: np.ndarray,
    weights: np.ndarray,
    totals: np.ndarray,
    lots: np.ndarray,
    penalty: float = 0,
) -> np.ndarray:
    """Return each node's best cut as ``CUT_DTYPE``. Keys must be sorted but may have duplicates.

    The gain is the reduction in squared error, with the L2 ``penalty`` added to each side's weight.
    A cut lies halfway between two non-empty bins. Ties are broken pseudorandomly using the node's
    seed in ``lots``, so that no feature is favoured.
    """
    run_ends = find_run_ends(keys)
    keys = keys[run_ends]
    feature_ends = find_run_ends(keys >> _BIN_BITS)
    bin_counts = np.diff(feature_ends, prepend=-1)

    def sum_left_right(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cumsums = np.cumsum(values)[run_ends]
        bounds = np.append(0, cumsums[feature_ends])
        return (
            cumsums - bounds[:-1].repeat(bin_counts),
            bounds[1:].repeat(bin_counts) - cumsums,
        )

    weights, totals = sum_left_right(weights), sum_left_right(totals)
    left, right = (weight + float(penalty) for weight in weights)
    right[feature_ends] = 1
    gains = np.square(totals[0] / left - totals[1] / right) * (
        left * right / (left + right)
    )
    gains[feature_ends] = 0

    node_ends = feature_ends[find_run_ends(decode_node_ids(keys[feature_ends]))]
    node_sizes = np.diff(node_ends, prepend=-1)
    node_starts = node_ends - node_sizes + 1
    tied = np.flatnonzero(
        gains == np.maximum.reduceat(gains, node_starts).repeat(node_sizes)
    )
    tiebreakers = mix_hash(
        keys[tied] & (1 << _NODE_SHIFT) - 1, lots[decode_node_ids(keys[tied])]
    ).view(np.int64)
    best = (
        np.minimum.reduceat(
            tiebreakers << 32 | tied, np.searchsorted(tied, node_starts)
        )
        & 0xFFFFFFFF
    )

    cuts = np.empty(len(best), CUT_DTYPE)
    left_keys = keys[best]
    right_keys = keys.take(best + 1, mode="clip")
    for side in (0, 1):
        cuts["weights"][:, side], cuts["totals"][:, side] = (
            weights[side][best],
            totals[side][best],
        )
    weight = weights[0][node_ends] + float(penalty)
    total = totals[0][node_ends].astype(float)
    gain = gains[best] - total * total * penalty / (weight * (weight + penalty))
    cuts["node"], cuts["gain"] = decode_node_ids(left_keys), np.maximum(gain, 0)
    cuts["feature"] = np.where(gain > 0, left_keys >> _BIN_BITS & MOST_FEATURES - 1, -1)
    cuts["cut"] = ((left_keys & MOST_BINS) + (right_keys & MOST_BINS)) // 2
    return cuts


def _reduce_histograms(
    parts: Iterable[tuple[int, bytes]], lots: np.ndarray, penalty: float
) -> bytes:
    """Find the best cuts from partial histograms sorted by bundle, in batches to limit memory."""
    cuts = []
    for _, group in groupby(parts, lambda part: part[0]):
        cells = np.empty(0, CELL_DTYPE)
        for batch in batch_by_size((packed for _, packed in group), _MERGED_AT_ONCE):
            cells = np.frombuffer(b"".join([cells.tobytes(), *batch]), CELL_DTYPE)
            order = np.argsort(cells["key"], kind="stable")
            cells = sum_cells_by_key(*(cells[name][order] for name in CELL_DTYPE.names))
        cuts.append(
            find_best_cuts(
                *(cells[name] for name in CELL_DTYPE.names), lots, penalty
            ).tobytes()
        )
    return b"".join(cuts)


def pack_by_group(
    group_keys: np.ndarray, values: np.ndarray, column_names: Sequence[str]
) -> pa.RecordBatch:
    """Return one row per run of equal group keys, with its values serialized as bytes."""
    run_ends = find_run_ends(group_keys)
    packed = [
        values[start:end].tobytes() for start, end in pairwise([0, *run_ends + 1])
    ]
    return pa.record_batch(
        [pa.array(group_keys[run_ends]), pa.array(packed, pa.binary())], column_names
    )


def to_record_batches(
    rows: Iterable[tuple[int, bytes]], schema: StructType
) -> Iterator[pa.RecordBatch]:
    """Convert ``(key, bytes)`` rows to Arrow record batches of bounded size."""
    for batch in batch_by_size(rows, _BATCH_BYTES, lambda row: len(row[1])):
        yield pa.record_batch(
            [*zip(*batch, strict=True)], schema=to_arrow_schema(schema)
        )


def pairs_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of two-column record batches as tuples."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def aggregate_best_cuts(
    histograms_df: DataFrame, lots: np.ndarray, penalty: float = 0, reducers: int = 0
) -> np.ndarray:
    """Aggregate the tasks' partial histograms and return each node's best cut as ``CUT_DTYPE``.

    The histograms are shuffled into ``reducers`` partitions, and only the cuts are collected. If
    they are known to be few and small, pass 0 to aggregate on the driver and save a stage.
    """
    reduce_to_cuts = partial(_reduce_histograms, lots=lots, penalty=penalty)
    if not reducers:
        return np.frombuffer(
            reduce_to_cuts(sorted(pairs_of(histograms_df.toArrow().to_batches()))),
            CUT_DTYPE,
        )

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"cuts": [reduce_to_cuts(pairs_of(batches))]})

    partitioned_df = histograms_df.repartition(reducers, "bundle").sortWithinPartitions(
        "bundle"
    )
    rows = partitioned_df.mapInArrow(reduce_partition, "cuts binary").collect()
    cuts = np.frombuffer(b"".join(row.cuts for row in rows), CUT_DTYPE)
    return cuts[np.argsort(cuts["node"])]
