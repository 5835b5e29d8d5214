"""Random forest of fully grown trees on bootstrap samples, considering all features at each node.

The trees of all splits are trained together, one block of trees at a time. While a node has too
many samples for one task, its rows stay in their partitions and only histograms are shuffled. The
samples are then repartitioned once, by tree and node, and all deeper levels are grown without
another shuffle. Both phases select cuts with the same criterion and the same exact sums, so the
trees do not depend on the threshold between the phases.

Each completed block is checkpointed, and an interrupted fit resumes from the next one.
"""

import math
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import groupby, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from arearisk.models.binning import Coding, row_dtype
from arearisk.models.branches import child_seeds, grow_subtrees
from arearisk.models.cuts import (
    HISTOGRAM_SCHEMA,
    MOST_BINS,
    aggregate_best_cuts,
    build_histogram,
    mix_hash,
    extract_nonempty_cells,
    to_record_batches,
    pack_weighted_labels,
    pairs_of,
)
from arearisk.models.design import Design
from arearisk.models.progress import Progress
from arearisk.models.tree_table import (
    SUBTREE_SCHEMA,
    NODE_DTYPE,
    TreeTable,
    write_subtrees,
)
from arearisk.runtime import (
    IterationCheckpoint,
    round_up_to_full_waves,
    batch_by_size,
    create_literal_df,
    compute_num_tasks,
    with_sql_conf,
)

# Maximum number of samples in a subtree that is grown within a single task.
MAX_SUBTREE_SAMPLES = 200_000
# Smaller nodes are batched up to about this many samples, which fit in a core's cache.
_SAMPLES_PER_BUNDLE = 8_000
_SAMPLES_PER_TASK = (20_000, 20_000_000)
# These limit a block's shuffle size, its trunk size, and the work lost on interruption.
_BLOCK_TREES, _BLOCK_SAMPLES = 100, 4_000_000_000

# Packed samples and histograms can take megabytes per row, so keep Arrow batches small.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": 2 << 20}

_NODE_SAMPLES_SCHEMA = StructType().add("node", "integer").add("samples", "binary")

# Poisson bootstrap: the number of times a row is sampled follows Poisson(1).
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
_POISSON_THRESHOLDS = (_POISSON_CDF * 2.0**64).astype(np.uint64)


def _sample_dtype(features: int) -> np.dtype:
    return np.dtype([("label", "i8"), ("weight", "i1"), ("bins", "i2", (features,))])


def bootstrap_weights(hashes: np.ndarray, tree_seed: np.uint64) -> np.ndarray:
    """Return each row's bootstrap count for one tree. Hashing keeps retries deterministic."""
    draws = mix_hash(hashes, tree_seed)
    weights = np.zeros(len(hashes), np.int8)
    for threshold in _POISSON_THRESHOLDS[_POISSON_THRESHOLDS < draws.max(initial=0)]:
        weights += (draws > threshold).view(np.int8)
    return weights


def _roots(
    sizes: Mapping[int, int], trees: range, features: int, seed: int
) -> np.ndarray:
    """Create a trunk containing only the root nodes.

    The trunk is an array of the upper nodes of a block's trees, each with the bin range it covers
    per feature. An ``open`` node has yet to be cut. Only nodes too large for one task have their
    children in the trunk, so a level has at most two entries per task's worth of samples.
    """
    metadata_fields = [
        ("split", "i4"),
        ("tree", "i4"),
        ("level", "i4"),
        ("weight", "i8"),
        ("lot", "u8"),
    ]
    bound_fields = [(name, "i2", (features,)) for name in ("low", "high")]
    trunk = np.zeros(
        len(sizes) * len(trees),
        [*NODE_DTYPE.descr, *metadata_fields, *bound_fields, ("open", "?")],
    )
    trunk["split"], trunk["weight"] = (
        np.array([*sizes.items()]).repeat(len(trees), axis=0).T
    )
    trunk["tree"] = np.tile(trees, len(sizes))
    trunk["lot"] = mix_hash(trunk["tree"], seed)
    trunk["feature"], trunk["high"], trunk["open"] = -1, MOST_BINS, True
    return trunk


def _apply_cuts(trunk: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Return a new trunk with the cuts applied and the resulting child nodes appended."""
    parents = cuts["node"]
    left_indices = 2 * np.arange(len(cuts))
    children = trunk[parents].repeat(2)
    children["level"] += 1
    children["lot"], children["weight"] = (
        child_seeds(trunk["lot"][parents]),
        cuts["weights"].flat,
    )
    children["high"][left_indices, cuts["feature"]] = cuts["cut"]
    children["low"][left_indices + 1, cuts["feature"]] = cuts["cut"] + 1
    children["open"] = True
    extended = np.concatenate([trunk, children])
    extended["feature"][parents], extended["cut"][parents] = (
        cuts["feature"],
        cuts["cut"],
    )
    extended["link"][parents] = len(trunk) + left_indices
    return extended


def _route_samples(
    trunk: np.ndarray,
    node: int,
    row_indices: np.ndarray,
    bins: np.ndarray,
    path_mask: np.ndarray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (trunk leaf, row indices) for a node's rows, visiting only nodes in ``path_mask``."""
    feature, cut, left = (trunk[name][node] for name in NODE_DTYPE.names)
    if feature < 0:
        yield node, row_indices
        return
    goes_right = bins[feature].take(row_indices) > cut
    for child, row_mask in ((left, ~goes_right), (left + 1, goes_right)):
        if path_mask[child] and row_mask.any():
            yield from _route_samples(
                trunk, child, row_indices.compress(row_mask), bins, path_mask
            )


def _samples(
    batches: Iterator[pa.RecordBatch], trunk: np.ndarray, node_mask: np.ndarray
) -> Iterator:
    """Yield (node, labels, weights, bins) for each block of rows and each node in ``node_mask``."""
    path_mask = node_mask.copy()
    for level in reversed(range(trunk["level"].max())):
        parents = np.flatnonzero((trunk["level"] == level) & (trunk["feature"] >= 0))
        path_mask[parents] = (
            path_mask[trunk["link"][parents]] | path_mask[trunk["link"][parents] + 1]
        )
    for split, packed in pairs_of(batches):
        rows = np.frombuffer(packed, row_dtype(trunk["low"].shape[1]))
        labels, hashes, bins = (
            rows[name].T.copy() for name in ("label", "hash", "bins")
        )
        for root in np.flatnonzero(
            path_mask & (trunk["level"] == 0) & (trunk["split"] == split)
        ):
            weights = bootstrap_weights(hashes, trunk["lot"][root])
            for node, indices in _route_samples(
                trunk, root, np.flatnonzero(weights > 0), bins, path_mask
            ):
                if len(indices):
                    yield node, labels.take(indices), weights.take(indices), bins.take(
                        indices, axis=1
                    )


def _build_partial_histograms(
    batches: Iterator[pa.RecordBatch],
    trunk: np.ndarray,
    large: np.ndarray,
    features: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Build one partition's histograms for the large nodes, keyed by index among those nodes."""
    dense_ids = np.cumsum(large) - 1

    def build_row(
        node: int, labels: np.ndarray, weights: np.ndarray, bins: np.ndarray
    ) -> tuple:
        histogram = build_histogram(
            bins[features], pack_weighted_labels(labels, weights), int(bins.max()) + 1
        )
        cells = np.column_stack(
            extract_nonempty_cells(histogram, features, dense_ids[node])
        )
        return dense_ids[node], cells.tobytes()

    return to_record_batches(
        starmap(build_row, _samples(batches, trunk, large)), HISTOGRAM_SCHEMA
    )


def _pack_node_samples(
    batches: Iterator[pa.RecordBatch], trunk: np.ndarray
) -> Iterator[pa.RecordBatch]:
    def pack(
        node: int, labels: np.ndarray, weights: np.ndarray, bins: np.ndarray
    ) -> tuple:
        samples = np.empty(len(labels), _sample_dtype(len(bins)))
        samples["label"], samples["weight"] = labels, weights
        for i, feature_bins in enumerate(bins):
            samples["bins"][:, i] = feature_bins
        return node, samples.tobytes()

    return to_record_batches(
        starmap(pack, _samples(batches, trunk, trunk["open"])), _NODE_SAMPLES_SCHEMA
    )


def _branch(top: np.void, nodes: np.ndarray | None, gains: np.ndarray) -> tuple:
    """Build a ``SUBTREE_SCHEMA`` row. Without nodes, it only records the gain of a trunk cut."""
    metadata = [top[name].tolist() for name in ("split", "tree", "low", "high")]
    return (*metadata, None if nodes is None else nodes.tobytes(), gains.tolist())


def _leaves(cuts: np.ndarray) -> np.ndarray:
    """Build a leaf for each cut's node, predicting the mean target of its samples."""
    leaves = np.zeros(len(cuts), NODE_DTYPE)
    means = np.add(*cuts["totals"].T) / np.add(*cuts["weights"].T)
    leaves["feature"], leaves["link"] = -1, np.rint(means)
    return leaves


def _grow_block(
    rows: DataFrame,
    trunk: np.ndarray,
    features: np.ndarray,
    depth: int,
    branch_samples: int,
) -> DataFrame:
    """Grow a block of trees from the roots in ``trunk`` and return their subtrees."""
    spark = rows.sparkSession
    num_features = trunk["low"].shape[1]
    trunk_rows = []
    num_tasks = round_up_to_full_waves(
        spark, compute_num_tasks(spark, trunk["weight"].sum(), *_SAMPLES_PER_TASK)
    )
    while (large := trunk["open"] & (trunk["weight"] > branch_samples)).any():
        histogram_fn = partial(
            _build_partial_histograms, trunk=trunk, large=large, features=features
        )
        histograms_df = rows.mapInArrow(histogram_fn, HISTOGRAM_SCHEMA)
        cuts = aggregate_best_cuts(
            histograms_df, trunk["lot"][large], reducers=num_tasks
        )
        cuts["node"] = np.flatnonzero(large)[cuts["node"]]
        large_nodes = trunk[cuts["node"]]
        cut_mask = (cuts["feature"] >= 0) & (large_nodes["level"] < depth)
        gains = (
            np.eye(num_features)[cuts["feature"]] * (cuts["gain"] * cut_mask)[:, None]
        )
        leaves = [
            None if is_cut else leaf
            for is_cut, leaf in zip(cut_mask, _leaves(cuts), strict=True)
        ]
        trunk_rows += map(_branch, large_nodes, leaves, gains)
        trunk["open"] &= ~large
        trunk = _apply_cuts(trunk, cuts[cut_mask])

    arrow_schema = to_arrow_schema(SUBTREE_SCHEMA)

    def grow_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node_samples = (
            (
                node,
                np.frombuffer(
                    b"".join(packed for _, packed in group), _sample_dtype(num_features)
                ),
            )
            for node, group in groupby(pairs_of(batches), lambda pair: pair[0])
        )
        for node_batch in batch_by_size(
            node_samples, _SAMPLES_PER_BUNDLE, lambda pair: len(pair[1])
        ):
            nodes, samples = zip(*node_batch, strict=True)
            subtree_roots = trunk[list(nodes)]
            subtree_rows = map(
                _branch,
                subtree_roots,
                *grow_subtrees(subtree_roots, samples, features, depth),
            )
            yield pa.record_batch(
                [*zip(*subtree_rows, strict=True)], schema=arrow_schema
            )

    return (
        rows.mapInArrow(partial(_pack_node_samples, trunk=trunk), _NODE_SAMPLES_SCHEMA)
        .repartitionById(num_tasks, "node")
        .sortWithinPartitions("node")
        .mapInArrow(grow_partition, SUBTREE_SCHEMA)
        .union(create_literal_df(spark, trunk_rows, SUBTREE_SCHEMA.toDDL()))
    )


def fit_forest(
    design: Design,
    trees: int = 300,
    depth: int = 64,
    bins: int = 1024,
    seed: int = 42,
    branch_samples: int = MAX_SUBTREE_SAMPLES,
) -> TreeTable:
    """Train a random forest for each split of the design, using ``bins`` quantile bins per feature.

    ``branch_samples`` limits per-task memory and does not affect the resulting trees.
    """
    if trees < 1 or not 1 <= branch_samples <= MAX_SUBTREE_SAMPLES:
        raise ValueError(
            f"A forest needs a tree, and branches of 1 to {MAX_SUBTREE_SAMPLES} samples"
        )
    spark = design.rows.sparkSession
    training_df = design.training()
    progress = Progress.of(design, "forest", trees, depth, bins, seed)
    coding_json = progress.document(
        "coding", lambda: Coding.fit(training_df, bins).splits
    )
    coding = Coding.from_json(coding_json)
    features = np.unique(
        [i for split_coding in coding.splits.values() for i in split_coding.varying()]
    )
    sizes = {split: design.size(split) for split in coding.splits}
    block_size = min(
        trees, _BLOCK_TREES, math.ceil(_BLOCK_SAMPLES / sum(sizes.values()))
    )
    num_tasks = round_up_to_full_waves(
        spark,
        compute_num_tasks(spark, block_size * sum(sizes.values()), *_SAMPLES_PER_TASK),
    )

    def write_block(block: range, output_dir: str) -> None:
        binned_df = checkpoint.rows or checkpoint.replace(
            coding.blocks(training_df, num_tasks)
        )
        roots = _roots(sizes, block, coding.features, seed)
        binned_df = with_sql_conf(binned_df, _SMALL_ARROW_BATCH_CONF)
        write_subtrees(
            _grow_block(binned_df, roots, features, depth, branch_samples), output_dir
        )

    with IterationCheckpoint(spark) as checkpoint:
        blocks = [
            range(trees)[start : start + block_size]
            for start in range(0, trees, block_size)
        ]
        block_dirs = [
            progress.output(f"trees_{b.start}_{b.stop}", partial(write_block, b))
            for b in blocks
        ]
    return TreeTable.of(
        spark.read.schema(SUBTREE_SCHEMA).parquet(*block_dirs), coding, seed
    )
