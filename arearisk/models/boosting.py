"""Histogram-based training of gradient-boosted trees with squared error loss.

Training passes never shuffle the rows. Each pass is one Spark job, in which every task aggregates
its residuals by node, feature and bin, for all cross-validation splits at once.

A tree needs one pass per level, but consecutive trees are pipelined. By default a new tree starts
in every pass, so 400 trees of depth 6 take 405 passes rather than 2,400. The trade-off is that a
tree's upper cuts use stale residuals, which do not yet account for the few preceding trees. Its
last-level cuts and leaf values always use the exact residuals of all earlier trees.

After each block of passes the residuals are updated and the trees are checkpointed, so that an
interrupted fit can resume from there.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arearisk.models.binning import BLOCK_SCHEMA, Coding, max_block_count, row_dtype
from arearisk.models.boosted_trees import (
    Boosters,
    LeafFinder,
    sum_leaf_values,
    read_trees,
    tree_dtype,
    write_trees,
)
from arearisk.models.cuts import (
    CELL_DTYPE,
    HISTOGRAM_SCHEMA,
    MOST_BINS,
    aggregate_best_cuts,
    mix_hash,
    decode_node_ids,
    extract_nonempty_cells,
    pack_by_group,
)
from arearisk.models.design import Design
from arearisk.models.early_stopping import EarlyStopping
from arearisk.models.progress import Progress
from arearisk.runtime import (
    IterationCheckpoint,
    round_up_to_full_waves,
    compute_num_tasks,
)

_ROWS_PER_TASK = (10_000, 1_000_000)
_BLOCK_PASSES = 27
_MAX_DEPTH = 12
_HISTOGRAM_BATCH_SIZE = 16_384
# Trees share a joint histogram as long as their nodes have at most this many combinations.
_MAX_COMBINATIONS = 255
# Partial histograms are collected directly to the driver if their worst-case size is within this.
_COLLECTED_BYTES = 64 << 20


def _iter_residuals(
    batches: Iterator[pa.RecordBatch], finished: dict
) -> Iterator[tuple]:
    """Yield each block's split, rows, bins and residuals after the split's ``finished`` trees."""
    for batch in batches:
        for split, packed in zip(
            batch["split"].to_pylist(), batch["rows"], strict=True
        ):
            rows = np.frombuffer(
                packed.as_buffer(), row_dtype(finished[split]["gain"].shape[1])
            )
            bins = rows["bins"].T.copy().T
            yield split, rows, bins, rows["label"] - sum_leaf_values(
                finished[split], bins
            )


def _update_residuals(
    batches: Iterator[pa.RecordBatch], finished: dict
) -> Iterator[pa.RecordBatch]:
    for split, rows, _, residuals in _iter_residuals(batches, finished):
        rows = rows.view(np.uint8).copy().view(rows.dtype)
        rows["label"] = residuals
        yield pa.record_batch({"split": [split], "rows": [rows.tobytes()]})


def _group_trees(sizes: list[int]) -> list[list[int]]:
    """Group the indices of trees that can share a joint histogram, given their node counts."""
    groups = []
    for tree_idx in np.argsort(sizes).tolist():
        if (
            not groups
            or math.prod(sizes[i] for i in (*groups[-1], tree_idx)) > _MAX_COMBINATIONS
        ):
            groups.append([])
        groups[-1].append(tree_idx)
    return groups


def _counted(
    growing: list,
    share: float,
    bin_counts: np.ndarray,
    bins: np.ndarray,
    hashes: np.ndarray,
    residuals: np.ndarray,
) -> list[np.ndarray]:
    """Build each growing tree's histogram of its sampled rows by node, feature and bin.

    A row is added once per group of trees, to a joint histogram indexed by the nodes it reaches in
    them. Its residual and a count of one are bit-packed into one integer; if the sums could
    overflow, the rows are processed in halves. The results hold residual sums in the real part and
    row counts in the imaginary part.
    """
    count_bits = len(bins).bit_length()
    if int(np.abs(residuals).sum()) >> 62 - count_bits:
        halves = zip(
            *(np.array_split(arr, 2) for arr in (bins, hashes, residuals)), strict=True
        )
        return [
            *map(
                np.add,
                *(_counted(growing, share, bin_counts, *half) for half in halves),
            )
        ]
    trees, levels, seeds, features = zip(*growing, strict=True)
    depth = len(trees[0]["cut"]).bit_length() - 1
    finder = LeafFinder(np.array(list(trees)), bin_counts.max())
    seeds = np.array(seeds)
    sample_threshold = (math.ceil(share * 2.0**53) << 11) - 1
    # Index 0 is a dummy node that absorbs the rows left out of the tree's sample.
    sizes = [1 + (1 << level) for level in levels]
    groups = _group_trees(sizes)
    shapes = [[sizes[i] for i in group] for group in groups]
    joint_histograms = [
        {
            f: np.zeros((*shape, bin_counts[f]), np.int64)
            for i in group
            for f in features[i]
        }
        for group, shape in zip(groups, shapes, strict=True)
    ]
    for start in range(0, len(bins), _HISTOGRAM_BATCH_SIZE):
        batch = slice(start, start + _HISTOGRAM_BATCH_SIZE)
        columns, packed = (
            bins[batch].T.astype(np.intp, order="C"),
            residuals[batch] << count_bits | 1,
        )
        leaves = np.concatenate(
            [chunk for _, chunk in finder.in_turn(columns.T)]
        ).T.astype("i2", "C")
        batch_hashes = hashes[batch].copy()
        for group, by_feature in zip(groups, joint_histograms, strict=True):
            nodes = np.int16(0)
            for i in group:
                is_sampled = mix_hash(batch_hashes, seeds[i]) <= sample_threshold
                nodes = (
                    nodes * sizes[i]
                    + ((leaves[i] >> depth - levels[i]) + 1) * is_sampled
                )
            nodes = nodes.astype(np.intp)
            for feature, joint_histogram in by_feature.items():
                cell_indices = nodes * bin_counts[feature]
                cell_indices += columns[feature]
                np.add.at(joint_histogram.ravel(), cell_indices, packed)

    histograms = [
        np.zeros((size - 1, len(features[0]), bin_counts.max()), complex)
        for size in sizes
    ]
    for group, by_feature in zip(groups, joint_histograms, strict=True):
        for i in group:
            other_axes = tuple(axis for axis, other in enumerate(group) if other != i)
            for histogram, feature in zip(
                histograms[i].swapaxes(0, 1), features[i], strict=True
            ):
                sums = by_feature[feature].sum(axis=other_axes)[1:]
                out = histogram[:, : bin_counts[feature]]
                out.real, out.imag = sums >> count_bits, sums & (1 << count_bits) - 1
    return histograms


def _build_partial_histograms(
    batches: Iterator[pa.RecordBatch],
    finished: dict,
    growing: dict,
    share: float,
    by_node: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's partial histograms for the current level of each growing tree.

    No two trees of a split are on the same level, so the split and node index identify a node.
    Cells are grouped by split, or ``by_node`` to distribute them across many reducers.
    """
    for split, rows, bins, residuals in _iter_residuals(batches, finished):
        bin_counts = bins.max(axis=0).astype(int) + 1
        tree_cells = []
        histograms = _counted(
            growing[split], share, bin_counts, bins, rows["hash"], residuals
        )
        for histogram, (tree, level, _, features) in zip(
            histograms, growing[split], strict=True
        ):
            first_node = split * len(tree["cut"]) + (1 << level)
            tree_cells.append(
                np.column_stack(extract_nonempty_cells(histogram, features, first_node))
            )
        cells = np.concatenate(tree_cells).view(CELL_DTYPE).ravel()
        group_keys = (
            decode_node_ids(cells["key"]) if by_node else np.full(len(cells), split)
        )
        yield pack_by_group(group_keys, cells, ["bundle", "cells"])


@dataclass(frozen=True)
class Boosting:
    """Gradient boosting hyperparameters.

    Each tree samples ``row_share`` of the rows and ``feature_share`` of the non-constant features,
    rounded down. ``leaf_penalty`` is the L2 regularization term, added to a leaf's row count when
    averaging its residuals. Each tree starts ``stagger`` passes after the previous one; setting it
    to ``depth`` disables pipelining.
    """

    trees: int = 400
    depth: int = 6
    learning_rate: float = 0.05
    row_share: float = 0.9
    feature_share: float = 0.9
    leaf_penalty: float = 1.0
    bins: int = 256
    seed: int = 42
    stagger: int = 1

    def __post_init__(self):
        if self.trees < 1 or not 1 <= self.stagger <= self.depth <= _MAX_DEPTH:
            raise ValueError(
                f"Boosting needs a tree, and 1 <= stagger <= depth <= {_MAX_DEPTH}"
            )

    @property
    def passes(self) -> int:
        """Total number of passes in the fit, regardless of the number of splits."""
        return (self.trees - 1) * self.stagger + self.depth

    def features_drawn(self, num_varying: int) -> int:
        """Return the number of non-constant features sampled for each tree."""
        return max(1, int(self.feature_share * num_varying))

    def finished(self, passes: int) -> int:
        """Return the number of completed trees after the given number of passes."""
        return max(0, (passes - self.depth) // self.stagger + 1)

    def levels(self, passes: int) -> dict[int, int]:
        """Map each level to the tree that grows it in the next pass, given ``passes`` completed."""
        growing = range(
            self.finished(passes), min(self.trees, passes // self.stagger + 1)
        )
        return {passes - tree * self.stagger: tree for tree in reversed(growing)}


class _BoostingState:
    """Mutable training state holding the trees of all splits."""

    def __init__(
        self, settings: Boosting, coding: Coding, checkpoint: dict[str, np.ndarray]
    ):
        self._settings = settings
        self._splits = list(coding.splits)
        self._varying = [
            np.array(split_coding.varying()) for split_coding in coding.splits.values()
        ]
        self._lots = mix_hash(np.arange(settings.trees), settings.seed)
        self.passes = int(checkpoint.get("passes", 0))
        self.trees = checkpoint.get("trees")
        if self.trees is None:
            shape = (len(self._splits), 1 + settings.trees)
            self.trees = np.zeros(shape, tree_dtype(settings.depth, coding.features))
            self.trees["cut"] = MOST_BINS
            # Round 0 is not a real tree: it holds the initial prediction for the first residuals.
            self.trees["value"][:, 0, 0] = [
                split_coding.mean for split_coding in coding.splits.values()
            ]

    def finished(self, since_pass: int | None = None) -> dict[int, np.ndarray]:
        """Return each split's completed rounds, optionally only those after ``since_pass``."""
        start = 0 if since_pass is None else 1 + self._settings.finished(since_pass)
        completed = self.trees[:, start : 1 + self._settings.finished(self.passes)]
        return dict(zip(self._splits, completed, strict=True))

    def grow(self, rows: DataFrame, since_pass: int, reducers: int) -> None:
        """Run the next pass over ``rows``, whose residuals were last updated at ``since_pass``."""
        settings = self._settings
        tree_by_level = self._settings.levels(self.passes)
        growing = {
            split: [
                (trees[1 + i], level, self._lots[i], self._drawn(varying, i))
                for level, i in tree_by_level.items()
            ]
            for split, trees, varying in zip(
                self._splits, self.trees, self._varying, strict=True
            )
        }
        build_histograms = partial(
            _build_partial_histograms,
            finished=self.finished(since_pass),
            growing=growing,
            share=settings.row_share,
            by_node=reducers > 0,
        )
        nodes = np.arange(1 << settings.depth)
        seeds = np.tile(
            mix_hash(nodes, settings.seed + self.passes), max(self._splits) + 1
        )
        histograms_df = rows.mapInArrow(build_histograms, HISTOGRAM_SCHEMA)
        self._record(
            aggregate_best_cuts(histograms_df, seeds, settings.leaf_penalty, reducers),
            tree_by_level,
        )
        self.passes += 1

    def boosters(self) -> np.ndarray:
        """Return the completed trees, adding the initial prediction to the first tree's leaves."""
        trees = self.trees[:, 1 : 1 + self._settings.finished(self.passes)].copy()
        trees["value"][:, :1] += self.trees["value"][:, :1, :1]
        return trees

    def _drawn(self, features: np.ndarray, tree_idx: int) -> np.ndarray:
        sample_size = self._settings.features_drawn(len(features))
        return np.sort(
            features[np.argsort(mix_hash(features, self._lots[tree_idx]))[:sample_size]]
        )

    def _record(self, cuts: np.ndarray, tree_by_level: dict[int, int]) -> None:
        settings, trees = self._settings, self.trees
        splits, nodes = np.divmod(cuts["node"], 1 << settings.depth)
        splits = np.searchsorted(self._splits, splits)
        levels = np.frexp(nodes)[1] - 1
        rounds = np.array(
            [1 + tree_by_level.get(level, 0) for level in range(settings.depth)]
        )[levels]
        has_cut = cuts["feature"] >= 0
        trees["feature"][splits, rounds, nodes] = np.where(has_cut, cuts["feature"], 0)
        trees["cut"][splits, rounds, nodes] = np.where(has_cut, cuts["cut"], MOST_BINS)
        np.add.at(trees["gain"], (splits, rounds, cuts["feature"]), cuts["gain"])

        totals, weights = (
            np.where(
                has_cut[:, None], cuts[name], cuts[name].sum(axis=1, keepdims=True)
            )
            for name in ("totals", "weights")
        )
        values = np.rint(
            settings.learning_rate * totals / (weights + settings.leaf_penalty)
        )
        is_last_level = levels == settings.depth - 1
        leaves = 2 * nodes[is_last_level, None] + [0, 1] - (1 << settings.depth)
        trees["value"][
            splits[is_last_level, None], rounds[is_last_level, None], leaves
        ] = values[is_last_level]


def _num_reducers(settings: Boosting, coding: Coding, rows: int, tasks: int) -> int:
    """Return the number of reduce tasks per pass, or 0 if the histograms are safe to collect."""
    bin_counts = (
        [len(split.starts[i]) for i in split.varying()]
        for split in coding.splits.values()
    )
    max_cells = max(
        sum(sorted(counts)[-settings.features_drawn(len(counts)) :])
        for counts in bin_counts
    )
    block_bytes = (max_cells << settings.depth) * CELL_DTYPE.itemsize
    num_splits = len(coding.splits)
    fits_on_driver = (
        max_block_count(rows, num_splits, tasks) * block_bytes <= _COLLECTED_BYTES
    )
    return 0 if fits_on_driver else min(tasks, num_splits << settings.depth)


def fit_boosted_trees(
    design: Design, patience: int | None = None, **options: float
) -> Boosters:
    """Fit boosted trees for every split of the design. ``options`` are the fields of ``Boosting``.

    If ``patience`` is set, training stops early once that many consecutive trees fail to reduce the
    mean validation error across folds, and every split keeps only the trees before them.
    """
    spark = design.rows.sparkSession
    training_df = design.training()
    settings = Boosting(**options)
    progress = Progress.of(design, "boosting", vars(settings))
    coding_json = progress.document(
        "coding", lambda: Coding.fit(training_df, settings.bins).splits
    )
    coding = Coding.from_json(coding_json)
    state = _BoostingState(settings, coding, read_trees(spark, progress.folder))

    num_rows = sum(map(design.size, coding.splits))
    num_tasks = round_up_to_full_waves(
        spark, compute_num_tasks(spark, num_rows, *_ROWS_PER_TASK)
    )
    num_reducers = _num_reducers(settings, coding, num_rows, num_tasks)
    with IterationCheckpoint(
        spark, cached=True
    ) as train_checkpoint, IterationCheckpoint(spark) as val_checkpoint:
        early_stopping = (
            None
            if patience is None
            else EarlyStopping(design, patience, val_checkpoint)
        )
        since_pass, model = None, Boosters(coding, state.boosters())
        while (
            not (early_stopping and early_stopping.is_due(model))
            and state.passes < settings.passes
        ):
            blocks_df = train_checkpoint.rows or coding.blocks(training_df, num_tasks)
            update = partial(_update_residuals, finished=state.finished(since_pass))
            blocks_df, since_pass = (
                train_checkpoint.replace(blocks_df.mapInArrow(update, BLOCK_SCHEMA)),
                state.passes,
            )
            for _ in range(min(_BLOCK_PASSES, settings.passes - since_pass)):
                state.grow(blocks_df, since_pass, num_reducers)
            write_trees(spark, progress.folder, trees=state.trees, passes=state.passes)
            model = Boosters(coding, state.boosters())
    return model.rounds(0, early_stopping.trees) if early_stopping else model
