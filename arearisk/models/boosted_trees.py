"""Fitted gradient-boosted trees: prediction and error metrics for each boosting round."""

import io
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from arearisk.models.binning import Coding, to_bin_matrix
from arearisk.models.design import FULL_DATA_SPLIT
from arearisk.sources import storage

_TREES_FILE = "trees.npz"
_TREES_AT_ONCE, _WORDS_AT_ONCE = 32, 1 << 15


def tree_dtype(depth: int, features: int) -> np.dtype:
    """Return the dtype of a full binary tree, with the root at 1 and n's children at 2n and 2n + 1.

    A node without a cut sends all rows left. ``value`` is indexed by leaf and ``gain`` by feature.
    """
    shape = (1 << depth,)
    node_fields = [
        ("feature", "i1", shape),
        ("cut", "i2", shape),
        ("value", "i8", shape),
    ]
    return np.dtype([*node_fields, ("gain", "f8", (features,))])


class LeafFinder:
    """Finds each row's leaf in several trees at once, for bin indices below ``num_bins``.

    Uses QuickScorer (Lucchese et al., SIGIR 2015) for a tree's top six levels, whose exit nodes are
    the bits of one 64-bit mask. A lookup table by feature and bin marks the exits to the left of
    any cut that the bin exceeds, and a row reaches the first exit that none of its bins marks.
    Only deeper levels are traversed node by node.
    """

    def __init__(self, trees: np.ndarray, num_bins: int):
        self._trees = trees
        num_leaves = trees["value"].shape[1]
        self._values = trees["value"].ravel()
        self._firsts = num_leaves * np.arange(len(trees))
        self._ends = num_exits = min(num_leaves, 64)
        self._deeper = (num_leaves // num_exits).bit_length() - 1
        spans = [(node, num_exits >> node.bit_length()) for node in range(1, num_exits)]
        left_masks = np.uint64(
            [(1 << span) - 1 << 2 * node * span - num_exits for node, span in spans]
        )
        features = trees["feature"][:, 1:num_exits]
        cuts = trees["cut"][:, 1:num_exits].clip(max=num_bins - 1)
        table = np.zeros((trees["gain"].shape[1], num_bins + 1, len(trees)), np.uint64)
        np.bitwise_or.at(
            table, (features, cuts + 1, np.arange(len(trees))[:, None]), left_masks
        )
        self._ruled_out = {
            i: np.bitwise_or.accumulate(table[i]) for i in np.unique(features)
        }

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row of ``bins`` and each tree."""
        masks = np.zeros((len(bins), len(self._trees)), np.uint64)
        for feature, table in self._ruled_out.items():
            masks |= table.take(bins[:, feature], axis=0)
        masks ^= masks + np.uint64(1)
        leaves = np.bitwise_count(masks) - 1
        for level in range(self._deeper):
            nodes = self._firsts + (self._ends << level) + leaves
            node_bins = np.take_along_axis(
                bins, self._trees["feature"].take(nodes), axis=1
            )
            leaves = 2 * leaves.astype(np.int64) + (
                node_bins > self._trees["cut"].take(nodes)
            )
        return leaves

    def values(self, leaves: np.ndarray) -> np.ndarray:
        """Return the quantized leaf values for the indices returned by ``leaves``."""
        return self._values.take(leaves + self._firsts)

    def in_turn(self, bins: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield row slices that fit in the CPU cache, each with its leaf indices."""
        step = _WORDS_AT_ONCE // (len(self._trees) + 1) + 1
        for start in range(0, len(bins), step):
            yield slice(start, start + step), self.leaves(bins[start : start + step])


def _iter_leaf_finders(trees: np.ndarray, bins: np.ndarray) -> Iterator[LeafFinder]:
    num_bins = int(bins.max(initial=0)) + 1
    for start in range(0, len(trees), _TREES_AT_ONCE):
        yield LeafFinder(trees[start : start + _TREES_AT_ONCE], num_bins)


def _iter_leaf_values(trees: np.ndarray, bins: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each tree's quantized predictions for the rows of ``bins``."""
    for finder in _iter_leaf_finders(trees, bins):
        yield from np.concatenate(
            [finder.values(leaves) for _, leaves in finder.in_turn(bins)]
        ).T


def sum_leaf_values(trees: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return the ensemble's quantized prediction for each row of ``bins``."""
    sums = np.zeros(len(bins), np.int64)
    for finder in _iter_leaf_finders(trees, bins):
        for row_slice, leaves in finder.in_turn(bins):
            sums[row_slice] += np.einsum("ij->i", finder.values(leaves))
    return sums


def write_trees(spark: SparkSession, folder: str, **arrays: np.ndarray | int) -> None:
    np.savez_compressed(buffer := io.BytesIO(), **arrays)
    storage.write_bytes(spark, f"{folder}/{_TREES_FILE}", buffer.getvalue())


def read_trees(spark: SparkSession, folder: str) -> dict[str, np.ndarray]:
    content = storage.read_bytes(spark, f"{folder}/{_TREES_FILE}")
    return dict(np.load(io.BytesIO(content))) if content else {}


@dataclass(frozen=True, eq=False)
class Boosters:
    """Fitted ``trees``, indexed by split and round. Their size is fixed by their count and depth.

    The first tree's leaf values include the mean target, which is the initial prediction.
    """

    coding: Coding
    trees: np.ndarray

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``predicted`` column to a DataFrame with ``split`` and prepared ``features``."""
        return self.predict_binned(self.coding.with_bins(df)).drop("bins")

    def predict_binned(self, df: DataFrame) -> DataFrame:
        """Like ``predict``, for a DataFrame that already has a ``bins`` column."""
        steps = [split_coding.step for split_coding in self.coding.splits.values()]
        boosters = list(zip(self.coding.splits, self.trees, steps, strict=True))
        num_features = self.coding.features

        @arrow_udf("double")
        def predicted(splits: pa.Array, bins: pa.Array) -> pa.Array:
            bins = to_bin_matrix(bins, num_features)
            predictions = np.zeros(len(splits))
            for split, trees, step in boosters:
                if (in_split := splits.to_numpy() == split).any():
                    predictions[in_split] = (
                        sum_leaf_values(trees, bins[in_split]) * step
                    )
            return pa.array(predictions)

        return df.withColumn("predicted", predicted("split", "bins"))

    def rounds(self, start: int, end: int | None = None) -> "Boosters":
        """Select a range of rounds from each split. Starting at 0, this equals a shorter fit."""
        return Boosters(self.coding, self.trees[:, start:end])

    def errors_by_round(self, df: DataFrame) -> DataFrame:
        """Return ``n_test``, ``rmse`` and ``mae`` for each ``split`` and number of ``trees``.

        The input needs ``split``, prepared ``features`` and the ``actual`` target. Rows are scanned
        once and never duplicated per tree: each task emits only two error sums per split and round.
        """
        return self.errors_of_binned(self.coding.with_bins(df))

    def errors_of_binned(self, df: DataFrame) -> DataFrame:
        """Like ``errors_by_round``, for a DataFrame that already has a ``bins`` column."""
        partial_sums_df = df.select("split", "bins", "actual").mapInArrow(
            self._error_sums, "split long, rows long, errors array<array<double>>"
        )
        return (
            partial_sums_df.selectExpr(
                "split", "rows", "posexplode(errors) AS (round, errors)"
            )
            .groupBy(expr("int(split) AS split"), expr("round + 1 AS trees"))
            .agg(
                expr("sum(rows) AS n_test"),
                expr("sqrt(sum(errors[0]) / sum(rows)) AS rmse"),
                expr("sum(errors[1]) / sum(rows) AS mae"),
            )
        )

    def _error_sums(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(self.trees), np.int64)
        sums = np.zeros((*self.trees.shape, 2))
        for batch in batches:
            for i, (split, coding) in enumerate(self.coding.splits.items()):
                if len(split_batch := batch.filter(batch["split"].to_numpy() == split)):
                    bins = to_bin_matrix(split_batch["bins"], self.coding.features)
                    predictions = 0
                    counts[i] += len(split_batch)
                    values_by_round = _iter_leaf_values(self.trees[i], bins)
                    for values, round_sums in zip(
                        values_by_round, sums[i], strict=True
                    ):
                        predictions = predictions + values
                        errors = np.abs(
                            split_batch["actual"].to_numpy() - predictions * coding.step
                        )
                        round_sums += np.square(errors).sum(), errors.sum()
        columns = {
            "split": list(self.coding.splits),
            "rows": counts,
            "errors": sums.tolist(),
        }
        yield pa.record_batch(columns).filter(counts > 0)

    def importances(self) -> list[float]:
        """Return each feature's share of the total gain in the full-data fit."""
        gains = self.on_all_rows()["gain"].sum(axis=0)
        return (gains / (gains.sum() or 1)).tolist()

    def save(self, spark: SparkSession, folder: str) -> dict:
        """Write the full-data fit to ``folder`` and return its coding as JSON metadata."""
        write_trees(spark, folder, trees=self.on_all_rows()[None])
        return {"coding": {FULL_DATA_SPLIT: self.coding.splits[FULL_DATA_SPLIT]}}

    @classmethod
    def load(cls, spark: SparkSession, folder: str, metadata: dict) -> "Boosters":
        """Load a model written by ``save``."""
        if not (arrays := read_trees(spark, folder)):
            raise FileNotFoundError(f"The model in {folder} lacks {_TREES_FILE}")
        return cls(Coding.from_json(metadata["coding"]), arrays["trees"])

    def on_all_rows(self) -> np.ndarray:
        """Return the trees of the full-data fit."""
        return self.trees[list(self.coding.splits).index(FULL_DATA_SPLIT)]
