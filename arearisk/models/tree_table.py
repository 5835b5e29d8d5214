"""A fitted random forest stored as a DataFrame.

A fully grown forest has hundreds of nodes per training row, so it is neither collected nor
broadcast. It is stored as size-bounded subtrees (``branches``), each with a bounding box in bin
space.

For scoring, nearby rows are partitioned into regions, and each region receives the subtrees whose
bounding boxes intersect its own. Each task streams these in size-bounded batches and keeps one
running sum per row, so rows are never replicated per tree.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, isnotnull
from pyspark.sql.types import ArrayType, DoubleType, ShortType, StructType

from arearisk.functions.values import sql_doubles, sql_map
from arearisk.models.binning import Coding, to_bin_matrix
from arearisk.models.cuts import MOST_BINS
from arearisk.models.design import FULL_DATA_SPLIT
from arearisk.operators.skew import LookupTable
from arearisk.runtime import (
    LARGE_ROW_PARQUET_OPTIONS,
    materialise,
    materialise_with_metrics,
    compute_num_tasks,
)

_ROWS_PER_REGION = (10_000, 500_000)
_SPACE_FILLING_CURVE_BITS = 24
_ROWS_PER_BATCH = 1 << 15

# Number of tree levels to traverse before removing rows that reached a leaf from the active set.
LEVELS_PER_PASS = 4

# For a leaf, ``feature`` is -1 and ``link`` holds its value. Otherwise ``link`` is the index of the
# left child, which takes bins <= ``cut``. The right child is stored immediately after it.
NODE_DTYPE = np.dtype([("feature", "i1"), ("cut", "<i2"), ("link", "<i8")])

SUBTREE_SCHEMA = (
    StructType()
    .add("split", "integer")
    .add("tree", "integer")
    .add("low", ArrayType(ShortType()))
    .add("high", ArrayType(ShortType()))
    .add("nodes", "binary")
    .add("gains", ArrayType(DoubleType()))
)
_SCORING_COLUMNS = ["tree", "low", "high", "nodes"]

# Takes a region's rows, their bin matrix and its subtrees, and returns new columns for those rows.
RegionFunction = Callable[[pa.RecordBatch, np.ndarray, Iterator[dict]], dict]


def write_subtrees(branches: DataFrame, folder: str) -> None:
    """Write a DataFrame with ``SUBTREE_SCHEMA`` to Parquet."""
    branches.write.options(**LARGE_ROW_PARQUET_OPTIONS).parquet(folder)


def build_routing_arrays(
    nodes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's feature, threshold and left child. Leaves always route to themselves."""
    feature = nodes["feature"].copy()
    leaves = np.flatnonzero(feature < 0)
    threshold = nodes["cut"].copy()
    left = nodes["link"].astype(np.intp)
    feature[leaves], threshold[leaves], left[leaves] = 0, MOST_BINS, leaves
    return feature, threshold, left


def predict_leaf_values(
    nodes: np.ndarray, bins: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Traverse a subtree and return the leaf value for each given row index of ``bins``."""
    if not len(rows):
        return np.empty(0, np.int64)
    (feature, threshold, left), flat_bins = build_routing_arrays(nodes), bins.ravel("F")
    column_offsets = feature.astype(np.intp) * len(bins)
    leaves = np.empty(len(rows), np.intp)
    for start in range(0, len(rows), _ROWS_PER_BATCH):
        row_idx = rows[start : start + _ROWS_PER_BATCH]
        node_idx = np.zeros(len(row_idx), np.intp)
        active = np.arange(start, start + len(row_idx))
        while len(active):
            for _ in range(LEVELS_PER_PASS):
                offsets = column_offsets.take(node_idx, mode="wrap")
                node_threshold = threshold.take(node_idx, mode="wrap")
                offsets += row_idx
                node_idx = left.take(node_idx, mode="wrap")
                node_idx += flat_bins.take(offsets, mode="wrap") > node_threshold
            if len(
                pending := np.flatnonzero(threshold.take(node_idx) < MOST_BINS)
            ) < len(node_idx):
                leaves[active] = node_idx
                node_idx = node_idx.take(pending)
                active = active.take(pending)
                row_idx = row_idx.take(pending)
    return nodes["link"][leaves]


def find_rows_in_bounds(subtree: dict, bins: np.ndarray) -> np.ndarray:
    """Return the indices of rows within a subtree's bounding box. Unbounded sides are skipped."""
    in_bounds = np.ones(len(bins), bool)
    for column, low, high in zip(bins.T, subtree["low"], subtree["high"], strict=True):
        if low > 0:
            in_bounds &= column >= low
        if high < MOST_BINS:
            in_bounds &= column <= high
    return np.flatnonzero(in_bounds)


def _average_leaf_values(
    _: pa.RecordBatch, bins: np.ndarray, branches: Iterator[dict]
) -> dict:
    sums, tree_counts = np.zeros((2, len(bins)), np.int64)
    for subtree in branches:
        row_idx = find_rows_in_bounds(subtree, bins)
        sums[row_idx] += predict_leaf_values(subtree["nodes"], bins, row_idx)
        tree_counts[row_idx] += 1
    return {"steps": sums / tree_counts}


def _region(
    batches: Iterator[pa.RecordBatch],
    columns: list[str],
    features: int,
    work: RegionFunction,
) -> Iterator[pa.RecordBatch]:
    """Apply ``work`` to one region's partition, in which data rows must precede subtrees."""
    row_batches, batches = [], iter(batches)
    for batch in batches:
        row_count = batch["nodes"].null_count
        row_batches.append(batch.select(columns)[:row_count])
        if row_count < len(batch):
            rows = pa.concat_batches(row_batches)
            subtrees = (
                subtree | {"nodes": np.frombuffer(subtree["nodes"], NODE_DTYPE)}
                for subtree_batch in chain([batch[row_count:]], batches)
                for subtree in subtree_batch.select(_SCORING_COLUMNS).to_pylist()
            )
            new_columns = work(
                rows, np.asfortranarray(to_bin_matrix(rows["bins"], features)), subtrees
            )
            yield pa.record_batch({name: rows[name] for name in columns} | new_columns)


@dataclass(frozen=True)
class TreeTable:
    """One fitted forest per split. A prediction is the mean of a row's leaf values.

    ``gains`` is each feature's squared error reduction in the forest of the lowest-numbered split.
    ``seed`` is the bootstrap sampling seed. It is not saved, so it is None for a loaded forest.
    """

    branches: DataFrame
    coding: Coding
    gains: Sequence[float]
    seed: int | None = None

    @classmethod
    def of(cls, branches: DataFrame, coding: Coding, seed: int) -> "TreeTable":
        """Build a forest from stored subtrees."""
        split = min(coding.splits)
        sum_exprs = [f"coalesce(sum(gains[{i}]), 0)" for i in range(coding.features)]
        gains = branches.filter(f"split = {split}").selectExpr(*sum_exprs).first()
        step = coding.splits[split].step
        return cls(branches, coding, [gain * step**2 for gain in gains], seed)

    def _curve(self) -> str:
        """Return SQL for a row's Z-order key, allocating bits by gain to mirror the tree splits.

        Bisecting a feature removes about three quarters of the error attributable to it.
        """
        bin_counts = [
            len(starts) for starts in self.coding.splits[min(self.coding.splits)].starts
        ]
        bits_used, bit_exprs = [0] * len(bin_counts), []
        for bit in reversed(range(_SPACE_FILLING_CURVE_BITS)):
            best = max(
                range(len(bin_counts)), key=lambda i: self.gains[i] / 4 ** bits_used[i]
            )
            bits_used[best] += 1
            bit_exprs.append(
                f"(bins[{best}] * {1 << bits_used[best]}L DIV {bin_counts[best]} % 2) * {1 << bit}"
            )
        return " + ".join(bit_exprs)

    def _branches_by_region(
        self,
        partitioned_df: DataFrame,
        num_regions: int,
        replacement_bins: Sequence[int] | None,
    ) -> DataFrame:
        """Replicate each subtree to every ``region`` that may have rows within its bounds."""
        feature_indices = range(self.coding.features)
        min_bins, max_bins = (
            expr(f"array({', '.join(f'{agg}(bins[{i}])' for i in feature_indices)})")
            for agg in ("min", "max")
        )
        bounds_df = partitioned_df.groupBy("split", "region").agg(
            min_bins.alias("least"), max_bins.alias("most")
        )
        lookup = LookupTable(
            bounds_df,
            ["split"],
            most_bytes=num_regions * (128 + 16 * len(feature_indices)),
        )
        conditions = [
            f"low[{i}] <= most[{i}] AND least[{i}] <= high[{i}]"
            for i in feature_indices
        ]
        for i, replacement in enumerate(replacement_bins or ()):
            conditions[i] = (
                f"({conditions[i]} OR {replacement} BETWEEN low[{i}] AND high[{i}])"
            )
        matched_df = lookup.onto(self.branches.filter("nodes IS NOT NULL")).filter(
            " AND ".join(conditions)
        )
        return matched_df.select("region", *_SCORING_COLUMNS)

    def visit(
        self,
        rows: DataFrame,
        work: RegionFunction,
        added_schema: str,
        replacement_bins: Sequence[int] | None = None,
        relative_cost: float = 1,
    ) -> DataFrame:
        """Deduplicate ``rows`` and apply ``work`` per region to add the ``added_schema`` columns.

        ``rows`` must have ``split`` and ``bins`` columns. With ``replacement_bins``, a region also
        receives the subtrees its rows would reach if any of their bins were replaced by these.
        ``relative_cost`` is the cost of processing a row as a multiple of the cost of scoring it.
        """
        distinct_df, metrics = materialise_with_metrics(
            rows.distinct(), rows="count(*)"
        )
        min_rows, max_rows = _ROWS_PER_REGION
        num_partitions = compute_num_tasks(
            rows.sparkSession, metrics["rows"], min_rows / relative_cost, max_rows
        )
        # Partition id and split are both non-decreasing in range order, so each pair's sum is unique.
        partitioned_df = materialise(
            distinct_df.repartitionByRange(
                num_partitions,
                "split",
                expr(self._curve()),
                *rows.drop("split").columns,
            ).selectExpr("spark_partition_id() + split AS region", "*")
        )
        num_regions = num_partitions + max(self.coding.splits)
        subtrees_df = self._branches_by_region(
            partitioned_df, num_regions, replacement_bins
        )
        # Give data rows empty bounds: passing a run of null arrays to Python takes quadratic time.
        empty_bounds = dict.fromkeys(("low", "high"), array().cast("array<short>"))
        return (
            partitioned_df.withColumns(empty_bounds)
            .unionByName(subtrees_df, allowMissingColumns=True)
            .repartitionById(num_regions, "region")
            .sortWithinPartitions(isnotnull("nodes"))
            .mapInArrow(
                partial(
                    _region,
                    columns=rows.columns,
                    features=self.coding.features,
                    work=work,
                ),
                ", ".join([*map(" ".join, rows.dtypes), added_schema]),
            )
        )

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``predicted`` to rows that have a ``split`` and preprocessed ``features``.

        Rows with identical bins are scored once. Leaf values are summed as integers, so
        predictions are bitwise reproducible regardless of which rows are scored together.
        """
        binned_df = self.coding.with_bins(rows)
        splits = self.coding.splits
        means_df = self.visit(
            binned_df.select("split", "bins"), _average_leaf_values, "steps double"
        )
        step, lower_bound, upper_bound = (
            f"{sql_map({split: sql_doubles(getattr(coding, name)) for split, coding in splits.items()})}[split]"
            for name in ("step", "lowest", "highest")
        )
        predictions_df = means_df.selectExpr(
            "split",
            "bins",
            f"least(greatest(steps * {step}, {lower_bound}), {upper_bound}) AS predicted",
        )
        scored_df = LookupTable(predictions_df, ["split", "bins"]).onto(
            binned_df, "left"
        )
        return scored_df.select(*rows.columns, "predicted")

    def importances(self) -> list[float]:
        """Return each feature's share of the squared error reduction in the full-data fit."""
        return [gain / (sum(self.gains) or 1) for gain in self.gains]

    def save(self, spark: SparkSession, folder: str) -> dict:
        """Write the full-data fit to ``folder`` and return its JSON-serialisable metadata."""
        write_subtrees(
            self.branches.filter(f"split = {FULL_DATA_SPLIT}"), f"{folder}/branches"
        )
        return {
            "gains": self.gains,
            "coding": {FULL_DATA_SPLIT: self.coding.splits[FULL_DATA_SPLIT]},
        }

    @classmethod
    def load(cls, spark: SparkSession, folder: str, saved: dict) -> "TreeTable":
        """Load a forest written by ``save``."""
        subtrees_df = spark.read.schema(SUBTREE_SCHEMA).parquet(f"{folder}/branches")
        return cls(subtrees_df, Coding.from_json(saved["coding"]), saved["gains"])
