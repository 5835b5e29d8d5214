"""Encode rows for tree training by binning the features and quantizing the target to an integer.

Integer sums do not depend on summation order, so a fitted tree is the same regardless of
partitioning, task retries, or the point at which an interrupted fit was resumed.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    expr,
    percentile_approx,
    size,
)

from arearisk.functions.values import prevent_recomputation, sql_doubles, sql_map
from arearisk.models.cuts import MOST_BINS, MOST_FEATURES, find_run_ends
from arearisk.runtime import run_concurrently, batch_by_size

# A split's absolute targets sum to at most 2**_TARGET_BITS quantization steps. This keeps weighted
# sums within the range of integers that a double represents exactly.
_TARGET_BITS = 48
_BLOCK_ROWS = 500_000

BLOCK_SCHEMA = "split long, rows binary"


class SplitEncoding(NamedTuple):
    """Lower bin edges per feature, and the target's quantization step, quantized mean and range."""

    starts: Sequence[Sequence[float]]
    step: float
    mean: int
    lowest: float
    highest: float

    def varying(self) -> list[int]:
        """Return the indices of features with more than one bin, or ``[0]`` if there are none."""
        return [i for i, edges in enumerate(self.starts) if len(edges) > 1] or [0]


def row_dtype(features: int) -> np.dtype:
    """Return the structured dtype of a row in a block."""
    return np.dtype([("label", "i8"), ("hash", "u8"), ("bins", "i2", (features,))])


def max_block_count(num_rows: int, num_splits: int, num_tasks: int) -> int:
    """Return an upper bound on the block count. Blocks end when full or at a split/task boundary."""
    return num_rows // _BLOCK_ROWS + num_splits + num_tasks - 1


def to_bin_matrix(bins: pa.Array, features: int) -> np.ndarray:
    """Convert a ``bins`` list array to a matrix with one row per non-null entry."""
    return bins.flatten().to_numpy().reshape(-1, features)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _blocks(
    batches: Iterator[pa.RecordBatch], features: int
) -> Iterator[pa.RecordBatch]:
    def iter_chunks() -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            rows = np.empty(len(batch), row_dtype(features))
            splits = batch["split"].to_numpy()
            rows["label"], rows["hash"] = (
                batch["label"].to_numpy(),
                batch["row_hash"].to_numpy(),
            )
            rows["bins"] = to_bin_matrix(batch["bins"], features)
            bounds = np.union1d(
                find_run_ends(splits) + 1, np.arange(0, len(rows), _BLOCK_ROWS // 10)
            )
            for start, end in pairwise(bounds):
                yield int(splits[start]), rows[start:end]

    for split, split_chunks in groupby(iter_chunks(), lambda chunk: chunk[0]):
        for block_chunks in batch_by_size(
            (rows for _, rows in split_chunks), _BLOCK_ROWS
        ):
            yield pa.record_batch(
                {"split": [split], "rows": [np.concatenate(block_chunks).tobytes()]}
            )


def _quantize_label_sql(steps: Mapping[int, float]) -> str:
    step_by_split = sql_map({split: sql_doubles(step) for split, step in steps.items()})
    return f"bigint(rint(label / {step_by_split}[split]))"


def _compute_target_encodings(training: DataFrame) -> dict[int, SplitEncoding]:
    """Compute each split's target quantization and statistics, leaving the bin edges empty."""
    by_split = training.groupBy("split")
    abs_sums = dict(by_split.agg(F.sum(F.abs("label"))).collect())
    if not abs_sums or not all(map(math.isfinite, abs_sums.values())):
        raise ValueError("Trees need training rows, and a finite target on each")
    steps = {
        split: 2.0 ** (math.frexp(abs_sum)[1] - _TARGET_BITS)
        for split, abs_sum in abs_sums.items()
    }
    mean = expr(f"sum({_quantize_label_sql(steps)}) DIV count(*)")
    rows = sorted(by_split.agg(mean, F.min("label"), F.max("label")).collect())
    return {split: SplitEncoding([], steps[split], *stats) for split, *stats in rows}


@dataclass(frozen=True)
class Coding:
    """Feature and target encodings for each split, fitted on that split's training rows."""

    splits: Mapping[int, SplitEncoding]

    @classmethod
    def fit(cls, training: DataFrame, bins: int) -> "Coding":
        """Fit approximate quantile bins. Only a fixed number of edges is collected to the driver."""
        if not 2 <= bins <= MOST_BINS:
            raise ValueError(f"Trees take between 2 and {MOST_BINS} bins")
        (num_features,) = training.select(size("features")).first() or [1]
        if num_features > MOST_FEATURES:
            raise ValueError(f"Trees take at most {MOST_FEATURES} features")
        probabilities = expr(sql_doubles([i / (bins - 1) for i in range(bins)]))
        feature_cols = {f"feature_{i}": col("features")[i] for i in range(num_features)}
        quantiles = (
            percentile_approx(name, probabilities, 16 * bins) for name in feature_cols
        )
        bin_edges = array(*map(array_distinct, quantiles)).alias("starts")
        edges_df = training.withColumns(feature_cols).groupBy("split").agg(bin_edges)
        actions = [edges_df.collect, partial(_compute_target_encodings, training)]
        edge_rows, encodings = run_concurrently(training.sparkSession, actions)
        for split, edges in edge_rows:
            encodings[split].starts.extend(edges)
        return cls(encodings)

    @classmethod
    def from_json(cls, data: Mapping) -> "Coding":
        """Restore an instance from the parsed JSON of its ``splits``."""
        return cls(
            {int(split): SplitEncoding(*values) for split, values in data.items()}
        )

    @property
    def features(self) -> int:
        """The number of features."""
        return len(next(iter(self.splits.values())).starts)

    def with_bins(self, df: DataFrame) -> DataFrame:
        """Add a ``bins`` column of binned ``features``. Rows from unknown splits are dropped."""
        edges_by_split = {
            split: [np.array(edges[1:], float) for edges in encoding.starts]
            for split, encoding in self.splits.items()
        }
        num_features = self.features

        @arrow_udf("array<short>")
        def bin_features(splits: pa.Array, features: pa.Array) -> pa.Array:
            values = (
                features.flatten()
                .fill_null(-math.inf)
                .to_numpy()
                .reshape(-1, num_features)
            )
            bins = np.empty(values.shape, np.int16)
            for split, edges_by_feature in edges_by_split.items():
                row_indices = np.flatnonzero(splits.to_numpy() == split)
                for i, edges in enumerate(edges_by_feature):
                    bins[row_indices, i] = edges.searchsorted(
                        values[row_indices, i], "right"
                    )
            return matrix_to_list_array(bins)

        filtered_df = df.filter(col("split").isin(*edges_by_split)).selectExpr(
            "split", "* EXCEPT (split)"
        )
        return filtered_df.withColumn(
            "bins", prevent_recomputation(bin_features("split", "features"))
        )

    def blocks(self, training: DataFrame, num_tasks: int) -> DataFrame:
        """Encode the training rows and pack them into blocks of one ``split`` each.

        Range partitioning co-locates rows with similar targets. These tend to reach the same tree
        nodes, which reduces the number of histograms per block.
        """
        label_sql = _quantize_label_sql(
            {split: encoding.step for split, encoding in self.splits.items()}
        )
        partitioned_df = training.repartitionByRange(
            num_tasks, "split", "label", "row_hash"
        )
        encoded_df = self.with_bins(partitioned_df).selectExpr(
            "split", "bins", f"{label_sql} AS label", "row_hash"
        )
        pack_blocks = partial(_blocks, features=self.features)
        return encoded_df.sortWithinPartitions("split").mapInArrow(
            pack_blocks, BLOCK_SCHEMA
        )
