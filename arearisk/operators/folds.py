"""Group units into spatial blocks and assign whole blocks to cross-validation folds.

Neighbouring units are spatially autocorrelated, so a model must be evaluated on unseen blocks.
"""

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr, lit

from arearisk.functions.mercator import WGS84, WEB_MERCATOR, reproject
from arearisk.functions.shapes import centroid
from arearisk.functions.values import sql_doubles, sql_map
from arearisk.operators.quantiles import column_quantiles
from arearisk.runtime import materialise_with_metrics

AXES = ("x", "y")
BINS_PER_AXIS = 5


def with_projected_centroid(units: DataFrame) -> DataFrame:
    """Add ``x`` and ``y``, the centroid of each shape after projection to Web Mercator."""
    return (
        units.withColumn("centre", reproject("shape", WGS84, WEB_MERCATOR))
        .withColumn("centre", centroid("centre"))
        .selectExpr("* EXCEPT (centre)", "centre.x", "centre.y")
    )


def _compute_bin_edges(
    centroids_df: DataFrame, bins: Mapping[str, int]
) -> dict[str, list[float]]:
    """Return the distinct equal-frequency bin edges per axis, rounded to the micrometre."""
    probs_by_axis = {
        axis: [Fraction(i, count) for i in range(count + 1)]
        for axis, count in bins.items()
    }
    all_probs = sorted(set().union(*probs_by_axis.values()))
    edges = {}
    for axis, quantiles in zip(
        AXES, column_quantiles(centroids_df, AXES, all_probs), strict=True
    ):
        values = (
            [quantiles[all_probs.index(prob)] for prob in probs_by_axis[axis]]
            if quantiles
            else []
        )
        edges[axis] = sorted({round(edge, 6) for edge in values})
    return edges


def _bin_index_sql(axis: str, edges: list[float]) -> str:
    indicator_terms = "".join(
        f" + int({axis} > {sql_doubles(edge)})" for edge in edges[1:]
    )
    return f"IF({axis} IS NULL, NULL, 0{indicator_terms})"


def assign_blocks(units: DataFrame, bins: int = BINS_PER_AXIS) -> DataFrame:
    """Add ``x_bin``, ``y_bin`` and their label ``spatial_group`` ('nan_nan' for a null centroid).

    ``units`` is the output of ``with_projected_centroid``. Centroids are rounded to the millimetre
    so that floating-point noise cannot split a column of a regular grid. A value equal to a bin
    edge falls in the lower bin.
    """
    if bins < 1:
        raise ValueError("There must be at least one bin per axis")
    centroids_df, distinct_counts = materialise_with_metrics(
        units.withColumns({axis: F.round(axis, 3) for axis in AXES}),
        **{axis: f"approx_count_distinct({axis}, 0.2)" for axis in AXES},
    )
    # Bins per axis are capped at the distinct count. The exact count is needed only near that cap.
    if min(distinct_counts.values()) < 10 * bins:
        distinct_counts = centroids_df.agg(
            *(count_distinct(axis).alias(axis) for axis in AXES)
        ).first()
    edges = _compute_bin_edges(
        centroids_df, {axis: max(min(bins, distinct_counts[axis]), 1) for axis in AXES}
    )
    bin_exprs = [f"{_bin_index_sql(axis, edges[axis])} AS {axis}_bin" for axis in AXES]
    return centroids_df.selectExpr("* EXCEPT (x, y)", *bin_exprs).selectExpr(
        "*", "coalesce(concat(x_bin, '_', y_bin), 'nan_nan') AS spatial_group"
    )


def assign_groups_to_folds(
    group_sizes: Mapping[str, int], num_folds: int
) -> dict[str, int]:
    """Map groups to 1-based folds, greedily adding the largest remaining to the smallest fold."""
    if num_folds < 2 or len(group_sizes) < 2:
        raise ValueError(
            "Cross-validation needs at least two folds and two spatial groups, "
            f"but has {num_folds} and {len(group_sizes)}"
        )
    fold_sizes = [0] * min(num_folds, len(group_sizes))
    fold_by_group = {}
    for group in sorted(
        group_sizes, key=lambda group: (group_sizes[group], group), reverse=True
    ):
        smallest_fold = fold_sizes.index(min(fold_sizes))
        fold_sizes[smallest_fold] += group_sizes[group]
        fold_by_group[group] = smallest_fold + 1
    return fold_by_group


def assign_folds(blocks_df: DataFrame, num_folds: int = 5) -> tuple[DataFrame, int]:
    """Return the ``assign_blocks`` output with ``group_size`` and ``fold``, and the fold count.

    Only block sizes are collected to the driver, and the bin count bounds the number of blocks.
    """
    group_sizes = dict(blocks_df.groupBy("spatial_group").count().collect())
    fold_by_group = assign_groups_to_folds(group_sizes, num_folds)
    assigned_df = blocks_df.selectExpr(
        "*",
        f"bigint({sql_map(group_sizes)}[spatial_group]) AS group_size",
        f"{sql_map(fold_by_group)}[spatial_group] AS fold",
    )
    return assigned_df, max(fold_by_group.values())


def compute_fold_border_contact(df: DataFrame, links: DataFrame) -> DataFrame:
    """Count the units in each fold that are adjacent to a unit in that fold's training set.

    The larger this share, the more spatial autocorrelation inflates the held-out scores.
    """
    neighbours_df = df.selectExpr("fid AS neighbour_fid", "fold AS neighbour_fold")
    cross_fold_links = (
        links.join(df, "fid")
        .join(neighbours_df, "neighbour_fid")
        .filter("fold <> neighbour_fold")
    )
    border_units_df = (
        cross_fold_links.select("fid").distinct().withColumn("exposed", lit(True))
    )
    return (
        df.join(border_units_df, "fid", "left")
        .groupBy("fold")
        .agg(expr("count(*) AS units"), expr("count(exposed) AS border_units"))
        .selectExpr("*", "border_units / units AS border_share")
    )
