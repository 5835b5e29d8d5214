"""The unit adjacency graph and the spatial statistics computed over it.

Links are (``fid``, ``neighbour_fid``) edges, stored in both directions. Every step is a join and
an aggregation, so a unit's neighbours are never collected into a list. Unit values are broadcast
if they fit within ``broadcast_bytes``. Otherwise the links of high-degree nodes, such as a district
bordering thousands of units, are salted. Their sums are partially aggregated before the shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, coalesce, col, expr

from arearisk.functions.values import sql_doubles
from arearisk.operators.components import find_component_roots
from arearisk.operators.skew import (
    BROADCAST_BYTES,
    LookupTable,
    SaltedDataFrame,
    join_in_blocks,
)
from arearisk.runtime import IterationCheckpoint, materialise, materialise_with_metrics

# Size of one unit id and one numeric value in a broadcast table.
_VALUE_BYTES = 48
_CHECKPOINT_INTERVAL = 4


def build_adjacency(units: DataFrame) -> DataFrame:
    """Link unit rows with different grid_ids that share a vertex, and count the shared vertices.

    Each row is joined to the other ids at its vertex before those ids are expanded to rows, so rows
    with the same id are never paired. The pairs at a skewed vertex are distributed across tasks.
    """
    vertices_df = materialise(
        units.selectExpr(
            "fid", "grid_id", "inline(flatten(flatten(shape.polygons)))"
        ).distinct()
    )
    vertex_ids_df = vertices_df.selectExpr("x", "y", "grid_id AS other_id").distinct()
    neighbours_df = vertices_df.selectExpr(
        "x", "y", "grid_id AS other_id", "fid AS neighbour_fid"
    )
    matched_df = join_in_blocks(
        vertices_df, vertex_ids_df, ["x", "y"], "other_id"
    ).filter("grid_id <> other_id")
    pairs_df = join_in_blocks(
        matched_df, neighbours_df, ["x", "y", "other_id"], "neighbour_fid"
    )
    return pairs_df.groupBy("fid", "neighbour_fid").agg(
        expr("int(count(*)) AS shared_vertices")
    )


def with_neighbour_means(
    df: DataFrame,
    links: DataFrame,
    mean_columns: Mapping[str, str],
    by: Sequence[str] = (),
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add the number of ``neighbours`` present in ``df`` and the means of their columns.

    ``mean_columns`` maps each output name to the column to average. If a unit has several rows,
    such as one per month, ``by`` lists the additional grouping keys.
    """
    neighbours_df = df.selectExpr(
        "fid AS neighbour_fid",
        *by,
        *(f"{column} AS {name}" for name, column in mean_columns.items()),
    )
    means_df = (
        LookupTable(neighbours_df, ["neighbour_fid"], broadcast_bytes)
        .onto(links.select("fid", "neighbour_fid"))
        .groupBy("fid", *by)
        .agg(
            expr("int(count(*)) AS neighbours"),
            *(avg(name).alias(name) for name in mean_columns),
        )
    )
    return df.join(means_df, ["fid", *by], "left").fillna(0, ["neighbours"])


def _join_endpoint_values(
    links: DataFrame, df: DataFrame, value_sql: str, broadcast_bytes: int
) -> DataFrame:
    """Return links with both endpoints in ``df``, with their values as ``own`` and ``other``."""
    lookup = LookupTable(
        df.selectExpr("fid AS end", f"{value_sql} AS value"), ["end"], broadcast_bytes
    )
    src_links, dst_links = (
        links.selectExpr("*", f"{endpoint} AS end")
        for endpoint in ("fid", "neighbour_fid")
    )
    src_joined_df = lookup.onto(src_links).selectExpr(
        "fid", "value AS own", "neighbour_fid AS end"
    )
    joined_df = lookup.onto(src_joined_df, weighed=dst_links)
    return joined_df.selectExpr("fid", "end AS neighbour_fid", "own", "value AS other")


def smooth_over_neighbours(
    df: DataFrame,
    links: DataFrame,
    column: str,
    steps: int = 10,
    own_share: float = 0.5,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add ``smoothed`` by iteratively blending each original value with its neighbours' mean.

    Each step uses the neighbours' results from the previous step. Isolated rows get a self-loop
    and so keep their value. The original values are denormalised onto the links, so a step is one
    join and one aggregation. Skewed keys are detected only once.
    """
    initial_df, metrics = materialise_with_metrics(
        df.selectExpr("fid", f"{column} AS own"), units="count(*)"
    )
    linked_df = _join_endpoint_values(links, initial_df, "own", broadcast_bytes).drop(
        "other"
    )
    isolated_df = initial_df.join(
        linked_df.select("fid").distinct(), "fid", "left_anti"
    )
    links = materialise(
        linked_df.unionByName(isolated_df.withColumn("neighbour_fid", col("fid")))
    )
    can_broadcast = metrics["units"] * _VALUE_BYTES <= broadcast_bytes
    salted_links = None if can_broadcast else SaltedDataFrame(links, ["neighbour_fid"])

    blend_sql = f"own + {sql_doubles(1 - own_share)} * avg(smoothed - own) AS smoothed"
    smoothed_df = initial_df.withColumnRenamed("own", "smoothed")
    checkpoint = IterationCheckpoint(df.sparkSession)
    for step in range(1, steps + 1):
        previous_df = smoothed_df.selectExpr("fid AS neighbour_fid", "smoothed")
        joined_df = (
            salted_links.join(previous_df)
            if salted_links
            else links.join(broadcast(previous_df), "neighbour_fid")
        )
        smoothed_df = joined_df.groupBy("fid", "own").agg(expr(blend_sql))
        if step % _CHECKPOINT_INTERVAL == 0:
            smoothed_df = checkpoint.replace(smoothed_df)
    return df.join(smoothed_df.select("fid", "smoothed"), "fid")


def morans_i(
    df: DataFrame,
    links: DataFrame,
    columns: Sequence[str],
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return one row per column with Moran's I over links within ``df``, or null if undefined."""
    moment_exprs = {
        name: f"array(avg({name}), IF(min({name}) = max({name}), 0, stddev_pop({name})))"
        for name in columns
    }
    df, metrics = materialise_with_metrics(
        df.select("fid", *columns), units="count(*)", **moment_exprs
    )
    z_scores = []
    for name in columns:
        mean, stddev = (sql_doubles(value or 0) for value in metrics[name])
        z_scores.append(f"try_divide({name} - {mean}, {stddev})")
    links = _join_endpoint_values(
        links, df, f"array({', '.join(z_scores)})", broadcast_bytes
    )
    stats_sql = ", ".join(
        f"""struct('{name}' AS variable, {metrics["units"]}L AS units, count(*) AS links,
                   avg(own[{i}] * other[{i}]) AS moran_i)"""
        for i, name in enumerate(columns)
    )
    return links.selectExpr(f"array({stats_sql}) AS figures").selectExpr(
        "inline(figures)"
    )


def connected_components(
    df: DataFrame, links: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Add ``cluster_id``, the minimum fid in each row's connected component within ``df``."""
    oriented_df = _join_endpoint_values(
        links.filter("fid > neighbour_fid"), df, "fid", broadcast_bytes
    )
    roots_df = find_component_roots(
        oriented_df.selectExpr("own AS node", "other"), broadcast_bytes
    )
    labelled_df = df.join(
        roots_df.selectExpr("node AS fid", "root AS cluster_id"), "fid", "left"
    )
    return labelled_df.withColumn("cluster_id", coalesce("cluster_id", "fid"))


def with_risk_clusters(df: DataFrame, links: DataFrame) -> DataFrame:
    """Add the id, size and mean predicted risk of each scored row's contiguous cluster."""
    members_df = connected_components(df, links)
    clusters_df = members_df.groupBy("cluster_id").agg(
        expr("count(*) AS cluster_units"), expr("avg(predicted_risk) AS cluster_risk")
    )
    return (
        LookupTable(clusters_df, ["cluster_id"])
        .onto(members_df)
        .select(*df.columns, *clusters_df.columns)
    )
