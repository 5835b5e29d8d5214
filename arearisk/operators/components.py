"""Connected components of an edge list with integer node ids.

Alternates large-star and small-star steps (Kiveris et al., SoCC 2014), so the number of iterations
grows with the logarithm of a component's size rather than with its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from arearisk.operators.skew import BROADCAST_BYTES, LookupTable
from arearisk.runtime import (
    IterationCheckpoint,
    materialise_with_metrics,
    compute_num_tasks,
)

_EDGE_BYTES = 48
_EDGES_PER_TASK = (20_000, 2_000_000)


def _run_star_contraction(
    edges: DataFrame, num_edges: int, broadcast_bytes: int
) -> DataFrame:
    """Run one iteration over edges directed from a ``node`` to a smaller ``other``.

    The large-star step redirects each edge to the minimum neighbour of its destination. The
    small-star step then connects each node and all its smaller neighbours to their minimum.
    """
    num_tasks = compute_num_tasks(edges.sparkSession, num_edges, *_EDGES_PER_TASK)

    def with_min_neighbour(df: DataFrame, join_key: str) -> DataFrame:
        min_neighbours = df.groupBy(col("node").alias(join_key)).agg(
            F.min("other").alias("lowest")
        )
        lookup = LookupTable(
            min_neighbours.coalesce(num_tasks),
            [join_key],
            broadcast_bytes,
            num_edges * _EDGE_BYTES,
        )
        return lookup.onto(df, "left")

    large_star_df = with_min_neighbour(edges.coalesce(num_tasks), "other")
    small_star_df = with_min_neighbour(
        large_star_df.selectExpr("node", "coalesce(lowest, other) AS other"), "node"
    )
    contracted_df = small_star_df.selectExpr(
        "IF(other = lowest, node, other) AS node", "lowest AS other"
    )
    return contracted_df.distinct().coalesce(num_tasks)


def find_component_roots(
    links: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Return each connected ``node`` and its component's ``root``, given (node, other) edges.

    The root is the component's minimum node id. An iteration can only decrease endpoint ids or
    merge edges, so an unchanged edge count and endpoint sum mean that every component has
    converged to a star.
    """
    metric_exprs = {
        "edges": "count(*)",
        "ends": "sum(CAST(node AS decimal(28)) + other)",
    }
    oriented_df = links.filter("node <> other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    edges, metrics = materialise_with_metrics(oriented_df.distinct(), **metric_exprs)
    prev_metrics = None
    checkpoint = IterationCheckpoint(links.sparkSession)
    while metrics["edges"] and metrics != prev_metrics:
        prev_metrics = metrics
        contracted_df = _run_star_contraction(edges, metrics["edges"], broadcast_bytes)
        edges, metrics = materialise_with_metrics(
            contracted_df, checkpoint.replace, **metric_exprs
        )
    roots = edges.selectExpr("other AS node", "other AS root").distinct()
    return edges.selectExpr("node", "other AS root").union(roots)
