"""Approximate aggregations using mergeable sketches, for when exact results are too expensive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from arearisk.functions.values import sql_doubles
from arearisk.operators.unit_index import UnitIndex
from arearisk.runtime import materialise_with_metrics


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float = 0.0005,
) -> DataFrame:
    """Return one row per column with its ``name``, non-null count (``present``) and ``quantiles``.

    Runs in a single pass. Each quantile's rank is off by at most ``rank_error`` times the count.
    """
    probabilities_sql = sql_doubles(probabilities)
    accuracy = round(1 / rank_error)
    sketches_sql = ", ".join(
        f"""struct('{column}' AS name, count({column}) AS present,
                   percentile_approx(double({column}), {probabilities_sql}, {accuracy}) AS quantiles)"""
        for column in columns
    )
    return df.selectExpr(f"array({sketches_sql}) AS sketches").selectExpr(
        "inline(sketches)"
    )


def estimate_distinct_reports(incidents: DataFrame, index: UnitIndex) -> DataFrame:
    """Return the exact ``crime_count`` and approximate ``distinct_reports`` per grid_id.

    Each HyperLogLog sketch uses at most 16 KB and has about 1% error. At the usual low
    cardinalities it is stored as a short list and is nearly exact.
    """
    sketches = {"reports": "hll_sketch_agg(crime_id, 14)"}
    return index.total(incidents, {"crime_count": "1"}, sketches=sketches).selectExpr(
        "grid_id", "crime_count", "hll_sketch_estimate(reports) AS distinct_reports"
    )


def find_hot_locations(incidents: DataFrame, share: float = 0.001) -> DataFrame:
    """Return coordinates with at least ``share`` of all incidents, with their counts and the total.

    A frequent-items sketch yields at most ``2 / share`` candidates, and a second pass counts only
    those. The long tail of rare locations is never shuffled.
    """
    # Adding zero normalises -0.0 to 0.0, so both map to the same location.
    locations_df = incidents.selectExpr("lat + 0D AS lat", "lon + 0D AS lon")
    locations_df = locations_df.selectExpr("*", "xxhash64(lat, lon) AS place")
    candidates = locations_df.freqItems(["place"], share / 2).first()[0]
    candidates_sql = (
        ", ".join(f"{location_hash}L" for location_hash in candidates) or "NULL"
    )
    counts_df, metrics = materialise_with_metrics(
        locations_df.groupBy(
            expr(f"IF(place IN ({candidates_sql}), struct(lat, lon), NULL) AS spot")
        ).count(),
        total="coalesce(sum(count), 0)",
    )
    # Allow for floating-point error so that a location exactly at the threshold is kept.
    hot_df = counts_df.filter(
        f"spot IS NOT NULL AND count >= {share * metrics['total'] * (1 - 1e-12)}"
    )
    return hot_df.selectExpr(
        "spot.*", "count AS estimated_count", f"{metrics['total']}L AS total"
    )
