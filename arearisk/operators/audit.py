"""Pre-training data quality checks: spatial join coverage and feature profiling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from arearisk.operators.cleaning import HAS_VALID_COORDINATES
from arearisk.operators.spatial_join import predicate_sql
from arearisk.operators.unit_index import UnitIndex
from arearisk.runtime import materialise, create_literal_df


def audit_join_coverage(
    points: DataFrame, index: UnitIndex, sources: Sequence[str]
) -> DataFrame:
    """Count the points per source that are invalid, matched, on a boundary or outside all units.

    ``points`` has ``source``, ``lat``, ``lon`` and ``dated``, which is false for unparseable dates.
    Duplicate points are aggregated first, so each location is tested once.
    """
    has_coordinates = f"coalesce({HAS_VALID_COORDINATES}, false)"
    locations_df = materialise(points.groupBy("source", "dated", "lat", "lon").count())
    matched_df = (
        index.shapes.join(locations_df.filter("dated"), "intersects")
        .groupBy("source", "lat", "lon", "count")
        .agg(expr(f"sum(IF({predicate_sql('within')}, copies, 0)) AS containing"))
    )
    outcomes = {
        "total": "placed IS NOT NULL",
        "no_position": "NOT placed",
        "bad_date": "placed AND NOT dated",
        "several_units": "containing > 1",
        "one_unit": "containing = 1",
        "on_boundary": "containing = 0",
    }
    sources_df = create_literal_df(
        points.sparkSession, [(name,) for name in sources], "source string"
    )
    return (
        locations_df.selectExpr(
            "source", "count", "dated", f"{has_coordinates} AS placed"
        )
        .unionByName(matched_df.drop("lat", "lon"), allowMissingColumns=True)
        .unionByName(sources_df, allowMissingColumns=True)
        .groupBy("source")
        .agg(
            *(
                expr(f"sum(IF({condition}, count, 0)) AS {name}")
                for name, condition in outcomes.items()
            )
        )
        .selectExpr("*", f"{' - '.join(outcomes)} AS outside")
    )


def profile_features(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Compute each feature's null count, range, mean and target correlation in a single pass."""

    def build_stats_sql(name: str) -> str:
        paired_target = f"IF({name} IS NULL, NULL, {target})"
        has_variance = (
            f"min({name}) < max({name}) AND min({paired_target}) < max({paired_target})"
        )
        stddev_product = f"stddev_pop({name}) * stddev_pop({paired_target})"
        return f"""struct(
            '{name}' AS feature, count({name}) AS present, count_if({name} IS NULL) AS missing,
            double(min({name})) AS min_value, double(max({name})) AS max_value,
            avg({name}) AS mean_value,
            IF({has_variance}, try_divide(covar_pop({name}, {target}), {stddev_product}), NULL)
                AS target_correlation)"""

    profiles_df = df.selectExpr(
        f"array({', '.join(map(build_stats_sql, features))}) AS profiles"
    )
    return profiles_df.selectExpr("inline(profiles)")
