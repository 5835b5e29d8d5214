"""Filter scored units, compute the high-risk threshold and summarise the flags."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from arearisk.functions.shapes import centroid
from arearisk.functions.values import sql_doubles
from arearisk.operators.quantiles import column_quantiles

# By default, flag the top 20% of the selected units by risk.
HIGH_RISK_QUANTILE = 0.8


def _min_population_sql(min_population: float) -> str:
    return f"coalesce(population, 0) >= {sql_doubles(min_population)}"


def _threshold_sql(threshold: float | None) -> str:
    return "double(NULL)" if threshold is None else sql_doubles(threshold)


def filter_by_min_population(units: DataFrame, min_population: float = 0) -> DataFrame:
    """Return units with at least ``min_population`` residents. A null population counts as 0."""
    return units.filter(_min_population_sql(min_population))


def compute_default_thresholds(
    df: DataFrame, columns: Sequence[str]
) -> list[float | None]:
    """Return each column's exact high-risk quantile (None if empty). Materialise ``df`` first."""
    quantiles = column_quantiles(df, columns, [HIGH_RISK_QUANTILE])
    return [values[0] if values else None for values in quantiles]


def flag_high_risk(column: str, threshold: float | None) -> Column:
    """Return 1 for values at or above the threshold, otherwise 0. All ties are flagged."""
    return expr(f"int({column} >= {_threshold_sql(threshold)})")


def sweep_min_population(scored_df: DataFrame, minimums: Sequence[int]) -> DataFrame:
    """Compute the unit count, threshold and high-risk count for each minimum population."""
    risk_exprs = [
        f"IF({_min_population_sql(minimum)}, predicted_risk, NULL)"
        for minimum in minimums
    ]
    thresholds = map(_threshold_sql, compute_default_thresholds(scored_df, risk_exprs))
    metrics_sql = ", ".join(
        f"""struct({minimum} AS min_population, count({risk}) AS selected_units,
                   {threshold} AS threshold, count_if({risk} >= {threshold}) AS high_risk_units)"""
        for minimum, risk, threshold in zip(
            minimums, risk_exprs, thresholds, strict=True
        )
    )
    return scored_df.selectExpr(f"array({metrics_sql}) AS figures").selectExpr(
        "inline(figures)"
    )


def compute_confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Count units and incidents for each combination of predicted and actual high-risk flags."""
    predicted_threshold, actual_threshold = compute_default_thresholds(
        predictions, ["predicted", "actual"]
    )
    cell = flag_high_risk("predicted", predicted_threshold) * 2 + flag_high_risk(
        "actual", actual_threshold
    )
    cells_sql = ", ".join(
        f"""struct({i // 2} AS predicted_high, {i % 2} AS actual_high,
                   count_if(cell = {i}) AS units,
                   coalesce(sum(IF(cell = {i}, crime_count, 0)), 0) AS incidents)"""
        for i in range(4)
    )
    totals_df = predictions.withColumn("cell", cell).selectExpr(
        f"array({cells_sql}) AS cells"
    )
    return totals_df.selectExpr("inline(cells)")


def compute_calibration(predictions: DataFrame, bands: int = 10) -> DataFrame:
    """Bin ``predicted`` into quantile bands, highest risk first, with each band's mean ``actual``.

    The incident and resident shares are cumulative, up to and including the current band.
    Equal predictions fall in the same band, so heavy ties can leave a band with no output row.
    """
    (cutoffs,) = column_quantiles(
        predictions, ["predicted"], [i / bands for i in range(1, bands)]
    )
    band_sql = "1" + "".join(
        f" + int(predicted <= {sql_doubles(cutoff)})" for cutoff in cutoffs or []
    )
    band_stats_df = predictions.groupBy(expr(f"{band_sql} AS band")).agg(
        expr("count(*) AS units"),
        expr("avg(predicted) AS mean_predicted"),
        expr("avg(actual) AS mean_actual"),
        expr("sum(crime_count) AS incident"),
        expr("sum(population) AS resident"),
    )
    share_exprs = [
        f"try_divide(sum({name}) OVER (ORDER BY band), sum({name}) OVER ()) AS {name}_share"
        for name in ("incident", "resident")
    ]
    return band_stats_df.selectExpr("* EXCEPT (incident, resident)", *share_exprs)


def compute_mean_centre(units: DataFrame) -> DataFrame:
    """Return one row with the count of non-null centroids and their unweighted mean in degrees."""
    return units.select(centroid("shape").alias("centre")).selectExpr(
        "count(centre) AS units",
        "avg(centre.x) AS centre_lon",
        "avg(centre.y) AS centre_lat",
    )
