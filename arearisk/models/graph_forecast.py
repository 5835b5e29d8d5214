"""Forecast each unit's monthly incidents with a graph-convolutional model.

The model follows SIGN (Frasca et al., 2020): signals are propagated over the neighbour graph
before training, with one join per hop, and a Poisson readout learns the weight of each hop.
Training therefore needs no neighbourhood sampling and scales like any regression.

The readout predicts a month relative to a baseline: the unit's historical monthly mean times an
area-wide seasonal factor. There is one example per unit for each month with incidents.

The monthly signals are linear in the counts, so only the counts are propagated along the edges,
with years of them packed into one row. Examples are exploded from those rows on read and are never
shuffled.
"""

from datetime import date
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from arearisk.functions.values import prevent_recomputation, sql_doubles, sql_map
from arearisk.models.design import Design
from arearisk.models.regression import fit_poisson
from arearisk.operators.graph import with_neighbour_means
from arearisk.operators.skew import LookupTable
from arearisk.runtime import materialise, ensure_min_partitions
from arearisk.schema import LAYER_COUNTS

_FORECAST_FOLD, _TRAINING_FOLD = 1, 2
_NUM_HOPS = 2
_L2_PENALTY = 1e-3
_SIGNAL_COLUMNS = ("previous", "usual", *LAYER_COUNTS)
_NODE_ATTRIBUTE_COLUMNS = ("fid", "grid_id", "population", "median_income", "first")
_SPAN_MONTHS = 32


def compute_seasonal_factors(totals: list[int]) -> list[float]:
    """Return each month's total relative to the mean of the preceding months with incidents.

    ``totals`` ends with the held-out month, and the result also covers the month after it. Training
    months use their observed totals. The last two are estimated from the previous month, scaled by
    the month-over-month ratio a year earlier if both of those months had incidents. The factor
    defaults to 1 when there is not enough history.
    """
    factors = []
    history = zip(
        _count_prior_active_months(totals), accumulate(totals, initial=0), strict=True
    )
    for month, (active_months, prior_incidents) in enumerate(history):
        is_training_month = month < len(totals) - 1
        if not active_months or not (is_training_month or totals[month - 1]):
            factors.append(1.0)
            continue
        last_year = totals[month - 13 : month - 11] if month > 12 else [0]
        seasonal_ratio = last_year[1] / last_year[0] if all(last_year) else 1
        expected = (
            totals[month] if is_training_month else totals[month - 1] * seasonal_ratio
        )
        factors.append(expected * active_months / prior_incidents)
    return factors


def _count_prior_active_months(totals: list[int]) -> list[int]:
    return list(accumulate(map(bool, totals), initial=0))


def _series(
    features: DataFrame, counts: DataFrame, months: list[int], span: int
) -> DataFrame:
    """Build one row per unit and ``span``-month chunk of ``months[1:]``, with ``hop0_`` signals.

    ``first`` is the chunk's offset in months. For each month, ``incidents`` holds its count and
    ``added`` that of the preceding entry in ``months``; ``earlier`` sums ``added`` over all
    previous chunks.
    """
    by_month = expr("map_from_entries(collect_list((month, incidents))) AS by_month")
    series_sql = f"transform(array({', '.join(map(str, months))}), m -> coalesce(by_month[m], 0L))"
    return (
        LookupTable(counts.groupBy("grid_id").agg(by_month), ["grid_id"])
        .onto(features.drop("shape"), "left")
        .withColumn("series", prevent_recomputation(expr(series_sql)))
        .selectExpr("*", f"explode(sequence(0, {len(months) - 2}, {span})) AS first")
        .selectExpr(
            *_NODE_ATTRIBUTE_COLUMNS,
            f"slice(series, first + 2, {span}) AS incidents",
            "aggregate(slice(series, 1, first), 0L, (total, n) -> total + n) AS hop0_earlier",
            *(f"get(series, first + {i}) AS hop0_added{i}" for i in range(span)),
            *(f"{name} AS hop0_{name}" for name in LAYER_COUNTS),
        )
    )


def _propagate_signals(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each signal's neighbour mean for every hop. Isolated units keep their own values."""
    signals = [
        name.removeprefix("hop0_") for name in nodes.columns if name.startswith("hop0_")
    ]
    for hop in range(1, _NUM_HOPS + 1):
        mean_cols = {f"hop{hop}_{name}": f"hop{hop - 1}_{name}" for name in signals}
        fill_exprs = [
            f"coalesce({out_col}, {in_col}) AS {out_col}"
            for out_col, in_col in mean_cols.items()
        ]
        with_means_df = with_neighbour_means(
            materialise(nodes), edges, mean_cols, by=["first"]
        )
        nodes = with_means_df.selectExpr(*nodes.columns, *fill_exprs)
    return nodes


def _build_unit_month_features(
    features: DataFrame, counts: DataFrame, edges: DataFrame, totals: list[int]
) -> DataFrame:
    """Build one row per unit and ``month`` with its ``incidents`` and each hop's lagged signals.

    ``usual`` is the historical mean over the months in which the area had any incidents, with
    add-one smoothing to keep it positive. A training month is skipped if it has no incidents, as it
    says nothing about their spatial distribution, or if the preceding year has none, as there is no
    history to predict it from.
    """
    active_counts = _count_prior_active_months(totals)
    seasonal_factors = compute_seasonal_factors(totals)
    observed_months = [month for month, total in enumerate(totals[:-1]) if total]
    forecast_months = [len(totals) - 1, len(totals)]
    training_months = [
        month
        for prev_month, month in pairwise(observed_months)
        if month - prev_month <= 12
    ]
    if not training_months:
        raise ValueError(
            "A forecast needs two months with incidents before the held-out one"
        )
    months = observed_months + forecast_months
    prefixes = [f"hop{hop}_" for hop in range(_NUM_HOPS + 1)]
    span = min(_SPAN_MONTHS, len(months) - 1)
    pack_exprs, unpack_exprs = [], []
    for prefix in prefixes:
        added_sql = f"array({', '.join(f'{prefix}added{i}' for i in range(span))})"
        cumsum_sql = "(sums, n) -> sums || array(element_at(sums, -1) + n)"
        pack_exprs += [f"{added_sql} AS {prefix}added"]
        pack_exprs += [
            f"aggregate({added_sql}, array({prefix}earlier), {cumsum_sql}) AS {prefix}so_far"
        ]
        unpack_exprs += [f"IF(follows, {prefix}added[place], 0) AS {prefix}previous"]
        unpack_exprs += [
            f"try_divide(1 + {prefix}so_far[place + 1], active) AS {prefix}usual"
        ]
    month_structs: dict[int, list[str]] = {}
    for i, (prev_month, month) in enumerate(pairwise(months)):
        if month in training_months or month in forecast_months:
            fields = (
                i % span,
                month == prev_month + 1,
                month,
                active_counts[month],
                sql_doubles(seasonal_factors[month]),
            )
            month_structs.setdefault(i - i % span, []).append(
                f"({', '.join(map(str, fields))})"
            )
    by_span = sql_map(
        {
            offset: f"array({', '.join(structs)})"
            for offset, structs in month_structs.items()
        }
    )
    static_cols = [
        *_NODE_ATTRIBUTE_COLUMNS,
        *(prefix + name for prefix in prefixes for name in LAYER_COUNTS),
    ]
    spans_df = _propagate_signals(_series(features, counts, months, span), edges)
    packed_df = materialise(spans_df.selectExpr(*static_cols, "incidents", *pack_exprs))
    repartitioned_df = ensure_min_partitions(packed_df, "fid")
    return (
        (packed_df if repartitioned_df is packed_df else materialise(repartitioned_df))
        .selectExpr(
            "*", f"inline({by_span}[first]) AS (place, follows, month, active, level)"
        )
        .selectExpr(
            *static_cols,
            "month",
            "level",
            "incidents[place] AS incidents",
            *unpack_exprs,
        )
    )


def _input_feature_exprs() -> dict[str, str]:
    """Return the SQL for each input feature, using only data available before the target month."""
    exprs = {"population": "ln(population)", "median_income": "median_income"}
    for hop in range(_NUM_HOPS + 1):
        for signal in _SIGNAL_COLUMNS:
            name = f"hop{hop}_{signal}"
            exprs[name] = f"ln({name})" if signal == "usual" else f"log1p({name})"
    return exprs


def forecast_incidents(
    features: DataFrame,
    monthly_df: DataFrame,
    edges: DataFrame,
    first_month: date | None = None,
    held_out_month: date | None = None,
) -> DataFrame:
    """Return two rows per unit: ``predicted`` incidents for the held-out month and the next month.

    By default the latest month with incidents is held out and the model trains on all earlier ones.
    Set ``first_month`` and ``held_out_month`` to exclude dates known to be invalid.
    ``previous_count`` is the naive forecast for comparison; ``actual`` is null for the next month.
    """
    monthly_df = materialise(monthly_df.filter("monthly_count > 0"))
    earliest, latest = monthly_df.selectExpr(
        "min(year_month)", "max(year_month)"
    ).first()
    if earliest is None:
        raise ValueError("A forecast needs incidents that lie in a unit")
    first_month = first_month or earliest
    held_out_month = held_out_month or latest
    start = first_month.replace(day=1)
    held_out_index = (
        12 * (held_out_month.year - start.year) + held_out_month.month - start.month
    )
    month_sql = f"int(months_between(year_month, DATE '{start}')) AS month"
    counts = monthly_df.selectExpr("grid_id", month_sql, "monthly_count AS incidents")
    counts = counts.filter(f"month BETWEEN 0 AND {held_out_index}")
    totals_by_month = dict(counts.groupBy("month").sum("incidents").collect())
    totals = [totals_by_month.get(month, 0) for month in range(held_out_index + 1)]
    unit_months_df = _build_unit_month_features(features, counts, edges, totals)
    baseline_sql = "hop0_usual * level"
    examples_df = unit_months_df.selectExpr(
        "fid",
        "grid_id",
        f"add_months(DATE '{start}', month) AS year_month",
        "hop0_previous AS previous_count",
        f"IF(month > {held_out_index}, NULL, incidents) AS incidents",
        f"IF(month < {held_out_index}, {_TRAINING_FOLD}, {_FORECAST_FOLD}) AS fold",
        f"{baseline_sql} AS baseline",
        f"try_divide(incidents, {baseline_sql}) AS ratio",
        *(f"{sql} AS {name}" for name, sql in _input_feature_exprs().items()),
    )
    design = Design.fit(
        examples_df, [_FORECAST_FOLD], list(_input_feature_exprs()), "ratio"
    )
    held_out_df = design.held_out().filter(f"fold = {_FORECAST_FOLD}")
    forecast_df = fit_poisson(design, _L2_PENALTY).predict(held_out_df)
    return forecast_df.selectExpr(
        "fid",
        "grid_id",
        "year_month",
        "previous_count",
        "incidents AS actual",
        "predicted * baseline AS predicted",
    )
