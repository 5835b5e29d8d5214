"""Exact quantiles without a global sort or collecting all values into one task.

Spark's ``percentile`` merges every distinct value into one buffer. Here a sketch first brackets
each target rank. Each later pass counts the values below a bracket and sketches those inside it,
narrowing it roughly a hundredfold, until few enough remain to sort. Values equal to a bracket's
bounds are only counted, so heavy ties add no cost.

The first sketch processes every value, so it uses a fast randomised algorithm. If the counts show
that it missed a rank, the search is retried over the full range. The result is deterministic.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from arearisk.runtime import create_literal_df

# Maximum number of values per bracket to sort in a single task.
SORT_LIMIT = 200_000

# Number of equal intervals between a sketch's quantiles, each accurate to a quarter of an interval.
_SKETCH_INTERVALS = 500
_SKETCH_PROBABILITIES_SQL = f"array({', '.join(f'{step / _SKETCH_INTERVALS}D' for step in range(_SKETCH_INTERVALS + 1))})"


def _quantile_sketch_sql(value: str) -> str:
    return f"percentile_approx({value}, {_SKETCH_PROBABILITIES_SQL}, {4 * _SKETCH_INTERVALS})"


def _first_sketch(value: str) -> str:
    sketch = f"kll_sketch_agg_double(double({value}), {8 * _SKETCH_INTERVALS})"
    return f"kll_sketch_get_quantile_double({sketch}, {_SKETCH_PROBABILITIES_SQL})"


class _Bracket(NamedTuple):
    """Inclusive bounds on a series' values at the given zero-based ranks."""

    series: int
    ranks: list[int]
    low: float
    high: float
    most_between: int


def _estimate_brackets(
    series: int,
    ranks: Iterable[int],
    rank_offset: int,
    count: int,
    sketch: Sequence[float],
) -> list[_Bracket]:
    """Estimate brackets from a sketch of ``count`` values starting at rank ``rank_offset``."""
    ranks_by_span = defaultdict(list)
    for rank in ranks:
        first = max(_SKETCH_INTERVALS * (rank - rank_offset - 1) // count - 1, 0)
        last = min(
            _SKETCH_INTERVALS * (rank - rank_offset + 2) // count + 2, _SKETCH_INTERVALS
        )
        ranks_by_span[first, last].append(rank)
    return [
        _Bracket(
            series,
            span_ranks,
            sketch[first],
            sketch[last],
            (last - first + 1) * count // _SKETCH_INTERVALS,
        )
        for (first, last), span_ranks in ranks_by_span.items()
    ]


def _full_range_bracket(bracket: _Bracket, count: int) -> _Bracket:
    """Widen a bracket that missed its ranks to cover all ``count`` values."""
    if (bracket.low, bracket.high) == (-math.inf, math.inf):
        raise ValueError(
            f"Series {bracket.series} has no values at the ranks {bracket.ranks}"
        )
    return bracket._replace(low=-math.inf, high=math.inf, most_between=count)


def _scan_brackets(
    values_df: DataFrame, brackets: Sequence[_Bracket], sort: bool
) -> list[Row]:
    """Count the values up to each bracket's lower bound, and count and sketch those inside it.

    With ``sort``, return the values at the bracket's ranks instead of a sketch. ``held`` is the
    range of ranks that the bracket actually contains.
    """
    schema = "series int, ranks array<long>, low double, high double, most_between long"
    interior_sql = "IF(value > low AND value < high, value, NULL)"
    detail_sql = (
        f"sort_array(collect_list({interior_sql}))"
        if sort
        else _quantile_sketch_sql(interior_sql)
    )
    rank_values_sql = (
        "transform(ranks, rank -> get(detail, try_cast(rank - below AS int)))"
    )
    return (
        values_df.join(
            broadcast(create_literal_df(values_df.sparkSession, brackets, schema)),
            "series",
        )
        .filter("value <= high")
        .groupBy("series", "ranks", "low", "high")
        .agg(
            expr("array(count_if(value < low), count(*)) AS held"),
            expr("count_if(value <= low) AS below"),
            expr(f"count({interior_sql}) AS inside"),
            expr(f"{detail_sql} AS detail"),
        )
        .selectExpr("* EXCEPT (detail)", rank_values_sql if sort else "detail")
        .collect()
    )


def order_statistics(
    values_df: DataFrame,
    ranks: Callable[[int], Iterable[int]],
    sort_limit: int = SORT_LIMIT,
) -> dict[int, tuple[int, dict[int, float]]]:
    """Return each series' count and its values at the zero-based ranks given by ``ranks(count)``.

    ``values_df`` has a low-cardinality integer ``series`` column and a double ``value`` column.
    It is scanned several times, so it should be materialised. Nulls are skipped.
    """
    values_df = values_df.filter("value IS NOT NULL AND NOT isnan(value)")
    initial_sketch = expr(_first_sketch("value"))
    sketches = (
        values_df.groupBy("series").agg(F.count("value"), initial_sketch).collect()
    )
    results = {series: (count, {}) for series, count, _ in sketches}
    brackets = [
        bracket
        for series, count, sketch in sketches
        for bracket in _estimate_brackets(series, set(ranks(count)), 0, count, sketch)
    ]
    while brackets:
        sort = all(
            low == high or max_count <= sort_limit
            for _, _, low, high, max_count in brackets
        )
        valid_scans = {
            (row.series, *row.ranks): row
            for row in _scan_brackets(values_df, brackets, sort)
            if all(rank in range(*row.held) for rank in row.ranks)
        }
        missed = [
            bracket
            for bracket in brackets
            if (bracket.series, *bracket.ranks) not in valid_scans
        ]
        brackets = [
            _full_range_bracket(bracket, results[bracket.series][0])
            for bracket in missed
        ]
        for (
            series,
            target_ranks,
            low,
            high,
            _,
            below,
            inside,
            detail,
        ) in valid_scans.values():
            interior_ranks = [
                rank for rank in target_ranks if below <= rank < below + inside
            ]
            for i, rank in enumerate(target_ranks):
                if rank not in interior_ranks:
                    results[series][1][rank] = low if rank < below else high
                elif sort:
                    results[series][1][rank] = detail[i]
            if not sort:
                brackets += _estimate_brackets(
                    series, interior_ranks, below, inside, detail
                )
    return results


def exact_quantiles(
    values_df: DataFrame, probabilities: Sequence[float], sort_limit: int = SORT_LIMIT
) -> dict[int, list[float]]:
    """Return each series' quantiles, linearly interpolated at position ``p * (count - 1)``.

    See ``order_statistics`` for the schema of ``values_df``. Series without values are omitted.
    """
    exact_probabilities = [
        Fraction(probability).limit_denominator(10**9) for probability in probabilities
    ]

    def get_positions(count: int) -> list[Fraction]:
        return [probability * (count - 1) for probability in exact_probabilities]

    def get_adjacent_ranks(count: int) -> list[int]:
        return [
            round_fn(pos)
            for pos in get_positions(count)
            for round_fn in (math.floor, math.ceil)
        ]

    def interpolate(pos: Fraction, values_by_rank: dict[int, float]) -> float:
        lower = values_by_rank[math.floor(pos)]
        upper = values_by_rank[math.ceil(pos)]
        return lower if lower == upper else lower + (upper - lower) * float(pos % 1)

    return {
        series: [interpolate(pos, values_by_rank) for pos in get_positions(count)]
        for series, (count, values_by_rank) in order_statistics(
            values_df, get_adjacent_ranks, sort_limit
        ).items()
    }


def column_quantiles(
    rows: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> list[list[float] | None]:
    """Return the exact quantiles of each column or SQL expression, or None if it has no values."""
    columns_sql = ", ".join(f"double({column})" for column in columns)
    values_df = rows.selectExpr(f"posexplode(array({columns_sql})) AS (series, value)")
    quantiles = exact_quantiles(values_df, probabilities)
    return [quantiles.get(series) for series in range(len(columns))]
