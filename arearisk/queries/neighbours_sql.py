"""DuckDB reference SQL for the neighbour queries. Tests use it to compute expected results."""

from arearisk.queries.counts_sql import CITY_CTES
from arearisk.queries.geometry_sql import LINK_CTES

NEIGHBOUR_FEATURES = f"""WITH {CITY_CTES}, {LINK_CTES}
SELECT own.fid, own.grid_id, count(other.fid)::INT AS neighbours,
       avg(other.crime_rate) AS neighbour_rate, avg(other.bars_count) AS neighbour_bars,
       avg(other.streetlights_count) AS neighbour_streetlights,
       avg(other.vacant_buildings_count) AS neighbour_vacant
FROM census own
LEFT JOIN links ON links.fid = own.fid
LEFT JOIN features other ON other.fid = links.neighbour_fid
GROUP BY ALL"""

_SMOOTHING_CTES = ", ".join(
    f"""step{step} AS MATERIALIZED (
        SELECT rates.*, (rates.crime_rate + coalesce(avg(other.smoothed_rate), rates.crime_rate))
                        / 2 AS smoothed_rate
        FROM rates LEFT JOIN links USING (fid)
        LEFT JOIN step{step - 1} other ON other.fid = neighbour_fid
        GROUP BY rates.fid, rates.grid_id, rates.crime_rate)""" for step in range(1, 11)
)

SMOOTHED_RATES = f"""WITH {CITY_CTES}, {LINK_CTES},
rates AS MATERIALIZED (SELECT fid, grid_id, crime_rate FROM features WHERE crime_rate IS NOT NULL),
step0 AS (SELECT *, crime_rate AS smoothed_rate FROM rates),
{_SMOOTHING_CTES}
SELECT * FROM step10"""
