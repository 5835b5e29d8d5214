"""Reference DuckDB SQL for the count queries, used by the tests to compute expected results.

No grid index is used: a point is tested against every edge of every unit whose bounding box
contains it.
"""

from arearisk.queries.geometry_sql import SHAPE_CTES

_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def build_location_ctes(incidents_table: str = "incidents") -> str:
    """Build ``located``, ``monthly`` and ``features`` from raw incidents. Requires SHAPE_CTES."""
    return rf"""
dated AS (
    SELECT * REPLACE (CASE
        WHEN regexp_matches(date, '^ *0000-|/0000 ') THEN NULL
        WHEN regexp_full_match(trim(date, ' '),
                '\d{{4}}-\d\d-\d\d([ T]{_TIME_PATTERN}(\.\d{{1,6}})?(Z|[+-]\d\d:\d\d)?)?')
            THEN try_cast(regexp_replace(trim(date), '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
        WHEN regexp_full_match(trim(date, ' '), '\d\d/\d\d/\d{{4}} {_TIME_PATTERN} [AP]M')
            THEN try_strptime(trim(date), '%m/%d/%Y %I:%M:%S %p') END AS date)
    FROM {incidents_table}),
clean AS (SELECT * FROM dated WHERE date IS NOT NULL AND isfinite(lat) AND isfinite(lon)),
layer_points AS (
    SELECT 'bars' AS layer, lat, lon FROM bars
    UNION ALL SELECT 'streetlights', lat, lon FROM streetlights
    UNION ALL SELECT 'vacant_buildings', lat, lon FROM vacant_buildings),
candidates AS MATERIALIZED (
    SELECT lon AS px, lat AS py, fid
    FROM (SELECT lat, lon FROM clean UNION SELECT lat, lon FROM layer_points)
    JOIN outlines ON lon BETWEEN min_lon AND max_lon AND lat BETWEEN min_lat AND max_lat),
ring_tests AS (
    SELECT px, py, fid, grid_id, polygon_no, ring_no,
           bool_or(side = 0 AND px BETWEEN least(lon, lon2) AND greatest(lon, lon2)
                            AND py BETWEEN least(lat, lat2) AND greatest(lat, lat2)) AS on_ring,
           count(*) FILTER ((lat > py) <> (lat2 > py) AND (side > 0) = (lat2 > lat)) % 2 = 1
               AS enclosed
    FROM (SELECT *, (lon2 - lon) * (py - lat) - (lat2 - lat) * (px - lon) AS side
          FROM candidates JOIN edges USING (fid))
    GROUP BY ALL),
hits AS MATERIALIZED (
    SELECT px AS lon, py AS lat, fid, grid_id, bool_or(on_ring) AS touches,
           bool_or(held) AND NOT bool_or(on_ring) AS inside
    FROM (SELECT px, py, fid, grid_id, polygon_no, bool_or(on_ring) AS on_ring,
                 bool_and(enclosed = (ring_no = 0)) AS held
          FROM ring_tests GROUP BY ALL)
    GROUP BY ALL),
located AS (
    SELECT clean.*, fid, grid_id
    FROM clean LEFT JOIN (SELECT * FROM hits WHERE inside) USING (lon, lat)),
layer_hits AS (SELECT * FROM layer_points JOIN hits USING (lon, lat)),
monthly AS (
    SELECT *, lag(monthly_count) OVER (PARTITION BY grid_id ORDER BY year_month) AS lag1
    FROM (SELECT grid_id, date_trunc('month', date)::DATE AS year_month, count(*) AS monthly_count
          FROM located WHERE fid IS NOT NULL GROUP BY ALL)),
totals AS (
    SELECT grid_id, sum(monthly_count)::BIGINT AS crime_count, count(*)::INT AS months,
           sum(lag1)::DOUBLE / count(lag1) AS crime_lag1_mean
    FROM monthly GROUP BY grid_id),
surroundings AS (
    SELECT grid_id, count(*) FILTER (layer = 'bars') AS n_bars,
           count(*) FILTER (layer = 'streetlights') AS n_lights,
           count(*) FILTER (layer = 'vacant_buildings') AS n_vacant
    FROM layer_hits WHERE inside GROUP BY grid_id),
census AS (
    SELECT fid, grid_id, IF(isfinite(population), nullif(population, 0), NULL) AS population,
           IF(isfinite(median_income), median_income, NULL) AS median_income
    FROM spatial_units),
features AS (
    SELECT census.*, coalesce(totals.crime_count, 0) AS crime_count,
           coalesce(n_bars, 0) AS bars_count, coalesce(n_lights, 0) AS streetlights_count,
           coalesce(n_vacant, 0) AS vacant_buildings_count,
           coalesce(totals.crime_count, 0) / population * 1000 AS crime_rate, crime_lag1_mean
    FROM census LEFT JOIN totals USING (grid_id) LEFT JOIN surroundings USING (grid_id))"""


CITY_CTES = f"{SHAPE_CTES}, {build_location_ctes()}"

CLEAN_INCIDENTS = f"WITH {CITY_CTES} SELECT * EXCLUDE (received_at) FROM clean"

LOCATED_INCIDENTS = f"WITH {CITY_CTES} SELECT * EXCLUDE (received_at) FROM located"

LAYER_COUNTS = f"""WITH {CITY_CTES}
SELECT layer, grid_id, count(*) AS points FROM layer_hits WHERE inside GROUP BY ALL"""

COUNTS_BY_PREDICATE = f"""WITH {CITY_CTES}
SELECT layer, predicate, grid_id, count(*) AS points
FROM (SELECT *, unnest([IF(inside, 'within', 'touches'), 'intersects', 'covered_by']) AS predicate
      FROM layer_hits WHERE inside OR touches)
GROUP BY ALL"""

JOIN_COVERAGE = f"""WITH {CITY_CTES},
outcomes AS (
    SELECT source, CASE
        WHEN NOT coalesce(isfinite(lat) AND isfinite(lon), false) THEN 1
        WHEN undated THEN 2 WHEN holders > 1 THEN 3 WHEN holders = 1 THEN 4
        WHEN touches THEN 5 ELSE 6 END AS outcome
    FROM (SELECT 'incidents' AS source, lat, lon, date IS NULL AS undated FROM dated
          UNION ALL SELECT *, false FROM layer_points)
    LEFT JOIN (SELECT lon, lat, count(*) FILTER (inside) AS holders, bool_or(touches) AS touches
               FROM hits GROUP BY ALL) USING (lon, lat))
SELECT source, count(*) AS total,
       count(*) FILTER (outcome = 1) AS no_position, count(*) FILTER (outcome = 2) AS bad_date,
       count(*) FILTER (outcome = 3) AS several_units, count(*) FILTER (outcome = 4) AS one_unit,
       count(*) FILTER (outcome = 5) AS on_boundary, count(*) FILTER (outcome = 6) AS outside
FROM outcomes GROUP BY source"""

MONTHLY_COUNTS = f"WITH {CITY_CTES} SELECT * FROM monthly"

INCIDENT_COUNTS = f"WITH {CITY_CTES} SELECT * FROM totals"

TOP_RATE_UNITS = f"""WITH {CITY_CTES}
SELECT (row_number() OVER (ORDER BY crime_rate DESC, fid))::INT AS place,
       fid, grid_id, crime_count, population, crime_rate
FROM features WHERE crime_rate IS NOT NULL ORDER BY place LIMIT 100"""

RATES_BY_CRIME_TYPE = f"""WITH {CITY_CTES}
SELECT fid, grid_id, crime_type, crime_count, crime_count / population * 1000 AS crime_rate
FROM census JOIN (
    SELECT grid_id, coalesce(upper(trim(crime_type, ' ')), '') AS crime_type,
           count(*) AS crime_count
    FROM located GROUP BY 1, 2) USING (grid_id)"""

FEATURE_TABLE = f"WITH {CITY_CTES} SELECT * FROM features"
