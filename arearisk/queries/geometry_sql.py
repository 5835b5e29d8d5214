"""DuckDB reference SQL for the geometry queries. Tests use it to compute expected results."""

_NUMBER_PATTERN = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"
_RING_PATTERN = rf"\({_NUMBER_PATTERN} {_NUMBER_PATTERN}(?:,{_NUMBER_PATTERN} {_NUMBER_PATTERN}){{3,}}\)"
_POLYGON_PATTERN = rf"\({_RING_PATTERN}(?:,{_RING_PATTERN})*\)"

# Defines the ``vertices`` and ``edges`` CTEs for units with a valid geometry.
SHAPE_CTES = rf"""
tidy AS (
    SELECT fid, grid_id, regexp_replace(
        trim(regexp_replace(upper(geometry), '\s+', ' ', 'g')), ' ?([(),]) ?', '\1', 'g') AS text
    FROM spatial_units),
polygon_texts AS (
    SELECT fid, grid_id, IF(text LIKE 'MULTI%', 'MultiPolygon', 'Polygon') AS kind,
           generate_subscripts(string_split(text, ')),(('), 1) - 1 AS polygon_no,
           unnest(string_split(text, ')),((')) AS polygon_text
    FROM tidy
    WHERE regexp_full_match(text, 'POLYGON{_POLYGON_PATTERN}|MULTIPOLYGON\({_POLYGON_PATTERN}(?:,{_POLYGON_PATTERN})*\)')),
ring_texts AS (
    SELECT * EXCLUDE (polygon_text),
           generate_subscripts(string_split(polygon_text, '),('), 1) - 1 AS ring_no,
           unnest(string_split(trim(polygon_text, 'MULTIPOLYGON()'), '),(')) AS ring_text
    FROM polygon_texts),
written AS (
    SELECT * EXCLUDE (pair),
           split_part(pair, ' ', 1)::DOUBLE AS lon, split_part(pair, ' ', 2)::DOUBLE AS lat
    FROM (SELECT * EXCLUDE (ring_text),
                 generate_subscripts(string_split(ring_text, ','), 1) - 1 AS vertex_no,
                 unnest(string_split(ring_text, ',')) AS pair
          FROM ring_texts)),
vertices AS MATERIALIZED (
    SELECT *,
           IF(abs(lat) < 90, 6378137 * radians(lon), NULL) AS x,
           IF(abs(lat) < 90, 6378137 * ln(tan(pi() / 4 + radians(lat) / 2)), NULL) AS y
    FROM written
    WHERE fid NOT IN (
        SELECT fid FROM written GROUP BY fid, polygon_no, ring_no
        HAVING arg_min([lon, lat], vertex_no) <> arg_max([lon, lat], vertex_no)
            OR NOT bool_and(isfinite(lon) AND isfinite(lat)))),
edges AS MATERIALIZED (
    SELECT a.*, b.lon AS lon2, b.lat AS lat2, b.x AS x2, b.y AS y2
    FROM vertices a JOIN vertices b
      ON a.fid = b.fid AND a.polygon_no = b.polygon_no AND a.ring_no = b.ring_no
     AND a.vertex_no + 1 = b.vertex_no),
outlines AS (
    SELECT fid, grid_id, kind, count(DISTINCT polygon_no)::INT AS polygons,
           count(*) FILTER (ring_no > 0 AND vertex_no = 0)::INT AS holes,
           count(*)::INT AS vertices,
           min(lon) AS min_lon, min(lat) AS min_lat, max(lon) AS max_lon, max(lat) AS max_lat
    FROM vertices GROUP BY ALL),
shapes AS (
    SELECT fid, grid_id, kind, coalesce(polygons, 0) AS polygons, coalesce(holes, 0) AS holes,
           coalesce(vertices, 0) AS vertices, min_lon, min_lat, max_lon, max_lat
    FROM spatial_units LEFT JOIN outlines USING (fid, grid_id))"""


def _centroids_sql(x: str, y: str) -> str:
    """Return SQL that computes each unit's centroid as an area-weighted mean of triangle centroids.

    Each triangle joins one edge of a ring to the minimum corner of that ring's bounding box.
    """
    return f"""
    SELECT fid, sum(weight * sum_x) / sum(weight * area) AS {x},
                sum(weight * sum_y) / sum(weight * area) AS {y}
    FROM (SELECT fid, sign(sum(twice)) * IF(ring_no = 0, 1, -1) AS weight, sum(twice) AS area,
                 sum(twice * (x0 + {x} + {x}2) / 3) AS sum_x,
                 sum(twice * (y0 + {y} + {y}2) / 3) AS sum_y, count(*) = count(twice) AS whole
          FROM (SELECT *, ({x} - x0) * ({y}2 - y0) - ({x}2 - x0) * ({y} - y0) AS twice
                FROM (SELECT *, min({x}) OVER ring AS x0, min({y}) OVER ring AS y0 FROM edges
                      WINDOW ring AS (PARTITION BY fid, polygon_no, ring_no)))
          GROUP BY fid, polygon_no, ring_no)
    GROUP BY fid HAVING sum(weight * area) > 0 AND bool_and(whole)"""


_CENTROID_CTES = f"""{SHAPE_CTES},
centroids AS (
    SELECT fid, grid_id, population, lon, lat, x, y
    FROM spatial_units
    LEFT JOIN ({_centroids_sql("lon", "lat")}) USING (fid)
    LEFT JOIN ({_centroids_sql("x", "y")}) USING (fid))"""

# Defines the ``blocks`` and ``folds`` CTEs for units with a crime rate. Requires WITH RECURSIVE.
FOLD_CTES = f"""{_CENTROID_CTES},
rated AS (SELECT * FROM centroids WHERE isfinite(population) AND population <> 0),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY axis ORDER BY v) - 1 AS place
    FROM (SELECT fid, unnest(['x', 'y']) AS axis, round(unnest([x, y]), 3) AS v
          FROM rated WHERE x IS NOT NULL)),
cuts AS (
    SELECT axis, unnest(range(q + 1)) * (n - 1) / q AS cut
    FROM (SELECT axis, least(5, count(DISTINCT v)) AS q, count(*) AS n FROM ranked GROUP BY axis)),
bin_edges AS (
    SELECT DISTINCT cuts.axis, round(a.v + (b.v - a.v) * (cut - a.place), 6) AS edge
    FROM cuts JOIN ranked a ON a.axis = cuts.axis AND a.place = floor(cut)
              JOIN ranked b ON b.axis = cuts.axis AND b.place = ceil(cut)),
bins AS (
    SELECT fid, axis, greatest(count(*) FILTER (edge < v) - 1, 0)::INT AS bin
    FROM ranked JOIN bin_edges USING (axis) GROUP BY ALL),
blocks AS MATERIALIZED (
    SELECT fid, grid_id, max(bin) FILTER (axis = 'x') AS x_bin,
           max(bin) FILTER (axis = 'y') AS y_bin,
           coalesce(x_bin || '_' || y_bin, 'nan_nan') AS spatial_group
    FROM rated LEFT JOIN bins USING (fid) GROUP BY fid, grid_id),
queue AS MATERIALIZED (
    SELECT spatial_group, count(*) AS group_size,
           row_number() OVER (ORDER BY count(*) DESC, spatial_group DESC) AS turn
    FROM blocks GROUP BY spatial_group),
dealt(turn, fold, loads) AS (
    SELECT 0::BIGINT, 0, repeat([0::BIGINT], least(5, count(*))) FROM queue
    UNION ALL
    SELECT turn, lightest,
           loads[:lightest - 1] || [loads[lightest] + group_size] || loads[lightest + 1:]
    FROM (SELECT queue.turn, group_size, loads, list_position(loads, list_min(loads)) AS lightest
          FROM dealt JOIN queue ON queue.turn = dealt.turn + 1)),
folds AS (
    SELECT fid, spatial_group, group_size, fold
    FROM blocks JOIN queue USING (spatial_group) JOIN dealt USING (turn))"""

# Defines the ``links`` adjacency CTE. Must follow SHAPE_CTES.
LINK_CTES = """
links AS (
    SELECT a.fid, b.fid AS neighbour_fid, count(DISTINCT [lon, lat])::INT AS shared_vertices
    FROM vertices a JOIN vertices b USING (lon, lat)
    WHERE a.grid_id <> b.grid_id GROUP BY ALL)"""

UNIT_SHAPES = f"WITH {SHAPE_CTES} SELECT * FROM shapes"

REPROJECTED_VERTICES = f"""WITH {SHAPE_CTES}
SELECT fid, polygon_no::INT AS polygon_no, ring_no::INT AS ring_no, vertex_no::INT AS vertex_no,
       lon, lat, x, y
FROM vertices"""

UNIT_CENTROIDS = f"WITH {_CENTROID_CTES} SELECT * EXCLUDE (population) FROM centroids"

MAP_CENTRE = f"""WITH {_CENTROID_CTES}
SELECT count(lon) AS units, avg(lon) AS centre_lon, avg(lat) AS centre_lat
FROM centroids WHERE isfinite(population) AND population > 0"""

UNIT_ADJACENCY = f"WITH {SHAPE_CTES}, {LINK_CTES} SELECT * FROM links"

SPATIAL_GROUPS = f"WITH RECURSIVE {FOLD_CTES} SELECT * FROM blocks"

GROUP_FOLDS = f"WITH RECURSIVE {FOLD_CTES} SELECT * FROM folds"

FOLD_BORDER_CONTACT = f"""WITH RECURSIVE {FOLD_CTES}, {LINK_CTES}
SELECT own.fold, count(DISTINCT own.fid) AS units,
       count(DISTINCT own.fid) FILTER (other.fold <> own.fold) AS border_units,
       border_units / units AS border_share
FROM folds own
LEFT JOIN links ON links.fid = own.fid
LEFT JOIN folds other ON other.fid = links.neighbour_fid
GROUP BY own.fold"""
