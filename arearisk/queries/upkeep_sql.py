"""DuckDB reference SQL for the contents of the stored tables after an update, used by the tests."""

from arearisk.queries.counts_sql import CITY_CTES, FEATURE_TABLE, build_location_ctes
from arearisk.queries.geometry_sql import SHAPE_CTES

MERGED_INCIDENTS = """
SELECT *, NULL::BIGINT AS revision_id FROM incidents ANTI JOIN incident_revisions USING (crime_id)
UNION ALL
SELECT crime_id, crime_type, date, lat, lon, location_desc, received_at, revision_id
FROM incident_revisions
QUALIFY row_number() OVER (PARTITION BY crime_id ORDER BY received_at DESC, revision_id DESC) = 1
    AND NOT withdrawn"""

REFRESHED_FEATURES = f"""
SELECT fresh.*, fresh.crime_count - stale.crime_count AS count_change
FROM (WITH merged AS ({MERGED_INCIDENTS}), {SHAPE_CTES}, {build_location_ctes("merged")}
      SELECT * FROM features) fresh
JOIN ({FEATURE_TABLE}) stale USING (fid)"""

BACKFILLED_MONTHS = f"""WITH {CITY_CTES}
SELECT * FROM monthly JOIN (
    SELECT grid_id, date_trunc('month', date)::DATE AS year_month,
           count(*) FILTER (received_at >= TIMESTAMP '2024-12-01') AS added
    FROM located GROUP BY ALL) USING (grid_id, year_month)"""
