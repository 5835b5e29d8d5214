"""DuckDB reference SQL for the final output of the streaming queries, used by the tests."""

from arearisk.queries.counts_sql import CITY_CTES

LOCATED_ARRIVALS = f"WITH {CITY_CTES} SELECT * FROM located"

DISTINCT_REPORTS = "SELECT DISTINCT * EXCLUDE (received_at) FROM incidents"

MONTHLY_AND_LATE_COUNTS = f"""WITH {CITY_CTES}
SELECT grid_id, date_trunc('month', date)::DATE AS year_month, count(*) AS monthly_count,
       count(*) FILTER (date_trunc('month', received_at) > date_trunc('month', date)) AS late_count
FROM located WHERE fid IS NOT NULL GROUP BY ALL"""
