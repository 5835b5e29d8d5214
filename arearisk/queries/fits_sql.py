"""Reference DuckDB SQL for testing feature profiling, preprocessing and export."""

from arearisk.queries.counts_sql import CITY_CTES, build_location_ctes
from arearisk.queries.geometry_sql import FOLD_CTES
from arearisk.schema import FEATURES

_LONG_FORM_CTE = f"""
long_form AS (
    SELECT fid, crime_rate, unnest({list(FEATURES)}) AS feature,
           unnest([{", ".join(FEATURES)}])::DOUBLE AS v
    FROM features WHERE crime_rate IS NOT NULL)"""

_SCALE_SQL = "IF(min(filled) = max(filled), 1, stddev_pop(filled))"

FEATURE_PROFILE = f"""WITH {CITY_CTES}, {_LONG_FORM_CTE}
SELECT feature, count(v) AS present, count(*) - count(v) AS missing,
       min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value,
       nullif(corr(v, crime_rate), 'NaN') AS target_correlation
FROM long_form GROUP BY feature"""

SCALED_FEATURES = f"""WITH {CITY_CTES}, {_LONG_FORM_CTE},
gapless AS (SELECT *, coalesce(v, median(v) OVER (PARTITION BY feature)) AS filled FROM long_form),
scaled AS (
    SELECT *, (filled - centre) / scale AS z
    FROM gapless JOIN (SELECT feature, avg(filled) AS centre, {_SCALE_SQL} AS scale
                       FROM gapless GROUP BY feature) USING (feature))
SELECT fid, {", ".join(f"max(z) FILTER (feature = '{name}') AS {name}" for name in FEATURES)},
       crime_rate
FROM scaled GROUP BY fid, crime_rate"""

FOLD_SCALING = f"""WITH RECURSIVE {FOLD_CTES}, {build_location_ctes()}, {_LONG_FORM_CTE},
gapless AS (
    SELECT held.fold, feature, v, median(v) OVER (PARTITION BY held.fold, feature) AS fill_value,
           coalesce(v, fill_value) AS filled
    FROM long_form JOIN folds USING (fid)
    JOIN (SELECT DISTINCT fold FROM folds) held ON held.fold <> folds.fold)
SELECT fold, feature, count(*) AS n_train, count(*) - count(v) AS n_filled, fill_value,
       avg(filled) AS centre, {_SCALE_SQL} AS scale
FROM gapless GROUP BY fold, feature, fill_value"""

MODELLING_ROWS_WITH_SHAPES = f"""WITH {CITY_CTES}
SELECT * FROM features JOIN shapes USING (fid, grid_id) WHERE crime_rate IS NOT NULL"""

# Feature contributions derived from these values depend on a fitted model, so they are omitted.
VALUES_AND_MEDIANS = f"""WITH {CITY_CTES}, {_LONG_FORM_CTE}
SELECT fid, feature, v AS value, median(v) OVER (PARTITION BY feature) AS typical_value
FROM long_form"""
