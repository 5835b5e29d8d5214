"""Incremental updates to the stored incidents, monthly series and features.

Every update has a change ID, which each table applies at most once. Updates are therefore
idempotent: one that spans several tables can be interrupted at any point and safely rerun.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, when

from arearisk.operators.cleaning import clean_incidents
from arearisk.operators.features import (
    join_totals,
    build_feature_table,
    count_by_month,
    summarise_months,
    with_lag,
    with_crime_rate,
)
from arearisk.operators.skew import LookupTable
from arearisk.operators.unit_index import UnitIndex
from arearisk.runtime import run_concurrently, materialise
from arearisk.schema import INCIDENT_COLUMNS, require_columns
from arearisk.sources.stored_table import UpsertTable
from arearisk.sources.tables import Area

_RECEIVED_COLUMNS = (*INCIDENT_COLUMNS, "received_at")
_REVISION_COLUMNS = (*_RECEIVED_COLUMNS, "revision_id", "withdrawn")
_MONTH_KEYS = ("grid_id", "year_month")


class IncidentStore:
    """Raw incidents with their revisions applied.

    A withdrawn report is kept as a tombstone, so that an older revision arriving in a later
    batch cannot restore it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(spark, path, ["crime_id"])

    def create(self, incidents: DataFrame) -> None:
        """Create the table from the unrevised incidents if it does not exist."""
        require_columns(incidents, _RECEIVED_COLUMNS, "incidents")
        revision_defaults = ("bigint(NULL) AS revision_id", "false AS withdrawn")
        self._table.create(incidents.selectExpr(*_RECEIVED_COLUMNS, *revision_defaults))

    def merge(self, change_id: str, revisions: DataFrame) -> None:
        """Apply each report's latest revision as an update, insert or soft delete."""
        require_columns(revisions, _REVISION_COLUMNS, "revisions")
        ordering_key = "struct(received_at, revision_id)"
        latest = revisions.groupBy("crime_id").agg(
            expr(
                f"max_by(struct({', '.join(_REVISION_COLUMNS)}), {ordering_key}) AS revision"
            )
        )
        applied = self._table.read(near=revisions).filter("revision_id IS NOT NULL")
        joined = latest.select("revision.*").join(
            applied.selectExpr("crime_id", f"{ordering_key} AS applied"),
            "crime_id",
            "left",
        )
        self._table.write(
            change_id, joined.filter(f"applied IS NULL OR {ordering_key} > applied")
        )

    def read(self) -> DataFrame:
        """Return the current incidents, each with its last applied ``revision_id``, if any."""
        return self._table.read().filter("NOT withdrawn").drop("withdrawn")

    def difference(self, change_id: str) -> DataFrame:
        """Return a merge's changelog, with ``weight`` 1 for added rows and -1 for removed rows."""
        new_rows = self._table.written_by(change_id)
        revised_ids = LookupTable(new_rows.select("crime_id"), ["crime_id"])
        old_rows = revised_ids.onto(
            self._table.read(before=change_id, near=new_rows), "left_semi"
        )
        changelog = new_rows.selectExpr("*", "1 AS weight").unionByName(
            old_rows.selectExpr("*", "-1 AS weight")
        )
        return changelog.filter("NOT withdrawn")


class SeriesStore:
    """Counts per grid_id and month, with each month's ``lag1``."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(spark, path, _MONTH_KEYS)

    def add(self, change_id: str, counts: DataFrame) -> None:
        """Add deltas from ``count_by_month``, which may be negative, to the stored counts.

        Only the grid_ids in ``counts`` are recomputed, and only changed rows are written.
        """
        if self._table.has(change_id):
            return
        count_cols = [name for name in counts.columns if name not in _MONTH_KEYS]
        rows = counts.selectExpr(
            "*", "monthly_count AS added", "bigint(NULL) AS stored_lag"
        )
        if self._table.exists:
            rows = materialise(rows)
            stored = (
                _ids(rows)
                .onto(self._table.read(near=rows), "left_semi")
                .selectExpr(
                    *counts.columns, "bigint(NULL) AS added", "lag1 AS stored_lag"
                )
            )
            sum_exprs = [
                expr(f"sum({name}) AS {name}")
                for name in (*count_cols, "added", "stored_lag")
            ]
            rows = rows.union(stored).groupBy(*_MONTH_KEYS).agg(*sum_exprs)
        changed = with_lag(rows).filter("added IS NOT NULL OR NOT lag1 <=> stored_lag")
        self._table.write(
            change_id, changed.drop("stored_lag").withColumn("change", lit(change_id))
        )

    def read(
        self, added_by: str | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Return the months that have incidents.

        Pass the latest change ID as ``added_by`` to include its count delta as ``added``.
        With ``near``, the scan is pruned to the buckets containing those rows' grid_ids.
        """
        rows = self._table.read(near=near).filter("monthly_count > 0")
        series = rows.drop("added", "change")
        if added_by is None:
            return series
        added = when(col("change") == added_by, coalesce("added", lit(0))).otherwise(0)
        return rows.select(*series.columns, added.alias("added"))

    def written_by(self, change_id: str) -> DataFrame:
        """Return the monthly rows written by the given change."""
        return self._table.written_by(change_id)


class FeatureStore:
    """The feature table, including the lag feature, and the monthly series used to update it."""

    def __init__(self, spark: SparkSession, store_dir: str, index: UnitIndex):
        """``index`` must contain the same units every time the store is opened."""
        self._spark, self._index = spark, index
        self._series = SeriesStore(spark, f"{store_dir}/monthly_counts")
        self.table = UpsertTable(
            spark, f"{store_dir}/features", ["fid"], bucket_by="grid_id"
        )

    def create(self, area: Area) -> None:
        """Create the area's feature table if it does not exist. Incidents are scanned only once."""
        if self.table.exists:
            return
        base_features = build_feature_table(
            area.units,
            area.incidents.filter("false"),
            area.layer_points,
            index=self._index,
        )
        base_features, _ = run_concurrently(
            self._spark,
            [
                partial(materialise, base_features.drop("shape")),
                partial(
                    self._series.add,
                    "history",
                    count_by_month(area.incidents, self._index),
                ),
            ],
        )
        self.table.create(_with_incident_features(base_features, self._series.read()))

    def add_incidents(
        self, change_id: str, incidents: DataFrame, weight_expr: str = "1"
    ) -> None:
        """Add raw incidents, weighted by a SQL expression, and upsert the affected units."""
        if self.table.has(change_id):
            return
        counts = count_by_month(
            clean_incidents(incidents), self._index, monthly_count=weight_expr
        )
        self._series.add(change_id, counts)
        changed_months = self._series.written_by(change_id)
        affected_ids = _ids(changed_months)
        units = affected_ids.onto(self.table.read(near=changed_months), "left_semi")
        series = affected_ids.onto(self._series.read(near=changed_months), "left_semi")
        self.table.write(change_id, _with_incident_features(units, series))

    def apply_revisions(
        self, change_id: str, incident_store: IncidentStore, revisions: DataFrame
    ) -> None:
        """Merge revisions into the incident store and propagate the changes to the features."""
        incident_store.merge(change_id, revisions)
        self.add_incidents(change_id, incident_store.difference(change_id), "weight")


def _ids(df: DataFrame) -> LookupTable:
    return LookupTable(df.select("grid_id").distinct(), ["grid_id"])


def _with_incident_features(features: DataFrame, series: DataFrame) -> DataFrame:
    """Recompute the count, rate and lag features from the monthly series."""
    updated = join_totals(
        features.drop("crime_count", "crime_lag1_mean"), summarise_months(series)
    )
    return with_crime_rate(updated.fillna(0, ["crime_count"])).select(*features.columns)
