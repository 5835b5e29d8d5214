"""Queries that merge revisions and late-arriving data into stored tables."""

from pyspark.sql import DataFrame, SparkSession

from arearisk.operators.features import count_by_month
from arearisk.operators.unit_index import UnitIndex
from arearisk.plans.upkeep import IncidentStore, SeriesStore
from arearisk.queries.common import (
    load_incidents_and_units,
    build_revised_feature_store,
)
from arearisk.runtime import new_scratch_dir
from arearisk.sources.tables import read_tables

LATE_LOAD_START = "2024-12-01 00:00:00"


def merge_incident_revisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply each incident's latest revision as an upsert or delete and return the stored table."""
    incidents_df, revisions_df = read_tables(
        spark, sf_dir, "incidents", "incident_revisions"
    )
    store = IncidentStore(spark, new_scratch_dir(spark, "incidents"))
    store.create(incidents_df)
    store.merge("revisions", revisions_df)
    return store.read()


def refresh_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the feature table after applying revisions, with each unit's incident count change."""
    feature_store = build_revised_feature_store(spark, sf_dir)
    old_counts_df = feature_store.table.read(before="revisions").selectExpr(
        "fid", "crime_count AS old_count"
    )
    joined_df = feature_store.table.read().join(old_counts_df, "fid")
    return joined_df.selectExpr(
        "* EXCEPT (old_count)", "crime_count - old_count AS count_change"
    )


def backfill_late_months(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the monthly series after backfilling incidents received from December 2024 onwards."""
    incidents_df, units_df = load_incidents_and_units(spark, sf_dir)
    unit_index = UnitIndex.build(units_df)
    series_store = SeriesStore(spark, new_scratch_dir(spark, "series"))
    is_late_load = f"received_at >= TIMESTAMP_NTZ '{LATE_LOAD_START}'"
    series_store.add(
        "history",
        count_by_month(incidents_df.filter(f"NOT {is_late_load}"), unit_index),
    )
    series_store.add(
        "load", count_by_month(incidents_df.filter(is_late_load), unit_index)
    )
    return series_store.read(added_by="load")
