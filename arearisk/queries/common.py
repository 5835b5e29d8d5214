"""Loading and preparation steps shared by several queries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from arearisk.models.design import Design
from arearisk.models.risk_model import RiskModel
from arearisk.models.validation import select_modelling_rows
from arearisk.operators.cleaning import clean_incidents, parse_units
from arearisk.operators.features import build_feature_table
from arearisk.operators.unit_index import UnitIndex
from arearisk.plans.saved_run import SavedRun
from arearisk.plans.upkeep import FeatureStore, IncidentStore
from arearisk.runtime import run_concurrently, materialise, new_scratch_dir
from arearisk.sources.delivery import Conventions, read_delivery
from arearisk.sources.tables import (
    CITY_TABLES,
    Area,
    read_city,
    read_table,
    read_tables,
)


def load_city_units(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the city's units with parsed geometries."""
    return parse_units(read_table(spark, input_dir, "spatial_units"))


def load_incidents_and_units(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the city's cleaned incidents and parsed units."""
    incidents, units = read_tables(spark, input_dir, "incidents", "spatial_units")
    return clean_incidents(incidents), parse_units(units)


def build_area_features(area: Area, use_lag: bool = True) -> DataFrame:
    """Build an area's feature table, including geometries."""
    return build_feature_table(area.units, area.incidents, area.layer_points, use_lag)


def build_city_features(
    spark: SparkSession, input_dir: str, use_lag: bool = True
) -> DataFrame:
    """Build the city's feature table, including geometries."""
    return build_area_features(read_city(spark, input_dir), use_lag)


def build_city_design(
    spark: SparkSession, input_dir: str, use_lag: bool = True
) -> Design:
    """Preprocess the city's modelling rows, without geometries, for a fit on the full dataset."""
    rows = select_modelling_rows(build_city_features(spark, input_dir, use_lag))
    return Design.fit(materialise(rows.drop("shape")))


def build_linear_run(
    spark: SparkSession, input_dir: str, with_shapes: bool = False
) -> SavedRun:
    """Fit a linear regression on the city's crime rates and return the run without saving it."""
    rows = select_modelling_rows(build_city_features(spark, input_dir))
    design = Design.fit(materialise(rows if with_shapes else rows.drop("shape")))
    return SavedRun(
        RiskModel.train("linear_regression", design), design.target, design.rows
    )


def save_linear_run(spark: SparkSession, input_dir: str) -> str:
    """Save the result of ``build_linear_run`` to a new directory and return its path."""
    run_dir = new_scratch_dir(spark, "run")
    build_linear_run(spark, input_dir, with_shapes=True).save(run_dir)
    return run_dir


def build_revised_feature_store(spark: SparkSession, input_dir: str) -> FeatureStore:
    """Build the city's feature store and apply the incident revisions as change 'revisions'."""
    *raw_tables, revisions = read_tables(
        spark, input_dir, *CITY_TABLES, "incident_revisions"
    )
    city = Area.from_raw(*raw_tables)
    store_dir = new_scratch_dir(spark, "features")
    incident_store = IncidentStore(spark, f"{store_dir}/incidents")
    feature_store = FeatureStore(spark, store_dir, UnitIndex.build(city.units))
    run_concurrently(
        spark,
        [
            partial(incident_store.create, raw_tables[0]),
            partial(feature_store.create, city),
        ],
    )
    feature_store.apply_revisions("revisions", incident_store, revisions)
    return feature_store


def load_towns_from_files(
    spark: SparkSession, input_dir: str
) -> tuple[Area, DataFrame]:
    """Load an area from the delivered files and return it with the list of rejected files."""
    files = read_tables(spark, input_dir, "unit_files", "point_files")
    return read_delivery(*files, Conventions(any_system=False))
