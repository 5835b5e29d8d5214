"""Save and load the run directory that training writes and reporting reads.

The directory contains ``best_model/``, the modelling rows as GeoJSON in ``feature_table/``, and
``metadata.json``. The metadata records the version of each artifact in the run, and is replaced
atomically as the final step. Until then readers see the previous run, even if a retraining job
has left partial output.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from arearisk.models.risk_model import RiskModel
from arearisk.runtime import run_concurrently
from arearisk.sources import storage
from arearisk.sources.exports import read_geojson, write_geojson

METADATA = "metadata.json"
MODEL = "best_model"
FEATURE_TABLE = "feature_table"


def read_metadata(spark: SparkSession, run_dir: str) -> dict:
    """Return the metadata of the last committed run, or an empty dict if there is none."""
    return storage.read_json(spark, f"{run_dir}/{METADATA}") or {}


def require_run_metadata(spark: SparkSession, run_dir: str) -> dict:
    """Like ``read_metadata``, but raise if no run is committed or an artifact is missing."""
    required_artifacts = (METADATA, MODEL, FEATURE_TABLE)
    missing = [
        artifact
        for artifact in required_artifacts
        if not storage.exists(spark, f"{run_dir}/{artifact}")
    ]
    if missing:
        raise FileNotFoundError(f"The run in {run_dir} lacks {', '.join(missing)}")
    metadata = read_metadata(spark, run_dir)
    if not metadata.get("versions"):
        raise FileNotFoundError(
            f"The run in {run_dir} is unfinished; train again to finish it"
        )
    return metadata


def commit(spark: SparkSession, run_dir: str, metadata: dict) -> None:
    """Make a staged run current. Committing an earlier run's metadata rolls back to that run."""
    storage.write_json(spark, f"{run_dir}/{METADATA}", metadata)


@dataclass(frozen=True)
class SavedRun:
    """A fitted model, its target column name, and its modelling rows with geometries.

    ``options`` holds the learner hyperparameters selected during training, which a refit reuses.
    """

    model: RiskModel
    target: str
    rows: DataFrame
    use_lag: bool = True
    options: Mapping[str, float] = field(default_factory=dict)

    def save(self, run_dir: str, extra_artifacts: Sequence[str] = ()) -> None:
        """Save the run, replacing any earlier one, and record ``extra_artifacts`` version paths."""
        commit(self.rows.sparkSession, run_dir, self.stage(run_dir, extra_artifacts))

    def stage(self, run_dir: str, extra_artifacts: Sequence[str] = ()) -> dict:
        """Write the artifacts without committing them, and return the metadata for ``commit``."""
        spark = self.rows.sparkSession
        write_tasks = [
            partial(self.model.save, spark, f"{run_dir}/{MODEL}"),
            partial(write_geojson, self.rows, f"{run_dir}/{FEATURE_TABLE}"),
        ]
        artifact_paths = [*run_concurrently(spark, write_tasks), *extra_artifacts]
        return {
            "best_model": self.model.name,
            "target": self.target,
            "feature_cols": self.model.preparation.features,
            "use_lag": self.use_lag,
            "options": dict(self.options),
            "booster_available": True,
            "property_types": dict(self.rows.drop("shape").dtypes),
            "versions": dict(path.split("/")[-2:] for path in artifact_paths),
        }

    @classmethod
    def load(cls, spark: SparkSession, run_dir: str) -> "SavedRun":
        """Load a committed run using only its directory. Raise if an artifact is missing."""
        metadata = require_run_metadata(spark, run_dir)
        versions = metadata["versions"]
        model = RiskModel.load(spark, f"{run_dir}/{MODEL}", versions[MODEL])
        expected = (metadata["best_model"], tuple(metadata["feature_cols"]))
        if (model.name, model.preparation.features) != expected:
            raise ValueError(
                f"The model in {run_dir} is not the one that the metadata describes"
            )
        schema_ddl = ", ".join(
            f"`{name}` {dtype}" for name, dtype in metadata["property_types"].items()
        )
        table_path = f"{run_dir}/{FEATURE_TABLE}/{versions[FEATURE_TABLE]}"
        rows = read_geojson(spark, table_path, StructType.fromDDL(schema_ddl))
        use_lag = metadata.get("use_lag", True)
        options = metadata.get("options", {})
        return cls(model, metadata["target"], rows, use_lag, options)
