"""Refit job: update a saved run with corrected data and compare the resulting risk scores.

Model selection is not repeated. The run's model type is refitted with the same target and feature
order, and saved to the same directory. Readers see the previous run until the new metadata is
committed, so the job can be interrupted at any point and safely rerun.
"""

import hashlib
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from arearisk.models.design import FULL_DATA_SPLIT
from arearisk.models.progress import load_or_fit_design
from arearisk.models.risk_model import LEARNERS, Learner, RiskModel, rank_importances
from arearisk.models.validation import select_modelling_rows
from arearisk.plans.report import RiskReport
from arearisk.plans.saved_run import SavedRun, commit, require_run_metadata
from arearisk.plans.training import (
    CV_RESULTS,
    IMPORTANCES,
    PREDICTIONS,
    actual_and_predicted,
)
from arearisk.runtime import run_concurrently, materialise_with_metrics
from arearisk.schema import ROW_KEYS, require_columns
from arearisk.sources.exports import write_csv, write_geojson


def stage_refit(
    run_dir: str, features: DataFrame, learners: Mapping[str, Learner] = LEARNERS
) -> dict:
    """Refit the model, stage the new run's artifacts, and return the metadata to commit.

    A run trained without the lag feature is refitted without it, and an early-stopped booster keeps
    its number of trees. An interrupted tree fit resumes if the modelling rows are unchanged.
    """
    spark = features.sparkSession
    metadata = require_run_metadata(spark, run_dir)
    model_name, target, feature_cols = (
        metadata[key] for key in ("best_model", "target", "feature_cols")
    )
    if model_name not in learners:
        raise ValueError(
            f"The run's model {model_name!r} is none of {sorted(learners)}"
        )
    require_columns(features, (*feature_cols, target, "shape"), "the feature table")
    if not (use_lag := metadata.get("use_lag", True)):
        features = features.withColumn("crime_lag1_mean", lit(None).cast("double"))
    checksum_cols = "* EXCEPT (shape)"
    rows, metrics = materialise_with_metrics(
        select_modelling_rows(features, target),
        checksum=f"sum(CAST(xxhash64({checksum_cols}) AS decimal(28)))",
    )
    fingerprint = hashlib.sha256(
        repr((metrics["checksum"], target, feature_cols)).encode()
    ).hexdigest()[:32]
    design = load_or_fit_design(
        rows,
        f"{run_dir}/progress/{fingerprint}",
        [FULL_DATA_SPLIT],
        feature_cols,
        target,
    )
    options = metadata.get("options", {})
    model = RiskModel(
        model_name, design.preparation, learners[model_name](design, **options)
    )

    versions = metadata["versions"]
    artifact_paths = []
    if CV_RESULTS in versions:
        artifact_paths.append(f"{run_dir}/{CV_RESULTS}/{versions[CV_RESULTS]}")
    if IMPORTANCES in versions:
        importances = rank_importances(spark, [model]).coalesce(1)
        artifact_paths.append(write_csv(importances, f"{run_dir}/{IMPORTANCES}"))
    if PREDICTIONS in versions:
        artifact_paths.append(
            write_geojson(
                actual_and_predicted(model, design), f"{run_dir}/{PREDICTIONS}"
            )
        )
    return SavedRun(model, target, rows, use_lag, options).stage(
        run_dir, artifact_paths
    )


def refit(
    run_dir: str, features: DataFrame, learners: Mapping[str, Learner] = LEARNERS
) -> SavedRun:
    """Refit the saved run on ``features``, commit it, and return the reloaded run."""
    spark = features.sparkSession
    commit(spark, run_dir, stage_refit(run_dir, features, learners))
    return SavedRun.load(spark, run_dir)


def compare_run_risks(
    old_run: SavedRun, new_run: SavedRun, min_population: float = 0
) -> DataFrame:
    """Return each unit's ``rate``, ``risk`` and ``high_risk``, prefixed ``old_`` and ``new_``.

    Each run uses its own default threshold. A unit missing from a run has nulls in its columns.
    """
    join_keys = [
        name
        for name in ROW_KEYS
        if name in old_run.rows.columns and name in new_run.rows.columns
    ]
    if not join_keys:
        raise ValueError(
            f"Comparing runs needs units numbered by one of {list(ROW_KEYS)}"
        )

    def build_prefixed_report(run: SavedRun, prefix: str) -> DataFrame:
        return RiskReport.build(run, min_population).units.selectExpr(
            *join_keys,
            f"grid_id AS {prefix}_grid_id",
            f"crime_rate AS {prefix}_rate",
            f"predicted_risk AS {prefix}_risk",
            f"high_risk AS {prefix}_high_risk",
        )

    report_tasks = [
        partial(build_prefixed_report, old_run, "old"),
        partial(build_prefixed_report, new_run, "new"),
    ]
    old_report, new_report = run_concurrently(old_run.rows.sparkSession, report_tasks)
    return old_report.join(new_report, join_keys, "full").selectExpr(
        *join_keys,
        "coalesce(new_grid_id, old_grid_id) AS grid_id",
        f"* EXCEPT ({', '.join(join_keys)}, old_grid_id, new_grid_id)",
    )
