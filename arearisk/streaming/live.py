"""Streaming jobs that incrementally update monthly counts, features and risk scores.

Incidents count towards their event month however late they arrive, so there is no watermark. State
lives in the stored tables: each micro-batch is aggregated by unit and month, only the buckets of
affected units are read, and only changed rows are written.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from arearisk.models.design import Design
from arearisk.models.risk_model import RiskModel
from arearisk.models.validation import select_modelling_rows
from arearisk.operators.cleaning import clean_incidents
from arearisk.operators.features import count_by_month
from arearisk.operators.risk import compute_default_thresholds, flag_high_risk
from arearisk.operators.unit_index import UnitIndex
from arearisk.plans.upkeep import FeatureStore, SeriesStore
from arearisk.runtime import materialise
from arearisk.sources import storage
from arearisk.sources.stored_table import UpsertTable
from arearisk.sources.tables import Area
from arearisk.streaming.feeds import for_each_batch

_IS_LATE = "int(trunc(CAST(received_at AS date), 'month') > year_month)"


class LiveMonthlyCounts:
    """Maintains each unit's ``monthly_count`` and ``late_count`` (received in a later month)."""

    def __init__(self, output_dir: str, units: DataFrame):
        self._folder = output_dir
        self._index = UnitIndex.build(units)
        self.series = SeriesStore(units.sparkSession, f"{output_dir}/monthly_counts")

    def apply(self, batch_id: str, incidents_df: DataFrame) -> None:
        """Add a micro-batch of raw incidents to the monthly counts."""
        counts_df = count_by_month(
            clean_incidents(incidents_df), self._index, late_count=_IS_LATE
        )
        self.series.add(batch_id, counts_df)

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query over raw incidents."""
        return for_each_batch(stream_df, self._folder, trigger_interval, self.apply)


class LiveFeatures:
    """Maintains the feature table, initialised on first use from ``area`` and any history in it."""

    def __init__(self, output_dir: str, area: Area):
        self._folder = output_dir
        self.features = FeatureStore(
            area.units.sparkSession, output_dir, UnitIndex.build(area.units)
        )
        self.features.create(area)

    def apply(self, batch_id: str, incidents_df: DataFrame) -> None:
        """Update the feature table with a micro-batch of raw incidents."""
        self.features.add_incidents(batch_id, incidents_df)

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query over raw incidents."""
        return for_each_batch(stream_df, self._folder, trigger_interval, self.apply)


class LiveRiskScores(LiveFeatures):
    """Maintains risk scores and flags using a model and threshold fitted once on historical data."""

    def __init__(
        self, output_dir: str, area: Area, model_name: str = "linear_regression"
    ):
        super().__init__(output_dir, area)
        self._spark = area.units.sparkSession
        self.scores = UpsertTable(
            self._spark, f"{output_dir}/scores", ["fid"], bucket_by="grid_id"
        )
        if not self.scores.exists:
            self._freeze(model_name)
        self._model = RiskModel.load(self._spark, f"{output_dir}/model")
        self._threshold = storage.read_json(
            self._spark, f"{output_dir}/threshold.json"
        )["threshold"]

    def _freeze(self, model_name: str) -> None:
        train_df = select_modelling_rows(self.features.table.read())
        model = RiskModel.train(model_name, Design.fit(train_df))
        scored_df = materialise(_score_units(model, train_df))
        (threshold,) = compute_default_thresholds(scored_df, ["predicted_risk"])
        model.save(self._spark, f"{self._folder}/model")
        storage.write_json(
            self._spark, f"{self._folder}/threshold.json", {"threshold": threshold}
        )
        flag_cols = dict.fromkeys(
            ("was_high_risk", "high_risk"), flag_high_risk("predicted_risk", threshold)
        )
        self.scores.create(scored_df.withColumns(flag_cols))

    def apply(self, batch_id: str, incidents_df: DataFrame) -> None:
        """Update the features with a micro-batch of raw incidents and rescore the affected units."""
        super().apply(batch_id, incidents_df)
        scored_df = _score_units(
            self._model, select_modelling_rows(self.features.table.written_by(batch_id))
        )
        flagged_df = scored_df.withColumn(
            "high_risk", flag_high_risk("predicted_risk", self._threshold)
        )
        baseline_flags_df = self.scores.read(near=scored_df).select(
            "fid", "was_high_risk"
        )
        self.scores.write(batch_id, flagged_df.join(baseline_flags_df, "fid"))


def _score_units(model: RiskModel, features_df: DataFrame) -> DataFrame:
    scored_df = model.score(features_df, "predicted_risk")
    return scored_df.select("fid", "grid_id", "crime_count", "predicted_risk")
