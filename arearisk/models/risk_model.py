"""The four candidate regressors, and a wrapper for scoring, saving and loading a fitted model."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from arearisk.models.boosted_trees import Boosters
from arearisk.models.boosting import fit_boosted_trees
from arearisk.models.design import FULL_DATA_SPLIT, Design, Preparation, FeatureScaling
from arearisk.models.forest import fit_forest
from arearisk.models.regression import LinearFit, fit_linear, fit_poisson
from arearisk.models.tree_table import TreeTable
from arearisk.runtime import run_concurrently, create_literal_df
from arearisk.schema import require_columns
from arearisk.sources import storage

FittedModel = LinearFit | TreeTable | Boosters
Learner = Callable[[Design], FittedModel]

REGRESSION_LEARNERS: Mapping[str, Learner] = {
    "linear_regression": fit_linear,
    "poisson_regression": fit_poisson,
}
TREE_LEARNERS: Mapping[str, Learner] = {
    "random_forest": fit_forest,
    "gbt": fit_boosted_trees,
}
LEARNERS: Mapping[str, Learner] = {**REGRESSION_LEARNERS, **TREE_LEARNERS}

_FIT_TYPES_BY_ARTIFACT = {
    "weights": LinearFit,
    "branches": TreeTable,
    "boosted_trees": Boosters,
}


@dataclass(frozen=True)
class RiskModel:
    """A regressor fitted on all modelling rows, together with its feature preprocessing."""

    name: str
    preparation: Preparation
    fit: FittedModel

    @classmethod
    def train(cls, name: str, design: Design) -> "RiskModel":
        """Fit one of ``LEARNERS`` with its default hyperparameters."""
        return cls(
            name, design.preparation, LEARNERS[name](design.only(FULL_DATA_SPLIT))
        )

    def score(self, df: DataFrame, output_col: str = "predicted") -> DataFrame:
        """Add the model's unclipped prediction. Preprocessing uses training statistics only."""
        require_columns(df, self.preparation.features, "the rows to score")
        prepared_df = self.preparation.apply(
            df.selectExpr("*", f"{FULL_DATA_SPLIT} AS split")
        )
        scored_df = self.fit.predict(prepared_df)
        return scored_df.select(*df.columns, scored_df["predicted"].alias(output_col))

    def save(self, spark: SparkSession, path: str) -> str:
        """Save the model as a new version under ``path`` and return that version's directory."""
        artifact = next(
            key
            for key, fit_type in _FIT_TYPES_BY_ARTIFACT.items()
            if isinstance(self.fit, fit_type)
        )
        with storage.next_version(spark, path) as model_dir:
            metadata = {
                "name": self.name,
                "features": self.preparation.features,
                "scalings": [
                    scaling._asdict()
                    for scaling in self.preparation.scalings[FULL_DATA_SPLIT]
                ],
                "form": artifact,
                "fit": self.fit.save(spark, model_dir),
            }
            storage.write_json(spark, f"{model_dir}/model.json", metadata)
        return model_dir

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, version: str | None = None
    ) -> "RiskModel":
        """Load a saved model version from ``path``, defaulting to the latest."""
        model_dir = (
            f"{path}/{version}" if version else storage.latest_version(spark, path)
        )
        metadata = storage.read_json(spark, f"{model_dir}/model.json")
        if metadata is None:
            raise FileNotFoundError(f"There is no saved model in {model_dir}")
        if metadata["form"] not in _FIT_TYPES_BY_ARTIFACT:
            raise ValueError(
                f"The model in {model_dir} has an unknown form; train it again"
            )
        scalings = {
            FULL_DATA_SPLIT: [
                FeatureScaling(**scaling) for scaling in metadata["scalings"]
            ]
        }
        fit = _FIT_TYPES_BY_ARTIFACT[metadata["form"]].load(
            spark, model_dir, metadata["fit"]
        )
        return cls(
            metadata["name"], Preparation(tuple(metadata["features"]), scalings), fit
        )


def rank_importances(spark: SparkSession, models: list[RiskModel]) -> DataFrame:
    """Return each model's feature ``importance`` and rank (``place``), breaking ties by name."""
    rows = []
    importances = run_concurrently(spark, [model.fit.importances for model in models])
    for model, values in zip(models, importances, strict=True):
        pairs = zip(model.preparation.features, values, strict=True)
        ranked = sorted(pairs, key=lambda pair: (-pair[1], pair[0]))
        rows += [(model.name, *pair, rank) for rank, pair in enumerate(ranked, 1)]
    return create_literal_df(
        spark, rows, "model string, feature string, importance double, place int"
    )
