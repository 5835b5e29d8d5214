"""Checkpoints for long-running fits, so that a restarted job can resume."""

import hashlib
import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from arearisk.models.design import Design, Preparation
from arearisk.runtime import new_scratch_dir
from arearisk.sources import storage


@dataclass(frozen=True)
class Progress:
    """The checkpoint directory of one fit. Each named result is computed once and then reused."""

    spark: SparkSession
    folder: str

    @classmethod
    def of(cls, design: Design, *params: Any) -> "Progress":
        """Locate a fit's checkpoints, shared only by fits with the same root and configuration."""
        spark = design.rows.sparkSession
        if design.progress is None:
            return cls(spark, new_scratch_dir(spark, "fit"))
        cache_key = json.dumps(
            [design.target, design.preparation.to_json(), params]
        ).encode()
        return cls(
            spark, f"{design.progress}/{hashlib.sha256(cache_key).hexdigest()[:16]}"
        )

    def document(self, name: str, compute: Callable[[], Any]) -> Any:
        """Load a small result from its JSON checkpoint, computing and saving it if missing."""
        path = f"{self.folder}/{name}.json"
        if (result := storage.read_json(self.spark, path)) is None:
            storage.write_json(self.spark, path, result := compute())
        return result

    def output(self, name: str, write: Callable[[str], None]) -> str:
        """Return the directory of a large result, calling ``write`` to populate it if missing."""
        path = f"{self.folder}/{name}"
        try:
            return storage.latest_version(self.spark, path)
        except FileNotFoundError:
            pass
        with storage.next_version(self.spark, path) as version_dir:
            write(version_dir)
        return version_dir


def load_or_fit_design(
    df: DataFrame,
    checkpoint_dir: str,
    splits: Sequence[int],
    features: Sequence[str],
    target: str,
) -> Design:
    """Run a resumable ``Design.fit``. ``checkpoint_dir`` must be unique to this dataset.

    The preprocessing parameters are checkpointed too. Refitting could change their least
    significant bits, making them inconsistent with the trees already trained.
    """

    def fit_preparation() -> dict:
        return Design.fit(df, splits, features, target).preparation.to_json()

    payload = Progress(df.sparkSession, checkpoint_dir).document(
        "preparation", fit_preparation
    )
    return Design(df, target, Preparation.from_json(payload), f"{checkpoint_dir}/fits")
