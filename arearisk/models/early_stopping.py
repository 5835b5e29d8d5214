"""Early stopping for boosting, based on the validation error on held-out spatial blocks.

The bins and residuals of the held-out rows are checkpointed, so the rows are binned once and each
tree is evaluated only twice, however often the stopping criterion is checked. Only the mean error
of each round is collected to the driver.
"""

from collections.abc import Sequence

from pyspark.sql.functions import avg, expr

from arearisk.models.boosted_trees import Boosters
from arearisk.models.design import FULL_DATA_SPLIT, Design
from arearisk.runtime import IterationCheckpoint

# A round counts as an improvement only if it lowers the best error by more than this fraction.
MIN_IMPROVEMENT = 0.001


def find_best_iteration(errors: Sequence[float], patience: int) -> int:
    """Return the first tree count that the next ``patience`` rounds, if any, do not improve on."""
    best_iteration = 1
    for iteration, error in enumerate(errors, 1):
        if iteration - best_iteration <= patience and error < errors[
            best_iteration - 1
        ] * (1 - MIN_IMPROVEMENT):
            best_iteration = iteration
    return best_iteration


class EarlyStopping:
    """Tracks the mean held-out RMSE across folds, storing the held-out rows in ``checkpoint``."""

    def __init__(self, design: Design, patience: int, checkpoint: IterationCheckpoint):
        if patience < 1 or design.splits == [FULL_DATA_SPLIT]:
            raise ValueError(
                "Stopping early needs folds, and a patience of at least one tree"
            )
        self._rows = design.held_out().select("split", "features", "actual")
        self._patience = patience
        self._state = checkpoint
        self._errors = []

    @property
    def trees(self) -> int:
        """The best number of trees found so far."""
        return find_best_iteration(self._errors, self._patience)

    def is_due(self, model: Boosters) -> bool:
        """Evaluate the trees added since the last call and return whether training should stop."""
        new_rounds = model.rounds(len(self._errors))
        if new_rounds.trees.size:
            binned_df = (
                self._rows if self._errors else model.coding.with_bins(self._rows)
            )
            validation_df = self._state.replace(binned_df.drop("features"))
            mean_rmse_df = (
                new_rounds.errors_of_binned(validation_df)
                .groupBy("trees")
                .agg(avg("rmse"))
            )
            self._errors += [error for _, error in sorted(mean_rmse_df.collect())]
            residual = expr("actual - predicted AS actual")
            self._rows = new_rounds.predict_binned(validation_df).select(
                "split", "bins", residual
            )
        return len(self._errors) - self.trees >= self._patience
