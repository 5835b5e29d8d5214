"""A classifier for candidate secrets: a character-level network with calibration and thresholds."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from arearisk.llm.arrays import lengths_to_offsets
from arearisk.llm.char_network import (
    CONTEXT_CHARS,
    VALUE_CHARS,
    CharNetwork,
    encode,
    sigmoid,
)
from arearisk.runtime import materialise_with_metrics
from arearisk.sources import storage

_CALIBRATION_INTERVAL = 4
_PIECES_PER_CALL = 4096


def _sample_findings(findings: DataFrame, max_per_class: int) -> dict[str, list]:
    """Sample distinct findings from each class by hash, so that reruns train on the same data."""
    examples, class_counts = materialise_with_metrics(
        findings.dropna(subset=["value", "secret"])
        .selectExpr(
            f"right(coalesce(before, ''), {CONTEXT_CHARS}) AS before",
            f"left(value, {VALUE_CHARS}) AS value",
            f"""left(concat(substring(value, {VALUE_CHARS + 1}), coalesce(after, '')),
                     {CONTEXT_CHARS}) AS after""",
            "coalesce(kind, '') AS kind",
            "boolean(secret) AS secret",
        )
        .distinct()
        .selectExpr("*", "xxhash64(*) AS draw"),
        secrets="count_if(secret)",
        others="count_if(NOT secret)",
    )
    class_size_sql = (
        f"IF(secret, {class_counts['secrets']}L, {class_counts['others']}L)"
    )
    return (
        examples.filter(f"pmod(draw, {class_size_sql}) < {max_per_class}")
        .orderBy("draw")
        .limit(2 * max_per_class)
        .selectExpr(
            "*", f"pmod(xxhash64(value), {_CALIBRATION_INTERVAL}) = 0 AS held_out"
        )
        .toArrow()
        .to_pydict()
    )


def fit_platt_scaling(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and offset that calibrate logits to probabilities (Platt, 1999)."""
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.stack([logits, np.ones(len(logits))], axis=1)
    params = np.zeros(2)
    for _ in range(30):
        probs = sigmoid(design @ params)
        hessian = design.T * (probs * (1 - probs)) @ design + 1e-3 * np.eye(2)
        params -= np.linalg.solve(hessian, design.T @ (probs - targets))
    return float(params[0]), float(params[1])


def select_recall_threshold(positive_probs: np.ndarray, recall: float) -> float | None:
    """Return a decision threshold of 0.5, or lower if needed to reach the target ``recall``.

    ``positive_probs`` are the predicted probabilities of held-out secrets. A new secret scores
    below the k-th lowest of n with probability at most k / (n + 1). Returns None if there are too
    few examples to guarantee the recall.
    """
    rank = math.floor((1 - recall) * (len(positive_probs) + 1))
    return min(0.5, float(np.sort(positive_probs)[rank - 1])) if rank else None


@dataclass(frozen=True)
class SecretModel:
    """A calibrated classifier with per-kind thresholds that fall back to ``default_threshold``."""

    network: CharNetwork
    slope: float
    offset: float
    thresholds: Mapping[str, float]
    default_threshold: float

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        recall: float = 0.98,
        max_per_class: int = 10_000,
        epochs: int = 6,
        seed: int = 42,
    ) -> "SecretModel":
        """Train on rows of ``before``, ``value``, ``after``, ``kind`` and the label ``secret``.

        At most ``2 * max_per_class`` findings are sampled. A quarter of the sampled values are held
        out for calibration and threshold selection. Rows with a null value or label are ignored. If
        there are too few secrets to guarantee the recall, every candidate is flagged.
        """
        sample = _sample_findings(findings, max_per_class)
        inputs = encode(
            list(zip(sample["before"], sample["value"], sample["after"], strict=True))
        )
        labels = np.array(sample["secret"], bool)
        held_out = np.array(sample["held_out"], bool)
        network = CharNetwork.train(inputs[~held_out], labels[~held_out], epochs, seed)
        logits = network.logits(inputs[held_out])
        slope, offset = fit_platt_scaling(logits, labels[held_out])
        positive_probs = sigmoid(slope * logits + offset)[labels[held_out]]
        kinds = np.array(sample["kind"], object)[held_out & labels]
        by_kind = {
            kind: select_recall_threshold(positive_probs[kinds == kind], recall)
            for kind in set(kinds)
        }
        thresholds = {
            kind: value for kind, value in by_kind.items() if value is not None
        }
        return cls(
            network,
            slope,
            offset,
            thresholds,
            select_recall_threshold(positive_probs, recall) or 0.0,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single JSON file."""
        weights = {
            name: values.tolist() for name, values in self.network.weights.items()
        }
        storage.write_json(spark, path, vars(self) | {"network": weights})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SecretModel":
        """Load a model written by ``save``."""
        saved = storage.read_json(spark, path)
        if saved is None:
            raise FileNotFoundError(f"There is no secret model at {path}")
        weights = {
            name: np.array(values, np.float32)
            for name, values in saved["network"].items()
        }
        return cls(**saved | {"network": CharNetwork(weights)})

    def threshold(self, kind: str) -> float:
        """Return the minimum probability at which a candidate of this kind is flagged."""
        return self.thresholds.get(kind, self.default_threshold)

    def probabilities(self, spans: Sequence[tuple[str, int, int]]) -> np.ndarray:
        """Return the probability that each (text, start, end) span is a secret.

        A long value is split into chunks, each scored with its own context, and the maximum score
        is used.
        """
        chunk_starts = [range(start, end, VALUE_CHARS) for _, start, end in spans]
        chunks = (
            extract_context(text, pos, min(pos + VALUE_CHARS, end))
            for (text, _, end), starts in zip(spans, chunk_starts, strict=True)
            for pos in starts
        )
        logits = [
            self.network.logits(encode(batch))
            for batch in batched(chunks, _PIECES_PER_CALL)
        ]
        span_offsets = lengths_to_offsets([*map(len, chunk_starts)])[:-1]
        max_logits = np.maximum.reduceat(np.concatenate([[], *logits]), span_offsets)
        return sigmoid(self.slope * max_logits + self.offset)


def extract_context(text: str, start: int, end: int) -> tuple[str, str, str]:
    """Return (before, value, after) for a span, with up to ``CONTEXT_CHARS`` on each side."""
    before = text[max(0, start - CONTEXT_CHARS) : start]
    after = text[end : end + CONTEXT_CHARS]
    return before, text[start:end], after
