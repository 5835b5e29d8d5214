"""A small character-level CNN that classifies a value using its text and surrounding context.

Each example is a row of character IDs in three parts: left context, value and right context. The
IDs are embedded and convolved. The activations are max-pooled over each part and mean-pooled over
the value, then passed through one hidden layer to produce a logit.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

CONTEXT_CHARS, VALUE_CHARS = 32, 48

_WIDTH = 5
_EMBEDDING = 12
_FILTERS = 32
_HIDDEN = 24
_VALUE_SLICE = slice(CONTEXT_CHARS, CONTEXT_CHARS + VALUE_CHARS)
_INPUT_SLICES = (
    slice(0, _VALUE_SLICE.start),
    _VALUE_SLICE,
    slice(_VALUE_SLICE.stop, None),
)
_BATCH_SIZE = 64

# Character IDs are ASCII codes, except that 0 is padding and 127 is out-of-vocabulary.
_VOCAB_SIZE = 128


def encode(examples: Sequence[tuple[str, str, str]]) -> np.ndarray:
    """Encode each (before, value, after) as a padded row of IDs. Each part must fit its width."""
    padded = "".join(
        before.rjust(CONTEXT_CHARS, "\0")
        + value.ljust(VALUE_CHARS, "\0")
        + after.ljust(CONTEXT_CHARS, "\0")
        for before, value, after in examples
    )
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4").clip(
        max=_VOCAB_SIZE - 1
    )
    return code_points.astype(np.uint8).reshape(-1, _VALUE_SLICE.stop + CONTEXT_CHARS)


def _build_char_features() -> np.ndarray:
    """Build one-hot features plus character-class flags, so that rare characters share weights."""
    predicates = (str.islower, str.isupper, str.isdigit, str.isspace)
    class_flags = [
        [predicate(chr(char_id)) for predicate in predicates]
        for char_id in range(_VOCAB_SIZE)
    ]
    features = np.hstack([np.eye(_VOCAB_SIZE), class_flags]).astype(np.float32)
    features[0] = 0
    return features


_CHAR_FEATURES = _build_char_features()


@dataclass(frozen=True)
class CharNetwork:
    """A character-level CNN, with its weights keyed by parameter name."""

    weights: dict[str, np.ndarray]

    @classmethod
    def random(cls, rng: np.random.Generator) -> "CharNetwork":
        """Create an untrained network with randomly initialised weights."""
        shapes = {
            "filters": (_EMBEDDING * _WIDTH, _FILTERS),
            "hidden": ((len(_INPUT_SLICES) + 1) * _FILTERS, _HIDDEN),
            "output": (_HIDDEN, 1),
        }
        weights = {
            "embedding": rng.normal(0, 0.5, (_CHAR_FEATURES.shape[1], _EMBEDDING))
        }
        for name, (fan_in, fan_out) in shapes.items():
            weights[name] = rng.normal(0, fan_in**-0.5, (fan_in, fan_out))
            weights[f"{name}_bias"] = np.zeros(fan_out)
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()}
        )

    @classmethod
    def train(
        cls,
        char_ids: np.ndarray,
        labels: np.ndarray,
        epochs: int,
        seed: int,
        learning_rate: float = 0.01,
    ) -> "CharNetwork":
        """Minimise cross-entropy loss using Adam, decaying the learning rate linearly to zero."""
        rng = np.random.default_rng(seed)
        network = cls.random(rng)
        permutations = (rng.permutation(len(labels)) for _ in range(epochs))
        batches = [
            p[i : i + _BATCH_SIZE]
            for p in permutations
            for i in range(0, len(p), _BATCH_SIZE)
        ]
        first_moment = dict.fromkeys(network.weights, 0.0)
        second_moment = dict.fromkeys(network.weights, 0.0)
        for step, batch in enumerate(batches, 1):
            step_size = (
                learning_rate
                * (1 - step / len(batches))
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in network.gradients(
                char_ids[batch], labels[batch]
            ).items():
                first_moment[name] = 0.9 * first_moment[name] + 0.1 * gradient
                second_moment[name] = 0.999 * second_moment[name] + 0.001 * gradient**2
                network.weights[name] -= (
                    step_size
                    * first_moment[name]
                    / (np.sqrt(second_moment[name]) + 1e-8)
                )
        return network

    def _layer(self, name: str, inputs: np.ndarray) -> np.ndarray:
        return inputs @ self.weights[name] + self.weights[f"{name}_bias"]

    def _forward(self, char_ids: np.ndarray) -> tuple[np.ndarray, ...]:
        padded = np.pad(char_ids, ((0, 0), (_WIDTH // 2, _WIDTH // 2)))
        window_char_ids = sliding_window_view(padded, _WIDTH, axis=1).ravel()
        windows = (
            (_CHAR_FEATURES @ self.weights["embedding"])
            .take(window_char_ids, axis=0)
            .reshape(char_ids.size, -1)
        )
        activations = (
            self._layer("filters", windows).clip(min=0).reshape(*char_ids.shape, -1)
        )
        value_mask = (char_ids[:, _VALUE_SLICE, None] > 0).astype(activations.dtype)
        pool_weights = value_mask / value_mask.sum(axis=1, keepdims=True).clip(min=1)
        max_pooled = [activations[:, part].max(axis=1) for part in _INPUT_SLICES]
        pooled = np.hstack(
            [*max_pooled, (activations[:, _VALUE_SLICE] * pool_weights).sum(axis=1)]
        )
        hidden = self._layer("hidden", pooled).clip(min=0)
        return (
            window_char_ids,
            windows,
            activations,
            pool_weights,
            pooled,
            hidden,
            self._layer("output", hidden),
        )

    def logits(self, char_ids: np.ndarray) -> np.ndarray:
        """Return the uncalibrated logit for each row."""
        logits = np.zeros(len(char_ids))
        for i in range(0, len(char_ids), _BATCH_SIZE):
            logits[i : i + _BATCH_SIZE] = self._forward(char_ids[i : i + _BATCH_SIZE])[
                -1
            ][:, 0]
        return logits

    def gradients(
        self, char_ids: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss by backpropagation."""
        window_char_ids, windows, activations, pool_weights, pooled, hidden, logits = (
            self._forward(char_ids)
        )
        weight_grads = {}

        def backprop_layer(
            name: str, inputs: np.ndarray, grad: np.ndarray
        ) -> np.ndarray:
            weight_grads[name], weight_grads[f"{name}_bias"] = (
                inputs.T @ grad,
                grad.sum(axis=0),
            )
            return grad @ self.weights[name].T

        grad = backprop_layer(
            "output", hidden, (sigmoid(logits) - labels[:, None]) / len(labels)
        )
        grad = backprop_layer("hidden", pooled, grad * (hidden > 0))
        *max_pool_grads, mean_pool_grad = np.split(
            grad[:, None], len(_INPUT_SLICES) + 1, axis=2
        )
        activation_grad = np.zeros_like(activations)
        for part, part_grad in zip(_INPUT_SLICES, max_pool_grads, strict=True):
            np.put_along_axis(
                activation_grad[:, part],
                activations[:, part].argmax(1, keepdims=True),
                part_grad,
                1,
            )
        activation_grad[:, _VALUE_SLICE] += pool_weights * mean_pool_grad
        grad = backprop_layer(
            "filters",
            windows,
            (activation_grad * (activations > 0)).reshape(-1, _FILTERS),
        )
        char_grads = [
            np.bincount(window_char_ids, dim_grad, _VOCAB_SIZE)
            for dim_grad in grad.reshape(-1, _EMBEDDING).T
        ]
        return weight_grads | {"embedding": _CHAR_FEATURES.T @ np.transpose(char_grads)}


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)
