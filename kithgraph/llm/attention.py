"""A multiple instance learning classifier that learns instance importance from bag-level labels only.

A single layer encodes each instance. Gated attention weights the encodings within a bag, and a logistic unit scores
their weighted sum (Ilse, Tomczak and Welling, "Attention-based deep multiple instance learning").
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from kithgraph.functions.arrays import counts_to_offsets, owners, concat_ranges

_ENCODING_WIDTH, _ATTENTION_WIDTH = 32, 16
_BAGS_PER_STEP = 64
_EPOCHS, _FEWEST_STEPS = 6, 300
_LEARNING_RATE = 0.01
# L2 regularisation strength, in units of one bag's loss. Prevents overfitting on small samples.
_PRIOR_STRENGTH = 2.0
# Added to each feature's standard deviation so that standardisation does not amplify near-constant features.
_MIN_FEATURE_SCALE = 0.05


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


class PoolingOutput(NamedTuple):
    """Forward-pass activations after the encoder. ``bags`` and ``scores`` are per bag; the rest are per instance."""

    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    bags: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class AttentionModel:
    """A gated attention classifier. Bags are the rows of a ragged array of instances and must be non-empty."""

    centre: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, centre: np.ndarray, spread: np.ndarray) -> AttentionModel:
        """Initialise a model that scores every bag 0.5."""
        rng = np.random.default_rng(0)
        shapes = {
            "encoder": (len(centre), _ENCODING_WIDTH),
            "content": (_ENCODING_WIDTH, _ATTENTION_WIDTH),
            "gate": (_ENCODING_WIDTH, _ATTENTION_WIDTH),
            "attention": (_ATTENTION_WIDTH,),
        }
        weights = {
            name: rng.standard_normal(shape) / math.sqrt(shape[0])
            for name, shape in shapes.items()
        }
        weights |= {
            "encoder_bias": np.zeros(_ENCODING_WIDTH),
            "output": np.zeros(_ENCODING_WIDTH),
            "bias": np.zeros(1),
        }
        return cls(
            centre,
            spread,
            {name: values.astype(centre.dtype) for name, values in weights.items()},
        )

    @classmethod
    def fit(
        cls, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> AttentionModel:
        """Minimise the cross-entropy against ``labels`` in [0, 1] using Adam with a fixed seed."""
        if not len(labels):
            return cls.untrained(*np.ones((2, features.shape[1]), np.float32))
        centre = features.mean(axis=0, dtype=np.float32)
        mean_squares = np.einsum(
            "ij,ij->j", features, features, dtype=np.float32
        ) / len(features)
        model = cls.untrained(
            centre,
            np.sqrt(np.maximum(mean_squares - centre**2, 0)) + _MIN_FEATURE_SCALE,
        )

        rng = np.random.default_rng(1)
        bag_sizes = np.diff(offsets)
        moments = {
            name: np.zeros((2, *values.shape), np.float32)
            for name, values in model.weights.items()
        }
        num_steps = max(_FEWEST_STEPS, _EPOCHS * len(labels) // _BAGS_PER_STEP)
        for step in range(1, num_steps + 1):
            batch = rng.integers(len(labels), size=_BAGS_PER_STEP)
            instances = features[concat_ranges(offsets[batch], bag_sizes[batch])]
            gradients = model.gradients(
                instances, counts_to_offsets(bag_sizes[batch]), labels[batch]
            )
            step_size = (
                _LEARNING_RATE
                * (1 - step / num_steps)
                * math.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            for name, gradient in gradients.items():
                if not name.endswith("bias"):
                    gradient = (
                        gradient + _PRIOR_STRENGTH / len(labels) * model.weights[name]
                    )
                first_moment, second_moment = moments[name]
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.001 * (gradient**2 - second_moment)
                model.weights[name] -= (
                    step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
                )
        return model

    def encode(self, features: np.ndarray) -> np.ndarray:
        return np.tanh(
            self._standardised(features) @ self.weights["encoder"]
            + self.weights["encoder_bias"]
        )

    def pool(self, encodings: np.ndarray, offsets: np.ndarray) -> PoolingOutput:
        weights = self.weights
        bag_ids = owners(offsets)
        bag_starts = offsets[:-1]
        content = np.tanh(encodings @ weights["content"])
        gate = _sigmoid(encodings @ weights["gate"])
        logits = (content * gate) @ weights["attention"]
        attention = np.exp(logits - np.maximum.reduceat(logits, bag_starts)[bag_ids])
        attention /= np.add.reduceat(attention, bag_starts)[bag_ids]
        pooled = np.add.reduceat(attention[:, None] * encodings, bag_starts)
        return PoolingOutput(
            content,
            gate,
            attention,
            pooled,
            _sigmoid(pooled @ weights["output"] + weights["bias"]),
        )

    def gradients(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean cross-entropy with respect to each weight array."""
        weights = self.weights
        bag_ids = owners(offsets)
        encodings = self.encode(features)
        content, gate, attention, pooled, scores = self.pool(encodings, offsets)
        d_output = (scores - labels) / len(labels)
        d_logits = (
            d_output[bag_ids]
            * attention
            * ((encodings - pooled[bag_ids]) @ weights["output"])
        )
        d_product = d_logits[:, None] * weights["attention"]
        d_content = d_product * gate * (1 - content**2)
        d_gate = d_product * content * gate * (1 - gate)
        d_encodings = (d_output[bag_ids] * attention)[:, None] * weights["output"]
        d_encodings += d_content @ weights["content"].T + d_gate @ weights["gate"].T
        d_encodings *= 1 - encodings**2
        return {
            "encoder": self._standardised(features).T @ d_encodings,
            "encoder_bias": d_encodings.sum(axis=0),
            "content": encodings.T @ d_content,
            "gate": encodings.T @ d_gate,
            "attention": d_logits @ (content * gate),
            "output": d_output @ pooled,
            "bias": d_output.sum(keepdims=True),
        }

    def _standardised(self, features: np.ndarray) -> np.ndarray:
        return (features - self.centre) / self.spread
