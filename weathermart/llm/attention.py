"""A multiple instance learning classifier with gated attention pooling.

The model is from Ilse, Tomczak and Welling, "Attention-based Deep Multiple Instance Learning"
(2018). Only bags are labelled; attention learns which instances determine each bag's label.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from weathermart.llm.batches import sizes_to_offsets, sizes_to_segment_ids, ranges

_HIDDEN, _GATES = 24, 12
_STEPS = 600
_BAGS_PER_STEP = 96
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3


class Activations(NamedTuple):
    """Forward pass outputs. The first four fields are per instance and the last two per bag."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    score: np.ndarray


@dataclass(frozen=True)
class GatedAttention:
    """Bag classifier that takes a stacked instance matrix and ``bag_sizes``, each at least 1."""

    centre: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def fit(
        cls, instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> Self:
        """Minimise cross-entropy with Adam and a fixed seed. With no bags, all scores are 0.5."""
        rng = np.random.default_rng(0)
        centre = instances.sum(axis=0, dtype=float) / max(len(instances), 1)
        model = cls(centre, _init_weights(instances.shape[1], rng))
        offsets = sizes_to_offsets(bag_sizes)
        first_moment, second_moment = (
            dict.fromkeys(model.weights, 0.0) for _ in range(2)
        )
        for step in range(1, _STEPS + 1) if len(bag_sizes) else ():
            bag_ids = rng.choice(
                len(bag_sizes), min(len(bag_sizes), _BAGS_PER_STEP), replace=False
            )
            batch = instances[ranges(offsets[bag_ids], bag_sizes[bag_ids])]
            lr = (
                _LEARNING_RATE
                * (1 - step / _STEPS)
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            for name, grad in model.gradients(
                batch, bag_sizes[bag_ids], labels[bag_ids]
            ).items():
                grad = grad + _WEIGHT_DECAY * model.weights[name]
                first_moment[name] = 0.9 * first_moment[name] + 0.1 * grad
                second_moment[name] = 0.999 * second_moment[name] + 0.001 * grad**2
                model.weights[name] -= (
                    lr * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
                )
        return model

    def run(self, instances: np.ndarray, bag_sizes: np.ndarray) -> Activations:
        """Run the forward pass: encode instances, apply attention pooling and score each bag."""
        w = self.weights
        offsets = sizes_to_offsets(bag_sizes)[:-1]
        bag_ids = sizes_to_segment_ids(bag_sizes)
        encoded = np.tanh((instances - self.centre) @ w["encode"] + w["encode_bias"])
        content = np.tanh(encoded @ w["content"])
        gate = sigmoid(encoded @ w["gate"])
        attn_logits = (content * gate) @ w["attend"]
        exp_logits = np.exp(
            attn_logits - np.maximum.reduceat(attn_logits, offsets)[bag_ids]
        )
        attention = exp_logits / np.add.reduceat(exp_logits, offsets)[bag_ids]
        pooled = np.add.reduceat(attention[:, None] * encoded, offsets)
        score = sigmoid(pooled @ w["classify"] + w["classify_bias"])
        return Activations(encoded, content, gate, attention, pooled, score)

    def gradients(
        self, instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean bag cross-entropy with respect to each weight."""
        w = self.weights
        bag_ids = sizes_to_segment_ids(bag_sizes)
        encoded, content, gate, attention, pooled, score = self.run(
            instances, bag_sizes
        )
        grad_logits = (score - labels) / len(labels)
        grad_pooled = np.outer(grad_logits, w["classify"])[bag_ids]
        grad_attn_logits = attention * (grad_pooled * (encoded - pooled[bag_ids])).sum(
            axis=1
        )
        grad_gated = np.outer(grad_attn_logits, w["attend"])
        grad_content = grad_gated * gate * (1 - content**2)
        grad_gate = grad_gated * content * gate * (1 - gate)
        grad_via_attention = grad_content @ w["content"].T + grad_gate @ w["gate"].T
        grad_encoded = (attention[:, None] * grad_pooled + grad_via_attention) * (
            1 - encoded**2
        )
        return {
            "encode": (instances - self.centre).T @ grad_encoded,
            "encode_bias": grad_encoded.sum(axis=0),
            "content": encoded.T @ grad_content,
            "gate": encoded.T @ grad_gate,
            "attend": (content * gate).T @ grad_attn_logits,
            "classify": pooled.T @ grad_logits,
            "classify_bias": grad_logits.sum(keepdims=True),
        }


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Compute the logistic function via tanh to avoid overflow."""
    return (1 + np.tanh(x / 2)) / 2


def _init_weights(num_features: int, rng: np.random.Generator) -> dict[str, np.ndarray]:
    def lecun_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape)

    return {
        "encode": lecun_normal(num_features, _HIDDEN),
        "encode_bias": np.zeros(_HIDDEN),
        "content": lecun_normal(_HIDDEN, _GATES),
        "gate": lecun_normal(_HIDDEN, _GATES),
        "attend": lecun_normal(_GATES),
        "classify": np.zeros(_HIDDEN),
        "classify_bias": np.zeros(1),
    }
