"""Gated attention pooling over the passages of a document.

See Ilse, Tomczak and Welling, "Attention-based deep multiple instance learning", ICML 2018.
"""

from dataclasses import dataclass

import numpy as np

from kinledger.llm.ragged import sizes_to_offsets, concat_ranges

_HIDDEN, _ATTENTION = 32, 16
_BATCH_DOCUMENTS = 96
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 0.3
# Floor on the standard deviation used for scaling, since a near-constant training feature may vary at inference time.
_MIN_SPREAD = 0.1


@dataclass(frozen=True)
class AttentionModel:
    """Document classifier. All methods take passage `features`, ordered by document, and per-document passage `counts`."""

    mean: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        steps: int = 500,
        seed: int = 0,
    ) -> "AttentionModel":
        """Minimise the log loss of document labels with AdamW. With no training data, the model always predicts 0.5."""
        rng = np.random.default_rng(seed)
        n_features = features.shape[1]
        shapes = {
            "encode": (n_features, _HIDDEN),
            "value": (_HIDDEN, _ATTENTION),
            "gate": (_HIDDEN, _ATTENTION),
        }
        weights = {
            name: rng.normal(0, 0.5 / shape[0] ** 0.5, shape)
            for name, shape in shapes.items()
        }
        sizes = {"shift": _HIDDEN, "attend": _ATTENTION, "classify": _HIDDEN, "bias": 1}
        weights |= {name: np.zeros(size) for name, size in sizes.items()}
        if not len(labels):
            return cls(np.zeros(n_features), np.ones(n_features), weights)

        model = cls(
            features.mean(axis=0),
            np.maximum(features.std(axis=0), _MIN_SPREAD),
            weights,
        )
        offsets = sizes_to_offsets(counts)
        exp_avg, exp_avg_sq = (
            {name: np.zeros_like(value) for name, value in weights.items()}
            for _ in range(2)
        )
        for step in range(1, steps + 1):
            batch = rng.integers(len(labels), size=min(_BATCH_DOCUMENTS, len(labels)))
            batch_features = features[concat_ranges(offsets[batch], counts[batch])]
            learning_rate = _LEARNING_RATE * (1 - (step - 1) / steps)
            for name, gradient in model.gradients(
                batch_features, counts[batch], labels[batch]
            ).items():
                exp_avg[name] += 0.1 * (gradient - exp_avg[name])
                exp_avg_sq[name] += 0.01 * (gradient**2 - exp_avg_sq[name])
                update = (
                    exp_avg[name]
                    / (1 - 0.9**step)
                    / (np.sqrt(exp_avg_sq[name] / (1 - 0.99**step)) + 1e-8)
                )
                weights[name] -= learning_rate * (
                    update + _WEIGHT_DECAY * weights[name]
                )
        return model

    def predict(
        self, features: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the probability of label 1 for each document and the attention weight of each passage."""
        activations = self._forward(features, counts)
        return activations["score"], activations["attention"]

    def gradients(
        self, features: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradient of the mean log loss with respect to each weight array."""
        activations = self._forward(features, counts)
        weights = self.weights
        hidden, value, gate, attention = (
            activations[name] for name in ("hidden", "value", "gate", "attention")
        )
        errors = (activations["score"] - labels) / len(labels)
        passage_errors = np.repeat(errors, counts) * attention
        d_logit = passage_errors * (
            (hidden - np.repeat(activations["pooled"], counts, axis=0))
            @ weights["classify"]
        )
        d_product = np.outer(d_logit, weights["attend"])
        d_value = d_product * gate * (1 - value**2)
        d_gate = d_product * value * gate * (1 - gate)
        d_hidden = (
            np.outer(passage_errors, weights["classify"])
            + d_value @ weights["value"].T
            + d_gate @ weights["gate"].T
        )
        d_encoding = d_hidden * (1 - hidden**2)
        return {
            "encode": activations["input"].T @ d_encoding,
            "value": hidden.T @ d_value,
            "gate": hidden.T @ d_gate,
            "shift": d_encoding.sum(axis=0),
            "attend": (value * gate).T @ d_logit,
            "classify": activations["pooled"].T @ errors,
            "bias": errors.sum(keepdims=True),
        }

    def _forward(
        self, features: np.ndarray, counts: np.ndarray
    ) -> dict[str, np.ndarray]:
        weights = self.weights
        offsets = sizes_to_offsets(counts)[:-1]
        scaled = (features - self.mean) / self.spread
        hidden = np.tanh(scaled @ weights["encode"] + weights["shift"])
        value = np.tanh(hidden @ weights["value"])
        gate = _sigmoid(hidden @ weights["gate"])
        logits = (value * gate) @ weights["attend"]
        attention = np.exp(
            logits - np.repeat(np.maximum.reduceat(logits, offsets), counts)
        )
        attention /= np.repeat(np.add.reduceat(attention, offsets), counts)
        pooled = np.add.reduceat(hidden * attention[:, None], offsets)
        activations = {
            "input": scaled,
            "hidden": hidden,
            "value": value,
            "gate": gate,
            "attention": attention,
        }
        return activations | {
            "pooled": pooled,
            "score": _sigmoid(pooled @ weights["classify"] + weights["bias"]),
        }


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
