"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018), in NumPy.

A document is a bag of passages and only the bag has a label. Each passage is encoded as ``h``, gets
the weight ``softmax(w . (tanh(V h) * sigmoid(U h)))`` within its bag, and the weighted sum is scored.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from casetide.llm.arrays import (
    counts_to_bounds,
    owners,
    concat_ranges,
    sum_selected_rows,
)
from casetide.llm.boosting import sigmoid

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class Bags:
    """Documents as non-empty bags of passages, each with a feature row in ``shapes`` and term IDs in ``terms``."""

    shapes: np.ndarray
    terms: np.ndarray
    term_bounds: np.ndarray
    bounds: np.ndarray

    def take(self, indices: np.ndarray) -> "Bags":
        sizes = self.bounds[indices + 1] - self.bounds[indices]
        passages = concat_ranges(self.bounds[indices], sizes)
        lengths = self.term_bounds[passages + 1] - self.term_bounds[passages]
        terms = self.terms[concat_ranges(self.term_bounds[passages], lengths)]
        return Bags(
            self.shapes[passages],
            terms,
            counts_to_bounds(lengths),
            counts_to_bounds(sizes),
        )


class Activations(NamedTuple):
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def init_weights(
    n_features: int, n_terms: int, hidden_dim: int, rng: np.random.Generator
) -> Weights:
    """Initialise the network weights. The untrained network scores every bag 0.5."""
    weights = {
        "shapes": rng.normal(0, n_features**-0.5, (n_features, hidden_dim)),
        "terms": np.zeros((n_terms, hidden_dim)),
        "offset": np.zeros(hidden_dim),
        "content": rng.normal(0, hidden_dim**-0.5, (hidden_dim, hidden_dim)),
        "gate": rng.normal(0, hidden_dim**-0.5, (hidden_dim, hidden_dim)),
        "attention": rng.normal(0, hidden_dim**-0.5, hidden_dim),
        "output": np.zeros(hidden_dim),
        "bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def forward(weights: Weights, bags: Bags) -> Activations:
    """Encode, attention-pool and score the bags. Term IDs are row indices into ``weights["terms"]``."""
    starts = bags.bounds[:-1]
    bag_ids = owners(bags.bounds)
    embedded = sum_selected_rows(weights["terms"], bags.terms, bags.term_bounds)
    encoded = np.tanh(bags.shapes @ weights["shapes"] + embedded + weights["offset"])
    content = np.tanh(encoded @ weights["content"])
    gate = sigmoid(encoded @ weights["gate"])
    logits = (content * gate) @ weights["attention"]
    attention = np.exp(logits - np.maximum.reduceat(logits, starts)[bag_ids])
    attention /= np.add.reduceat(attention, starts)[bag_ids]
    pooled = np.add.reduceat(attention[:, None] * encoded, starts)
    return Activations(
        encoded,
        content,
        gate,
        attention,
        pooled,
        sigmoid(pooled @ weights["output"] + weights["bias"]),
    )


def compute_gradients(weights: Weights, bags: Bags, labels: np.ndarray) -> Weights:
    """Compute the gradients of the mean cross-entropy loss between bag scores and labels."""
    encoded, content, gate, attention, pooled, scores = forward(weights, bags)
    bag_ids = owners(bags.bounds)
    errors = (scores - labels) / len(labels)
    d_pooled = np.outer(errors, weights["output"])[bag_ids]
    d_logits = attention * (d_pooled * (encoded - pooled[bag_ids])).sum(axis=1)
    d_gated = np.outer(d_logits, weights["attention"])
    d_content = d_gated * gate * (1 - content**2)
    d_gate = d_gated * content * gate * (1 - gate)
    d_encoded = (
        attention[:, None] * d_pooled
        + d_content @ weights["content"].T
        + d_gate @ weights["gate"].T
    )
    d_input = d_encoded * (1 - encoded**2)
    lengths = np.diff(bags.term_bounds)
    n_terms = len(weights["terms"])
    d_terms = [
        np.bincount(bags.terms, np.repeat(column, lengths), n_terms)
        for column in d_input.T
    ]
    return {
        "shapes": bags.shapes.T @ d_input,
        "terms": np.stack(d_terms, axis=1, dtype=d_input.dtype),
        "offset": d_input.sum(axis=0),
        "content": encoded.T @ d_content,
        "gate": encoded.T @ d_gate,
        "attention": d_logits @ (content * gate),
        "output": errors @ pooled,
        "bias": errors.sum(keepdims=True),
    }


def train(
    bags: Bags,
    labels: np.ndarray,
    n_terms: int,
    hidden_dim: int = 8,
    steps: int = 600,
    batch_size: int = 48,
    learning_rate: float = 0.03,
    l1_penalty: float = 0.15,
    seed: int = 0,
) -> Weights:
    """Fit a network with Adam on the bags whose label is not NaN.

    After each step, term embeddings are soft-thresholded by ``l1_penalty`` times the learning rate. Only
    terms with a consistent gradient direction stay nonzero, which prevents overfitting to rare words.
    """
    rng = np.random.default_rng(seed)
    weights = init_weights(bags.shapes.shape[1], n_terms, hidden_dim, rng)
    exp_avg, exp_avg_sq = (
        {name: np.zeros_like(values) for name, values in weights.items()}
        for _ in range(2)
    )
    labelled = np.flatnonzero(~np.isnan(labels))
    for step in range(1, steps + 1 if len(labelled) else 0):
        batch = rng.choice(labelled, min(batch_size, len(labelled)), replace=False)
        lr = learning_rate * min(1, 2 * (1 - step / (steps + 1)))
        for name, gradient in compute_gradients(
            weights, bags.take(batch), labels[batch].astype(np.float32)
        ).items():
            exp_avg[name] += 0.1 * (gradient - exp_avg[name])
            exp_avg_sq[name] += 0.001 * (gradient**2 - exp_avg_sq[name])
            denom = np.sqrt(exp_avg_sq[name] / (1 - 0.999**step)) + 1e-4
            weights[name] -= lr / (1 - 0.9**step) * exp_avg[name] / denom
        weights["terms"] -= np.clip(weights["terms"], -l1_penalty * lr, l1_penalty * lr)
    # Use double precision so a bag's score does not depend on the other bags in its batch.
    return {name: values.astype(float) for name, values in weights.items()}
