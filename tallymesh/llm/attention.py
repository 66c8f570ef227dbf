"""Multiple-instance learning with gated attention, in NumPy.

A *bag* is a matrix with one row per instance, and only bags have labels. Instances are encoded and
pooled with learned gated-attention weights, and the pooled vector is scored. See Ilse, Tomczak
and Welling, "Attention-based Deep Multiple Instance Learning", 2018.
"""

from collections.abc import Sequence

import numpy as np

from tallymesh.llm.arrays import sequence_lengths, lengths_to_offsets, parent_indices

Parameters = dict[str, np.ndarray]

_ENCODER_DIM = 32
_GATE_DIM = 16

_BAGS_PER_BATCH = 32
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 1e-4
_MOMENTUM, _SQUARE_MOMENTUM = 0.9, 0.999


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_parameters(n_features: int, rng: np.random.Generator) -> Parameters:
    """Initialise the network with small random weights and zero biases."""
    shapes = {
        "encoder": (n_features, _ENCODER_DIM),
        "content": (_ENCODER_DIM, _GATE_DIM),
        "gate": (_ENCODER_DIM, _GATE_DIM),
        "relevance": (_GATE_DIM,),
        "output": (_ENCODER_DIM,),
    }
    weights = {
        name: rng.normal(0, shape[0] ** -0.5, shape) for name, shape in shapes.items()
    }
    return weights | {
        "encoder_bias": np.zeros(_ENCODER_DIM),
        "output_bias": np.zeros(1),
    }


class ForwardPass:
    """A forward pass over a batch of bags, all of which must be non-empty.

    Attributes:
        attention: The attention weight of each instance; weights sum to one within a bag.
        logits: The log odds of label 1 for each bag.
    """

    def __init__(self, parameters: Parameters, bags: Sequence[np.ndarray]) -> None:
        sizes = sequence_lengths(bags)
        bag_starts = lengths_to_offsets(sizes)[:-1]
        bag_ids = parent_indices(sizes)
        self._parameters = parameters
        self._bag = bag_ids
        self._inputs = np.concatenate(bags)
        self._encoded = np.tanh(
            self._inputs @ parameters["encoder"] + parameters["encoder_bias"]
        )
        self._content = np.tanh(self._encoded @ parameters["content"])
        self._gate = sigmoid(self._encoded @ parameters["gate"])
        scores = (self._content * self._gate) @ parameters["relevance"]
        exp_scores = np.exp(scores - np.maximum.reduceat(scores, bag_starts)[bag_ids])
        self.attention = exp_scores / np.add.reduceat(exp_scores, bag_starts)[bag_ids]
        self._pooled = np.add.reduceat(
            self.attention[:, None] * self._encoded, bag_starts
        )
        self.logits = self._pooled @ parameters["output"] + parameters["output_bias"]

    def gradients(self, labels: np.ndarray) -> Parameters:
        """Compute the gradient of the mean cross-entropy loss for each parameter."""
        parameters = self._parameters
        encoded = self._encoded
        content = self._content
        gate = self._gate
        d_logits = (sigmoid(self.logits) - labels) / len(labels)
        d_instances = self.attention * d_logits[self._bag]
        d_scores = d_instances * (
            (encoded - self._pooled[self._bag]) @ parameters["output"]
        )
        d_product = np.outer(d_scores, parameters["relevance"])
        d_content = d_product * gate * (1 - content**2)
        d_gate = d_product * content * gate * (1 - gate)
        d_encoder = (1 - encoded**2) * (
            np.outer(d_instances, parameters["output"])
            + d_content @ parameters["content"].T
            + d_gate @ parameters["gate"].T
        )
        return {
            "encoder": self._inputs.T @ d_encoder,
            "encoder_bias": d_encoder.sum(axis=0),
            "content": encoded.T @ d_content,
            "gate": encoded.T @ d_gate,
            "relevance": (content * gate).T @ d_scores,
            "output": self._pooled.T @ d_logits,
            "output_bias": d_logits.sum(keepdims=True),
        }


def train(
    bags: Sequence[np.ndarray], labels: np.ndarray, steps: int, seed: int
) -> Parameters:
    """Fit to 0/1 labels using Adam, random mini-batches and linear learning rate decay."""
    rng = np.random.default_rng(seed)
    parameters = init_parameters(bags[0].shape[1], rng)
    exp_avg = {name: np.zeros_like(value) for name, value in parameters.items()}
    exp_avg_sq = {name: np.zeros_like(value) for name, value in parameters.items()}
    for step in range(1, steps + 1):
        batch = rng.integers(len(bags), size=_BAGS_PER_BATCH)
        gradients = ForwardPass(parameters, [bags[i] for i in batch]).gradients(
            labels[batch]
        )
        bias_correction = np.sqrt(1 - _SQUARE_MOMENTUM**step) / (1 - _MOMENTUM**step)
        step_size = _LEARNING_RATE * (1 - (step - 1) / steps) * bias_correction
        for name, value in parameters.items():
            gradient = gradients[name] + _WEIGHT_DECAY * value
            exp_avg[name] += (1 - _MOMENTUM) * (gradient - exp_avg[name])
            exp_avg_sq[name] += (1 - _SQUARE_MOMENTUM) * (
                gradient**2 - exp_avg_sq[name]
            )
            value -= step_size * exp_avg[name] / (np.sqrt(exp_avg_sq[name]) + 1e-8)
    return parameters
