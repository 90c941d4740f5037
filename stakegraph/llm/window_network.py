"""A small neural network that predicts a masked token's class from its left and right context."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class WindowNetwork:
    """The network architecture. Weights are passed as one flat array, which is easy to serialize and average.

    The embeddings of ``radius`` tokens on each side are concatenated and fed through one ReLU layer to a
    softmax over the classes. Contexts have one row per token, containing token ids less than ``inputs``.
    """

    radius: int = 2
    inputs: int = 4096
    dimensions: int = 12
    hidden: int = 32
    classes: int = 64

    @property
    def context_offsets(self) -> np.ndarray:
        return np.delete(np.arange(-self.radius, self.radius + 1), self.radius)

    def initial_weights(self, class_log_priors: np.ndarray, seed: int) -> np.ndarray:
        """Return random initial weights that make the network predict the class priors for any context."""
        rng = np.random.default_rng(seed)
        weights = np.zeros(sum(map(math.prod, self._shapes)), np.float32)
        embeddings, hidden_weights, _, _, output_bias = self._layers(weights)
        embeddings[:] = rng.normal(0, 0.1, embeddings.shape)
        hidden_weights[:] = rng.normal(
            0, math.sqrt(2 / hidden_weights.shape[1]), hidden_weights.shape
        )
        output_bias[:, 0] = class_log_priors
        return weights

    def log_probabilities(
        self, weights: np.ndarray, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        _, _, logits = self._forward(weights, contexts)
        return logits[targets, np.arange(len(targets))] - np.log(
            np.exp(logits).sum(axis=0)
        )

    def gradient(
        self, weights: np.ndarray, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the negative log-likelihood, summed over the targets."""
        embeddings, hidden_weights, _, output_weights, _ = self._layers(weights)
        window, hidden, logits = self._forward(weights, contexts)
        logit_grad = np.exp(logits, out=logits)
        logit_grad *= 1 / logit_grad.sum(axis=0)
        logit_grad[targets, np.arange(len(targets))] -= 1
        hidden_grad = (output_weights.T @ logit_grad) * (hidden > 0)
        window_grad = (hidden_weights.T @ hidden_grad).reshape(
            2 * self.radius, self.dimensions, -1
        )
        token_ids = contexts.T.ravel()
        embedding_grads = [
            np.bincount(token_ids, dim_grad.ravel(), len(embeddings))
            for dim_grad in window_grad.swapaxes(0, 1)
        ]
        grads = (
            np.stack(embedding_grads, 1),
            hidden_grad @ window,
            hidden_grad.sum(1),
            logit_grad @ hidden.T,
            logit_grad.sum(1),
        )
        return np.concatenate([grad.ravel() for grad in grads], dtype=weights.dtype)

    @property
    def _shapes(self) -> list[tuple[int, int]]:
        window_dim = 2 * self.radius * self.dimensions
        hidden_shapes = [(self.hidden, window_dim), (self.hidden, 1)]
        output_shapes = [(self.classes, self.hidden), (self.classes, 1)]
        return [(self.inputs, self.dimensions), *hidden_shapes, *output_shapes]

    def _layers(self, weights: np.ndarray) -> list[np.ndarray]:
        ends = np.cumsum([math.prod(shape) for shape in self._shapes])
        return [
            layer.reshape(shape)
            for layer, shape in zip(np.split(weights, ends[:-1]), self._shapes)
        ]

    def _forward(
        self, weights: np.ndarray, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward pass, returning the window embeddings, hidden activations and logits.

        The last two have one column per token, because NumPy reduces much faster across rows.
        """
        embeddings, hidden_weights, hidden_bias, output_weights, output_bias = (
            self._layers(weights)
        )
        window = embeddings.take(contexts, axis=0).reshape(
            len(contexts), hidden_weights.shape[1]
        )
        hidden = np.maximum(hidden_weights @ window.T + hidden_bias, 0)
        logits = output_weights @ hidden
        logits += output_bias
        logits -= logits.max(axis=0)
        return window, hidden, logits


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015), with the default decay rates."""

    def __init__(self, weights: np.ndarray, learning_rate: float) -> None:
        self.weights = weights.copy()
        self._learning_rate = learning_rate
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)
        self._steps = 0

    def step(self, gradient: np.ndarray) -> None:
        # Add a small epsilon so that the moments of unused weights do not decay into slow subnormal floats.
        gradient = gradient + 1e-15
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.001 * (gradient * gradient - self._square)
        step_size = (
            self._learning_rate
            * math.sqrt(1 - 0.999**self._steps)
            / (1 - 0.9**self._steps)
        )
        self.weights -= step_size * self._mean / (np.sqrt(self._square) + 1e-6)
