"""A log-bilinear language model, trained by noise-contrastive estimation (NCE; Mnih and Teh, 2012).

The predicted vector is the sum of the context embeddings, each multiplied by a position-specific weight matrix. A
symbol's log-probability is its log frequency, plus the dot product of its embedding and the prediction, minus a
normaliser.
"""

from collections.abc import Sequence

import numpy as np

from roadtoll.llm.ftrl import sigmoid

# Each minibatch has `GROUPS` groups of `GROUP_SIZE` examples. Examples in a group share their noise samples,
# so the noise scores can be computed as a matrix product.
GROUPS, GROUP_SIZE, N_NOISE = 64, 32, 8


class LogBilinear:
    """A model that stores all trainable weights in one flat `parameters` array, so replicas average as vectors.

    Args:
        context_sizes: the number of symbols at each context position.
        frequencies: the relative frequency of each output symbol. Also used as the noise distribution.
    """

    def __init__(
        self, context_sizes: Sequence[int], frequencies: np.ndarray, dimensions: int
    ):
        self.context_sizes = tuple(context_sizes)
        self.frequencies = frequencies
        self._heights = [
            len(frequencies),
            1,
            dimensions * len(context_sizes),
            *context_sizes,
        ]
        self.parameters = (
            np.random.default_rng(0)
            .normal(0, 0.05, sum(self._heights) * dimensions)
            .astype(np.float32)
        )
        _, bias, weights, *_ = self._tables(self.parameters)
        bias[0, 0] = 1
        weights[:] = np.tile(np.eye(dimensions), (len(context_sizes), 1))

    def _tables(self, flat: np.ndarray) -> list[np.ndarray]:
        """Split a flat array into views of the output embeddings, bias, weight matrices and context embeddings."""
        return np.split(
            flat.reshape(sum(self._heights), -1), np.cumsum(self._heights)[:-1]
        )

    def _predict(self, contexts: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        _, bias, weights, *embeddings = self._tables(self.parameters)
        inputs = np.hstack(
            [
                table.take(symbols, axis=0)
                for table, symbols in zip(embeddings, contexts)
            ]
        )
        return inputs, inputs @ weights + bias

    def log_scores(
        self, contexts: Sequence[np.ndarray], symbols: np.ndarray
    ) -> np.ndarray:
        """Return the unnormalised log-probability of each symbol given its context."""
        embeddings = self._tables(self.parameters)[0].take(symbols, axis=0)
        return np.log(self.frequencies)[symbols] + np.einsum(
            "ij,ij->i", self._predict(contexts)[1], embeddings
        )

    def log_normalisers(self, contexts: Sequence[np.ndarray]) -> np.ndarray:
        """Return the log-sum-exp of all symbols' log scores for each context."""
        predictions = self._predict(contexts)[1]
        embeddings = self._tables(self.parameters)[0]
        normalisers = np.empty(len(predictions))
        frequencies = self.frequencies.astype(np.float32)
        for start in range(0, len(predictions), 64):
            logits = predictions[start : start + 64] @ embeddings.T
            max_logits = logits.max(axis=1)
            normalisers[start : start + 64] = max_logits + np.log(
                np.exp(logits - max_logits[:, None]) @ frequencies
            )
        return normalisers

    def gradient(
        self, contexts: Sequence[np.ndarray], symbols: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the NCE log-likelihood. `noise` has one row of samples per group of examples."""
        embeddings, _, weights, *_ = self._tables(self.parameters)
        inputs, predictions = self._predict(contexts)
        grouped = predictions.reshape(len(noise), -1, predictions.shape[1])
        target_embeddings = embeddings.take(symbols, axis=0)
        noise_embeddings = embeddings.take(noise, axis=0)
        log_prior_odds = np.float32(np.log(noise.shape[1]))
        target_error = sigmoid(
            log_prior_odds - np.einsum("ij,ij->i", predictions, target_embeddings)
        )[:, None]
        noise_error = sigmoid(
            grouped @ noise_embeddings.transpose(0, 2, 1) - log_prior_odds
        )
        grad_predictions = target_error * target_embeddings - (
            noise_error @ noise_embeddings
        ).reshape(predictions.shape)

        gradient = np.zeros_like(self.parameters)
        grad_embeddings, grad_bias, grad_weights, *grad_contexts = self._tables(
            gradient
        )
        grad_noise = -(noise_error.transpose(0, 2, 1) @ grouped)
        _scatter_add_rows(
            grad_embeddings,
            np.append(symbols, noise),
            np.append(target_error * predictions, grad_noise),
        )
        grad_bias[:], grad_weights[:] = (
            grad_predictions.sum(axis=0),
            inputs.T @ grad_predictions,
        )
        for table, context, position_weights in zip(
            grad_contexts, contexts, np.split(weights, len(contexts))
        ):
            _scatter_add_rows(table, context, grad_predictions @ position_weights.T)
        return gradient


class AdaGradTrainer:
    """Trains a model in place with AdaGrad."""

    def __init__(self, model: LogBilinear, learning_rate: float, seed: Sequence[int]):
        self._model = model
        self._rate = np.float32(learning_rate)
        self._random = np.random.default_rng(seed)
        self._squared_gradients = np.ones_like(model.parameters)

    def learn(self, contexts: Sequence[np.ndarray], symbols: np.ndarray) -> None:
        """Train for one pass over the shuffled examples. The last minibatch is padded by wrapping around."""
        n_steps = -(-len(symbols) // (GROUPS * GROUP_SIZE))
        frequencies = self._model.frequencies
        minibatches = np.resize(
            self._random.permutation(len(symbols)), (n_steps, GROUPS * GROUP_SIZE)
        )
        noise_samples = self._random.choice(
            len(frequencies), (n_steps, GROUPS, N_NOISE), p=frequencies
        )
        for indices, noise in zip(minibatches, noise_samples):
            gradient = self._model.gradient(
                [context[indices] for context in contexts], symbols[indices], noise
            )
            self._squared_gradients += gradient * gradient
            self._model.parameters += (
                self._rate * gradient / np.sqrt(self._squared_gradients)
            )


def _scatter_add_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add `values` to `table[rows]` like `np.add.at`, which is 10x slower on rows and on any unpickled array."""
    flat_indices = rows[:, None] * table.shape[1] + np.arange(table.shape[1])
    table += (
        np.bincount(flat_indices.ravel(), values.ravel(), table.size)
        .astype(table.dtype)
        .reshape(table.shape)
    )
