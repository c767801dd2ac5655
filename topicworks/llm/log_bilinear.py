"""A log-bilinear language model, trained by noise-contrastive estimation (Mnih and Teh, 2012).

The embeddings of the previous two symbols are each projected by a position-specific matrix and
summed into a predicted embedding. A symbol's score is its frequency times the exponential of the
dot product of its embedding and that prediction. Training discriminates real symbols from noise
and needs no normalization over all symbols; scoring computes the normalizer once per context.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

DIMENSIONS = 16
NOISE_SAMPLES = 8
LEARNING_RATE = 0.05
# Number of consecutive examples that share noise samples, so one matrix product scores them all.
GROUP_TOKENS = 32
BATCH_TOKENS = 8192

_CONTEXT_BATCH_SIZE = 128
# L2 regularization strength for a full batch, applied only to the parameters the batch uses.
_SHRINKAGE = 0.5


@dataclass(frozen=True)
class LogBilinear:
    """A model over symbol ids below `len(frequencies)`; that id itself is the start (BOS) symbol.

    Each example is a row of three symbols: two context symbols followed by the target.
    """

    frequencies: np.ndarray
    # All embeddings and matrices in one flat array, which simplifies updates and averaging.
    parameters: np.ndarray

    @classmethod
    def untrained(cls, frequencies: np.ndarray, seed: int) -> "LogBilinear":
        """Initialize a model that predicts each symbol from its frequency alone."""
        num_params = (2 * len(frequencies) + 1 + 2 * DIMENSIONS) * DIMENSIONS
        initial_params = np.random.default_rng(seed).normal(0, 0.2, num_params)
        model = cls(frequencies, initial_params.astype(np.float32))
        model._split(model.parameters)[2].fill(0)
        return model

    def learn(
        self, examples: np.ndarray, squared_grads: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Run one shuffled AdaGrad epoch in place, using `squared_grads` as the accumulator."""
        shuffled = examples.take(rng.permutation(len(examples)), axis=0)
        noise_cdf = np.cumsum(self.frequencies)[:-1]
        for start in range(0, len(shuffled), BATCH_TOKENS):
            batch = shuffled[start : start + BATCH_TOKENS]
            num_groups = -(-len(batch) // GROUP_TOKENS)
            noise = np.searchsorted(noise_cdf, rng.random((num_groups, NOISE_SAMPLES)))
            gradient = self.gradient(
                np.resize(batch, (num_groups * GROUP_TOKENS, 3)), noise
            )
            gradient += (
                _SHRINKAGE
                * len(batch)
                / BATCH_TOKENS
                * self.parameters
                * (gradient != 0)
            )
            squared_grads += gradient * gradient
            self.parameters[:] -= LEARNING_RATE * gradient / np.sqrt(squared_grads)

    def gradient(self, examples: np.ndarray, noise: np.ndarray) -> np.ndarray:
        """Compute the gradient of the NCE loss. `noise` has one row per group of examples."""
        inputs, projection, outputs = self._split(self.parameters)
        contexts = examples[:, :2].ravel()
        targets = examples[:, 2]
        context_vectors = inputs.take(contexts, axis=0).reshape(len(examples), -1)
        predictions = context_vectors @ projection
        grouped_predictions = predictions.reshape(len(noise), -1, DIMENSIONS)
        target_vectors = outputs.take(targets, axis=0)
        noise_vectors = outputs.take(noise, axis=0)

        target_errors = (
            _nce_posterior(np.einsum("ij,ij->i", predictions, target_vectors))[:, None]
            - 1
        )
        noise_errors = _nce_posterior(grouped_predictions @ noise_vectors.mT)
        prediction_grad = (noise_errors @ noise_vectors).reshape(predictions.shape)
        prediction_grad += target_errors * target_vectors

        gradient = np.zeros_like(self.parameters)
        input_grad, projection_grad, output_grad = self._split(gradient)
        projection_grad += context_vectors.T @ prediction_grad
        _scatter_add_rows(input_grad, contexts, prediction_grad @ projection.T)
        _scatter_add_rows(output_grad, targets, target_errors * predictions)
        _scatter_add_rows(
            output_grad, noise.ravel(), noise_errors.mT @ grouped_predictions
        )
        return gradient

    def log_probabilities(self, examples: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each example, normalized over all symbols."""
        contexts = examples[:, 0] * (len(self.frequencies) + 1) + examples[:, 1]
        self._normalise(np.unique(contexts[np.isnan(self._log_totals.take(contexts))]))
        target_vectors = self._split(self.parameters)[2].take(examples[:, 2], axis=0)
        scores = np.einsum(
            "ij,ij->i", self._predict(examples[:, 0], examples[:, 1]), target_vectors
        )
        log_priors = np.log(self.frequencies).take(examples[:, 2])
        return log_priors + scores - self._log_totals.take(contexts)

    @cached_property
    def _log_totals(self) -> np.ndarray:
        """Cache of log normalizers by context; NaN for contexts not yet seen."""
        return np.full((len(self.frequencies) + 1) ** 2, np.nan, np.float32)

    def _normalise(self, contexts: np.ndarray) -> None:
        outputs = self._split(self.parameters)[2].T.copy()
        priors = self.frequencies.astype("f4")
        predictions = self._predict(*np.divmod(contexts, len(priors) + 1))
        for start in range(0, len(contexts), _CONTEXT_BATCH_SIZE):
            batch_slice = slice(start, start + _CONTEXT_BATCH_SIZE)
            scores = predictions[batch_slice] @ outputs
            max_scores = scores.max(axis=1)
            scores -= max_scores[:, None]
            self._log_totals[contexts[batch_slice]] = (
                np.log(np.exp(scores, out=scores) @ priors) + max_scores
            )

    def _predict(self, prev2: np.ndarray, prev1: np.ndarray) -> np.ndarray:
        inputs, projection, _ = self._split(self.parameters)
        prev2_vectors, prev1_vectors = inputs @ projection.reshape(
            2, DIMENSIONS, DIMENSIONS
        )
        return prev2_vectors.take(prev2, axis=0) + prev1_vectors.take(prev1, axis=0)

    def _split(self, flat: np.ndarray) -> list[np.ndarray]:
        """Return views of the input embeddings, both projection matrices and output embeddings."""
        num_inputs = len(self.frequencies) + 1
        return np.split(
            flat.reshape(-1, DIMENSIONS), [num_inputs, num_inputs + 2 * DIMENSIONS]
        )


def _nce_posterior(scores: np.ndarray) -> np.ndarray:
    """Return the probability that each sample is real rather than noise.

    Noise is sampled from the symbol frequencies, so the frequencies cancel out of the odds.
    """
    return 0.5 + 0.5 * np.tanh((scores - np.float32(np.log(NOISE_SAMPLES))) / 2)


def _scatter_add_rows(
    table: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> None:
    flat_indices = np.arange(table.size).reshape(table.shape).take(row_indices, axis=0)
    table += np.bincount(flat_indices.ravel(), values.ravel(), table.size).reshape(
        table.shape
    )
