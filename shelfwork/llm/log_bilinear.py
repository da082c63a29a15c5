"""A hierarchical log-bilinear model (Mnih and Hinton, 2009), trained by noise-contrastive estimation (NCE).

The *prediction* vector is the position-weighted sum of the context token embeddings. Every node of a ``Forest`` has an
output embedding. A node's probability among its siblings is proportional to ``prior * exp(embedding @ prediction)``,
and a word's probability is the product of the node probabilities along its path.

The first dimension of a prediction is fixed at 1, so the first dimension of an output embedding acts as its bias.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np

from shelfwork.llm.labellers import sigmoid
from shelfwork.llm.word_trees import BRANCHING_FACTOR, Forest
from shelfwork.llm.words import concat_ranges, run_bounds

NOISE_SAMPLES = 8
LEARNING_RATE = 0.2

# Branch decisions per bundle. A bundle's decisions share a sibling group, noise samples and one matrix product.
BUNDLE_CHOICES = 32

# Maximum bundles per minibatch, and target steps per pass. Minibatches shrink if a pass would have too few updates.
BUNDLES_PER_STEP, STEPS_PER_PASS = 128, 48


@dataclass(frozen=True)
class Embeddings:
    """An embedding table with per-row AdaGrad squared-gradient sums (``squares``) and example counts (``n_seen``)."""

    values: np.ndarray
    squares: np.ndarray
    n_seen: np.ndarray

    @classmethod
    def of(
        cls, values: np.ndarray, squared_grads: np.ndarray | None = None
    ) -> "Embeddings":
        """Create a trainable copy of ``values`` with ``n_seen`` set to zero."""
        squared_grads = np.ones(len(values)) if squared_grads is None else squared_grads
        return cls(
            values.astype(np.float32),
            squared_grads.astype(np.float32),
            np.zeros(len(values), np.int64),
        )

    def ascend(self, rows: np.ndarray, gradients: np.ndarray) -> None:
        """Apply one AdaGrad ascent step, summing the ``gradients`` of duplicate rows."""
        unique_rows, inverse = _factorize_rows(rows.ravel(), len(self.values))
        grad_sums = np.zeros((len(unique_rows), self.values.shape[1]), np.float32)
        # np.add.at is only fast on 1-D arrays. Viewing float pairs as complex numbers halves the number of passes.
        for column, values in zip(
            grad_sums.view(np.complex64).T,
            gradients.reshape(rows.size, -1).view(np.complex64).T,
        ):
            np.add.at(column, inverse, values)
        squared_grads = (
            self.squares[unique_rows]
            + np.einsum("rd,rd->r", grad_sums, grad_sums) / grad_sums.shape[1]
        )
        updated = (
            self.values.take(unique_rows, axis=0)
            + (LEARNING_RATE / np.sqrt(squared_grads))[:, None] * grad_sums
        )
        _put_rows(self.values, unique_rows, updated)
        self.squares[unique_rows] = squared_grads
        self.n_seen[unique_rows] += np.bincount(inverse)


@dataclass(frozen=True)
class Predictor:
    """A context encoder made of input embeddings (``inputs``) and per-position ``weights``."""

    inputs: Embeddings
    weights: Embeddings

    @classmethod
    def untrained(
        cls, n_inputs: int, context_size: int, dimensions: int
    ) -> "Predictor":
        if dimensions < 2 or dimensions % 2:
            raise ValueError("the number of dimensions must be even and positive")
        inputs = np.random.default_rng(0).normal(0, 0.05, (n_inputs, dimensions))
        return cls(
            Embeddings.of(inputs), Embeddings.of(np.ones((context_size, dimensions)))
        )

    def predict(self, contexts: np.ndarray) -> np.ndarray:
        """Return the prediction vector for each column of ``contexts``."""
        predictions = np.einsum(
            "p...d,pd->...d",
            self.inputs.values.take(contexts, axis=0),
            self.weights.values,
        )
        predictions[..., 0] = 1
        return predictions

    def gradients(
        self, contexts: np.ndarray, prediction_grads: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate ``prediction_grads`` to the input embeddings in ``contexts`` and to the position weights."""
        hidden_grads = prediction_grads.reshape(contexts[0].size, -1).copy()
        hidden_grads[:, 0] = 0
        context_embeddings = self.inputs.values.take(
            contexts.reshape(len(contexts), -1), axis=0
        )
        return hidden_grads * self.weights.values[:, None], np.einsum(
            "ptd,td->pd", context_embeddings, hidden_grads
        )

    def ascend(self, contexts: np.ndarray, prediction_grads: np.ndarray) -> None:
        input_grads, weight_grads = self.gradients(contexts, prediction_grads)
        self.inputs.ascend(contexts, input_grads)
        self.weights.ascend(np.arange(len(contexts)), weight_grads)


class ContrastiveGradients:
    """Gradients of the weighted NCE log-likelihood of separating each bundle's ``positives`` from its ``negatives``."""

    def __init__(
        self,
        predictions: np.ndarray,
        positives: np.ndarray,
        negatives: np.ndarray,
        weights: np.ndarray,
    ):
        self.predictions = predictions
        self._true = positives
        self._false = negatives
        # Noise is sampled from the priors, so the priors cancel out of the odds.
        log_n_noise = log(negatives.shape[1])
        weights = weights.astype(np.float32)
        self._pull = (
            sigmoid(log_n_noise - np.einsum("bcd,bcd->bc", predictions, positives))
            * weights
        )[:, :, None]
        self._push = sigmoid(negatives @ predictions.transpose(0, 2, 1) - log_n_noise)
        self._push *= -weights[:, None]

    def by_output(self) -> np.ndarray:
        """Return the gradients of the positive output embeddings, followed by those of the negatives."""
        return np.append(self._pull * self.predictions, self._push @ self.predictions)

    def by_prediction(self) -> np.ndarray:
        return self._pull * self._true + self._push.transpose(0, 2, 1) @ self._false


@dataclass(frozen=True)
class LogBilinear:
    """A ``predictor`` and the output embeddings of a ``forest``. Several forests can share one predictor."""

    predictor: Predictor
    forest: Forest
    outputs: Embeddings

    @classmethod
    def untrained(cls, predictor: Predictor, forest: Forest) -> "LogBilinear":
        """Create a model with zero output embeddings, which predicts the priors in every context."""
        outputs = np.zeros(
            (forest.priors.size, predictor.inputs.values.shape[1]), np.float32
        )
        return cls(predictor, forest, Embeddings.of(outputs))

    @property
    def tables(self) -> tuple[Embeddings, Embeddings, Embeddings]:
        """All trainable parameter tables."""
        return self.predictor.inputs, self.predictor.weights, self.outputs

    def copy(self) -> "LogBilinear":
        """Copy the parameters and AdaGrad state for further training, resetting ``n_seen``."""
        inputs, weights, outputs = (
            Embeddings.of(table.values, table.squares) for table in self.tables
        )
        return LogBilinear(Predictor(inputs, weights), self.forest, outputs)

    def train(
        self, contexts: np.ndarray, words: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Train for one pass over shuffled bundles, where ``contexts[:, j]`` is the context of ``words[j]``.

        Output embeddings are trained on all branch decisions, and the predictor only on each word's first.
        """
        positions, nodes = self.forest.choices(words)
        predictions = np.zeros(
            (len(words) + 1, self.outputs.values.shape[1]), np.float32
        )
        for batch_positions, batch_nodes in _iter_minibatches(
            positions[: len(words)], nodes[: len(words)], rng
        ):
            batch_contexts = contexts.take(batch_positions, axis=1).astype(np.intp)
            grads = self._step(
                self.predictor.predict(batch_contexts),
                batch_nodes,
                batch_positions >= 0,
                rng,
            )
            self.predictor.ascend(batch_contexts, grads.by_prediction())
            _put_rows(predictions, batch_positions, grads.predictions)
        for batch_positions, batch_nodes in _iter_minibatches(
            positions[len(words) :], nodes[len(words) :], rng
        ):
            self._step(
                predictions.take(batch_positions, axis=0),
                batch_nodes,
                batch_positions >= 0,
                rng,
            )

    def train_outputs(
        self,
        contexts: np.ndarray,
        words: np.ndarray,
        weights: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        """Like ``train``, but with per-example ``weights`` and a frozen predictor."""
        predictions = self.predictor.predict(contexts)
        weights = np.append(weights, 0).astype(np.float32)
        for batch_positions, batch_nodes in _iter_minibatches(
            *self.forest.choices(words), rng
        ):
            self._step(
                predictions.take(batch_positions, axis=0),
                batch_nodes,
                weights.take(batch_positions),
                rng,
            )

    def log_probabilities(
        self, contexts: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's log10 probability given its context, normalised over its tree, and its log10 prior."""
        positions, nodes = self.forest.choices(words)
        predictions = self.predictor.predict(contexts)
        outputs = self.outputs.values
        log_priors = np.bincount(
            positions, np.log10(self.forest.priors.take(nodes)), len(words)
        )
        scores = np.append(log_priors, 0.0)
        for batch_positions, batch_nodes in _iter_minibatches(positions, nodes):
            sibling_groups = batch_nodes[:, 0] // BRANCHING_FACTOR
            siblings = outputs.reshape(-1, BRANCHING_FACTOR, outputs.shape[1]).take(
                sibling_groups, axis=0
            )
            odds = exp_of_product(
                siblings, predictions.take(batch_positions, axis=0).transpose(0, 2, 1)
            )
            target_rows = (
                batch_nodes
                + BRANCHING_FACTOR
                * (np.arange(len(sibling_groups)) - sibling_groups)[:, None]
            )
            target_odds = odds.take(
                BUNDLE_CHOICES * target_rows + np.arange(BUNDLE_CHOICES)
            )
            factors = (
                target_odds.ravel()
                / (self.forest.priors[sibling_groups, None] @ odds).ravel()
            )
            np.add.at(
                scores, batch_positions.ravel(), np.log10(factors).astype(np.float64)
            )
        return scores[:-1], log_priors

    def _step(
        self,
        predictions: np.ndarray,
        nodes: np.ndarray,
        weights: np.ndarray,
        rng: np.random.Generator,
    ) -> ContrastiveGradients:
        """Sample noise from each bundle's sibling group, update the output embeddings and return the gradients."""
        # Stratified sampling from the priors is unbiased and has much lower variance than independent sampling.
        quantiles = (
            rng.random((len(nodes), NOISE_SAMPLES)) + np.arange(NOISE_SAMPLES)
        ) / NOISE_SAMPLES
        noise_nodes = self.forest.draw(nodes[:, :1] // BRANCHING_FACTOR, quantiles)
        positives = self.outputs.values.take(nodes, axis=0)
        negatives = self.outputs.values.take(noise_nodes, axis=0)
        grads = ContrastiveGradients(predictions, positives, negatives, weights)
        self.outputs.ascend(np.append(nodes, noise_nodes), grads.by_output())
        return grads


def exp_of_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Approximate ``exp(left @ right)`` as the 32nd power of a truncated Taylor series, which is always positive.

    ``np.exp`` is not vectorised on every CPU, and takes twice as long where it is not.
    """
    root = 24**0.25
    reduced = (left / (32 * root)) @ right
    powers = reduced + 4 / root
    for coefficient in (root**2 / 2, root, 1):
        powers *= reduced
        powers += coefficient
    for _ in range(5):
        np.square(powers, out=powers)
    return powers


def _iter_minibatches(
    positions: np.ndarray, nodes: np.ndarray, rng: np.random.Generator | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (positions, nodes) minibatches, one bundle per row. Position -1 pads a sibling group's last bundle."""
    sibling_groups = nodes // BRANCHING_FACTOR
    sort_order = np.argsort(
        sibling_groups.astype(np.min_scalar_type(sibling_groups.max(initial=0))),
        kind="stable",
    )
    group_offsets = run_bounds(sibling_groups.take(sort_order))
    n_bundles = -(-np.diff(group_offsets) // BUNDLE_CHOICES)
    bundle_starts = np.repeat(
        group_offsets[:-1], n_bundles
    ) + BUNDLE_CHOICES * concat_ranges(np.zeros_like(n_bundles), n_bundles)
    max_indices = np.repeat(group_offsets[1:] - 1, n_bundles)
    bundle_order = (
        rng.permutation(len(bundle_starts)) if rng else np.arange(len(bundle_starts))
    )
    batch_size = min(len(bundle_order) // STEPS_PER_PASS + 1, BUNDLES_PER_STEP)
    for start in range(0, len(bundle_order), batch_size):
        bundle_ids = bundle_order[start : start + batch_size, None]
        indices = bundle_starts[bundle_ids] + np.arange(BUNDLE_CHOICES)
        input_indices = sort_order.take(np.minimum(indices, max_indices[bundle_ids]))
        yield np.where(
            indices > max_indices[bundle_ids], -1, positions.take(input_indices)
        ), nodes.take(input_indices)


def _put_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Assign ``table[rows] = values``. Viewing each row as a single element makes this several times faster."""
    row_dtype = np.dtype((np.void, table.strides[0]))
    table.view(row_dtype).put(rows, values.view(row_dtype))


def _factorize_rows(rows: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique ``rows`` and the inverse indices, without sorting."""
    lookup = np.empty(n_rows, np.intp)
    indices = np.arange(len(rows))
    lookup[rows] = indices
    unique_rows = rows.compress(lookup.take(rows) == indices)
    lookup[unique_rows] = indices[: len(unique_rows)]
    return unique_rows, lookup.take(rows)
