"""A convolutional text classifier (Kim, "Convolutional Neural Networks for Sentence Classification", 2014).

A word's embedding is the sum of three embedding table rows selected by its hash, so no vocabulary is needed.
A word that collides with a predictive word in a single row gets only a third of that word's weight.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa

from starsift.llm.arrays import distinct, slice_by_size
from starsift.llm.training import prior_log_odds, sigmoid

_TABLE_BITS = 18
_NUM_HASHES = 3
_EMBEDDING_DIM = 8
_FILTER_WIDTHS = (1, 2, 3)
_FILTERS_PER_WIDTH = 8
_MAX_FILTER_WIDTH = max(_FILTER_WIDTHS)
_WORDS_PER_CHUNK = 1 << 14
_WORDS_PER_SORT_CHUNK = 1 << 18
_BATCH_SIZE = 16
_MAX_TRAINING_WORDS = 10_000_000
_LABEL_NOISE_RATE = 0.15
_WORD_DROPOUT = 0.3
_NO_DROPOUT_STEP_FRACTION = 0.4
_DENSE_LEARNING_RATE = 0.02
_EMBEDDING_LEARNING_RATE = 0.02

# All filters are stored at the maximum width; this mask zeroes the unused positions of narrower filters.
_FILTER_MASK = (
    np.arange(_MAX_FILTER_WIDTH * _EMBEDDING_DIM) // _EMBEDDING_DIM
    < np.repeat(_FILTER_WIDTHS, _FILTERS_PER_WIDTH)[:, None]
).astype("f4")


@dataclass
class TextCnn:
    """Text CNN with hashed embeddings, filters over one to three words, global max pooling and a logistic output."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, texts: pa.ListArray) -> np.ndarray:
        """Return the probability of label 1 for each list of word hashes. An empty list activates no filters."""
        pooled = [self.pool(indices)[0] for indices in get_embedding_indices(texts)]
        return sigmoid(
            np.array(
                [
                    float(features @ self.output + self.output_bias[0])
                    for features in pooled
                ]
            )
        )

    def pool(self, embedding_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's maximum ReLU activation over one text, and the word position where that window starts."""
        pooled = np.zeros(len(self.filters), np.float32)
        max_positions = np.zeros(len(self.filters), np.int64)
        for start in range(0, embedding_indices.shape[1], _WORDS_PER_CHUNK):
            windows = self._windows(
                embedding_indices[
                    :, start : start + _WORDS_PER_CHUNK + _MAX_FILTER_WIDTH - 1
                ]
            )[:_WORDS_PER_CHUNK]
            responses = self.filters @ windows.T
            chunk_argmax = responses.argmax(axis=1)
            chunk_max = (
                responses[np.arange(len(chunk_argmax)), chunk_argmax] + self.filter_bias
            )
            pooled, max_positions = np.maximum(chunk_max, pooled), np.where(
                chunk_max > pooled, start + chunk_argmax, max_positions
            )
        return pooled, max_positions

    def gradients(
        self, embedding_indices: np.ndarray, label: float, noise_rate: float = 0
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Compute the log loss gradients for one text.

        Returns the gradients of :meth:`dense_parameters`, the affected embedding row indices and their gradients.
        The loss assumes a negative example is mislabelled as 1 with probability ``noise_rate``, so that
        label noise is not attributed to its words.
        """
        pooled, max_positions = self.pool(embedding_indices)
        probability = sigmoid(pooled @ self.output + self.output_bias)
        error = probability - np.float32(label) * probability / (
            probability + noise_rate * (1 - probability) + 1e-12
        )
        response_grads = error * self.output * (pooled > 0)

        positions = max_positions[:, None] + np.arange(_MAX_FILTER_WIDTH)
        in_bounds = positions < embedding_indices.shape[1]
        active_indices = embedding_indices[:, positions[in_bounds]]
        windows = np.zeros(
            (len(max_positions), _MAX_FILTER_WIDTH, _EMBEDDING_DIM), np.float32
        )
        windows[in_bounds] = self.embeddings[active_indices].sum(axis=0)

        filter_grads = (
            response_grads[:, None] * windows.reshape(self.filters.shape) * _FILTER_MASK
        )
        word_grads = (response_grads[:, None] * self.filters).reshape(windows.shape)[
            in_bounds
        ]
        return (
            [filter_grads, response_grads, error * pooled, error],
            active_indices.ravel(),
            np.tile(word_grads, (_NUM_HASHES, 1)),
        )

    def dense_parameters(self) -> list[np.ndarray]:
        """Return all parameters except the embeddings."""
        return [self.filters, self.filter_bias, self.output, self.output_bias]

    def _windows(self, embedding_indices: np.ndarray) -> np.ndarray:
        num_words = embedding_indices.shape[1]
        embedded = np.zeros(
            (num_words + _MAX_FILTER_WIDTH - 1, _EMBEDDING_DIM), np.float32
        )
        self.embeddings.take(embedding_indices, axis=0).sum(
            axis=0, out=embedded[:num_words]
        )
        return np.concatenate(
            [
                embedded[offset : offset + num_words]
                for offset in range(_MAX_FILTER_WIDTH)
            ],
            axis=1,
        )


def get_embedding_indices(texts: pa.ListArray) -> list[np.ndarray]:
    """Return the embedding table indices for each list of word hashes, with shape (hash functions, words)."""
    return np.split(
        _hashes_to_indices(texts.flatten().to_numpy()),
        np.cumsum(texts.value_lengths().to_numpy()),
        axis=1,
    )[:-1]


def fit_text_cnn(
    words: Iterable[pa.ListScalar],
    labels: np.ndarray,
    prior: float | None = None,
    steps: int = 600,
) -> TextCnn:
    """Train on lists of word hashes with labels in [0, 1], using fewer ``steps`` if the texts are very long.

    Training uses class-balanced sampling. The output bias is then shifted by ``prior``, the log odds of
    label 1 in the target data, which defaults to that of the training labels. The lists are not copied.
    """
    texts = [text.values.to_numpy() for text in words]
    rng = np.random.default_rng(0)
    model = _initialize_model(texts, labels, rng)
    if len(np.unique(labels)) < 2:
        model.output[:], model.output_bias[:] = 0, 0
    else:
        sampling_probs = (labels / labels.sum() + (1 - labels) / (1 - labels).sum()) / 2
        words_per_step = _BATCH_SIZE * sampling_probs @ _get_text_lengths(texts) + 1
        steps = min(steps, int(_MAX_TRAINING_WORDS / words_per_step) + 1)
        _train(
            model,
            texts,
            labels,
            rng.choice(len(labels), (steps, _BATCH_SIZE), p=sampling_probs),
            rng,
        )
    model.output_bias += prior_log_odds(labels) if prior is None else prior
    return model


def _train(
    model: TextCnn,
    texts: list[np.ndarray],
    labels: np.ndarray,
    batches: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Train the dense parameters with Adam and the embeddings with SGD, using linear learning rate decay.

    Early steps apply word dropout; otherwise max pooling would select, and the model would learn, only each
    text's most predictive word. The final steps use full texts to refine the decision boundary.
    """
    optimizer = _Adam(model.dense_parameters())
    for step, batch in enumerate(batches):
        lr_scale = 1 - step / len(batches)
        dropout = _WORD_DROPOUT if lr_scale > _NO_DROPOUT_STEP_FRACTION else 0
        inputs = [
            _hashes_to_indices(texts[i][rng.random(len(texts[i])) >= dropout])
            for i in batch
        ]
        dense_grads, embedding_indices, embedding_grads = zip(
            *map(
                model.gradients,
                inputs,
                labels[batch],
                repeat(_LABEL_NOISE_RATE + dropout),
            )
        )
        optimizer.step(
            [np.mean(gradients, axis=0) for gradients in zip(*dense_grads)],
            _DENSE_LEARNING_RATE * lr_scale,
        )
        np.subtract.at(
            model.embeddings,
            np.concatenate(embedding_indices),
            _EMBEDDING_LEARNING_RATE * lr_scale * np.concatenate(embedding_grads),
        )


def _initialize_model(
    texts: list[np.ndarray], labels: np.ndarray, rng: np.random.Generator
) -> TextCnn:
    """Initialize one embedding dimension from each word's log odds of label 1, and connect every filter to it.

    Max pooling backpropagates to only one position per filter. With random initialization, the model would
    overfit to a rare word in each text long before finding the few predictive ones.
    """
    hashes, log_odds = _compute_word_log_odds(texts, labels)
    embeddings = rng.normal(0, 0.01, (1 << _TABLE_BITS, _EMBEDDING_DIM)).astype(
        np.float32
    )
    embeddings[:, 0] = 0
    for indices in _hashes_to_indices(hashes):
        np.maximum.at(
            embeddings[:, 0], indices, (log_odds / _NUM_HASHES).astype(np.float32)
        )

    filters = rng.normal(0, 0.3, _FILTER_MASK.shape) * _FILTER_MASK
    filters[:, ::_EMBEDDING_DIM] = np.arange(_MAX_FILTER_WIDTH) == 0
    filter_bias = np.minimum(rng.uniform(-1, 1, len(filters)), 0)
    weights = embeddings, filters, filter_bias, np.full(len(filters), 0.2), [-2]
    return TextCnn(*(np.asarray(values, np.float32) for values in weights))


def _compute_word_log_odds(
    texts: list[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of words that raise the log odds of label 1 by over two standard errors, and the excess."""
    hashes = np.empty(0, np.int64)
    prior = prior_log_odds(labels)
    for chunk in slice_by_size(_get_text_lengths(texts), _WORDS_PER_SORT_CHUNK):
        hashes = distinct(np.concatenate([hashes, *texts[chunk]]))
    positive_counts = np.ones(len(hashes))
    negative_counts = np.full(len(hashes), np.exp(-prior))
    for text, label in zip(texts, labels):
        word_indices = np.searchsorted(hashes, distinct(text))
        positive_counts[word_indices] += label
        negative_counts[word_indices] += 1 - label
    lower_bounds = (
        np.log(positive_counts / negative_counts)
        - prior
        - 2 * np.sqrt(1 / positive_counts + 1 / negative_counts)
    )
    return hashes[lower_bounds > 0], lower_bounds[lower_bounds > 0]


def _get_text_lengths(texts: list[np.ndarray]) -> np.ndarray:
    return np.fromiter(map(len, texts), np.int64)


def _hashes_to_indices(hashes: np.ndarray) -> np.ndarray:
    indices = np.stack(
        [(hashes >> _TABLE_BITS * i).astype(np.int32) for i in range(_NUM_HASHES)]
    )
    indices &= (1 << _TABLE_BITS) - 1
    return indices


class _Adam:
    def __init__(self, parameters: list[np.ndarray]):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= (
                learning_rate
                * first_moment
                / (1 - 0.9**self._steps)
                / (np.sqrt(second_moment / (1 - 0.99**self._steps)) + 1e-4)
            )
