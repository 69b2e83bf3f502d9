"""Score document quality with an additive model over document-level text features.

The features cover characters, words, repetition and lines, and use no language-specific vocabulary. Each
has a lookup table in the fitted model, so a low score can be attributed to individual features.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, StructField

from starsift.llm.additive_model import AdditiveModel, fit_additive_model
from starsift.llm.arrays import changes, flatten_to_bytes, mix64
from starsift.llm.documents import select_with_doc_key
from starsift.llm.training import (
    sample_labelled_documents,
    map_texts,
    get_valid_labels,
    with_scores,
)
from starsift.llm.words import hash_spans, hash_words

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_breaks": b"\n",
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+=@^_~",
    "markup": b"<>[]{}|/\\",
    "non_ascii": bytes(range(0x80, 0x100)),
}

FEATURES = (
    *_BYTE_CLASSES,
    "bytes",
    "byte_entropy",
    "word_length",
    "short_words",
    "long_words",
    "distinct_words",
    "commonest_word",
    "distinct_word_pairs",
    "stutter",
    "line_length",
    "distinct_lines",
    "finished_lines",
)


def fit_quality(
    documents: DataFrame, labels: DataFrame, max_rows: int = 20_000
) -> AdditiveModel:
    """Fit a quality model to ``labels`` (``doc_id``, ``quality``) on a sample of at most ``max_rows`` documents.

    The driver collects their :data:`FEATURES`, not their text. Null labels are ignored and conflicting ones
    averaged. With single-class labels the model predicts the smoothed base rate; with no labels, 0.5.
    """

    def extract_feature_vectors(texts: pa.Array) -> pa.Array:
        return pa.array(list(extract_text_features(texts)), pa.list_(pa.float64()))

    sample = sample_labelled_documents(
        documents, get_valid_labels(labels, "quality"), max_rows
    )
    features_df = map_texts(
        sample,
        StructField("features", ArrayType(DoubleType())),
        extract_feature_vectors,
    )
    training_data = features_df.toArrow().sort_by("doc_hash")
    features = (
        training_data["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(features, training_data["label"].to_numpy())


def score_quality(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return ``doc_id``, the document key and a ``score`` from 0 to 1 for each input row, without a shuffle.

    All features of a null or empty text are 0. See :mod:`starsift.llm.documents` for other edge cases.
    """
    return with_scores(
        select_with_doc_key(documents),
        lambda texts: model.probabilities(extract_text_features(texts)),
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in :data:`FEATURES` order."""
    data, offsets = flatten_to_bytes(texts)
    values = (
        _extract_byte_features(data, offsets)
        | _extract_word_features(texts)
        | _extract_line_features(data, offsets)
    )
    return np.column_stack([values[name] for name in FEATURES])


def _extract_byte_features(
    data: np.ndarray, offsets: np.ndarray
) -> dict[str, np.ndarray]:
    counts = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    frequencies = counts / np.maximum(np.diff(offsets), 1)[:, None]
    return {
        **{
            name: frequencies[:, list(byte_values)].sum(axis=1)
            for name, byte_values in _BYTE_CLASSES.items()
        },
        "bytes": np.diff(offsets),
        "byte_entropy": -(frequencies * np.log2(frequencies + (counts == 0))).sum(
            axis=1
        ),
    }


def _extract_word_features(texts: pa.Array) -> dict[str, np.ndarray]:
    hashes, lengths, offsets = hash_words(texts)
    word_stats = _PerTextStats(offsets)
    prev_hashes = np.where(changes(word_stats.text), 0, np.roll(hashes, 1))
    distinct_ratio, top_word_ratio = word_stats.variety(hashes)
    return {
        "word_length": word_stats.mean(lengths),
        "short_words": word_stats.mean(lengths <= 3),
        "long_words": word_stats.mean(lengths > 20),
        "distinct_words": distinct_ratio,
        "commonest_word": top_word_ratio,
        "distinct_word_pairs": word_stats.variety(mix64(prev_hashes) + hashes)[0],
        "stutter": word_stats.mean(prev_hashes == hashes),
    }


def _extract_line_features(
    data: np.ndarray, offsets: np.ndarray
) -> dict[str, np.ndarray]:
    line_breaks = np.flatnonzero((data == ord("\n")) | (data == ord("\r")))
    boundaries = np.unique(np.concatenate([offsets, line_breaks, line_breaks + 1]))
    is_line = ~np.isin(boundaries[:-1], line_breaks)
    starts = boundaries[:-1][is_line]
    lengths = np.diff(boundaries)[is_line]
    line_stats = _PerTextStats(np.searchsorted(starts, offsets))
    return {
        "line_length": line_stats.mean(lengths),
        "distinct_lines": line_stats.variety(hash_spans(data, starts, lengths))[0],
        "finished_lines": line_stats.mean(
            np.isin(data[starts + lengths - 1], list(b'.?!"'))
        ),
    }


class _PerTextStats:
    """Per-text aggregates over a flattened array of items, such as words. A text with no items gets 0."""

    def __init__(self, offsets: np.ndarray):
        self.text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        self._items = np.maximum(np.diff(offsets), 1)

    def mean(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.text, values, len(self._items)) / self._items

    def variety(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct-item ratio and the relative frequency of its most common item."""
        is_run_start = changes(np.sort(self.text << 40 | (hashes >> 24).view(np.int64)))
        counts = np.zeros_like(self._items)
        np.maximum.at(
            counts,
            self.text[is_run_start],
            np.diff(np.flatnonzero(is_run_start), append=len(is_run_start)),
        )
        return self.mean(is_run_start), counts / self._items
