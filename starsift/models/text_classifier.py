"""A naive Bayes classifier for review text.

Training is a single aggregation of term counts by class, whereas gradient-based methods need dozens
of passes, and accuracy is comparable on such short texts. Feature hashing retains even rare terms and
bounds the model size.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from starsift.functions.expressions import (
    with_derived_columns,
    literal,
    format_sql_literals,
    alias_expressions,
)

_WORD_OR_EMOJI = r"[\p{L}\p{M}\p{N}]+|\p{So}"
_NUM_LEADING_WORDS = 6
_NUM_BUCKETS = 1 << 20
_BIAS_TERM = -1
_SMOOTHING = 0.5


@dataclass(frozen=True)
class TextClassifier:
    """Predicts the probability of each of ``classes`` from ``review_text``.

    Attributes:
        log_priors: the unnormalised log prior of each class.
        buckets: the hash buckets of the terms seen in training, in ascending order.
        log_likelihoods: a matrix with one row per bucket and one column per class.
    """

    classes: tuple[str, ...]
    log_priors: np.ndarray
    buckets: np.ndarray
    log_likelihoods: np.ndarray

    @classmethod
    def fit(
        cls, training_df: DataFrame, known_classes: tuple[str, ...]
    ) -> "TextClassifier":
        """Train on ``review_text`` where ``label`` is in ``known_classes``; use uniform priors if no rows match."""
        labelled = training_df.filter(
            f"label IN ({format_sql_literals(known_classes)})"
        ).select("label", "review_text")
        counts = (
            _with_terms(labelled)
            .selectExpr(
                "label", f"explode_outer(array_append(_terms, {_BIAS_TERM})) AS bucket"
            )
            .groupBy("bucket")
            .agg(
                *alias_expressions(
                    **{
                        name: f"count_if(label = {literal(name)})"
                        for name in known_classes
                    }
                )
            )
            .toArrow()
            .sort_by("bucket")
        )
        if not len(counts):
            return cls(
                known_classes,
                np.zeros(len(known_classes)),
                np.zeros(0, int),
                np.zeros((0, len(known_classes))),
            )
        classes = tuple(
            name for name in sorted(known_classes) if counts[name][0].as_py()
        )
        class_counts, term_counts = np.split(
            np.column_stack([counts[name] for name in classes]), [1]
        )
        likelihoods = (term_counts + _SMOOTHING) / (term_counts + _SMOOTHING).sum(
            axis=0
        )
        return cls(
            classes,
            np.log(class_counts[0]),
            counts["bucket"].to_numpy()[1:],
            np.log(likelihoods).astype(np.float32),
        )

    def with_probabilities(self, reviews: DataFrame) -> DataFrame:
        """Add ``probabilities``, an array in the order of ``classes``. Unseen terms are ignored."""

        @arrow_udf("array<double>")
        def predict_probabilities(terms: pa.Array) -> pa.Array:
            return self._probabilities(terms)

        return (
            _with_terms(reviews)
            .withColumn("probabilities", predict_probabilities("_terms"))
            .drop("_terms")
        )

    def predict(self, reviews: DataFrame, output_column: str) -> DataFrame:
        """Add the predicted class as ``output_column`` and its probability as ``confidence``."""
        argmax_expr = "int(array_position(probabilities, array_max(probabilities)))"
        prediction_exprs = {
            output_column: f"elt({argmax_expr}, {format_sql_literals(self.classes)})",
            "confidence": "array_max(probabilities)",
        }
        return with_derived_columns(
            self.with_probabilities(reviews), **prediction_exprs
        ).drop("probabilities")

    def _probabilities(self, terms: pa.ListArray) -> pa.ListArray:
        indices = np.full(_NUM_BUCKETS, -1, np.int32)
        indices[self.buckets] = np.arange(len(self.buckets))
        indices = indices[terms.flatten().to_numpy()]
        row_indices = terms.value_parent_indices().to_numpy()[indices >= 0]
        feature_indices = indices[indices >= 0]
        log_likelihood_sums = [
            np.bincount(row_indices, column[feature_indices], len(terms))
            for column in self.log_likelihoods.T
        ]
        scores = np.column_stack(log_likelihood_sums) + self.log_priors
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        offsets = np.arange(len(terms) + 1, dtype=np.int32) * len(self.classes)
        return pa.ListArray.from_arrays(
            offsets, (exp_scores / exp_scores.sum(axis=1, keepdims=True)).ravel()
        )


def _with_terms(reviews: DataFrame) -> DataFrame:
    """Add ``_terms``: the distinct hash buckets of unigrams (words and emoji) and bigrams, which capture "not good".

    The leading words are also hashed as separate features, since a review that covers
    several topics tends to start with the main one.
    """
    tokenised = with_derived_columns(
        reviews,
        _words=f"regexp_extract_all(lower(coalesce(review_text, '')), r'{_WORD_OR_EMOJI}', 0)",
    )
    feature_specs = {
        "_words": "word",
        "slice(_words, 2, size(_words))": "_words[i], word",
        f"slice(_words, 1, {_NUM_LEADING_WORDS})": "'^', word",
    }
    term_exprs = ", ".join(
        f"transform({array_expr}, (word, i) -> hash({hash_args}) & {_NUM_BUCKETS - 1})"
        for array_expr, hash_args in feature_specs.items()
    )
    return with_derived_columns(
        tokenised, _terms=f"array_distinct(concat({term_exprs}))"
    ).drop("_words")
