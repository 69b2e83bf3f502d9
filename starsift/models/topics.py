"""Unsupervised topic modelling based on word co-occurrence.

Reviews are too short to provide the document-level co-occurrence that LDA relies on. Aggregating
co-occurrences across all reviews and factorising the association matrix avoids this (Yan et al.,
"Learning Topics in Short Texts by Non-negative Matrix Factorization on Term Correlation Matrix", 2013).

Words are hashed into buckets, so the vocabulary is never truncated. The association matrix is
sparse and stays distributed; each iteration refits every row's weights from those of co-occurring words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame

from starsift.functions.expressions import (
    with_derived_columns,
    format_sql_literals,
    alias_expressions,
)
from starsift.functions.numbers import percent
from starsift.functions.text import words
from starsift.workspace import materialize

_NUM_BUCKETS = 1 << 18
_WORD_BUCKET_EXPR = f"hash(word) & {_NUM_BUCKETS - 1}"
_NUM_NEIGHBOURS = 10
_EMPHASIS = 0.35
_NUM_PASSES = 12
_NUM_SWEEPS = 10


def discover_topics_by_bank(
    cleaned: DataFrame, topics: int = 12, num_top_words: int = 10, seed: int = 0
) -> DataFrame:
    """Return one row per bank and topic with the top words, review count and share of the bank's reviews.

    Topics are numbered from 1 in descending order of weight. Topic 0 holds reviews with no topic words.
    """
    texts = cleaned.filter("bank_code IS NOT NULL").selectExpr(
        "bank_code", f"{words('review_text', 2)} AS words"
    )
    model = TopicModel.fit(texts, topics, seed)
    count_exprs = ", ".join(
        f"count_if(topic = {topic})" for topic in range(model.topics + 1)
    )
    bank_counts = (
        model.assign(texts)
        .groupBy("bank_code")
        .agg(*alias_expressions(total="count(*)", tallies=f"array({count_exprs})"))
    )
    labels = [
        "",
        *(" ".join(top_words) for top_words in model.typical_words(num_top_words)),
    ]
    topic_window = "OVER (PARTITION BY topic)"
    return bank_counts.selectExpr(
        "*", "posexplode(tallies) AS (topic, reviews)"
    ).selectExpr(
        "bank_code",
        "topic",
        f"array({format_sql_literals(labels)})[topic] AS top_words",
        "reviews",
        f"{percent('reviews', 'total')} AS share_pct",
        f"{percent(f'sum(reviews) {topic_window}', f'sum(total) {topic_window}')} AS overall_pct",
    )


@dataclass(frozen=True)
class TopicModel:
    """Word-topic weights learned by non-negative matrix factorisation (NMF).

    Attributes:
        vocabulary: one row per observed ``bucket``, with its most frequent ``word`` and its ``reviews`` count.
        buckets: the observed buckets, in ascending order.
        weights: a matrix with one row per bucket and one column per topic.
    """

    vocabulary: DataFrame
    buckets: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, texts: DataFrame, topics: int, seed: int = 0) -> "TopicModel":
        """Fit the model on the ``words`` column, excluding only English stop words. Scans ``texts`` twice."""
        filtered_texts = _remove_stop_words(texts.select("words"))
        vocabulary = materialize(
            filtered_texts.selectExpr("explode_outer(array_distinct(words)) AS word")
            .groupBy("word")
            .count()
            .filter("word IS NOT NULL")
            .groupBy(*alias_expressions(bucket=_WORD_BUCKET_EXPR))
            .agg(
                *alias_expressions(
                    word="max_by(word, struct(count, word))", reviews="sum(count)"
                )
            )
        )
        buckets = np.sort(vocabulary.select("bucket").toArrow()["bucket"].to_numpy())
        weights = _factorise(
            materialize(
                _compute_ppmi(_count_cooccurrences(filtered_texts), vocabulary)
            ),
            buckets,
            topics,
            seed,
        )
        squared_norms = (weights**2).sum(axis=0)
        return cls(
            vocabulary,
            buckets,
            weights[
                :,
                np.argsort(-squared_norms, kind="stable")[
                    : np.count_nonzero(squared_norms)
                ],
            ],
        )

    @property
    def topics(self) -> int:
        """The number of fitted topics, which may be fewer than requested if there is too little data."""
        return self.weights.shape[1]

    def typical_words(self, num_words: int) -> list[list[str]]:
        """Return up to ``num_words`` top words per topic, each weighted above 10% of the topic's maximum."""
        top_buckets = [
            [
                int(self.buckets[i])
                for i in np.argsort(-row, kind="stable")[:num_words]
                if row[i] > row.max() / 10
            ]
            for row in self.weights.T
        ]
        top_vocabulary = self.vocabulary.filter(
            self.vocabulary.bucket.isin(
                [bucket for row in top_buckets for bucket in row]
            )
        )
        word_by_bucket = dict(top_vocabulary.select("bucket", "word").collect())
        return [[word_by_bucket[bucket] for bucket in row] for row in top_buckets]

    def assign(self, texts: DataFrame) -> DataFrame:
        """Replace the ``words`` column with ``topic``, the topic with the highest total word weight."""
        assign_topics = partial(
            _assign_topics, buckets=self.buckets, weights=self.weights
        )
        schema = with_derived_columns(texts.drop("words"), topic="int(NULL)").schema
        return _hash_words(_remove_stop_words(texts)).mapInArrow(assign_topics, schema)


def _remove_stop_words(texts: DataFrame) -> DataFrame:
    stop_words = format_sql_literals(StopWordsRemover.loadDefaultStopWords("english"))
    return with_derived_columns(
        texts, words=f"filter(words, word -> word NOT IN ({stop_words}))"
    )


def _hash_words(texts: DataFrame) -> DataFrame:
    return with_derived_columns(
        texts, words=f"transform(words, word -> {_WORD_BUCKET_EXPR})"
    )


def _expand_to_all_buckets(buckets: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return a dense weight matrix indexed by hash bucket, with zeros for unused buckets."""
    dense_weights = np.zeros((_NUM_BUCKETS, weights.shape[1]), np.float32)
    dense_weights[buckets] = weights
    return dense_weights


def _assign_topics(
    batches: Iterator[pa.RecordBatch], buckets: np.ndarray, weights: np.ndarray
) -> Iterator[pa.RecordBatch]:
    dense_weights = _expand_to_all_buckets(buckets, weights)
    for batch in batches:
        row_indices, word_buckets = (
            batch["words"].value_parent_indices().to_numpy(),
            batch["words"].flatten().to_numpy(),
        )
        scores = [
            np.bincount(row_indices, topic_weights[word_buckets], len(batch))
            for topic_weights in dense_weights.T
        ]
        topic_ids = np.argmax([np.zeros(len(batch)), *scores], axis=0)
        yield batch.drop_columns("words").append_column(
            "topic", pa.array(topic_ids, pa.int32())
        )


def _count_cooccurrences(texts: DataFrame) -> DataFrame:
    """Count co-occurrences of ``bucket`` and ``other`` within the context window, emitting both orders of each pair."""
    pairs = (
        _hash_words(texts)
        .selectExpr("words", "posexplode_outer(words) AS (place, bucket)")
        .selectExpr(
            "bucket",
            f"explode_outer(slice(words, place + 2, {_NUM_NEIGHBOURS})) AS other",
        )
        .filter("bucket != other")
        .groupBy(
            *alias_expressions(
                low="least(bucket, other)", high="greatest(bucket, other)"
            )
        )
        .agg(*alias_expressions(meetings="count(*)"))
    )
    return materialize(pairs).selectExpr(
        "stack(2, low, high, high, low) AS (bucket, other)", "meetings"
    )


def _compute_ppmi(cooccurrences: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Compute weighted positive pointwise mutual information (PPMI), partitioned by ``bucket`` and sorted."""
    marginals = cooccurrences.groupBy("bucket").agg(
        *alias_expressions(margin="double(sum(meetings))")
    )
    marginals = marginals.join(vocabulary.drop("word"), "bucket")
    # Upweight frequent words, since rare words have the highest PMI and would otherwise dominate the topics.
    weighted_pmi = f"ln(meetings * total / (margin * other_margin)) * pow(double(reviews) * other_reviews, {_EMPHASIS})"
    return (
        cooccurrences.join(
            marginals.toDF("other", "other_margin", "other_reviews"), "other"
        )
        .join(marginals, "bucket")
        .withColumn("total", cooccurrences.selectExpr("double(sum(meetings))").scalar())
        .selectExpr("bucket", "other", f"{weighted_pmi} AS strength")
        .filter("strength > 0")
        .repartition("bucket")
        .sortWithinPartitions("bucket", "other")
    )


def _factorise(
    ppmi: DataFrame, buckets: np.ndarray, topics: int, seed: int
) -> np.ndarray:
    """Return a non-negative matrix ``W``, with one row per bucket, such that ``W @ W.T`` approximates ``ppmi``."""
    weights = (
        np.random.default_rng(seed).random((len(buckets), topics), np.float32) ** 4
    )
    for _ in range(_NUM_PASSES):
        refit = partial(
            _refit_rows, buckets=buckets, basis=weights / _column_norms(weights)
        )
        rows = ppmi.mapInArrow(refit, "bucket int, weights array<float>").toArrow()
        updated_weights = (
            rows["weights"].combine_chunks().flatten().to_numpy().reshape(-1, topics)
        )
        weights = _expand_to_all_buckets(rows["bucket"].to_numpy(), updated_weights)[
            buckets
        ]
        if not weights.any():
            break
    return weights / np.sqrt(_column_norms(weights))


def _column_norms(weights: np.ndarray) -> np.ndarray:
    return np.maximum(np.linalg.norm(weights, axis=0), 1e-12)


def _refit_rows(
    batches: Iterator[pa.RecordBatch], buckets: np.ndarray, basis: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Fit each matrix row in a partition to the unit-norm columns of ``basis`` by non-negative least squares."""
    dense_basis = _expand_to_all_buckets(buckets, basis)
    products = np.zeros_like(basis)
    for batch in batches:
        row_buckets, column_buckets, strengths = (
            column.to_numpy() for column in batch.columns
        )
        unique_buckets, offsets = np.unique(row_buckets, return_index=True)
        products[np.searchsorted(buckets, unique_buckets)] += np.add.reduceat(
            strengths[:, None] * dense_basis[column_buckets], offsets
        )
    nonzero_mask = products.any(axis=1)
    products = products[nonzero_mask]
    gram_matrix = basis.T @ basis
    coefficients = np.zeros_like(products)
    for topic in list(range(basis.shape[1])) * _NUM_SWEEPS:
        coefficients[:, topic] = np.maximum(
            coefficients[:, topic]
            + products[:, topic]
            - coefficients @ gram_matrix[topic],
            0,
        )
    yield pa.record_batch(
        dict(
            bucket=buckets[nonzero_mask],
            weights=pa.array(list(coefficients), pa.list_(pa.float32())),
        )
    )
