"""Shared utilities for document classifiers: folds, bounded training samples, and distributed scoring."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    crc32,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from starsift.llm.arrays import split_batches
from starsift.llm.documents import select_with_doc_key
from starsift.workspace import store

_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class Fold:
    """A hash-based fold: documents where ``crc32(string(doc_id)) % modulus == remainder``. Excludes null ids."""

    modulus: int
    remainder: int

    def holds(self) -> Column:
        """Return a predicate that is true when a row's ``doc_id`` is in the fold."""
        return (crc32(col("doc_id").cast("string")) % self.modulus).eqNullSafe(
            self.remainder
        )


def get_valid_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return the mean ``label`` per ``doc_id``, ignoring null ids and labels other than 0 or 1."""
    typed_labels = labels.select(
        col("doc_id").cast("long").alias("doc_id"),
        col(label_col).cast("double").alias("label"),
    )
    return (
        typed_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_rows: int, balanced: bool = False
) -> DataFrame:
    """Store and return a sample of up to ``max_rows`` documents with ``doc_hash``, ``text`` and ``label``.

    ``labels`` is the output of :func:`get_valid_labels`. Ids are sampled by hash, so the result does not
    depend on partitioning, and documents are deduplicated to one text per id. If ``balanced``, each class
    is capped at half of ``max_rows`` so that the majority class cannot displace the minority class.
    """
    strata = (
        [labels.filter("label >= 0.5"), labels.filter("label < 0.5")]
        if balanced
        else [labels]
    )
    samples = [
        stratum.orderBy(xxhash64("doc_id")).limit(max_rows // len(strata))
        for stratum in strata
    ]
    sampled_labels = reduce(DataFrame.union, samples)
    labelled_docs = select_with_doc_key(documents).join(
        broadcast(sampled_labels), "doc_id"
    )
    deduplicated = labelled_docs.groupBy("doc_id", "label").agg(
        F.min(struct("doc_hash", "text")).alias("first")
    )
    return store(
        deduplicated.select("first.doc_hash", "first.text", "label"), "training-sample"
    )


def map_texts(
    df: DataFrame,
    output_field: StructField,
    func: Callable[[pa.Array], pa.Array | np.ndarray],
) -> DataFrame:
    """Replace ``text`` with ``output_field`` by applying ``func`` to batches of whole texts, which must be non-null."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            yield batch.drop_columns("text").append_column(
                output_field.name, pa.array(func(batch["text"]))
            )

    schema = StructType([*df.drop("text").schema, output_field])
    return df.withColumn("text", make_valid_utf8("text")).mapInArrow(
        map_batches, schema
    )


def with_scores(df: DataFrame, score_fn: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """Replace the ``text`` column with a ``score`` column computed by ``score_fn``."""
    return map_texts(df, StructField("score", DoubleType()), score_fn)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the Laplace-smoothed log odds of label 1: finite for single-class input and 0 for empty input."""
    return float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
