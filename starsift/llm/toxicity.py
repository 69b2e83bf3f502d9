"""Toxicity scoring with a convolutional classifier, and filtering with per-language thresholds.

The score depends only on the text. The language determines just the rejection threshold, because
the model is less confident in languages that are underrepresented in its training data.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    least,
    lit,
    log,
    row_number,
    sequence,
    size,
    try_divide,
)
from pyspark.sql.types import ArrayType, LongType, StructField

from starsift.llm.documents import (
    select_with_doc_key,
    materialize_with_small_batches,
    exclude_documents,
)
from starsift.llm.text_cnn import TextCnn, fit_text_cnn
from starsift.llm.training import (
    sample_labelled_documents,
    map_texts,
    get_valid_labels,
    with_scores,
)
from starsift.llm.words import word_lists
from starsift.operators.joins import broadcast_if_small
from starsift.workspace import store

DEFAULT_THRESHOLD = 0.5

_THRESHOLD_STEPS = 100


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 6_000,
    max_words: int = 4_000_000,
) -> TextCnn:
    """Train a toxicity classifier on a sample of full texts, using ``labels`` (``doc_id``, ``toxic``).

    The sample has at most ``max_rows`` documents, up to half of them toxic, and ``max_words`` words. Only
    this sample is collected to the driver. Null labels are ignored and conflicting labels are averaged. With
    single-class labels the model scores every text at the smoothed toxic rate, and with no labels at 0.5.
    """
    valid_labels = get_valid_labels(labels, "toxic")
    [prior] = valid_labels.agg(
        log((F.sum("label") + 1) / (F.sum(1 - col("label")) + 1))
    ).first()
    sample = sample_labelled_documents(documents, valid_labels, max_rows, balanced=True)
    hashed_texts = store(
        map_texts(sample, StructField("words", ArrayType(LongType())), word_lists),
        "training-words",
    )
    model = fit_text_cnn(*_collect_training_examples(hashed_texts, max_words), prior)
    pa.default_memory_pool().release_unused()
    return model


def _collect_training_examples(
    hashed_texts: DataFrame, max_words: int
) -> tuple[list[pa.ListScalar], np.ndarray]:
    """Collect the word hashes and labels of as many full texts as fit in ``max_words``, ordered by ``doc_hash``."""
    hashed_texts = hashed_texts.where(size("words") <= max_words)
    word_counts = (
        hashed_texts.select("doc_hash", size("words").alias("words"))
        .toPandas()
        .sort_values("doc_hash")
    )
    overflow_hashes = word_counts.doc_hash[word_counts.words.cumsum() > max_words]
    selected_texts = (
        hashed_texts.where(col("doc_hash") < int(overflow_hashes.min()))
        if len(overflow_hashes)
        else hashed_texts
    )
    examples = selected_texts.toArrow()
    order = np.argsort(examples["doc_hash"].to_numpy())
    return [examples["words"][i] for i in order], examples["label"].to_numpy()[order]


def score_toxicity(documents: DataFrame, model: TextCnn) -> DataFrame:
    """Return ``doc_id``, the document key, ``lang`` and a toxicity ``score`` in [0, 1] for each input row.

    Null, empty and wordless texts all get the baseline score, with no filter activations. If there is no
    ``lang`` column, the language is null. See :mod:`starsift.llm.documents` for other edge cases.
    """
    lang = col("lang") if "lang" in documents.columns else lit(None)
    keyed_documents = select_with_doc_key(documents, lang.cast("string").alias("lang"))
    return with_scores(
        keyed_documents, lambda texts: model.probabilities(word_lists(texts))
    )


def calibrate_thresholds(
    scores: DataFrame, labels: DataFrame, min_per_class: int = 20
) -> DataFrame:
    """Return the ``threshold`` in [0.01, 0.99] that maximizes F1 over all labelled rows of each ``lang``.

    Ties go to the threshold closest to 0.5. Languages with fewer than ``min_per_class`` toxic or
    clean rows are omitted. Null is treated as its own language.
    """
    score_bin = least(
        floor(col("score") * _THRESHOLD_STEPS), lit(_THRESHOLD_STEPS - 1)
    ).alias("step")
    labelled_scores = scores.join(get_valid_labels(labels, "toxic"), "doc_id")
    histogram = labelled_scores.groupBy("lang", score_bin).agg(
        F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("clean")
    )

    predicted_toxic = (col("step") >= col("cut")).cast("int")
    true_positives = F.sum(predicted_toxic * col("toxic"))
    false_positives = F.sum(predicted_toxic * col("clean"))
    candidates = (
        histogram.withColumn(
            "cut", explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)))
        )
        .groupBy("lang", (col("cut") / _THRESHOLD_STEPS).alias("threshold"))
        .agg(
            try_divide(
                2 * true_positives, true_positives + false_positives + F.sum("toxic")
            ).alias("f1"),
            least(F.sum("toxic"), F.sum("clean")).alias("support"),
        )
        .where(col("support") >= min_per_class)
    )
    distance_from_default = F.abs(col("threshold") - DEFAULT_THRESHOLD)
    rank_window = Window.partitionBy("lang").orderBy(
        desc("f1"), distance_from_default, "threshold"
    )
    return (
        candidates.withColumn("place", row_number().over(rank_window))
        .where("place = 1")
        .select("lang", "threshold")
    )


def flag_toxic(
    documents: DataFrame, labels: DataFrame, model: TextCnn | None = None
) -> DataFrame:
    """Return :func:`score_toxicity` rows with their language's ``threshold`` and a ``rejected`` flag for scores above it.

    If no model is given, one is trained on ``labels``. Languages omitted by :func:`calibrate_thresholds`
    use the default threshold of 0.5, so a model trained without any labels rejects nothing.
    """
    scores = materialize_with_small_batches(
        score_toxicity(documents, model or fit_toxicity(documents, labels)),
        "toxicity-scores",
    )
    calibrated = store(calibrate_thresholds(scores, labels), "toxicity-thresholds")
    thresholds = broadcast_if_small(calibrated.withColumnRenamed("lang", "of_lang"))
    return (
        scores.join(thresholds, col("lang").eqNullSafe(col("of_lang")), "left")
        .select(
            *scores.columns,
            coalesce("threshold", lit(DEFAULT_THRESHOLD)).alias("threshold"),
        )
        .withColumn("rejected", col("score") > col("threshold"))
    )


def drop_toxic(
    documents: DataFrame, labels: DataFrame, model: TextCnn | None = None
) -> DataFrame:
    """Return ``documents`` without the rows rejected by :func:`flag_toxic`."""
    return exclude_documents(
        documents, flag_toxic(documents, labels, model).where("rejected")
    )
