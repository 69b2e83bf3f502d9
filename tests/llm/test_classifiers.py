"""Tests for the toxicity and quality classifiers. The toxic words used here are made up."""

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from starsift.llm import quality, queries, text_cnn, toxicity
from starsift.llm.additive_model import fit_additive_model
from starsift.llm.training import Fold, sample_labelled_documents, get_valid_labels
from starsift.llm.words import word_lists
from tests.builders import make_df
from tests.llm.corpora import (
    corpus,
    make_edge_case_rows,
    generate_text,
    add_colliding_columns,
)


def make_labels(spark, label_rows):
    ids, values = (
        pa.array(column, pa.int64())
        for column in (zip(*label_rows) if label_rows else ([], []))
    )
    return make_df(spark, doc_id=ids, toxic=values, quality=values)


def test_word_lists_splits_on_punctuation_and_text_boundaries_and_ignores_case():
    texts = [
        "Größe, größe!“GRÖSSE”",
        "größe",
        "",
        "a" * 999 + "b",
        "a" * 999 + "c",
        "¿größe👍",
    ]
    first, second, empty, long, other_long, last = word_lists(
        pa.array(["skipped", *texts])[1:]
    ).to_pylist()
    assert first[:2] == second * 2 == last * 2 and len(set(first)) == 2
    assert empty == [] and len(long) == 1 and long != other_long


@pytest.fixture(scope="module")
def phrase_model():
    """Train a text CNN on texts that all contain the same two words, whose order determines toxicity."""
    texts = [
        f"{generate_text(n, 6)} {'grox blarn' if n % 2 else 'blarn grox'} {generate_text(-n, 6)}"
        for n in range(1, 1500)
    ]
    return text_cnn.fit_text_cnn(word_lists(pa.array(texts)), np.arange(1, 1500) % 2.0)


def test_wide_filters_learn_word_order(phrase_model):
    phrases = "blarn grox", "grox blarn"
    texts = [
        f"{generate_text(n, 6)} {phrase} {generate_text(n + 1, 6)}"
        for n in range(9000, 9100)
        for phrase in phrases
    ]
    assert (
        (phrase_model.probabilities(word_lists(pa.array(texts))) > 0.5)
        == np.arange(200) % 2
    ).mean() > 0.95


def test_phrase_is_detected_regardless_of_chunk_boundaries(phrase_model):
    chunk_size = text_cnn._WORDS_PER_CHUNK
    texts = [
        "ba " * offset + "grox blarn" + " ba" * 5
        for offset in (5, chunk_size - 2, chunk_size - 1, chunk_size, 3 * chunk_size)
    ]
    scores = phrase_model.probabilities(word_lists(pa.array(texts)))
    assert scores[0] > 0.5 and scores == pytest.approx(scores[0], abs=1e-5)


def test_gradients_match_finite_differences():
    words = word_lists(pa.array([generate_text(1, 12)]))
    [embedding_indices], rng = text_cnn.get_embedding_indices(
        words
    ), np.random.default_rng(0)
    model = text_cnn.fit_text_cnn(words, np.ones(1))
    model.embeddings[:] = rng.normal(0, 0.3, model.embeddings.shape)
    model.filter_bias[:], model.output[:] = 0, rng.normal(0, 0.2, len(model.output))
    dense_grads, active_indices, embedding_grads = model.gradients(embedding_indices, 0)

    def estimate_gradient(weights, index):
        losses = []
        for delta in (1e-3, -2e-3, 1e-3):
            weights[index] += delta
            losses.append(-np.log(1 - model.probabilities(words)[0]))
        return pytest.approx((losses[0] - losses[1]) / 2e-3, abs=2e-3)

    for weights, gradient in zip(model.dense_parameters(), dense_grads):
        assert gradient[(-1,) * weights.ndim] == estimate_gradient(
            weights, (-1,) * weights.ndim
        )
    assert embedding_grads[
        active_indices == active_indices[0], 0
    ].sum() == estimate_gradient(model.embeddings, (active_indices[0], 0))


def test_thresholds_are_calibrated_per_language(spark):
    cases = [("en", 0.1, 0.9), ("fr", 0.055, 0.305), (None, 0.805, 0.95)] * 20 + [
        ("rare", 0.1, 0.2)
    ]
    langs, scores = zip(
        *((lang, score) for lang, *score_pair in cases for score in score_pair)
    )
    scored_df = make_df(spark, doc_id=range(len(scores)), lang=langs, score=scores)
    thresholds_df = toxicity.calibrate_thresholds(
        scored_df, make_labels(spark, [(n, n % 2) for n in range(len(scores))])
    )
    assert dict(thresholds_df.collect()) == {"en": 0.5, "fr": 0.3, None: 0.81}


def test_additive_model_learns_xor_only_with_pairwise_interactions():
    features = np.random.default_rng(0).random((4000, 4))
    labels = ((features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)).astype(float)
    with_pairs, without_pairs = (
        fit_additive_model(features[:3000], labels[:3000], pairs=pairs)
        for pairs in (1, 0)
    )
    accuracies = [
        ((model.probabilities(features[3000:]) > 0.5) == labels[3000:]).mean()
        for model in (with_pairs, without_pairs)
    ]
    assert (1, 3) in with_pairs.tables and accuracies[0] > 0.95 and accuracies[1] < 0.6


def test_text_features_match_expected_values_regardless_of_batch():
    text = "Go go GO!\n\nstop | 42"
    batch_features = quality.extract_text_features(pa.array(["go", text, "", "42"]))
    assert (
        batch_features[1] == quality.extract_text_features(pa.array([text]))[0]
    ).all() and not batch_features[2].any()
    expected = dict(
        bytes=20,
        upper_case=3 / 20,
        digits=2 / 20,
        markup=1 / 20,
        word_length=12 / 5,
        distinct_words=3 / 5,
        commonest_word=3 / 5,
        stutter=2 / 5,
        line_length=9,
        distinct_lines=1,
        finished_lines=1 / 2,
    )
    assert {
        name: batch_features[1, quality.FEATURES.index(name)] for name in expected
    } == pytest.approx(expected)


def test_sample_respects_max_rows_and_ignores_invalid_labels(spark):
    labels_df = get_valid_labels(
        make_labels(
            spark, [(1, 1), (2, 0), (2, 1), (8, 0), (None, 1), (3, None), (4, 7)]
        ),
        "toxic",
    )
    assert dict(labels_df.collect()) == {1: 1, 2: 0.5, 8: 0}
    assert (
        sample_labelled_documents(
            corpus(spark, make_edge_case_rows()), labels_df, max_rows=2
        ).count()
        == 2
    )


def test_toxicity_sample_respects_max_words(spark, monkeypatch):
    monkeypatch.setattr(
        toxicity, "fit_text_cnn", lambda words, *args: [len(text) for text in words]
    )
    documents_df = corpus(
        spark, [(n, generate_text(n, 500 if n < 5 else 30)) for n in range(20)]
    )
    labels_df = make_labels(spark, [(n, n % 2) for n in range(20)])
    assert toxicity.fit_toxicity(documents_df, labels_df, max_words=100) == [30] * 3


def test_fold_assignment_uses_crc32_of_doc_id(spark):
    # The CRC-32 of "1" is 2212294583 and that of "2" is 450215437.
    assert make_df(spark, doc_id=[1, 2, None]).select(Fold(5, 3).holds()).collect() == [
        (True,),
        (False,),
        (False,),
    ]


@pytest.mark.parametrize(
    ("rows", "marks"),
    [
        (
            make_edge_case_rows(),
            [(1, 0), (3, 0), (9, 0), (10, 1), (10, 1), (None, 1), (4, None)],
        ),
        (make_edge_case_rows(), []),
        ([], [(1, 1)]),
    ],
    ids=["odd", "unlabelled", "empty"],
)
def test_scores_every_edge_case_row(spark, rows, marks):
    documents_df = add_colliding_columns(corpus(spark, rows))
    labels_df = add_colliding_columns(make_labels(spark, marks))
    toxicity_rows = toxicity.flag_toxic(documents_df, labels_df).collect()
    for scored_rows in (
        toxicity_rows,
        quality.score_quality(
            documents_df, quality.fit_quality(documents_df, labels_df)
        ).collect(),
    ):
        assert Counter(row.doc_id for row in scored_rows) == Counter(
            doc_id for doc_id, _ in rows
        )
        assert all(
            0 <= row.score <= 1 if marks else row.score == 0.5 for row in scored_rows
        )
        assert len({row.score for row in scored_rows if row.doc_id in (3, 4)}) <= 1
    assert [row.doc_id for row in toxicity_rows if row.rejected] == (
        [10] if rows and marks else []
    )


def get_held_out_rows(spark, query, data_dir):
    return (
        query(spark, data_dir)
        .toPandas()
        .merge(pd.read_parquet(f"{data_dir}/labels.parquet"))
        .query("held_out")
    )


def test_quality_model_has_high_per_class_recall_on_held_out_data(
    spark, large_sample_dir
):
    rows = get_held_out_rows(spark, queries.quality_scores, large_sample_dir)
    assert (rows.predicted == rows.quality).groupby(rows.quality).mean().min() > 0.95


def test_toxicity_model_has_high_per_class_recall_on_held_out_data(
    spark, large_sample_dir
):
    # Some low-quality texts are labelled toxic without containing a toxic word, so exclude low-quality positives.
    rows = get_held_out_rows(spark, queries.toxicity_scores, large_sample_dir).query(
        "toxic == 0 or quality == 1"
    )
    assert (rows.predicted == rows.toxic).groupby(rows.toxic).mean().min() > 0.95
