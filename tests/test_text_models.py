"""Tests for text model predictions, evaluated on held-out reviews."""

import random
from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pytest

from starsift.functions.text import words
from starsift.jobs import classify
from starsift.models import labelling, topics
from starsift.models.text_classifier import TextClassifier
from starsift.operators import cleaning
from starsift.plans import inputs
from starsift.plans.learning import queries
from starsift.schemas import SENTIMENTS, THEMES
from tests.builders import make_df, raw_table, review, read_csv_records, table


@pytest.fixture(scope="module")
def answers(spark, data_dir):
    return dict(
        sentiment=queries.review_sentiment(spark, data_dir).toArrow().to_pandas(),
        theme=queries.review_themes(spark, data_dir).toArrow().to_pandas(),
    )


@pytest.mark.parametrize(
    ("target", "classes"), [("sentiment", SENTIMENTS), ("theme", THEMES)]
)
def test_every_review_has_latest_label_role_and_prediction(
    answers, data_dir, cleaned_rows, target, classes
):
    labels = (
        pd.read_parquet(inputs.path(data_dir, "review_labels"))
        .dropna(subset=target)
        .sort_values("label_id")
    )
    latest_labels = dict(zip(labels.review_id, labels[target]))
    test_ids = set(
        cleaned_rows.dropna(subset="review_date")
        .query("review_date >= @queries.TEST_FROM")
        .review_id
    )
    expected = Counter(
        (
            key,
            text,
            latest_labels.get(key),
            (
                "unlabelled"
                if key not in latest_labels
                else "test" if key in test_ids else "train"
            ),
        )
        for key, text in zip(cleaned_rows.review_id, cleaned_rows.review_text)
    )
    result = answers[target]
    assert (
        Counter(zip(result.review_id, result.review_text, result.label, result.role))
        == expected
    )
    assert set(result[target]) <= set(classes)
    assert result.groupby(result.review_text.str.lower())[target].nunique().max() == 1


@pytest.mark.parametrize("data_dir", ["sample_dir"], indirect=True)
@pytest.mark.parametrize(("target", "margin"), [("sentiment", 0.15), ("theme", 0.20)])
def test_held_out_accuracy_beats_majority_class_baseline(answers, target, margin):
    train, test = (
        answers[target].query(f"role == '{role}'") for role in ("train", "test")
    )
    assert (test[target] == test.label).mean() >= (
        test.label == train.label.mode()[0]
    ).mean() + margin


def test_pain_points_aggregate_sentiment_and_theme_predictions(
    spark, data_dir, answers
):
    theme_by_text = dict(zip(answers["theme"].review_text, answers["theme"].theme))
    predictions = answers["sentiment"].dropna(subset="bank_code")
    predictions = predictions.assign(theme=predictions.review_text.map(theme_by_text))
    counts = Counter(
        zip(predictions.bank_code, predictions.theme, predictions.sentiment)
    )
    means = predictions.groupby(["bank_code", "theme"]).rating.mean().to_dict()
    expected = [
        pytest.approx(
            (
                bank,
                name,
                size,
                *(counts[bank, name, s] for s in SENTIMENTS),
                means.get((bank, name)),
                rank,
            )
        )
        for bank, size in predictions.groupby("bank_code").size().items()
        for rank, name in enumerate(
            sorted(THEMES, key=lambda theme: (-counts[bank, theme, "negative"], theme)),
            1,
        )
    ]
    assert (
        queries.bank_pain_points(spark, data_dir)
        .orderBy("bank_code", "pain_rank")
        .collect()
        == expected
    )


def test_held_out_rows_are_excluded_from_training(spark, tmp_path):
    cases = [
        ("great", "2024-01-01", "positive"),
        ("awful", "2024-01-01", "negative"),
    ] * 3
    cases += [("great", "2024-05-01", "negative")] * 20 + [
        ("awful", "2024-05-01", "negative")
    ] * 5
    reviews = [
        review(review_id=str(n), review_text=text, review_date=day)
        for n, (text, day, _) in enumerate(cases)
    ]
    labels = [
        dict(label_id=n, review_id=str(n), sentiment=sentiment)
        for n, (_, _, sentiment) in enumerate(cases)
    ]
    result_df = classify.classify_reviews(
        raw_table(spark, reviews),
        table(spark, "review_labels", labels),
        "sentiment",
        date(2024, 4, 1),
        str(tmp_path),
    )
    assert set(result_df.select("review_text", "sentiment").collect()) == {
        ("great", "positive"),
        ("awful", "negative"),
    }
    [report] = read_csv_records(tmp_path / "accuracy")
    assert (report["train_rows"], report["test_rows"], report["accuracy"]) == (
        "6",
        "25",
        "0.2",
    )


@pytest.mark.parametrize("texts", [["...", "?!"], ["fine", "fine"]])
def test_classifier_predicts_with_minimal_training_data(spark, texts):
    model = TextClassifier.fit(
        make_df(spark, review_text=texts, label=["neutral"] * 2), SENTIMENTS
    )
    assert model.predict(make_df(spark, review_text=["unseen"]), "mood").collect() == [
        ("unseen", "neutral", 1.0)
    ]


def test_term_seen_once_affects_prediction_in_large_vocabulary(spark):
    texts = [
        " ".join(f"w{n}" for n in range(start, start + 100))
        for start in range(0, 70_000, 100)
    ]
    train_df = make_df(
        spark,
        review_text=[*texts, *texts, "zzyzx"],
        label=["positive"] * 700 + ["negative"] * 701,
    )
    model = TextClassifier.fit(train_df, SENTIMENTS)
    [prediction] = model.predict(
        make_df(spark, review_text=["zzyzx"]), "mood"
    ).collect()
    assert (
        len(model.buckets) > 131_072
        and prediction.mood == "negative"
        and prediction.confidence > 0.75
    )


def test_training_set_is_downsampled_to_max_examples(spark):
    train_df = spark.range(2000).selectExpr(
        "string(id) AS review_id",
        "string(id) AS review_text",
        "'neutral' AS sentiment_label",
        "false AS held_out",
    )
    # Each one-word text produces two terms.
    assert len(
        labelling.fit(train_df, "sentiment", max_examples=200).buckets
    ) == pytest.approx(400, rel=0.25)


def test_every_review_has_predicted_rating(spark, data_dir, cleaned_rows):
    result = queries.rating_from_text(spark, data_dir).toArrow().to_pandas()
    train_count = sum(
        day is not None and day < queries.TEST_FROM for day in cleaned_rows.review_date
    )
    role_counts = Counter(result.role)
    assert (role_counts["train"], role_counts["test"]) == (
        train_count,
        len(cleaned_rows) - train_count,
    )
    assert role_counts["unrated"] == result.rating.isna().sum() > 0
    assert result.predicted_rating.between(1, 5).all()
    assert (
        result.groupby(result.review_text.str.lower()).predicted_rating.nunique().max()
        == 1
    )


def test_held_out_rating_rmse_beats_mean_baseline(spark, sample_dir, tmp_path):
    raw_df = inputs.raw_reviews(spark, sample_dir)
    result = classify.estimate_ratings(
        raw_df, queries.TEST_FROM, str(tmp_path)
    ).toPandas()
    train = result.query("role == 'train'")
    test = result.query("role == 'test'")
    rmse, baseline_rmse = (
        np.sqrt(((test.rating - x) ** 2).mean())
        for x in (test.predicted_rating, train.rating.mean())
    )
    assert rmse <= 0.8 * baseline_rmse
    [report] = read_csv_records(tmp_path / "error")
    assert (float(report["rmse"]), float(report["baseline_rmse"])) == pytest.approx(
        (rmse, baseline_rmse)
    )


def test_rating_model_is_robust_to_duplicate_reviews(spark, sample_dir):
    raw_df = inputs.raw_reviews(spark, sample_dir)
    spam_review = review(
        review_text=" ".join(f"spam{n}" for n in range(200)), review_date="2023-05-01"
    )

    def compute_rmse(num_copies):
        reviews_df = cleaning.clean(
            raw_df.unionByName(raw_table(spark, [spam_review] * num_copies))
        )
        return (
            labelling.compute_rating_rmse(
                labelling.estimate_ratings(reviews_df, queries.TEST_FROM)
            )
            .first()
            .rmse
        )

    assert compute_rmse(5000) == pytest.approx(compute_rmse(1), rel=0.01)


def test_recovers_synthetic_topics(spark):
    rng = random.Random(2)
    vocab_by_bank = {
        "A": "login password pin code",
        "B": "transfer payment receipt money",
        "C": "fee charge tariff cost",
    }
    banks = [*vocab_by_bank] * 100
    texts = [" the ".join(rng.sample(vocab_by_bank[bank].split(), 3)) for bank in banks]
    topics_df = topics.discover_topics_by_bank(
        make_df(spark, bank_code=[*banks, "D"], review_text=[*texts, "👍"]), topics=3
    )
    top_words_by_bank = {
        row.bank_code: set(row.top_words.split())
        for row in topics_df.where("share_pct = 100").collect()
    }
    assert top_words_by_bank == {
        bank: set(vocab.split()) for bank, vocab in vocab_by_bank.items()
    } | {"D": set()}


def test_terms_with_low_document_frequency_have_topic_weight(spark):
    texts = ["login password code", "transfer payment money"] * 5000 + [
        "mortgage escrow deed"
    ] * 9
    topics_df = topics.discover_topics_by_bank(
        make_df(spark, bank_code=["A"] * 10_000 + ["B"] * 9, review_text=texts),
        topics=6,
    )
    [bank_b_row] = topics_df.where("bank_code = 'B' AND reviews > 0").collect()
    assert bank_b_row.topic > 0 and bank_b_row.reviews == 9


def test_topic_shares_cover_every_review(spark, data_dir, cleaned_rows):
    topics_by_bank = (
        queries.discover_topics(spark, data_dir).toPandas().groupby("bank_code")
    )
    assert (
        topics_by_bank.reviews.sum().to_dict()
        == cleaned_rows.bank_code.value_counts().to_dict()
    )
    assert np.allclose(topics_by_bank[["share_pct", "overall_pct"]].sum(), 100)


def test_unsupervised_topics_align_with_labelled_themes(spark, large_sample_dir):
    data_dir = large_sample_dir
    tokens_df = inputs.load_repartitioned_reviews(spark, data_dir).selectExpr(
        "review_id", f"{words('review_text', 2)} AS words"
    )
    assignments = (
        topics.TopicModel.fit(tokens_df, topics=12)
        .assign(tokens_df)
        .toArrow()
        .to_pandas()
    )
    assert assignments.topic.value_counts(normalize=True).max() < 0.3

    labelled = assignments.merge(
        pd.read_parquet(inputs.path(data_dir, "review_labels"))
    )
    contingency_table = pd.crosstab(labelled.topic, labelled.theme, normalize=True)
    assert contingency_table.max(axis=1).sum() > contingency_table.sum().max() + 0.25
