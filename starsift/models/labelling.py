"""Predict sentiment, themes and star ratings from review text.

The most recent labelled reviews are held out as ``test`` rows. This time-based split evaluates a
model the way it is used: on reviews written after its training data.
"""

from datetime import date

from pyspark.sql import DataFrame

from starsift.functions.expressions import (
    with_derived_columns,
    format_sql_literals,
    alias_expressions,
)
from starsift.models.text_classifier import TextClassifier
from starsift.operators.joins import find_hot_keys, salted_join
from starsift.schemas import SENTIMENTS, THEMES
from starsift.workspace import materialize

CLASSES = {"sentiment": SENTIMENTS, "theme": THEMES}

# Approximate cap on training rows; larger training sets are downsampled by hash.
MAX_EXAMPLES = 2_000_000

_STAR_CLASSES = ("1", "2", "3", "4", "5")


def with_labels(
    cleaned: DataFrame, labels: DataFrame, test_start_date: date
) -> DataFrame:
    """Add each review's latest ``sentiment_label`` and ``theme_label``, and a ``held_out`` flag.

    To prevent train/test leakage, a labelled review is held out if any row with its id is dated on or after
    ``test_start_date``. The reviews are joined once and materialized; only labelled rows are shuffled again.
    """
    latest_labels = labels.groupBy("review_id").agg(
        *alias_expressions(
            **{
                f"{target}_label": f"max_by({target}, label_id) FILTER (WHERE {target} IS NOT NULL)"
                for target in CLASSES
            }
        )
    )
    hot_keys = find_hot_keys(cleaned, "review_id")
    joined = materialize(
        salted_join(cleaned, latest_labels, "review_id", "left", hot_keys)
    )
    has_label = "coalesce(sentiment_label, theme_label) IS NOT NULL"
    is_held_out = (
        f"coalesce(max(review_date) >= DATE '{test_start_date.isoformat()}', false)"
    )
    holdout_flags = (
        joined.filter(has_label)
        .groupBy("review_id")
        .agg(*alias_expressions(held_out=is_held_out))
    )
    labelled = salted_join(
        joined.filter(has_label), holdout_flags, "review_id", "inner", hot_keys
    )
    return labelled.unionByName(
        joined.filter(f"NOT {has_label}"), allowMissingColumns=True
    )


def with_split_role(labelled: DataFrame, target: str) -> DataFrame:
    """Add the ``label`` and split ``role`` for ``target`` (sentiment or theme) to the output of :func:`with_labels`."""
    role = f"CASE WHEN {target}_label IS NULL THEN 'unlabelled' WHEN held_out THEN 'test' ELSE 'train' END"
    return with_derived_columns(labelled, role=role, label=f"{target}_label")


def fit(
    labelled: DataFrame, target: str, max_examples: int = MAX_EXAMPLES
) -> TextClassifier:
    """Train a ``target`` classifier on up to roughly ``max_examples`` training rows from :func:`with_labels`."""
    return TextClassifier.fit(
        _select_training_examples(with_split_role(labelled, target), max_examples),
        CLASSES[target],
    )


def accuracy(predictions: DataFrame, target: str) -> DataFrame:
    """Return one row with the test accuracy of the model and of a baseline that predicts the majority training class."""
    label_counts = (
        predictions.filter("label IS NOT NULL")
        .groupBy("label")
        .agg(
            *alias_expressions(
                train="count_if(role = 'train')",
                test="count_if(role = 'test')",
                correct=f"count_if(role = 'test' AND {target} = label)",
            )
        )
    )
    return label_counts.agg(
        *alias_expressions(
            train_rows="coalesce(sum(train), 0)",
            test_rows="coalesce(sum(test), 0)",
            accuracy="try_divide(sum(correct), sum(test))",
            baseline_accuracy="try_divide(max_by(test, struct(train, label)), sum(test))",
        )
    )


def estimate_ratings(
    reviews: DataFrame, test_start_date: date, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Add ``predicted_rating``, the expected star rating given the text, and each row's split ``role``.

    Rows with a null rating are ``unrated``. The model is trained on rated rows dated before
    ``test_start_date``, downsampled to roughly ``max_examples`` if there are more.
    """
    role = f"""CASE WHEN rating IS NULL THEN 'unrated'
                    WHEN review_date < DATE '{test_start_date.isoformat()}' THEN 'train' ELSE 'test' END"""
    reviews_with_role = with_derived_columns(reviews, role=role)
    examples = _select_training_examples(
        with_derived_columns(reviews_with_role, label="string(int(bround(rating)))"),
        max_examples,
    )
    model = TextClassifier.fit(examples, _STAR_CLASSES)
    expected_rating = " + ".join(
        f"{stars} * probabilities[{i}]" for i, stars in enumerate(model.classes)
    )
    predictions = with_derived_columns(
        model.with_probabilities(reviews_with_role),
        predicted_rating=f"least(greatest({expected_rating}, 1), 5)",
    )
    return predictions.drop("probabilities")


def compute_rating_rmse(predictions: DataFrame) -> DataFrame:
    """Return one row with the test RMSE of the model and of a baseline that predicts the training mean."""
    train_filter = "FILTER (WHERE role = 'train')"
    test_filter = "FILTER (WHERE role = 'test')"
    return predictions.agg(
        *alias_expressions(
            train_rows=f"count(*) {train_filter}",
            test_rows=f"count(*) {test_filter}",
            rmse=f"sqrt(avg(pow(predicted_rating - rating, 2)) {test_filter})",
            baseline_rmse=f"sqrt(var_pop(rating) {test_filter} + pow(avg(rating) {test_filter} - avg(rating) {train_filter}, 2))",
        )
    )


def rank_pain_points(results: DataFrame) -> DataFrame:
    """Rank each bank's themes by negative reviews, with sentiment counts and mean rating. Includes zero-count themes."""
    sentiment_counts = {
        sentiment: f"count_if(sentiment = '{sentiment}')" for sentiment in SENTIMENTS
    }
    return (
        results.filter("bank_code IS NOT NULL")
        .groupBy("bank_code", "theme")
        .agg(
            *alias_expressions(
                reviews="count(*)", **sentiment_counts, mean_rating="avg(rating)"
            )
        )
        .groupBy("bank_code")
        .agg(
            *alias_expressions(
                bank_reviews="sum(reviews)",
                themes="map_from_entries(collect_list(struct(theme, struct(*))))",
            )
        )
        .selectExpr("*", f"explode(array({format_sql_literals(THEMES)})) AS theme")
        .selectExpr(
            "bank_code",
            "theme",
            "bank_reviews",
            *(
                f"coalesce(themes[theme].{sentiment}, 0) AS {sentiment}"
                for sentiment in SENTIMENTS
            ),
            "themes[theme].mean_rating AS mean_rating",
        )
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY bank_code ORDER BY negative DESC, theme) AS pain_rank",
        )
    )


def _select_training_examples(reviews: DataFrame, max_examples: int) -> DataFrame:
    """Sample the training rows, and deduplicate them so that a heavily duplicated review cannot dominate its class."""
    train_df = reviews.filter("role = 'train'").select(
        "review_id", "review_text", "label"
    )
    hash_bucket = f"pmod(xxhash64(review_id, review_text), {max(train_df.count(), 1)})"
    return train_df.filter(f"{hash_bucket} < {max_examples:d}").distinct()
