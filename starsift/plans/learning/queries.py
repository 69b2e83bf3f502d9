"""Queries that train and apply models for review sentiment, themes, ratings, topics and volume."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs import classify
from starsift.models import forecast, labelling, topics
from starsift.plans import inputs
from starsift.sources.tables import repartition_if_needed
from starsift.workspace import make_scratch_path

TEST_FROM = date(2024, 4, 1)
FORECAST_START_DATE = date(2024, 6, 3)


def review_sentiment(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Train a sentiment classifier on human labels and write every cleaned review with its sentiment."""
    raw, labels = _load_reviews_and_labels(spark, data_dir)
    return classify.classify_reviews(
        raw, labels, "sentiment", test_from, make_scratch_path(spark, "sentiment")
    )


def review_themes(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Train a theme classifier on human labels and assign a theme to every cleaned review."""
    raw, labels = _load_reviews_and_labels(spark, data_dir)
    results = classify.classify_reviews(
        raw, labels, "theme", test_from, make_scratch_path(spark, "themes")
    )
    return results.drop("rating", "confidence")


def bank_pain_points(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Write every review's sentiment and theme, then summarise each bank's negative and positive feedback by theme."""
    raw, labels = _load_reviews_and_labels(spark, data_dir)
    results = classify.build_final_results(
        raw, labels, test_from, make_scratch_path(spark, "final_results")
    )
    return labelling.rank_pain_points(results)


def rating_from_text(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Predict ratings from review text, including for reviews with a missing or invalid rating."""
    raw = repartition_if_needed(inputs.raw_reviews(spark, data_dir))
    return classify.estimate_ratings(
        raw, test_from, make_scratch_path(spark, "estimated_ratings")
    )


def discover_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an unsupervised topic model and return each topic's top terms and share per bank."""
    return topics.discover_topics_by_bank(
        inputs.load_repartitioned_reviews(spark, data_dir)
    )


def review_volume_forecast(
    spark: SparkSession, data_dir: str, start_date: date = FORECAST_START_DATE
) -> DataFrame:
    """Return a four-week forecast of each bank's daily review count alongside the actuals."""
    return forecast.forecast_review_volume(
        inputs.load_cleaned_reviews(spark, data_dir), start_date
    )


def _load_reviews_and_labels(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return repartition_if_needed(inputs.raw_reviews(spark, data_dir)), inputs.table(
        spark, data_dir, "review_labels"
    )
