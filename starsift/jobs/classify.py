"""Jobs that train on labelled reviews and write a prediction for every review."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from starsift.jobs.reporting import show, write_reports
from starsift.models import labelling
from starsift.operators import cleaning
from starsift.session import run_concurrently
from starsift.sources.versioned import write_table

_OUTPUT_COLUMNS = ("review_id", "bank_code", "review_text", "rating")


def classify_reviews(
    raw: DataFrame, labels: DataFrame, target: str, test_from: date, output_folder: str
) -> DataFrame:
    """Train a ``target`` (sentiment or theme) classifier and write predictions for all cleaned reviews to ``results``.

    Accuracy on labelled reviews dated ``test_from`` or later is written to ``accuracy``.
    """
    labelled_df = labelling.with_labels(
        cleaning.clean(raw).select(*_OUTPUT_COLUMNS, "review_date"), labels, test_from
    )
    reviews_df = labelling.with_split_role(labelled_df, target).selectExpr(
        *_OUTPUT_COLUMNS, "role", "label"
    )
    results_df = write_table(
        labelling.fit(labelled_df, target).predict(reviews_df, target),
        f"{output_folder}/results",
    )
    _report_metrics("accuracy", labelling.accuracy(results_df, target), output_folder)
    return results_df


def build_final_results(
    raw: DataFrame, labels: DataFrame, test_from: date, output_folder: str
) -> DataFrame:
    """Write every processed review with its predicted sentiment and theme."""
    labelled_df = labelling.with_labels(
        cleaning.select_processed_columns(cleaning.clean(raw)), labels, test_from
    )
    fit_model = partial(labelling.fit, labelled_df)
    sentiment_model, theme_model = run_concurrently(
        raw.sparkSession, partial(fit_model, "sentiment"), partial(fit_model, "theme")
    )
    predictions_df = theme_model.predict(
        sentiment_model.predict(
            cleaning.select_processed_columns(labelled_df), "sentiment"
        ),
        "theme",
    )
    return write_table(predictions_df.drop("confidence"), output_folder)


def estimate_ratings(raw: DataFrame, test_from: date, output_folder: str) -> DataFrame:
    """Predict ratings from review text and write them to ``results``, including reviews without a valid rating.

    RMSE on rated reviews dated ``test_from`` or later is written to ``error``.
    """
    predictions_df = labelling.estimate_ratings(
        cleaning.clean_keeping_unrated(raw), test_from
    )
    results_df = write_table(
        predictions_df.selectExpr(*_OUTPUT_COLUMNS, "role", "predicted_rating"),
        f"{output_folder}/results",
    )
    _report_metrics("error", labelling.compute_rating_rmse(results_df), output_folder)
    return results_df


def _report_metrics(name: str, metrics_df: DataFrame, folder: str) -> None:
    write_reports({name: metrics_df}, folder)
    show(f"Held-out {name}", metrics_df)
