"""Model review lengths as a two-component log-normal mixture of terse and detailed reviews."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from starsift.functions.expressions import with_derived_columns
from starsift.models.per_bank import fit_per_bank
from starsift.operators.lengths import count_by_length

_MIN_VARIANCE = 0.01
_RESULT_SCHEMA = """reviews long, terse_share double, terse_length double, detailed_length double,
              terse_spread double, detailed_spread double"""


def fit_length_mixture(
    cleaned: DataFrame, min_reviews: int = 30, iterations: int = 30
) -> DataFrame:
    """Fit a two-component Gaussian mixture to each bank's log lengths by expectation-maximisation.

    Reviews of equal length contribute identically, so all iterations run on the length histogram and the
    reviews are scanned once. A bank needs at least ``min_reviews`` reviews and two distinct lengths.
    """
    counts = with_derived_columns(
        count_by_length(cleaned), total="sum(reviews) OVER (PARTITION BY bank_code)"
    )
    eligible_counts = counts.filter(
        f"total >= {min_reviews:d} AND reviews < total"
    ).drop("total")
    return fit_per_bank(
        eligible_counts,
        "text_length",
        partial(_fit_gaussian_mixture, iterations=iterations),
        _RESULT_SCHEMA,
    )


def _fit_gaussian_mixture(
    text_length: np.ndarray, reviews: np.ndarray, iterations: int
) -> dict:
    x = np.log(text_length.astype(float))
    overall_mean = np.average(x, weights=reviews)
    overall_variance = np.average((x - overall_mean) ** 2, weights=reviews)

    weights = np.full((2, 1), 0.5)
    means = overall_mean + np.sqrt(overall_variance) * np.array([[-1.0], [1.0]])
    variances = np.full((2, 1), max(overall_variance, _MIN_VARIANCE))
    for _ in range(iterations):
        log_joint = (
            np.log(weights) - np.log(variances) / 2 - (x - means) ** 2 / (2 * variances)
        )
        soft_counts = reviews * np.exp(log_joint - np.logaddexp(*log_joint))
        component_sizes = soft_counts.sum(axis=1, keepdims=True)
        weights = component_sizes / reviews.sum()
        means = (soft_counts * x).sum(axis=1, keepdims=True) / component_sizes
        variances = np.maximum(
            (soft_counts * (x - means) ** 2).sum(axis=1, keepdims=True)
            / component_sizes,
            _MIN_VARIANCE,
        )

    return dict(
        reviews=[reviews.sum()],
        terse_share=weights[0],
        terse_length=np.exp(means[0]),
        detailed_length=np.exp(means[1]),
        terse_spread=np.sqrt(variances[0]),
        detailed_spread=np.sqrt(variances[1]),
    )
