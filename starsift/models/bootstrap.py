"""Bootstrap confidence intervals for mean ratings."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from starsift.functions.expressions import with_derived_columns, alias_expressions
from starsift.models.per_bank import fit_per_bank

_STEPS_PER_STAR = 64
_RESULT_SCHEMA = "reviews long, mean_rating double, low double, high double"


def rating_intervals(
    cleaned: DataFrame, level: float = 0.95, resamples: int = 4000, seed: int = 0
) -> DataFrame:
    """Compute a percentile bootstrap confidence interval for each bank's mean rating.

    A resample of n reviews is fully described by its count per rating, so it takes one multinomial
    draw regardless of n. Ratings are grouped into 1/64-star bins to bound the number of counts,
    and the within-bin variance is added back as Gaussian noise.
    """
    rating_bins = (
        with_derived_columns(
            cleaned.filter("bank_code IS NOT NULL"),
            step=f"floor(rating * {_STEPS_PER_STAR})",
        )
        .groupBy("bank_code", "step")
        .agg(
            *alias_expressions(
                reviews="count(*)",
                mean="avg(rating)",
                variance="var_pop(rating)",
                least="min(rating)",
                greatest="max(rating)",
            )
        )
        .drop("step")
    )
    return fit_per_bank(
        rating_bins,
        "least",
        partial(_bootstrap_interval, level=level, resamples=resamples, seed=seed),
        _RESULT_SCHEMA,
    )


def _bootstrap_interval(
    reviews: np.ndarray,
    mean: np.ndarray,
    variance: np.ndarray,
    least: np.ndarray,
    greatest: np.ndarray,
    level: float,
    resamples: int,
    seed: int,
) -> dict:
    rng = np.random.default_rng(seed)
    total = reviews.sum()
    sample_counts = rng.multinomial(total, reviews / total, size=resamples)
    sample_means = (
        rng.normal(
            (sample_counts * mean).sum(axis=1),
            np.sqrt((sample_counts * variance).sum(axis=1)),
        )
        / total
    )
    low, high = np.quantile(sample_means, [(1 - level) / 2, (1 + level) / 2]).clip(
        least.min(), greatest.max()
    )
    return dict(
        reviews=[total],
        mean_rating=[np.average(mean, weights=reviews)],
        low=[low],
        high=[high],
    )
