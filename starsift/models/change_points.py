"""Detect change points in each bank's rating using binary segmentation."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from starsift.models.per_bank import fit_per_bank
from starsift.operators import trends

_RESULT_SCHEMA = (
    "period int, first_date date, last_date date, reviews long, mean_rating double"
)


def detect_rating_periods(
    cleaned: DataFrame,
    min_reviews: int = 30,
    min_gain: float = 30,
    reviews_per_gain: float = 200,
) -> DataFrame:
    """Repeatedly split each bank's history between review dates until no split meets the thresholds.

    A split's gain is its reduction in squared error. It must leave at least ``min_reviews`` on each side,
    and its gain must exceed both ``min_gain`` (to reject noise) and the segment's review count divided by
    ``reviews_per_gain`` (to reject real but negligible shifts). Only daily aggregates are needed.
    """
    daily_totals = trends.totals(cleaned, "review_date").drop("complaints")
    segment_fn = partial(
        _segment_ratings,
        min_reviews=min_reviews,
        min_gain=min_gain,
        reviews_per_gain=reviews_per_gain,
    )
    return fit_per_bank(daily_totals, "review_date", segment_fn, _RESULT_SCHEMA)


def _segment_ratings(
    review_date: np.ndarray,
    reviews: np.ndarray,
    rating_sum: np.ndarray,
    min_reviews: int,
    min_gain: float,
    reviews_per_gain: float,
) -> dict:
    cumulative_counts = np.append(0, reviews.cumsum())
    cumulative_sums = np.append(0, rating_sum.cumsum())

    def count_reviews(start, end):
        return cumulative_counts[end] - cumulative_counts[start]

    def mean_rating(start, end):
        return (cumulative_sums[end] - cumulative_sums[start]) / count_reviews(
            start, end
        )

    def find_best_split(start: int, end: int) -> int | None:
        splits = np.arange(start + 1, end)
        splits = splits[
            (count_reviews(start, splits) >= min_reviews)
            & (count_reviews(splits, end) >= min_reviews)
        ]
        weights = (
            count_reviews(start, splits).astype(float)
            * count_reviews(splits, end)
            / count_reviews(start, end)
        )
        gains = np.round(
            weights * (mean_rating(start, splits) - mean_rating(splits, end)) ** 2, 6
        )
        exceeds_threshold = gains.max(initial=0) > max(
            min_gain, count_reviews(start, end) / reviews_per_gain
        )
        return splits[gains.argmax()] if exceeds_threshold else None

    periods = []
    pending_segments = [(0, len(review_date))]
    while pending_segments:
        start, end = pending_segments.pop()
        if (split := find_best_split(start, end)) is None:
            periods.append((start, end))
        else:
            pending_segments += [(start, split), (split, end)]

    starts, ends = np.array(sorted(periods)).T
    return dict(
        period=np.arange(1, len(periods) + 1),
        first_date=review_date[starts],
        last_date=review_date[ends - 1],
        reviews=count_reviews(starts, ends),
        mean_rating=mean_rating(starts, ends),
    )
