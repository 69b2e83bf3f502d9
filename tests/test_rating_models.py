"""Check models fitted on aggregates against row-level reference implementations."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from starsift.models import bootstrap, forecast
from starsift.plans.learning.queries import FORECAST_START_DATE, review_volume_forecast
from starsift.plans.ratings.queries import (
    bootstrap_rating_intervals,
    rating_change_points,
    reviewer_adjusted_ratings,
)
from starsift.plans.text.queries import length_mixture
from tests.builders import make_df


def fit_reference_mixture(lengths):
    x = np.log(lengths.to_numpy(float))
    components = [
        (0.5, x.mean() + sign * x.std(), max(x.var(), 0.01)) for sign in (-1, 1)
    ]
    for _ in range(30):
        densities = [
            w * np.exp(-((x - m) ** 2) / (2 * v)) / np.sqrt(2 * np.pi * v)
            for w, m, v in components
        ]
        components = []
        for posterior in densities / sum(densities):
            mean = np.average(x, weights=posterior)
            components.append(
                (
                    posterior.mean(),
                    mean,
                    max(np.average((x - mean) ** 2, weights=posterior), 0.01),
                )
            )
    weights, means, variances = zip(*components)
    return (len(x), weights[0], *np.exp(means), *np.sqrt(variances))


def test_length_mixture(spark, data_dir, cleaned_rows):
    expected = {
        bank: pytest.approx(fit_reference_mixture(lengths), rel=1e-7)
        for bank, lengths in cleaned_rows.groupby("bank_code").text_length
        if len(lengths) >= 30 and lengths.nunique() > 1
    }
    assert {
        row[0]: row[1:] for row in length_mixture(spark, data_dir).collect()
    } == expected


def compute_reference_periods(days, ratings):
    best_gain = max(30, len(days) / 200)
    best_mask = None
    for day in sorted(set(days)):
        left_mask = days < day
        left = ratings[left_mask]
        right = ratings[~left_mask]
        if min(len(left), len(right)) >= 30:
            gain = round(
                len(left) * len(right) / len(days) * (left.mean() - right.mean()) ** 2,
                6,
            )
            if gain > best_gain:
                best_gain, best_mask = gain, left_mask
    if best_mask is None:
        return [(days.min(), days.max(), len(days), pytest.approx(ratings.mean()))]
    return compute_reference_periods(
        days[best_mask], ratings[best_mask]
    ) + compute_reference_periods(days[~best_mask], ratings[~best_mask])


def test_change_points(spark, data_dir, cleaned_rows):
    expected = [
        (bank, period_number, *period)
        for bank, rows in cleaned_rows.dropna(subset="review_date").groupby("bank_code")
        for period_number, period in enumerate(
            compute_reference_periods(
                rows.review_date.to_numpy(), rows.rating.to_numpy()
            ),
            1,
        )
    ]
    assert max(period[1] for period in expected) > 2
    assert sorted(rating_change_points(spark, data_dir).collect()) == expected


def test_adjusted_ratings(spark, data_dir, cleaned_rows):
    rows = cleaned_rows.dropna(subset="bank_code")
    centered, bank_effect = rows.rating - rows.rating.mean(), 0

    def compute_regularized_mean(values, by):
        return values.groupby(by).transform("sum") / (
            values.groupby(by).transform("size") + 5
        )

    for _ in range(10):
        reviewer_effect = compute_regularized_mean(
            centered - bank_effect, rows.user_name
        ).where(rows.user_name != "Anonymous", 0)
        bank_effect = compute_regularized_mean(
            centered - reviewer_effect, rows.bank_code
        )
    expected = {
        bank: pytest.approx(
            (
                len(bank_rows),
                bank_rows.rating.mean(),
                rows.rating.mean() + bank_effect[bank_rows.index[0]],
            ),
            rel=1e-9,
        )
        for bank, bank_rows in rows.groupby("bank_code")
    }
    assert {
        row[0]: row[1:] for row in reviewer_adjusted_ratings(spark, data_dir).collect()
    } == expected


def assert_matches_bootstrap_interval(row, ratings):
    assert (row.reviews, row.mean_rating) == (
        len(ratings),
        pytest.approx(ratings.mean()),
    )
    assert ratings.min() <= row.low <= row.high <= ratings.max()
    means = np.random.default_rng(5).choice(ratings, (3000, len(ratings))).mean(axis=1)
    tolerance = 0.5 * ratings.std() / np.sqrt(len(ratings)) + np.ptp(ratings) / len(
        ratings
    )
    assert (row.low, row.high) == pytest.approx(
        np.quantile(means, [0.025, 0.975]), abs=tolerance + 1e-12
    )


def test_bootstrap_intervals(spark, data_dir, cleaned_rows):
    result = sorted(bootstrap_rating_intervals(spark, data_dir).collect())
    assert result == sorted(bootstrap_rating_intervals(spark, data_dir).collect())
    for row, (bank, ratings) in zip(
        result, cleaned_rows.groupby("bank_code").rating, strict=True
    ):
        assert row.bank_code == bank
        assert_matches_bootstrap_interval(row, ratings.to_numpy())


def test_bootstrap_preserves_variance_of_binned_ratings(spark):
    ratings = np.linspace(4, 4.01, 500)
    interval = bootstrap.rating_intervals(
        make_df(spark, bank_code=["A"] * 500, rating=ratings)
    ).first()
    assert_matches_bootstrap_interval(interval, ratings)


def test_forecast_outperforms_seasonal_naive_baseline(spark, data_dir, cleaned_rows):
    counts = cleaned_rows.groupby(["bank_code", "review_date"]).size().to_dict()
    result = review_volume_forecast(spark, data_dir).toPandas()
    keys = list(zip(result.bank_code, result.review_date))
    banks = {bank for bank, day in counts if day < FORECAST_START_DATE}
    assert sorted(keys) == sorted(
        (bank, FORECAST_START_DATE + timedelta(n)) for bank in banks for n in range(28)
    )
    assert list(result.actual) == [counts.get(key, 0) for key in keys]
    assert result.forecast.between(0, 1e9).all()

    baseline = [
        counts.get(
            (
                b,
                FORECAST_START_DATE + timedelta((d - FORECAST_START_DATE).days % 7 - 7),
            ),
            0,
        )
        for b, d in keys
    ]
    assert result.forecast.sum() == pytest.approx(result.actual.sum(), rel=0.25)
    assert ((result.forecast - result.actual) ** 2).sum() < (
        (baseline - result.actual) ** 2
    ).sum()


def test_forecast_ignores_volume_spike_and_future_data(spark):
    start_date = date(2024, 6, 3)
    days = pd.date_range(end=start_date - timedelta(1), periods=140).date
    baseline_dates = [
        day for day in days for _ in range(10 if day.weekday() == 6 else 40)
    ]
    review_dates = baseline_dates + [days[-3]] * 3000 + [start_date] * 999
    cleaned_df = make_df(spark, review_date=review_dates).selectExpr(
        "*", "'A' AS bank_code", "5D AS rating"
    )
    result = (
        forecast.forecast_review_volume(cleaned_df, start_date, days=7)
        .orderBy("review_date")
        .toPandas()
    )
    assert list(result.forecast) == pytest.approx([40] * 6 + [10], rel=0.05)
    assert list(result.actual) == [999] + [0] * 6
