"""Rating trends over time. Windows run over daily or monthly aggregates per bank, never over individual reviews."""

from pyspark.sql import DataFrame

from starsift.functions.expressions import with_derived_columns, alias_expressions
from starsift.functions.ratings import IS_COMPLAINT

_DAILY_WINDOW = "PARTITION BY bank_code ORDER BY unix_date(review_date)"


def totals(cleaned: DataFrame, *period_columns: str) -> DataFrame:
    """Aggregate ``reviews``, ``rating_sum`` and ``complaints`` per bank and period, excluding null banks and dates."""
    # Drop null-date groups by their count after aggregating: filtering on the date would parse every date twice.
    return (
        cleaned.filter("bank_code IS NOT NULL")
        .groupBy("bank_code", *period_columns)
        .agg(
            *alias_expressions(
                reviews="count(review_date)",
                rating_sum="sum(rating)",
                complaints=f"count_if({IS_COMPLAINT})",
            )
        )
        .filter("reviews > 0")
    )


def compute_monthly_trend(cleaned: DataFrame) -> DataFrame:
    """Compute each bank's monthly review count, mean rating and rating change from the previous calendar month."""
    monthly_window = "PARTITION BY bank_code ORDER BY review_year * 12 + review_month"
    monthly_stats = with_derived_columns(
        totals(cleaned, "review_year", "review_month"),
        mean_rating="rating_sum / reviews",
        previous_rating=f"max(rating_sum / reviews) OVER ({monthly_window} RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)",
        reviews_to_date=f"sum(reviews) OVER ({monthly_window})",
    )
    return monthly_stats.selectExpr(
        "bank_code",
        "review_year",
        "review_month",
        "reviews",
        "mean_rating",
        "previous_rating",
        "mean_rating - previous_rating AS rating_change",
        "reviews_to_date",
    )


def rolling_rating(cleaned: DataFrame, days: int = 30) -> DataFrame:
    """Compute the review count and mean rating over the trailing calendar ``days``, per bank and day with reviews."""
    trailing_window = f"OVER ({_DAILY_WINDOW} RANGE {days - 1:d} PRECEDING)"
    return totals(cleaned, "review_date").selectExpr(
        "bank_code",
        "review_date",
        "reviews",
        f"sum(reviews) {trailing_window} AS reviews_{days}d",
        f"sum(rating_sum) {trailing_window} / sum(reviews) {trailing_window} AS mean_rating_{days}d",
    )


def complaint_spikes(
    cleaned: DataFrame,
    baseline_days: int = 28,
    min_complaints: int = 5,
    factor: float = 3,
) -> DataFrame:
    """Return days with complaints, flagging counts that reach ``min_complaints`` and ``factor`` times the baseline.

    The baseline is the daily mean over the preceding ``baseline_days``. Each bank's first ``baseline_days``
    are excluded because their baseline is incomplete.
    """
    baseline_window = f"OVER ({_DAILY_WINDOW} RANGE BETWEEN {baseline_days:d} PRECEDING AND 1 PRECEDING)"
    daily_stats = with_derived_columns(
        totals(cleaned, "review_date"),
        prior_complaints=f"coalesce(sum(complaints) {baseline_window}, 0)",
        first_day=f"min(review_date) OVER ({_DAILY_WINDOW})",
    )
    is_spike = f"complaints >= {min_complaints:d} AND {baseline_days:d} * complaints >= {factor} * prior_complaints"
    return daily_stats.filter(
        f"complaints > 0 AND datediff(review_date, first_day) >= {baseline_days:d}"
    ).selectExpr(
        "bank_code",
        "review_date",
        "complaints",
        "prior_complaints",
        f"{is_spike} AS spike",
    )
