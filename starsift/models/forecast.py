"""Forecast daily review volume from a weekly level, a growth factor and day-of-week seasonality."""

from datetime import date

from pyspark.sql import Column, DataFrame

from starsift.functions.expressions import with_derived_columns, alias_expressions
from starsift.operators import trends
from starsift.workspace import materialize


def forecast_review_volume(
    cleaned: DataFrame,
    start_date: date,
    days: int = 28,
    level_weeks: int = 8,
    seasonality_weeks: int = 52,
    growth_prior: float = 400,
    growth_limit: float = 1.3,
) -> DataFrame:
    """Forecast each bank's daily review count for ``days`` from ``start_date``, training only on earlier dates.

    Outages cause spikes in daily counts and collection gaps zero them out, so every estimate is based on
    medians. Growth for small banks is shrunk toward the global rate, and all banks share one day-of-week
    seasonality. ``actual`` is the observed count for the day, for backtesting.

    Args:
        level_weeks: number of recent weeks used for a bank's level; growth compares them with the preceding window.
        seasonality_weeks: number of recent weeks used for day-of-week seasonality.
        growth_prior: weekly review count at which a bank's own growth and global growth have equal weight.
        growth_limit: maximum factor by which a level may rise or fall over ``level_weeks``.
    """
    origin = f"DATE '{start_date.isoformat()}'"
    daily_counts = materialize(
        trends.totals(cleaned, "review_date").select(
            "bank_code", "review_date", "reviews"
        )
    )
    history = with_derived_columns(
        daily_counts.filter(f"review_date < {origin}"),
        week=f"(datediff({origin}, review_date) - 1) DIV 7",
    )

    levels = _estimate_weekly_levels(history, level_weeks)
    global_growth = (
        levels.filter("earlier IS NOT NULL")
        .selectExpr("try_divide(sum(level), sum(earlier))")
        .scalar()
    )
    banks = levels.withColumns(
        {
            "common_growth": global_growth,
            "pattern": _weekday_seasonality(history, seasonality_weeks),
        }
    )
    bank_growth = (
        f"(level + {growth_prior}D * common_growth) / (earlier + {growth_prior}D)"
    )
    growth = f"least(greatest(coalesce({bank_growth}, common_growth, 1), 1 / {growth_limit}D), {growth_limit}D)"

    level_days = 7 * level_weeks
    weekday_share = "pattern[weekday(review_date)] / aggregate(pattern, 0D, (total, share) -> total + share)"
    return (
        banks.selectExpr("*", f"explode(sequence(0, {days - 1:d})) AS ahead")
        .selectExpr("*", f"{origin} + ahead AS review_date")
        .join(
            daily_counts.filter(f"review_date >= {origin}"),
            ["bank_code", "review_date"],
            "left",
        )
        .selectExpr(
            "bank_code",
            "review_date",
            "coalesce(reviews, 0) AS actual",
            f"level * pow({growth}, 0.5 + ahead / {level_days}) * {weekday_share} AS forecast",
        )
    )


def _estimate_weekly_levels(history: DataFrame, level_weeks: int) -> DataFrame:
    """Estimate each bank's recent weekly volume (``level``) and, given enough history, its previous one (``earlier``)."""
    weekly_sums = ", ".join(
        f"sum(if(week = {week}, reviews, 0))" for week in range(2 * level_weeks)
    )
    series = with_derived_columns(
        history.groupBy("bank_code").agg(
            *alias_expressions(weeks=f"array({weekly_sums})", age="int(max(week)) + 1")
        ),
        lately=f"sort_array(slice(weeks, 1, least(age, {level_weeks})))",
        before=f"if(age > {2 * level_weeks}, sort_array(slice(weeks, {level_weeks + 1}, {level_weeks})), NULL)",
    )
    return series.select(
        "bank_code",
        *alias_expressions(
            level=_winsorized_mean("lately"), earlier=_winsorized_mean("before")
        ),
    )


def _winsorized_mean(counts: str) -> str:
    """Build SQL for the mean of sorted counts, clipped to three Poisson standard deviations from their median."""
    median = (
        f"(({counts}[(size({counts}) - 1) DIV 2] + {counts}[size({counts}) DIV 2]) / 2)"
    )
    max_deviation = f"3 * sqrt({median} + 1)"
    clipped = (
        f"least(greatest(n, {median} - {max_deviation}), {median} + {max_deviation})"
    )
    return f"aggregate({counts}, 0D, (total, n) -> total + {clipped}) / size({counts})"


def _weekday_seasonality(history: DataFrame, seasonality_weeks: int) -> Column:
    """Return each weekday's median share of weekly reviews, Monday first, floored at a small positive value."""
    shares = (
        history.filter(f"week < {seasonality_weeks}")
        .groupBy("week")
        .agg(
            *alias_expressions(
                **{
                    f"day{d}": f"sum(if(weekday(review_date) = {d}, reviews, 0)) / sum(reviews)"
                    for d in range(7)
                }
            )
        )
    )
    return shares.selectExpr(
        f"array({', '.join(f'greatest(median(day{d}), 0.001D)' for d in range(7))})"
    ).scalar()
