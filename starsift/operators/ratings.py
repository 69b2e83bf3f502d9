"""Counts and ratings of cleaned reviews by bank, star rating, version and market.

Reviews are aggregated first, with partial aggregation before the shuffle. Window functions only run
on the aggregated rows, so a bank with most of the reviews does not cause skew.
"""

from pyspark.sql import DataFrame

from starsift.functions.expressions import with_derived_columns, alias_expressions
from starsift.functions.numbers import percent, rounded_percent
from starsift.functions.ratings import IS_COMPLAINT, IS_PRAISE, STARS, star_label
from starsift.functions.text import is_not_blank
from starsift.operators.ingest import FETCH_ORDER, is_in_market
from starsift.operators.ranking import get_latest_per_group
from starsift.settings import HOME_MARKET, Market

_COUNT_AND_MEAN = dict(reviews="count(*)", mean_rating="avg(rating)")
_VERSION_PATTERN = r"\A\d{1,9}+(?:\.\d{1,9}+)*+\z"


def count_by(cleaned_df: DataFrame, column: str, weight: str = "1") -> DataFrame:
    """Count ``reviews`` per value of ``column``. For pre-aggregated input, ``weight`` names the count column."""
    return cleaned_df.groupBy(column).agg(*alias_expressions(reviews=f"sum({weight})"))


def rank_by_count(cleaned_df: DataFrame, column: str, weight: str = "1") -> DataFrame:
    """Return :func:`count_by` output with a ``position`` ranked by descending count, breaking ties by value."""
    position = f"row_number() OVER (ORDER BY reviews DESC, {column} NULLS LAST)"
    return with_derived_columns(count_by(cleaned_df, column, weight), position=position)


def compute_rating_distribution(cleaned_df: DataFrame, weight: str = "1") -> DataFrame:
    """Compute the count, percentage and star label for each observed rating, highest rating first."""
    return with_derived_columns(
        count_by(cleaned_df, "rating", weight), total="sum(reviews) OVER ()"
    ).selectExpr(
        "row_number() OVER (ORDER BY rating DESC) AS position",
        "rating",
        f"{star_label('rating')} AS stars",
        "reviews",
        f"{percent('reviews', 'total')} AS pct",
        f"{rounded_percent('reviews', 'total', decimals=1)} AS pct_shown",
    )


def build_scorecard(cleaned_df: DataFrame) -> DataFrame:
    """Rank banks by mean rating, with complaint and praise percentages and a vote-weighted mean."""
    weight = "(1D + greatest(thumbs_up, 0))"
    bank_stats_df = (
        cleaned_df.filter("bank_code IS NOT NULL")
        .groupBy("bank_code")
        .agg(
            *alias_expressions(
                **_COUNT_AND_MEAN,
                complaint_pct=percent(f"count_if({IS_COMPLAINT})", "count(*)"),
                praise_pct=percent(f"count_if({IS_PRAISE})", "count(*)"),
                weighted_rating=f"sum(rating * {weight}) / sum({weight})",
            )
        )
    )
    return with_derived_columns(
        bank_stats_df, rating_rank="rank() OVER (ORDER BY round(mean_rating, 9) DESC)"
    )


def compute_distribution_by_bank(cleaned_df: DataFrame) -> DataFrame:
    """Compute per-bank and overall distributions over one to five stars, including zero counts."""
    map_entries = ", ".join(
        f"{stars}, count_if({STARS} = {stars})" for stars in range(1, 6)
    )
    stars_window = "OVER (PARTITION BY stars)"
    return (
        cleaned_df.filter("bank_code IS NOT NULL")
        .groupBy("bank_code")
        .agg(*alias_expressions(total="count(*)", levels=f"map({map_entries})"))
        .selectExpr("bank_code", "total", "explode(levels) AS (stars, reviews)")
        .selectExpr(
            "bank_code",
            "stars",
            "reviews",
            f"{percent('reviews', 'total')} AS pct",
            f"{percent(f'sum(reviews) {stars_window}', f'sum(total) {stars_window}')} AS overall_pct",
        )
    )


def rollup(cleaned_df: DataFrame) -> DataFrame:
    """Roll up review metrics by bank name, year and month, with ``level`` identifying the aggregation level.

    The subtotals are rolled up from the monthly sums, so each review is aggregated once.
    """
    keys = ["bank_name", "review_year", "review_month"]
    monthly_df = cleaned_df.groupBy(*keys).agg(
        *alias_expressions(
            size="count(*)",
            rating_sum="sum(rating)",
            length_sum="sum(text_length)",
            votes="sum(thumbs_up)",
        )
    )
    rollup_df = monthly_df.rollup(*keys).agg(
        *alias_expressions(
            level="elt(bit_count(grouping_id()) + 1, 'month', 'year', 'bank', 'all')",
            reviews="sum(size)",
            mean_rating="sum(rating_sum) / sum(size)",
            mean_length="sum(length_sum) / sum(size)",
            thumbs_up="sum(votes)",
        )
    )
    return rollup_df.selectExpr("level", "* EXCEPT (level)")


def compute_reply_rates(cleaned_df: DataFrame) -> DataFrame:
    """Compute the reply rate per bank and star rating. Blank replies are not counted."""
    counts_df = (
        with_derived_columns(cleaned_df.filter("bank_code IS NOT NULL"), stars=STARS)
        .groupBy("bank_code", "stars")
        .agg(
            *alias_expressions(
                reviews="count(*)", replied=f"count_if({is_not_blank('reply_content')})"
            )
        )
    )
    return with_derived_columns(counts_df, reply_pct=percent("replied", "reviews"))


def summarise_by_version(cleaned_df: DataFrame) -> DataFrame:
    """Compute each numeric app version's mean rating and its change from the previous version (5.9 precedes 5.10)."""
    version_window = "OVER (PARTITION BY bank_code ORDER BY CAST(split(version, '[.]') AS ARRAY<INT>), version)"
    versions_df = (
        cleaned_df.filter(
            f"bank_code IS NOT NULL AND app_id RLIKE r'{_VERSION_PATTERN}'"
        )
        .withColumnRenamed("app_id", "version")
        .groupBy("bank_code", "version")
        .agg(*alias_expressions(**_COUNT_AND_MEAN, first_date="min(review_date)"))
    )
    return with_derived_columns(
        versions_df,
        previous_version=f"lag(version) {version_window}",
        rating_change=f"mean_rating - lag(mean_rating) {version_window}",
    )


def summarise_by_market(
    cleaned_lines_df: DataFrame, home_market: Market = HOME_MARKET
) -> DataFrame:
    """Summarise ratings per bank, language and country, using each review's latest fetch in that market."""
    market_keys = ["bank_code", "lang", "country"]
    fetches_df = cleaned_lines_df.filter("review_id IS NOT NULL").selectExpr(
        *market_keys, "review_id", "rating", *FETCH_ORDER
    )
    bank_window = "OVER (PARTITION BY bank_code)"
    return (
        get_latest_per_group(fetches_df, [*market_keys, "review_id"], FETCH_ORDER)
        .groupBy(*market_keys)
        .agg(*alias_expressions(**_COUNT_AND_MEAN))
        .selectExpr(
            *market_keys,
            "reviews",
            f"{percent('reviews', f'sum(reviews) {bank_window}')} AS share_pct",
            "mean_rating",
            f"max(if({is_in_market(home_market)}, mean_rating, NULL)) {bank_window} AS home_rating",
        )
    )
