"""Queries that analyse ratings by bank, time period, app version, market and author."""

from pyspark.sql import DataFrame, SparkSession

from starsift.models import author_effects, bootstrap, change_points
from starsift.operators import authors, cleaning, ratings, replies, trends
from starsift.plans import inputs


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of cleaned reviews per rating, highest first, with star labels."""
    return ratings.compute_rating_distribution(
        inputs.load_cleaned_reviews(spark, data_dir)
    )


def reviews_per_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank bank names by cleaned review count, descending."""
    return ratings.rank_by_count(
        inputs.load_cleaned_reviews(spark, data_dir), "bank_name"
    )


def bank_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank banks by mean rating, with their shares of complaints and praise."""
    return ratings.build_scorecard(inputs.load_cleaned_reviews(spark, data_dir))


def rating_mix_by_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each bank's one-to-five-star rating distribution with the overall distribution."""
    return ratings.compute_distribution_by_bank(
        inputs.load_cleaned_reviews(spark, data_dir)
    )


def rating_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up key metrics by bank, year and month, with subtotals and a grand total."""
    return ratings.rollup(inputs.load_cleaned_reviews(spark, data_dir))


def reply_rate_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bank's reply rate by star level."""
    return ratings.compute_reply_rates(inputs.load_cleaned_reviews(spark, data_dir))


def reply_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each bank's cumulative reply rate by wait time, treating unanswered reviews as right-censored."""
    return replies.estimate_reply_curves(
        replies.compute_reply_wait_times(
            inputs.review_lines(spark, data_dir), inputs.registry(spark, data_dir)
        )
    )


def version_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each app version's rating with the previous version's, to detect release regressions."""
    return ratings.summarise_by_version(inputs.load_cleaned_reviews(spark, data_dir))


def market_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each bank's ratings by language and country with its home market ratings."""
    return ratings.summarise_by_market(
        cleaning.clean(inputs.load_landed_reviews(spark, data_dir))
    )


def monthly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bank's monthly review count and mean rating."""
    return trends.compute_monthly_trend(inputs.load_cleaned_reviews(spark, data_dir))


def rolling_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bank's 30-day rolling mean rating by day."""
    return trends.rolling_rating(inputs.load_cleaned_reviews(spark, data_dir))


def complaint_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a bank's complaints spike above its baseline, which may indicate an outage."""
    return trends.complaint_spikes(inputs.load_cleaned_reviews(spark, data_dir))


def rating_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each bank's rating history into periods using change point detection."""
    return change_points.detect_rating_periods(
        inputs.load_cleaned_reviews(spark, data_dir)
    )


def bootstrap_rating_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each bank's mean rating, to distinguish real differences from noise."""
    return bootstrap.rating_intervals(inputs.load_cleaned_reviews(spark, data_dir))


def reviewer_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bank's rating adjusted for reviewer bias."""
    return author_effects.compute_adjusted_ratings(
        inputs.load_cleaned_reviews(spark, data_dir)
    )


def head_to_head_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare banks pairwise using authors who rated both, matched by name."""
    return authors.compare_bank_pairs(inputs.load_cleaned_reviews(spark, data_dir))


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct author names per bank and month, per bank, and overall."""
    return authors.estimate_distinct_reviewers(
        inputs.load_cleaned_reviews(spark, data_dir)
    )


def rating_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rating changes between fetches of the same review, and whether the bank had replied."""
    return authors.find_rating_revisions(
        cleaning.clean(inputs.load_landed_reviews(spark, data_dir))
    )
