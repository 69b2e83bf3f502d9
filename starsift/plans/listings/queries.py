"""Queries that analyse app store listings."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import cleaning, ingest, listings
from starsift.plans import inputs
from starsift.sources.versioned import write_table
from starsift.workspace import make_scratch_path


def app_listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each app's title and install tier history as validity intervals (SCD Type 2)."""
    history = listings.listing_history(
        ingest.select_market(inputs.snapshots(spark, data_dir))
    )
    return write_table(history, make_scratch_path(spark, "listing_history"))


def app_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each app's store-reported rating and review totals by month."""
    return listings.compute_monthly_growth(
        ingest.select_market(inputs.snapshots(spark, data_dir))
    )


def rating_vs_store_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each review's rating with the store score at review time, using an as-of join."""
    reviews = cleaning.clean(inputs.load_landed_reviews(spark, data_dir))
    return listings.join_store_score_as_of(reviews, inputs.snapshots(spark, data_dir))


def store_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cleaned reviews with store-reported metrics: collection coverage and difference from the store score."""
    return listings.compute_store_coverage(
        inputs.load_cleaned_reviews(spark, data_dir),
        inputs.table(spark, data_dir, "app_info"),
    )
