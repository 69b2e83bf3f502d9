"""Queries that ingest the landed feeds and monitor feed health."""

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs import collect, explore
from starsift.operators import feed_health, ingest
from starsift.plans import inputs
from starsift.schemas import RAW_REVIEWS
from starsift.workspace import make_scratch_path


def ingest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest 400 reviews for each registered bank to the raw review table."""
    lines = inputs.review_lines(spark, data_dir)
    registry = inputs.registry(spark, data_dir)
    return collect.ingest_reviews(
        lines, registry, make_scratch_path(spark, "raw_reviews")
    ).selectExpr(*RAW_REVIEWS.names)


def ingest_app_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current store listing for each registered bank's app."""
    lines = inputs.app_lines(spark, data_dir)
    registry = inputs.registry(spark, data_dir)
    return collect.ingest_app_info(
        lines, registry, make_scratch_path(spark, "app_info")
    )


def backfill_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the full landed history in the raw review schema, for all markets and with no per-bank limit."""
    lines = inputs.review_lines(spark, data_dir)
    registry = inputs.registry(spark, data_dir)
    return collect.backfill_reviews(
        lines, registry, make_scratch_path(spark, "review_history")
    )


def explore_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run collection and cleaning, and return the data for the rating, bank and text length charts."""
    feeds = inputs.review_lines(spark, data_dir), inputs.app_lines(spark, data_dir)
    return explore.explore_reviews(
        *feeds,
        inputs.registry(spark, data_dir),
        make_scratch_path(spark, "exploration")
    ).charts


def run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run collection and cleaning, and return the run log: review counts per bank, warnings and date range."""
    feeds = inputs.review_lines(spark, data_dir), inputs.app_lines(spark, data_dir)
    return explore.explore_reviews(
        *feeds, inputs.registry(spark, data_dir), make_scratch_path(spark, "logged_run")
    ).log


def collection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each registered bank's collected review count with the target of 400, including zero counts."""
    landed = ingest.select_market(inputs.load_landed_reviews(spark, data_dir))
    return ingest.summarise_collection(landed, inputs.registry(spark, data_dir))


def sample_per_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bank's three latest collected reviews, with stars and a text preview."""
    return ingest.samples(
        ingest.select_market(inputs.load_landed_reviews(spark, data_dir))
    )


def rejected_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine failed fetches from the review and listing feeds."""
    feeds = inputs.review_lines(spark, data_dir), inputs.app_lines(spark, data_dir)
    return collect.quarantine_payloads(
        *feeds, make_scratch_path(spark, "rejected_payloads")
    )


def ingest_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retained and dropped review feed lines per app, broken down by drop reason."""
    return feed_health.compute_ingest_funnel(
        inputs.review_lines(spark, data_dir), inputs.registry(spark, data_dir)
    )


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile how often each payload key is absent, null or populated per month, to detect schema drift."""
    return feed_health.profile_payload_keys(inputs.review_lines(spark, data_dir))


def collection_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag between review creation and first fetch for each bank."""
    return feed_health.compute_collection_lag(
        inputs.load_landed_reviews(spark, data_dir)
    )


def fetch_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of fetched lines containing a new review per bank and month, to tune fetch frequency."""
    return feed_health.fetch_yield(inputs.load_landed_reviews(spark, data_dir))


def collection_cap_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the bias in each bank's mean rating from keeping only the latest 400 reviews."""
    return feed_health.compute_cap_bias(
        ingest.select_market(inputs.load_landed_reviews(spark, data_dir))
    )
