"""Queries that replay a landed feed through a streaming job and return the final output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starsift.plans import inputs
from starsift.streaming import feeds, jobs
from starsift.streaming.live_table import LiveTable
from starsift.workspace import make_scratch_path


def stream_clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reviews as they arrive and append them to the processed table."""
    return _run_replay_job(spark, data_dir, "review_payloads", jobs.clean_reviews)


def stream_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cleaning funnel and quality grade per fetch date."""
    return _run_replay_job(spark, data_dir, "review_payloads", jobs.quality_report)


def stream_newest_per_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest 400 raw reviews for each bank."""
    return _run_replay_job(spark, data_dir, "review_payloads", jobs.newest_reviews)


def stream_current_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest version of each review across edits, vote updates and refetches."""
    return _run_replay_job(spark, data_dir, "review_payloads", jobs.current_reviews)


def stream_daily_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily review counts and mean ratings per bank, deduplicating refetched reviews."""
    return _run_replay_job(spark, data_dir, "review_payloads", jobs.daily_ratings)


def stream_complaint_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complaints in sliding one-day windows and alert when they make up most of a bank's recent reviews."""
    return _run_replay_job(spark, data_dir, "review_payloads", jobs.complaint_alerts)


def stream_score_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which an app's store score drops."""
    return _run_replay_job(spark, data_dir, "app_payloads", jobs.score_drops)


def _run_replay_job(
    spark: SparkSession, data_dir: str, feed: str, job: Callable[..., LiveTable]
) -> DataFrame:
    job_dir = make_scratch_path(spark, job.__name__)
    lines = feeds.replay_as_stream(
        spark, inputs.path(data_dir, feed), inputs.TABLES[feed], f"{job_dir}/landing"
    )
    # The feed is bounded, so cap state partitions at the larger of its input split count and the core count.
    max_partitions = max(
        inputs.table(spark, data_dir, feed).rdd.getNumPartitions(),
        spark.sparkContext.defaultParallelism,
    )
    return (
        job(lines, inputs.registry(spark, data_dir), job_dir)
        .with_at_most(max_partitions)
        .catch_up()
    )
