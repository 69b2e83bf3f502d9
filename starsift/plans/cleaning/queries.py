"""Queries that clean raw reviews and landed files."""

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs import preprocess
from starsift.operators import cleaning
from starsift.plans import inputs
from starsift.workspace import make_scratch_path


def preprocess_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and validate raw reviews, then write the sorted processed table."""
    raw_path = inputs.path(data_dir, "raw_reviews")
    output_dir = make_scratch_path(spark, "cleaning")
    return preprocess.preprocess_reviews(
        spark, raw_path, f"{output_dir}/processed", f"{output_dir}/report"
    ).processed


def preprocess_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the headers of landed CSV files, clean their rows and write the processed output."""
    files = inputs.review_files(spark, data_dir)
    output_dir = make_scratch_path(spark, "file_cleaning")
    return preprocess.preprocess_review_files(
        files, f"{output_dir}/processed", f"{output_dir}/report"
    ).processed


def rejected_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every raw review dropped during cleaning, with its rejection reason."""
    return preprocess.quarantine_reviews(
        inputs.raw_reviews(spark, data_dir),
        make_scratch_path(spark, "rejected_reviews"),
    )


def row_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign global row numbers to processed reviews in storage order: by bank, newest first."""
    return cleaning.add_row_position(inputs.load_repartitioned_reviews(spark, data_dir))
