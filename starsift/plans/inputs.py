"""Loaders for the input tables, each stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from starsift import schemas
from starsift.operators import cleaning, ingest, listings
from starsift.sources.tables import repartition_if_needed

TABLES = {
    "bank_registry": schemas.BANK_REGISTRY,
    "raw_reviews": schemas.RAW_REVIEWS,
    "review_payloads": schemas.REVIEW_PAYLOADS,
    "app_payloads": schemas.APP_PAYLOADS,
    "app_info": schemas.APP_INFO,
    "review_files": schemas.REVIEW_FILES,
    "review_labels": schemas.REVIEW_LABELS,
}


def path(data_dir: str, name: str) -> str:
    """Return a table's Parquet path."""
    return f"{data_dir}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(path(data_dir, name))


def registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the registry of tracked bank apps."""
    return table(spark, data_dir, "bank_registry")


def raw_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw reviews written by earlier collection runs."""
    return table(spark, data_dir, "raw_reviews")


def load_cleaned_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the raw reviews."""
    return cleaning.clean(raw_reviews(spark, data_dir))


def load_repartitioned_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`load_cleaned_reviews`, but partitioned across all cores for sorting or tokenising every text."""
    return cleaning.clean(repartition_if_needed(raw_reviews(spark, data_dir)))


def review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV files delivered by other collectors."""
    return repartition_if_needed(table(spark, data_dir, "review_files"), "file_id")


def review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed review feed lines."""
    return repartition_if_needed(table(spark, data_dir, "review_payloads"), "line_id")


def app_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed listing feed lines."""
    return repartition_if_needed(table(spark, data_dir, "app_payloads"), "snapshot_id")


def load_landed_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse well-formed review payloads for registered apps into raw reviews, across all markets."""
    return ingest.parse_landed_reviews(
        review_lines(spark, data_dir), registry(spark, data_dir)
    )


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load well-formed listing snapshots for registered apps, across all markets."""
    return listings.snapshots(app_lines(spark, data_dir), registry(spark, data_dir))
