"""Queries that read, export and merge stored reviews."""

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs import merge, preprocess
from starsift.jobs.review_tables import ReviewTables
from starsift.operators import merging
from starsift.plans import inputs
from starsift.sources import landed_files
from starsift.sources.tables import repartition_if_needed
from starsift.workspace import make_scratch_path


def read_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed CSV files into one typed table, regardless of their column order."""
    return preprocess.load_review_files(
        inputs.review_files(spark, data_dir), make_scratch_path(spark, "file_report")
    )


def audit_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each landed CSV file can be loaded and which columns are missing from its header."""
    return landed_files.audit_files(inputs.review_files(spark, data_dir))


def export_raw_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export raw reviews to CSV and read them back, preserving special characters through the round trip."""
    return preprocess.export_raw_reviews(
        repartition_if_needed(inputs.raw_reviews(spark, data_dir)),
        make_scratch_path(spark, "export"),
    )


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all three review sources into one raw table, keeping duplicates and tagging each row with its origin."""
    return merging.union_batches(
        {
            "archive": inputs.raw_reviews(spark, data_dir),
            "file": landed_files.records(inputs.review_files(spark, data_dir)),
            "payload": inputs.load_landed_reviews(spark, data_dir),
        }
    )


def upsert_raw_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert fetched reviews into the raw table so that edits replace earlier versions."""
    existing = inputs.raw_reviews(spark, data_dir)
    lines = inputs.review_lines(spark, data_dir)
    return merge.upsert_raw_reviews(
        existing,
        lines,
        inputs.registry(spark, data_dir),
        make_scratch_path(spark, "raw_table"),
    )


def refresh_processed_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the processed table, cleaning only the fetched reviews, and return the changes."""
    existing = inputs.raw_reviews(spark, data_dir)
    lines = inputs.review_lines(spark, data_dir)
    return merge.refresh_processed_reviews(
        existing,
        lines,
        inputs.registry(spark, data_dir),
        make_scratch_path(spark, "refresh"),
    )


def load_review_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cleaned reviews into the bank and review tables, quarantining rows that violate key constraints."""
    tables = ReviewTables(spark, make_scratch_path(spark, "review_tables"))
    tables.load(
        inputs.load_repartitioned_reviews(spark, data_dir),
        inputs.registry(spark, data_dir),
    )
    return tables.read().select(
        "status",
        "review_id",
        "bank_code",
        "bank_name",
        "package_id",
        "review_text",
        "rating",
        "review_date",
        "thumbs_up",
    )


def upsert_app_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert fetched app info, retaining the existing rows for apps whose fetches failed."""
    existing = inputs.table(spark, data_dir, "app_info")
    lines = inputs.app_lines(spark, data_dir)
    return merge.upsert_app_info(
        existing,
        lines,
        inputs.registry(spark, data_dir),
        make_scratch_path(spark, "app_table"),
    )


def merge_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise monthly totals per bank from raw reviews, then merge files in two batches split by landing time."""
    summary = merge.MonthlySummary(spark, make_scratch_path(spark, "monthly_summary"))
    summary.start_from(inputs.raw_reviews(spark, data_dir))
    files = inputs.table(spark, data_dir, "review_files")
    [midpoint] = files.selectExpr(
        "string(min(landed_at) + (max(landed_at) - min(landed_at)) / 2)"
    ).first()
    summary.merge(files.filter(files.landed_at <= midpoint))
    summary.merge(files.filter((files.landed_at > midpoint) | files.landed_at.isNull()))
    return summary.read()
