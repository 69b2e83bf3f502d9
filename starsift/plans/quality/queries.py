"""Queries that profile raw reviews and report on data quality."""

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs.reporting import CleaningReport, warn_of_critical_gaps
from starsift.operators import ingest, inspection, quality, sampling
from starsift.plans import inputs
from starsift.workspace import materialize, make_scratch_path


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report tables and summarise rows dropped per step, quality grade, date range and text lengths."""
    report = CleaningReport.of(
        quality.add_quality_flags(inputs.raw_reviews(spark, data_dir))
    )
    report.publish(make_scratch_path(spark, "quality_report"))
    return report.summary


def quality_by_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cleaning funnel and quality grade per bank, to trace the source of invalid rows."""
    counts = quality.count_outcomes(inputs.raw_reviews(spark, data_dir), ["bank_code"])
    graded = quality.add_quality_grade(
        quality.compute_cleaning_funnel(counts, ["bank_code"])
    )
    return graded.drop("count_after_missing", "count_after_cleaning", "retention_rate")


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column before cleaning, and warn about any in critical columns."""
    profile = materialize(
        quality.profile_missing_values(
            quality.count_outcomes(inputs.raw_reviews(spark, data_dir))
        )
    )
    warn_of_critical_gaps(profile)
    return profile


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest review dates, both after dropping missing values and in the final table."""
    return quality.date_ranges(
        quality.count_outcomes(inputs.raw_reviews(spark, data_dir))
    )


def date_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile review date formats and count the unparseable values in each."""
    return inspection.profile_date_formats(inputs.raw_reviews(spark, data_dir))


def banks_without_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registered banks with no raw reviews."""
    return ingest.banks_without_reviews(
        inputs.raw_reviews(spark, data_dir), inputs.registry(spark, data_dir)
    )


def registry_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bank codes and names in raw reviews that do not match the registry."""
    return inspection.find_registry_mismatches(
        inputs.raw_reviews(spark, data_dir), inputs.registry(spark, data_dir)
    )


def repeated_review_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate review IDs and report whether their rows conflict."""
    return inspection.find_duplicate_ids(inputs.raw_reviews(spark, data_dir))


def collection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of a week or more in each bank's raw reviews."""
    return inspection.find_collection_gaps(inputs.raw_reviews(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five raw reviews, ordered by bank and then newest first."""
    return inspection.first_rows(inputs.raw_reviews(spark, data_dir))


def reviews_for_bank(
    spark: SparkSession, data_dir: str, bank_code: str = "QUORV"
) -> DataFrame:
    """Return all raw reviews for the given bank."""
    return inspection.filter_by_bank(inputs.raw_reviews(spark, data_dir), bank_code)


def inspection_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a stratified sample of five cleaned reviews per bank and star level for manual inspection."""
    return sampling.stratified_sample(inputs.load_cleaned_reviews(spark, data_dir))
