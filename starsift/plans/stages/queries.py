"""Queries that expose the output of individual collection and cleaning stages, for debugging."""

from pyspark.sql import DataFrame, SparkSession

from starsift.functions import numbers, text
from starsift.functions import ratings as rating_functions
from starsift.functions.expressions import with_derived_columns, literal
from starsift.jobs import collect, preprocess
from starsift.operators import cleaning, ingest, listings, quality, ratings
from starsift.plans import inputs
from starsift.schemas import APP_INFO, PROCESSED_REVIEWS, RAW_REVIEWS
from starsift.sources import payloads
from starsift.sources.csv_folders import read_written_csv
from starsift.workspace import make_scratch_path


def select_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter review feed lines to the home market."""
    return ingest.select_market(inputs.table(spark, data_dir, "review_payloads"))


def attach_bank_to_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join bank code and name onto review feed lines, keeping only registered apps."""
    return ingest.join_bank_registry(
        inputs.table(spark, data_dir, "review_payloads"),
        inputs.registry(spark, data_dir),
    )


def attach_bank_to_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join bank code and name onto listing feed lines, keeping only registered apps."""
    return ingest.join_bank_registry(
        inputs.table(spark, data_dir, "app_payloads"), inputs.registry(spark, data_dir)
    )


def drop_failed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep review feed lines whose payload is a single well-formed JSON object."""
    return payloads.readable(inputs.review_lines(spark, data_dir)).drop("fields")


def read_review_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed columns from well-formed review payloads without applying defaults."""
    parsed = payloads.readable(inputs.review_lines(spark, data_dir))
    field_specs = ingest.REVIEW_FIELDS
    return payloads.extract_typed_columns(
        parsed, field_specs, use_defaults=False
    ).selectExpr("line_id", *field_specs)


def read_app_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed columns from well-formed listing payloads without applying defaults."""
    parsed = payloads.readable(inputs.app_lines(spark, data_dir))
    field_specs = listings.LISTING_FIELDS
    return payloads.extract_typed_columns(
        parsed, field_specs, use_defaults=False
    ).selectExpr("snapshot_id", *field_specs)


def field_or_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each review value that was defaulted because its payload key is absent."""
    stack_args = ", ".join(
        f"{literal(name)}, {field.is_absent}, {field.text(use_default=True)}"
        for name, field in ingest.REVIEW_FIELDS.items()
    )
    return (
        payloads.readable(inputs.review_lines(spark, data_dir))
        .selectExpr(
            "line_id",
            f"stack({len(ingest.REVIEW_FIELDS)}, {stack_args}) AS (column_name, absent, filled_with)",
        )
        .filter("absent")
        .drop("absent")
    )


def normalize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map well-formed review payloads from all apps to the raw review columns, applying defaults."""
    reviews = ingest.add_review_columns(
        payloads.readable(inputs.review_lines(spark, data_dir))
    )
    return reviews.selectExpr("line_id", *ingest.REVIEW_FIELDS, "source")


def normalize_app_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map well-formed listing payloads from all apps to the app info columns, applying defaults."""
    apps = listings.add_listing_columns(
        payloads.readable(inputs.app_lines(spark, data_dir))
    )
    return apps.selectExpr("snapshot_id", "app_id", *listings.LISTING_FIELDS)


def newest_per_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bank's latest 400 review feed lines with their rank."""
    latest_reviews = ingest.get_latest_per_bank(
        ingest.select_market(inputs.load_landed_reviews(spark, data_dir))
    )
    return latest_reviews.selectExpr(
        "bank_code", "position", "line_id", "review_id", "review_date"
    )


def write_raw_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw review CSV for a collection run and read it back as the cleaning job would."""
    output_dir = make_scratch_path(spark, "raw_reviews")
    collected = collect.ingest_reviews(
        inputs.review_lines(spark, data_dir),
        inputs.registry(spark, data_dir),
        output_dir,
    )
    empty_fallback = collected.selectExpr(*RAW_REVIEWS.names)
    stored = (
        empty_fallback
        if collected.isEmpty()
        else read_written_csv(spark, output_dir, RAW_REVIEWS)
    )
    return cleaning.null_missing_cells(stored)


def write_app_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the app info CSV for a collection run and read it back."""
    output_dir = make_scratch_path(spark, "app_info")
    apps = collect.ingest_app_info(
        inputs.app_lines(spark, data_dir), inputs.registry(spark, data_dir), output_dir
    )
    return cleaning.null_missing_cells(
        apps if apps.isEmpty() else read_written_csv(spark, output_dir, APP_INFO)
    )


def null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace missing-value markers in raw reviews with null."""
    return cleaning.null_missing_cells(inputs.raw_reviews(spark, data_dir))


def drop_missing_critical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw reviews with a missing text, rating or bank name."""
    return cleaning.drop_missing_critical(inputs.raw_reviews(spark, data_dir))


def drop_empty_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop reviews with blank text after the missing-value check."""
    return cleaning.drop_blank_text(drop_missing_critical(spark, data_dir))


def keep_valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews that pass the missing-value, blank-text and rating checks, with their raw values unchanged."""
    return cleaning.keep_valid_ratings(drop_empty_text(spark, data_dir))


def invalid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews rejected only because their rating is below 1 or above 5."""
    return (
        cleaning.rejected(inputs.raw_reviews(spark, data_dir))
        .filter("reason = 'invalid'")
        .drop("reason")
    )


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing names, vote counts and replies in raw reviews with defaults."""
    return cleaning.fill_defaults(null_tokens(spark, data_dir))


def parse_review_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw review's original date string and parsed timestamp."""
    parsed = cleaning.add_review_time(inputs.raw_reviews(spark, data_dir))
    return parsed.selectExpr("review_id", "review_date", "review_time")


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each raw review's date, year and month."""
    parsed = cleaning.parse_dates(null_tokens(spark, data_dir))
    return parsed.selectExpr("review_id", "review_date", "review_year", "review_month")


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw review's text with whitespace collapsed."""
    return _load_normalised_texts(spark, data_dir).selectExpr(
        "review_id", "review_text"
    )


def text_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length of each raw review's normalised text in code points."""
    return _load_normalised_texts(spark, data_dir).selectExpr(
        "review_id", "text_length"
    )


def project_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project cleaned reviews onto the processed schema without writing them."""
    return cleaning.select_processed_columns(
        inputs.load_cleaned_reviews(spark, data_dir)
    )


def sort_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort cleaned reviews into storage order: by bank, newest first."""
    return cleaning.sort_for_storage(inputs.load_repartitioned_reviews(spark, data_dir))


def write_processed_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the processed review CSV for a cleaning run and read it back."""
    output_dir = make_scratch_path(spark, "processed_reviews")
    preprocess.store_processed(
        inputs.load_repartitioned_reviews(spark, data_dir), output_dir
    )
    return read_written_csv(spark, output_dir, PROCESSED_REVIEWS)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews before and after cleaning."""
    return cleaning_funnel(spark, data_dir).selectExpr("original_count", "final_count")


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped and remaining at each cleaning step."""
    return quality.compute_cleaning_funnel(_load_outcome_counts(spark, data_dir))


def retention_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentages of rows retained and dropped by cleaning."""
    return quality.add_quality_grade(cleaning_funnel(spark, data_dir)).selectExpr(
        "retention_rate", "error_rate"
    )


def quality_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quality grade per review month, to track data quality over time."""
    month_columns = ["review_year", "review_month"]
    graded = quality.add_quality_grade(
        quality.compute_cleaning_funnel(
            _load_outcome_counts(spark, data_dir, *month_columns), month_columns
        )
    )
    return graded.selectExpr(*month_columns, "error_rate", "quality_grade")


def missing_critical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the critical columns that have missing values, with their missing counts."""
    return quality.filter_critical_missing(
        quality.profile_missing_values(_load_outcome_counts(spark, data_dir))
    )


def percent_and_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of rows per cleaning outcome, rounded to two decimals as in reports."""
    return _load_outcome_counts(spark, data_dir).selectExpr(
        "coalesce(reason, 'kept') AS outcome",
        "reviews",
        f"{numbers.rounded_percent('reviews', 'sum(reviews) OVER ()', decimals=2)} AS pct_shown",
    )


def collected_per_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw reviews per registered bank before cleaning, including zero counts."""
    return ingest.count_collected_per_bank(
        inputs.raw_reviews(spark, data_dir), inputs.registry(spark, data_dir)
    )


def rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned reviews per rating for the rating bar chart."""
    return ratings.count_by(inputs.load_cleaned_reviews(spark, data_dir), "rating")


def bank_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned reviews per non-null bank code for the bank bar chart."""
    return ratings.count_by(
        inputs.load_cleaned_reviews(spark, data_dir).filter("bank_code IS NOT NULL"),
        "bank_code",
    )


def order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank bank codes by cleaned review count, descending. Null bank codes form their own group."""
    return ratings.rank_by_count(
        inputs.load_cleaned_reviews(spark, data_dir), "bank_code"
    )


def text_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw review's text preview, as shown in samples."""
    previews = with_derived_columns(
        inputs.raw_reviews(spark, data_dir), preview=text.preview("review_text")
    )
    return previews.selectExpr("review_id", "preview")


def star_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each raw review's rating as a string of stars."""
    labelled = with_derived_columns(
        null_tokens(spark, data_dir), stars=rating_functions.star_label("rating")
    )
    return labelled.selectExpr("review_id", "rating", "stars")


def _load_normalised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.normalise_text(
        cleaning.null_missing_cells(inputs.raw_reviews(spark, data_dir))
    )


def _load_outcome_counts(
    spark: SparkSession, data_dir: str, *group_columns: str
) -> DataFrame:
    return quality.count_outcomes(inputs.raw_reviews(spark, data_dir), group_columns)
