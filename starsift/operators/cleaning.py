"""Validate and standardise raw reviews into processed reviews.

Every step is a filter or a projection, so cleaning needs no shuffle and also supports streaming.
:func:`clean` applies all steps at once; each can also be used individually with ``DataFrame.transform``.
Rows are not deduplicated: identical text from two users counts as two reviews.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last

from starsift.functions.expressions import (
    with_derived_columns,
    quote_identifier,
    literal,
)
from starsift.functions.missing import is_missing, null_if_missing
from starsift.functions.text import collapse_whitespace, is_not_blank
from starsift.functions.times import parse_timestamp
from starsift.operators import ordered
from starsift.schemas import PROCESSED_REVIEWS, REQUIRED_RAW_COLUMNS, require_columns
from starsift.settings import ANONYMOUS, DEFAULT_RULES, CleaningRules

_DEFAULTS = dict(
    user_name=f"coalesce(user_name, {literal(ANONYMOUS)})",
    thumbs_up="coalesce(thumbs_up, 0L)",
    reply_content="coalesce(reply_content, '')",
)
_DATE_PARTS = dict(
    review_date="date(review_time)",
    review_year="year(review_time)",
    review_month="month(review_time)",
)
_COLLAPSED_TEXT = dict(review_text=collapse_whitespace("review_text"))
_TEXT_LENGTH = dict(text_length="length(review_text)")


def clean(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Drop invalid reviews and standardise the rest, keeping all input columns.

    Validation filters run first, on the raw values, so they can be pushed down to the file scan.
    """
    require_columns(raw, REQUIRED_RAW_COLUMNS, "The raw review table")
    return standardise(
        raw.filter(" AND ".join(_build_validation_checks(raw, rules).values())), rules
    )


def clean_keeping_unrated(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Like :func:`clean`, but set a missing or invalid rating to null instead of dropping the review."""
    relaxed_rules = replace(
        rules,
        critical_columns=tuple(
            name for name in rules.critical_columns if name != "rating"
        ),
    )
    valid_reviews = drop_blank_text(drop_missing_critical(raw, relaxed_rules))
    return standardise(
        with_derived_columns(
            valid_reviews, rating=f"if({_has_valid_rating(rules)}, rating, NULL)"
        ),
        rules,
    )


def standardise(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Apply the column transformations of :func:`clean` without dropping any rows."""
    parsed = with_derived_columns(
        null_missing_cells(raw, rules),
        **_DEFAULTS,
        **_COLLAPSED_TEXT,
        **_review_time_expr(rules),
    )
    return with_derived_columns(parsed, **_DATE_PARTS, **_TEXT_LENGTH)


def drop_missing_critical(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Drop reviews with a missing value in any critical column."""
    return raw.filter(_has_critical_values(raw, rules))


def drop_blank_text(raw: DataFrame) -> DataFrame:
    """Drop reviews whose text is empty or contains only whitespace."""
    return raw.filter(is_not_blank("review_text"))


def keep_valid_ratings(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Keep reviews whose rating is within the configured range; fractional ratings such as 4.5 are valid."""
    return raw.filter(_has_valid_rating(rules))


def null_missing_cells(
    rows: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Replace missing values with null in every column."""
    columns = ((quote_identifier(field.name), field.dataType) for field in rows.schema)
    return rows.selectExpr(
        *(
            f"{null_if_missing(c, data_type, rules.missing_markers)} AS {c}"
            for c, data_type in columns
        )
    )


def null_nan_rating(raw: DataFrame) -> DataFrame:
    """Replace NaN ratings with null, leaving all other values unchanged."""
    return with_derived_columns(raw, rating="nanvl(rating, NULL)")


def fill_defaults(reviews: DataFrame) -> DataFrame:
    """Fill nulls in ``user_name``, ``thumbs_up`` and ``reply_content`` with default values."""
    return with_derived_columns(reviews, **_DEFAULTS)


def add_review_time(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Add ``review_time``, the timestamp parsed from ``review_date``, or null if parsing fails."""
    return with_derived_columns(raw, **_review_time_expr(rules))


def parse_dates(reviews: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Parse ``review_date`` as a date and add timestamp, year and month columns. Undated reviews are kept."""
    return with_derived_columns(add_review_time(reviews, rules), **_DATE_PARTS)


def normalise_text(reviews: DataFrame) -> DataFrame:
    """Collapse whitespace in the text and add ``text_length`` in code points."""
    return with_derived_columns(
        with_derived_columns(reviews, **_COLLAPSED_TEXT), **_TEXT_LENGTH
    )


def add_drop_reason(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Add ``reason``, the first check that a row fails: ``missing``, ``empty``, ``invalid`` or null."""
    when_clauses = " ".join(
        f"WHEN {check} IS NOT TRUE THEN '{reason}'"
        for reason, check in _build_validation_checks(raw, rules).items()
    )
    return with_derived_columns(raw, reason=f"CASE {when_clauses} END")


def rejected(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return the rows that :func:`clean` drops, with their raw values and rejection ``reason``."""
    rejected_rows = add_drop_reason(raw, rules).filter("reason IS NOT NULL")
    return null_nan_rating(rejected_rows).selectExpr("reason", "* EXCEPT (reason)")


def select_processed_columns(cleaned: DataFrame, *leading_columns: str) -> DataFrame:
    """Select ``leading_columns``, followed by the processed schema's columns that exist in the input."""
    return cleaned.selectExpr(
        *leading_columns,
        *(name for name in PROCESSED_REVIEWS.names if name in cleaned.columns),
    )


def storage_sort_keys(reviews: DataFrame) -> list[Column]:
    """Return the storage sort keys: bank, ``review_time`` descending, then id if present; nulls last."""
    sort_keys = [asc_nulls_last("bank_code"), desc_nulls_last("review_time")]
    return (
        [*sort_keys, asc_nulls_last("review_id")]
        if "review_id" in reviews.columns
        else sort_keys
    )


def sort_for_storage(cleaned: DataFrame, *leading_columns: str) -> DataFrame:
    """Select ``leading_columns`` and the processed columns, sorted for storage. Duplicates may span partitions."""
    df = select_processed_columns(cleaned, *leading_columns, "review_time")
    return ordered.sort_with_salt(df, storage_sort_keys(df)).drop("review_time")


def add_row_position(cleaned: DataFrame) -> DataFrame:
    """Return the processed table with each row's zero-based ``position`` in storage order."""
    df = select_processed_columns(cleaned, "review_time")
    return select_processed_columns(
        ordered.add_row_index(
            ordered.sort_into_range_partitions(df, storage_sort_keys(df))
        ),
        "position",
    )


def _build_validation_checks(raw: DataFrame, rules: CleaningRules) -> dict[str, str]:
    """Return the SQL predicates that a review must satisfy, in order, keyed by rejection reason."""
    return dict(
        missing=_has_critical_values(raw, rules),
        empty=is_not_blank("review_text"),
        invalid=_has_valid_rating(rules),
    )


def _has_critical_values(raw: DataFrame, rules: CleaningRules) -> str:
    missing_predicates = [
        is_missing(name, raw.schema[name].dataType, rules.missing_markers)
        for name in rules.critical_columns
    ]
    return f"(NOT ({' OR '.join(missing_predicates) or 'false'}))"


def _has_valid_rating(rules: CleaningRules) -> str:
    return f"(rating >= {rules.min_rating}D AND rating <= {rules.max_rating}D)"


def _review_time_expr(rules: CleaningRules) -> dict[str, str]:
    return dict(review_time=parse_timestamp("review_date", rules.extra_date_formats))
