"""Profiling of raw reviews: extracts, duplicates, registry mismatches, date formats and collection gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import row_number

from starsift.functions.expressions import literal, alias_expressions
from starsift.operators import cleaning
from starsift.operators.joins import salted_join


def filter_by_bank(raw: DataFrame, bank_code: str) -> DataFrame:
    """Return all raw reviews that match ``bank_code`` exactly."""
    return cleaning.null_nan_rating(raw.filter(f"bank_code = {literal(bank_code)}"))


def first_rows(raw: DataFrame, count: int = 5) -> DataFrame:
    """Return the first ``count`` raw reviews in storage order, numbered from 0. Each task keeps only its top N."""
    parsed = cleaning.add_review_time(cleaning.null_missing_cells(raw))
    sort_keys = cleaning.storage_sort_keys(parsed)
    position = (row_number().over(Window.orderBy(*sort_keys)) - 1).alias("position")
    return (
        parsed.orderBy(*sort_keys)
        .limit(count)
        .select(position, "*")
        .drop("review_time")
    )


def find_duplicate_ids(raw: DataFrame) -> DataFrame:
    """Return duplicate review ids with their counts of distinct rows, ratings and texts.

    Ids are counted first so that only the duplicates need to be compared across all columns.
    """
    reviews_with_id = cleaning.null_missing_cells(raw).filter("review_id IS NOT NULL")
    duplicate_ids = (
        reviews_with_id.groupBy("review_id")
        .count()
        .filter("count > 1")
        .select("review_id")
    )
    variants = (
        salted_join(reviews_with_id, duplicate_ids, "review_id", "left_semi")
        .groupBy(*raw.columns)
        .count()
    )
    return variants.groupBy("review_id").agg(
        *alias_expressions(
            copies="sum(count)",
            variants="count(*)",
            ratings="count(DISTINCT rating)",
            texts="count(DISTINCT review_text)",
        )
    )


def find_registry_mismatches(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the reviews' bank code and name pairs that do not match the registry, with the mismatch type."""
    pairs = (
        cleaning.null_missing_cells(raw)
        .groupBy("bank_code", "bank_name")
        .agg(*alias_expressions(reviews="count(*)"))
    )
    mismatch_expr = """CASE
        WHEN bank_code IS NULL THEN 'code_missing'
        WHEN registered_name IS NULL THEN 'code_unknown'
        WHEN bank_name IS NULL THEN 'name_missing'
        WHEN bank_name != registered_name THEN 'name_differs'
    END"""
    return (
        pairs.join(
            registry.selectExpr("bank_code", "bank_name AS registered_name"),
            "bank_code",
            "left",
        )
        .selectExpr(
            "bank_code",
            "bank_name",
            f"{mismatch_expr} AS problem",
            "registered_name",
            "reviews",
        )
        .filter("problem IS NOT NULL")
    )


def profile_date_formats(raw: DataFrame) -> DataFrame:
    """Count reviews and parse failures per date format, with every digit masked as 9.

    Common formats that fail to parse should be added to ``CleaningRules.extra_date_formats``.
    """
    parsed = cleaning.add_review_time(cleaning.null_missing_cells(raw))
    return parsed.groupBy(
        *alias_expressions(form="translate(review_date, '012345678', '999999999')")
    ).agg(
        *alias_expressions(
            reviews="count(*)", unreadable="count_if(review_time IS NULL)"
        )
    )


def find_collection_gaps(raw: DataFrame, min_days: int = 7) -> DataFrame:
    """Find gaps of at least ``min_days`` days with no reviews between each bank's consecutive review dates."""
    parsed = cleaning.parse_dates(cleaning.null_missing_cells(raw)).filter(
        "bank_code IS NOT NULL"
    )
    return (
        parsed.select("bank_code", "review_date")
        .distinct()
        .selectExpr(
            "bank_code",
            "lag(review_date) OVER (PARTITION BY bank_code ORDER BY review_date) + 1 AS gap_start",
            "review_date - 1 AS gap_end",
        )
        .selectExpr("*", "datediff(gap_end, gap_start) + 1 AS days")
        .filter(f"days >= {min_days:d}")
    )
