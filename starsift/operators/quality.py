"""Data quality reports: missing values, rows dropped at each cleaning step and a quality grade.

All reports are derived from :func:`count_outcomes`, so a job can produce them with one scan of its input.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from starsift.functions.expressions import (
    with_derived_columns,
    quote_identifier,
    literal,
    format_sql_literals,
    alias_expressions,
)
from starsift.functions.missing import is_missing
from starsift.functions.numbers import percent
from starsift.functions.ratings import quality_grade
from starsift.operators import cleaning
from starsift.settings import DEFAULT_RULES, CleaningRules
from starsift.workspace import materialize

IS_VALID = "reason IS NULL"

_MISSING_PREFIX = "missing_"
_PASSES_MISSING_CHECK = "reason IS DISTINCT FROM 'missing'"


def _count_where(condition: str, count_col: str = "reviews") -> str:
    return f"coalesce(sum({count_col}) FILTER (WHERE {condition}), 0)"


_FUNNEL_AGGREGATES = dict(
    original_count=_count_where("true"),
    rows_removed_missing=_count_where("reason = 'missing'"),
    count_after_missing=_count_where(_PASSES_MISSING_CHECK),
    empty_reviews_removed=_count_where("reason = 'empty'"),
    count_after_cleaning=_count_where(f"{IS_VALID} OR reason = 'invalid'"),
    invalid_ratings_removed=_count_where("reason = 'invalid'"),
    final_count=_count_where(IS_VALID),
)


def add_quality_flags(
    raw_df: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    unprofiled: Sequence[str] = (),
) -> DataFrame:
    """Return all rows with cleaned values, a drop ``reason`` if any, and flags for missing raw values."""
    missing_flags = {
        _MISSING_PREFIX
        + field.name: is_missing(
            quote_identifier(field.name), field.dataType, rules.missing_markers
        )
        for field in raw_df.schema
        if field.name not in unprofiled
    }
    return cleaning.standardise(
        cleaning.add_drop_reason(with_derived_columns(raw_df, **missing_flags), rules),
        rules,
    )


def count_outcomes(
    raw_df: DataFrame,
    group_cols: Sequence[str] = (),
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Count raw reviews by drop ``reason`` and the cleaned values of ``group_cols``.

    Each group has ``reviews`` and ``undated`` counts, its first and last date, and a
    ``missing_<column>`` count per input column. Spark prunes aggregates that a report does not use.
    """
    flagged_df = add_quality_flags(raw_df, rules)
    return flagged_df.groupBy("reason", *group_cols).agg(
        *_outcome_aggregates(flagged_df)
    )


def count_outcomes_per_column(
    flagged_df: DataFrame, columns: Sequence[str]
) -> list[DataFrame]:
    """Eagerly count outcomes in :func:`add_quality_flags` output by each of a few low-cardinality ``columns`` in one pass."""
    aggregates = _outcome_aggregates(flagged_df)
    when_clauses = " ".join(
        f"WHEN grouping({name}) = 0 THEN '{name}'" for name in columns
    )
    grouped = flagged_df.groupingSets(
        [["reason", name] for name in columns], "reason", *columns
    )
    # Coalesce to one partition so that downstream reports need no further shuffle.
    counts_df = materialize(
        grouped.agg(
            *alias_expressions(tallied_by=f"CASE {when_clauses} END"), *aggregates
        )
    ).coalesce(1)
    return [counts_df.filter(f"tallied_by = '{name}'") for name in columns]


def profile_missing_values(
    counts_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Report missing raw values per column from :func:`count_outcomes` output, flagging critical columns."""
    missing_count_cols = [
        name for name in counts_df.columns if name.startswith(_MISSING_PREFIX)
    ]
    map_entries = ", ".join(
        f"{literal(name.removeprefix(_MISSING_PREFIX))}, coalesce(sum({quote_identifier(name)}), 0)"
        for name in missing_count_cols
    )
    return (
        counts_df.selectExpr(
            "sum(reviews) AS reviews", f"map({map_entries}) AS columns"
        )
        .selectExpr("reviews", "explode(columns) AS (column_name, missing)")
        .selectExpr(
            "column_name",
            "missing",
            f"{percent('missing', 'reviews')} AS missing_pct",
            f"array_contains(array({format_sql_literals(rules.critical_columns)}), column_name) AS critical",
        )
    )


def filter_critical_missing(profile_df: DataFrame) -> DataFrame:
    """Filter :func:`profile_missing_values` output to critical columns whose missing values cause reviews to be dropped."""
    return profile_df.filter("critical AND missing > 0").select(
        "column_name", "missing"
    )


def compute_cleaning_funnel(
    counts_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count the rows dropped and remaining at each cleaning step from :func:`count_outcomes` output."""
    return counts_df.groupBy(*group_cols).agg(*alias_expressions(**_FUNNEL_AGGREGATES))


def add_quality_grade(
    funnel_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Add the retention rate, error rate and quality grade to :func:`compute_cleaning_funnel` output."""
    retention = percent("final_count", "original_count")
    return with_derived_columns(
        funnel_df,
        retention_rate=retention,
        error_rate=f"100 - {retention}",
        quality_grade=quality_grade(f"(100 - {retention})", rules),
    )


def report(counts_df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Summarise :func:`count_outcomes` by ``text_length`` in one row: graded funnel, date range and length statistics."""
    valid_filter = f"FILTER (WHERE {IS_VALID})"
    metrics = dict(
        unparsed_dates=_count_where(IS_VALID, "undated"),
        first_date=f"min(first_date) {valid_filter}",
        last_date=f"max(last_date) {valid_filter}",
        mean_length=f"sum(text_length * reviews) {valid_filter} / sum(reviews) {valid_filter}",
        median_length=f"percentile(text_length, 0.5, reviews) {valid_filter}",
        min_length=f"min(text_length) {valid_filter}",
        max_length=f"max(text_length) {valid_filter}",
    )
    graded_df = add_quality_grade(
        counts_df.agg(*alias_expressions(**_FUNNEL_AGGREGATES, **metrics)), rules
    )
    return graded_df.selectExpr(
        *_FUNNEL_AGGREGATES, "retention_rate", "error_rate", "quality_grade", *metrics
    )


def date_ranges(counts_df: DataFrame) -> DataFrame:
    """Compute date ranges after the missing-value check and after all cleaning from :func:`count_outcomes` output."""

    def build_stage_struct(name: str, condition: str) -> str:
        return f"""struct(
            '{name}' AS stage,
            {_count_where(condition)} AS reviews,
            {_count_where(condition, "undated")} AS undated,
            min(first_date) FILTER (WHERE {condition}) AS first_date,
            max(last_date) FILTER (WHERE {condition}) AS last_date
        )"""

    stages = f"array({build_stage_struct('after_missing', _PASSES_MISSING_CHECK)}, {build_stage_struct('final', IS_VALID)}) AS stages"
    return counts_df.selectExpr(stages).selectExpr("inline(stages)")


def _outcome_aggregates(flagged_df: DataFrame) -> list[Column]:
    return alias_expressions(
        reviews="count(*)",
        undated="count_if(review_date IS NULL)",
        first_date="min(review_date)",
        last_date="max(review_date)",
        **{
            flag: f"count_if({quote_identifier(flag)})"
            for flag in flagged_df.columns
            if flag.startswith(_MISSING_PREFIX)
        },
    )
