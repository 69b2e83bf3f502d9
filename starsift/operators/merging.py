"""Merge reviews and listings from multiple sources or runs."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from starsift.functions.expressions import (
    with_derived_columns,
    literal,
    alias_expressions,
)
from starsift.functions.times import truncate_to_month
from starsift.operators.cleaning import null_missing_cells
from starsift.operators.ingest import FETCH_ORDER
from starsift.operators.joins import salted_join, may_be_hot
from starsift.operators.ranking import get_latest_per_group
from starsift.schemas import RAW_REVIEWS
from starsift.workspace import materialize

MONTH_KEYS = ("bank_code", "month")


def union_batches(batches: Mapping[str, DataFrame]) -> DataFrame:
    """Union raw review batches without deduplicating, setting ``origin`` to each row's batch name."""
    labelled_dfs = (
        null_missing_cells(batch_df).selectExpr(
            f"{literal(origin)} AS origin", *RAW_REVIEWS.names
        )
        for origin, batch_df in batches.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def get_latest_fetches(landed_df: DataFrame) -> DataFrame:
    """Deduplicate raw reviews by ID, keeping the latest fetch. Rows without an ID cannot be matched and are dropped."""
    with_id_df = null_missing_cells(
        landed_df.selectExpr(*RAW_REVIEWS.names, *FETCH_ORDER)
    ).filter("review_id IS NOT NULL")
    return get_latest_per_group(with_id_df, ["review_id"], FETCH_ORDER).drop(
        *FETCH_ORDER
    )


def add_upsert_action(
    source_df: DataFrame, target_keys_df: DataFrame, key: str
) -> DataFrame:
    """Label each source row ``updated`` or ``inserted`` based on ``target_keys_df``, which may contain duplicates.

    ``crowded`` flags potential hot keys in the target. Those absent from the source are also returned, as ``kept``.
    """
    # A string aggregate makes Spark use sort-based aggregation, avoiding a hash table. The join needs the sort anyway.
    aggregates = alias_expressions(
        action="first('updated')", crowded=may_be_hot("count(*)")
    )
    existing_keys_df = (
        target_keys_df.filter(f"{key} IS NOT NULL").groupBy(key).agg(*aggregates)
    )
    joined_df = (
        with_derived_columns(source_df, _in_source="true")
        .join(existing_keys_df, key, "full")
        .filter("_in_source OR crowded")
    )
    return with_derived_columns(
        joined_df, action="if(_in_source, coalesce(action, 'inserted'), 'kept')"
    ).drop("_in_source")


def diff_rows(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return each distinct row whose count changed, with the count ``delta`` and the ``action`` for its non-null key."""
    combined_df = with_derived_columns(old_df, is_new="false").unionByName(
        with_derived_columns(new_df, is_new="true")
    )
    count_exprs = alias_expressions(
        before="count_if(NOT is_new)", after="count_if(is_new)"
    )
    counts_df = materialize(combined_df.groupBy(old_df.columns).agg(*count_exprs))
    action = "CASE WHEN sum(before) = 0 THEN 'inserted' WHEN sum(after) = 0 THEN 'deleted' ELSE 'updated' END"
    changed_df = salted_join(
        counts_df.filter("before != after"),
        counts_df.groupBy(key).agg(*alias_expressions(action=action)),
        key,
        "inner",
    )
    return changed_df.selectExpr("action", "after - before AS delta", *old_df.columns)


def merge_totals(
    existing_df: DataFrame, increment_df: DataFrame, keys: tuple[str, ...]
) -> DataFrame:
    """Merge existing and incremental totals by key, summing every non-key column of ``increment_df``."""
    sum_exprs = {
        name: f"sum({name})" for name in increment_df.columns if name not in keys
    }
    return (
        existing_df.selectExpr(*increment_df.columns)
        .unionByName(increment_df)
        .groupBy(*keys)
        .agg(*alias_expressions(**sum_exprs))
    )


def compute_monthly_totals(cleaned_df: DataFrame, from_files: bool) -> DataFrame:
    """Compute sums per bank and month. Unlike means, these are additive across loads."""
    return (
        with_derived_columns(
            cleaned_df.filter("bank_code IS NOT NULL"),
            month=truncate_to_month("review_date"),
        )
        .groupBy(*MONTH_KEYS)
        .agg(
            *alias_expressions(
                reviews="count(month)",
                added="count(month)" if from_files else "0L",
                rating_sum="sum(rating)",
                length_sum="sum(text_length)",
            )
        )
        .filter("reviews > 0")
    )


def compute_monthly_means(totals_df: DataFrame) -> DataFrame:
    """Compute mean rating and mean length from :func:`compute_monthly_totals` output."""
    return totals_df.selectExpr(
        *MONTH_KEYS,
        "reviews",
        "added",
        "rating_sum / reviews AS mean_rating",
        "length_sum / reviews AS mean_length",
    )
