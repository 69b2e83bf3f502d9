"""Reviewer analytics: distinct counts, rating revisions and pairwise bank preferences.

The display name is the only reviewer identifier in the data. ``Anonymous`` does not identify a reviewer.
"""

import numpy as np
from pyspark.sql import DataFrame

from starsift.functions.expressions import (
    with_derived_columns,
    literal,
    alias_expressions,
)
from starsift.functions.text import is_not_blank
from starsift.functions.times import truncate_to_month
from starsift.operators import ordered
from starsift.operators.bank_matrix import sum_over_shared_reviewers
from starsift.operators.ingest import FETCH_ORDER
from starsift.settings import ANONYMOUS
from starsift.workspace import cached

HAS_NAMED_AUTHOR = f"(user_name != {literal(ANONYMOUS)})"

# 2^14 registers give a standard error of 0.8% in at most 16 kB per group.
_HLL_LG_CONFIG_K = 14


def estimate_distinct_reviewers(cleaned: DataFrame) -> DataFrame:
    """Estimate the number of distinct reviewers per bank and month, per bank, and overall.

    The rollup merges the monthly HyperLogLog sketches, so names are scanned once and never shuffled.
    """
    monthly_sketches = (
        with_derived_columns(
            cleaned.filter(f"bank_code IS NOT NULL AND {HAS_NAMED_AUTHOR}"),
            month=truncate_to_month("review_date"),
        )
        .groupBy("bank_code", "month")
        .agg(
            *alias_expressions(
                size="count(month)",
                names=f"hll_sketch_agg(user_name, {_HLL_LG_CONFIG_K})",
            )
        )
        .filter("size > 0")
    )
    estimates = monthly_sketches.rollup("bank_code", "month").agg(
        *alias_expressions(
            level="elt(bit_count(grouping_id()) + 1, 'month', 'bank', 'all')",
            reviews="sum(size)",
            reviewers="least(hll_sketch_estimate(hll_union_agg(names)), sum(size))",
        )
    )
    return estimates.selectExpr("level", "* EXCEPT (level)")


def find_rating_revisions(cleaned_lines: DataFrame) -> DataFrame:
    """Return each fetch in which a review's rating differs from the previous fetch."""
    review_keys = ["bank_code", "review_id"]
    fetches = cleaned_lines.filter("review_id IS NOT NULL").selectExpr(
        *review_keys,
        *FETCH_ORDER,
        "rating",
        f"{is_not_blank('reply_content')} AS replied",
    )
    with cached(fetches):
        sorted_fetches = ordered.sort_into_range_partitions(
            fetches, [*review_keys, *FETCH_ORDER]
        )
    return (
        ordered.add_previous_non_null(
            sorted_fetches, review_keys, "struct(fetched_at, rating)", "before"
        )
        .filter("rating != before.rating")
        .selectExpr(
            "line_id",
            *review_keys,
            "before.fetched_at AS previous_fetched_at",
            "fetched_at",
            "before.rating AS old_rating",
            "rating AS new_rating",
            "replied",
        )
    )


def compare_bank_pairs(cleaned: DataFrame) -> DataFrame:
    """Count the shared reviewers of each bank pair and how many prefer each bank, based on their latest ratings."""
    latest_ratings = (
        cleaned.filter(f"bank_code IS NOT NULL AND {HAS_NAMED_AUTHOR}")
        .groupBy("user_name", "bank_code")
        .agg(*alias_expressions(verdict="max_by(rating, struct(review_date, -rating))"))
    )
    preference_counts = sum_over_shared_reviewers(
        latest_ratings,
        _count_preferences,
        "prefer_a long, prefer_b long, tied long",
        min_banks=2,
    )
    return preference_counts.filter("bank_a < bank_b").selectExpr(
        "bank_a",
        "bank_b",
        "prefer_a + prefer_b + tied AS reviewers",
        "prefer_a",
        "prefer_b",
        "tied",
    )


def _count_preferences(bank: int, verdict: np.ndarray) -> dict[str, np.ndarray]:
    bank_a_ratings = verdict[:, [bank]]
    masks = dict(
        prefer_a=bank_a_ratings > verdict,
        prefer_b=bank_a_ratings < verdict,
        tied=bank_a_ratings == verdict,
    )
    return {name: mask.sum(axis=0) for name, mask in masks.items()}
