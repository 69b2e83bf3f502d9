"""Reproducible random sampling, independent of row order and partitioning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starsift.functions.expressions import with_derived_columns, alias_expressions
from starsift.functions.ratings import STARS
from starsift.operators.joins import broadcast_if_small
from starsift.operators.ranking import get_top_n_per_group
from starsift.workspace import materialize

_NUM_HASH_BUCKETS = 128


def stratified_sample(
    cleaned_df: DataFrame, sample_size: int = 5, seed: int = 0
) -> DataFrame:
    """Sample ``sample_size`` reviews per bank and star rating, uniformly and without replacement.

    Each stratum is hashed into buckets. Draws are first allocated to buckets, weighted by size, and
    then sampled within them, so review text is only shuffled for the few selected buckets.
    """
    stratum_keys = ["bank_code", "stars"]
    review_cols = ["review_id", "review_date", "review_text"]
    bucket_keys = [*stratum_keys, "lot"]
    bucketed_df = with_derived_columns(
        cleaned_df.filter("bank_code IS NOT NULL"),
        stars=STARS,
        lot=f"pmod(xxhash64(review_id, review_date), {_NUM_HASH_BUCKETS})",
    )
    bucket_counts_df = with_derived_columns(
        bucketed_df.groupBy(*bucket_keys).count(),
        stratum_reviews="sum(count) OVER (PARTITION BY bank_code, stars)",
    )
    allocations_df = materialize(
        _sample_from_counts(
            bucket_counts_df, stratum_keys, ["lot"], sample_size, seed
        ).selectExpr(*bucket_keys, "nth", "draw", "stratum_reviews")
    )

    candidates_df = (
        bucketed_df.join(broadcast_if_small(allocations_df), bucket_keys, "left_semi")
        .groupBy(*bucket_keys, *review_cols)
        .count()
    )
    sampled_df = _sample_from_counts(
        candidates_df, bucket_keys, review_cols, sample_size, seed
    ).selectExpr(*bucket_keys, "draw AS nth", *review_cols)
    return allocations_df.join(sampled_df, [*bucket_keys, "nth"]).selectExpr(
        *stratum_keys, "draw", "stratum_reviews", *review_cols
    )


def _sample_from_counts(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    item_cols: Sequence[str],
    sample_size: int,
    seed: int,
) -> DataFrame:
    """Sample ``sample_size`` occurrences per group, where the ``count`` column gives each item's frequency.

    Each occurrence gets an exponential sort key derived from its item's hash, and the smallest keys
    are selected. Only each item's first few order statistics are generated, each from the previous one.
    In the result, ``draw`` is the row's rank within its group and ``nth`` is its rank within its item.
    """
    uniform = "(shiftrightunsigned(xxhash64(fingerprint, taken), 11) + 1) / pow(2, 53)"
    sort_key = f"aggregate(sequence(0, nth - 1), 0D, (total, taken) -> total - ln({uniform}) / (count - taken))"
    hashed_df = with_derived_columns(
        counts_df,
        fingerprint=f"xxhash64({seed:d}, {', '.join([*group_cols, *item_cols])})",
    )
    exploded_df = hashed_df.select(
        "*",
        *alias_expressions(
            nth=f"explode(sequence(1, int(least(count, {sample_size:d}))))"
        ),
    )
    return get_top_n_per_group(
        with_derived_columns(exploded_df, wait=sort_key),
        group_cols,
        ["wait", *item_cols, "nth"],
        sample_size,
        rank="draw",
    )
