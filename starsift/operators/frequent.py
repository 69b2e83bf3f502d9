"""Approximate frequent values (heavy hitters) of a column, without shuffling the raw values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starsift.functions.expressions import with_derived_columns, alias_expressions

_NUM_SHARDS = 256


def find_frequent_values(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    min_share: float,
    error: float,
) -> DataFrame:
    """Return ``value``, ``count`` and ``total`` for each non-null value in at least ``min_share`` of a group's rows.

    ``count`` is estimated by a frequent-items sketch, with an error below ``error * total``. The threshold
    is lowered by that margin, so there are no false negatives, but values just below ``min_share`` may appear.
    Partial sketches are merged in two stages so that no single task has to merge them all.
    """
    top_k = int(1 / (min_share - 2 * error)) + 1
    max_items_tracked = int(4 / error)
    shard_sketches = (
        with_derived_columns(df, _shard=f"pmod(spark_partition_id(), {_NUM_SHARDS})")
        .groupBy(*keys, "_shard")
        .agg(
            *alias_expressions(
                size="count(*)",
                sketch=f"approx_top_k_accumulate({value_column}, {max_items_tracked})",
            )
        )
    )
    # Without a grouping key, an empty partition would emit an empty sketch, which Spark cannot serialise.
    return (
        shard_sketches.groupBy(*keys, *alias_expressions(_all="true"))
        .agg(
            *alias_expressions(
                total="sum(size)",
                sketch=f"approx_top_k_combine(sketch, {max_items_tracked})",
            )
        )
        .selectExpr(
            *keys,
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (value, count)",
            "total",
        )
        .filter(f"value IS NOT NULL AND count >= {min_share - error}D * total")
    )
