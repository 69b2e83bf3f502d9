"""Select the top N, latest or earliest rows per group, even for very large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starsift.functions.expressions import with_derived_columns, alias_expressions

_NUM_SALT_BUCKETS = 256


def get_top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    n: int,
    rank: str = "position",
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in the column named by ``rank``.

    Each group is salted by source partition ID and ranked within each salt bucket first, so the
    final ranking processes at most 256 * ``n`` rows per group. For ``n`` up to 1,000, Spark also
    applies the limit within each partition before the first shuffle.
    """

    def take_top_n(
        candidates_df: DataFrame, partition_cols: Sequence[str]
    ) -> DataFrame:
        row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY {', '.join(order_by)})"
        return with_derived_columns(candidates_df, **{rank: row_number_expr}).filter(
            f"{rank} <= {n:d}"
        )

    salted_df = with_derived_columns(
        df, _heat=f"pmod(spark_partition_id(), {_NUM_SALT_BUCKETS})"
    )
    return take_top_n(take_top_n(salted_df, [*keys, "_heat"]).drop("_heat", rank), keys)


def get_latest_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each group's row with the highest ``order_by`` values, using partial aggregation before the shuffle."""
    return _select_row_per_group(df, keys, order_by, "max_by")


def get_earliest_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each group's row with the lowest ``order_by`` values, using partial aggregation before the shuffle."""
    return _select_row_per_group(df, keys, order_by, "min_by")


def _select_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    value_cols_sql = ", ".join(name for name in df.columns if name not in keys)
    selected_df = df.groupBy(*keys).agg(
        *alias_expressions(
            _row=f"{agg_func}(struct({value_cols_sql}), struct({', '.join(order_by)}))"
        )
    )
    return selected_df.selectExpr(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )
