"""Order-dependent operations for groups too large for a single task.

A window function sends a whole group to one task. These helpers instead sort the data into range
partitions of roughly equal size, regardless of group skew. Each partition is processed independently,
and state from earlier partitions comes from a small per-partition summary.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast

from starsift.functions.expressions import with_derived_columns, alias_expressions
from starsift.workspace import materialize

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def sort_with_salt(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort, breaking ties by source partition ID so that duplicate sort keys do not overload one task."""
    return (
        with_derived_columns(df, _origin="spark_partition_id()")
        .orderBy(*order_by, "_origin")
        .drop("_origin")
    )


def sort_into_range_partitions(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort ``df`` into range partitions for the functions below. Group keys must come first in ``order_by``.

    Spark chooses partition boundaries by sampling. Materializing the result keeps them stable across
    downstream reads and retries.
    """
    sorted_df = sort_with_salt(df, order_by)
    return materialize(
        with_derived_columns(
            sorted_df,
            _slice="spark_partition_id()",
            _serial="monotonically_increasing_id()",
        )
    )


def add_row_index(sorted_df: DataFrame, output_col: str = "position") -> DataFrame:
    """Add a global zero-based row index without reshuffling the rows."""
    offsets_df = (
        sorted_df.groupBy("_slice")
        .agg(*alias_expressions(size="count(*)", start="min(_serial)"))
        .selectExpr(
            "_slice", "sum(size) OVER (ORDER BY _slice) - size - start AS _shift"
        )
    )
    return with_derived_columns(
        _join_partition_summary(sorted_df, offsets_df),
        **{output_col: "_serial + _shift"},
    ).drop("_shift")


def add_previous_non_null(
    sorted_df: DataFrame, keys: Sequence[str], value_expr: str, output_col: str
) -> DataFrame:
    """Add the last non-null ``value_expr`` from the preceding rows of each row's group."""
    keys_sql = ", ".join(keys)
    last_in_partition = f"max_by(struct(struct({keys_sql}) AS owner, _value), _serial) FILTER (WHERE _value IS NOT NULL)"
    with_value_df = with_derived_columns(sorted_df, _value=value_expr)
    carryover_df = (
        with_value_df.groupBy("_slice")
        .agg(*alias_expressions(handed_on=last_in_partition))
        .selectExpr(
            "_slice",
            f"last(handed_on, true) OVER (ORDER BY _slice {_PRECEDING_ROWS_FRAME}) AS _inherited",
        )
    )
    local_previous = f"last(_value, true) OVER (PARTITION BY _slice, {keys_sql} ORDER BY _serial {_PRECEDING_ROWS_FRAME})"
    windowed_df = with_derived_columns(
        _one_task_per_partition(with_value_df), _near=local_previous
    )
    previous = f"coalesce(_near, if(_inherited.owner <=> struct({keys_sql}), _inherited._value, NULL))"
    return with_derived_columns(
        _join_partition_summary(windowed_df, carryover_df), **{output_col: previous}
    ).drop("_value", "_near", "_inherited")


def add_running_total(
    sorted_df: DataFrame, keys: Sequence[str], value_expr: str, output_col: str
) -> DataFrame:
    """Add the cumulative sum of ``value_expr`` per group, including the current row. Keys must be non-null."""
    keys_sql = ", ".join(keys)
    offsets_df = (
        sorted_df.groupBy("_slice", *keys)
        .agg(*alias_expressions(total=f"sum({value_expr})"))
        .selectExpr(
            "_slice",
            *keys,
            f"sum(total) OVER (PARTITION BY {keys_sql} ORDER BY _slice) - total AS _carried",
        )
    )
    local_total = f"sum({value_expr}) OVER (PARTITION BY _slice, {keys_sql} ORDER BY _serial ROWS UNBOUNDED PRECEDING)"
    joined_df = with_derived_columns(sorted_df, **{output_col: local_total}).join(
        offsets_df, ["_slice", *keys]
    )
    return with_derived_columns(
        joined_df, **{output_col: f"_carried + {output_col}"}
    ).drop("_carried")


def compute_exact_quantiles(
    sorted_df: DataFrame,
    keys: Sequence[str],
    value_expr: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute linearly interpolated quantiles per group, with one column per entry in ``quantiles``.

    Rows must be sorted by the keys and then by ``value_expr``, which must be non-null. Unlike Spark's
    ``percentile``, this looks up two rows per quantile instead of holding a group's values in memory.
    """
    indexed_df = add_row_index(sorted_df, "_position")
    map_entries = ", ".join(
        f"'{name}', {probability}D" for name, probability in quantiles.items()
    )
    neighbours_df = (
        indexed_df.groupBy(*keys)
        .agg(*alias_expressions(start="min(_position)", size="count(*)"))
        .selectExpr("*", f"explode(map({map_entries})) AS (quantile, level)")
        .selectExpr(*keys, "quantile", "start", "level * (size - 1) AS place")
        .selectExpr(
            *keys,
            "quantile",
            "place - floor(place) AS fraction",
            "explode(array(start + floor(place), start + ceil(place))) AS _position",
        )
        .join(
            indexed_df.selectExpr("_position", f"{value_expr} AS _value"), "_position"
        )
    )

    def interpolate(name: str) -> str:
        low, high, fraction = (
            f"{aggregate} FILTER (WHERE quantile = '{name}')"
            for aggregate in ("min(_value)", "max(_value)", "max(fraction)")
        )
        return f"{low} + ({high} - {low}) * {fraction}"

    return neighbours_df.groupBy(*keys).agg(
        *alias_expressions(**{name: interpolate(name) for name in quantiles})
    )


def _one_task_per_partition(sorted_df: DataFrame) -> DataFrame:
    """Repartition by ID, since a window's hash partitioning could send several of a large group's ranges to one task."""
    return sorted_df.repartitionById(max(sorted_df.rdd.getNumPartitions(), 1), "_slice")


def _join_partition_summary(sorted_df: DataFrame, summary_df: DataFrame) -> DataFrame:
    """Join the summary, which is safe to broadcast because it has at most one row per shuffle partition."""
    return sorted_df.join(broadcast(summary_df), "_slice")
