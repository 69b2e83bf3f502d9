"""Join helpers that handle skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, explode, expr, lit, sequence, when
from pyspark.sql.types import IntegralType

from starsift.operators.frequent import find_frequent_values

_MOST_ROWS_TO_BROADCAST = 100_000
_HOT_KEY_MIN_SHARE = 0.01
_HOT_KEY_MIN_ROWS = 1000
_NUM_SALT_BUCKETS = 1024


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most 100,000 rows (1 million if it has only up to four integer columns).

    Rows are assumed to be narrow. For larger DataFrames, Spark chooses the join strategy.
    """
    return broadcast(df) if _is_broadcastable(df) else df


def broadcast_or_salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str
) -> DataFrame:
    """Broadcast join a narrow, materialized lookup table if it is small, otherwise use :func:`salted_join`."""
    return (
        df.join(broadcast(lookup_df), key, how)
        if _is_broadcastable(lookup_df)
        else salted_join(df, lookup_df, key, how)
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str, hot: list | None = None
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` with one row per key (``inner``, ``left``, ``left_semi`` or ``left_anti``).

    Rows with a hot or null key are salted by source partition ID, and the lookup row for each hot
    key is replicated across all salt values. The choice of ``hot`` keys (by default, the result of
    :func:`find_hot_keys` on ``df``) only affects performance. Adaptive query execution handles milder skew.
    """
    hot = find_hot_keys(df, key) if hot is None else hot
    salt = when(
        col(key).isNull() | col(key).isin(hot),
        expr(f"pmod(spark_partition_id(), {_NUM_SALT_BUCKETS})"),
    )
    max_salt = when(col(key).isin(hot), _NUM_SALT_BUCKETS - 1).otherwise(0)
    replicated_df = lookup_df.withColumn("_salt", explode(sequence(lit(0), max_salt)))
    return (
        df.withColumn("_salt", salt.otherwise(0))
        .join(replicated_df, [key, "_salt"], how)
        .drop("_salt")
    )


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the keys (at most 200) that each have over 1,000 rows and roughly 1% or more of all rows."""
    frequent_df = find_frequent_values(
        df, [], key, _HOT_KEY_MIN_SHARE, error=_HOT_KEY_MIN_SHARE / 5
    )
    return [
        row.value
        for row in frequent_df.filter(f"count > {_HOT_KEY_MIN_ROWS}").collect()
    ]


def may_be_hot(copies: str) -> str:
    """Return a SQL predicate testing whether the row count ``copies`` exceeds the :func:`find_hot_keys` minimum."""
    return f"({copies} > {_HOT_KEY_MIN_ROWS})"


def _is_broadcastable(df: DataFrame) -> bool:
    is_narrow_integral = len(df.columns) <= 4 and all(
        isinstance(field.dataType, IntegralType) for field in df.schema
    )
    return df.offset(
        _MOST_ROWS_TO_BROADCAST * (10 if is_narrow_integral else 1)
    ).isEmpty()
