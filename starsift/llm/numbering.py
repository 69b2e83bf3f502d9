"""Distributed row numbering for groups that are too large for one task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, row_number, when, xxhash64

_SKEW_FACTOR = 4
_MIN_SKEWED_ROWS = 1000


def with_slices(parquet_df: DataFrame, key: Column, num_slices: int) -> DataFrame:
    """Add a ``slice`` column that buckets Parquet-backed rows by a hashed ``key``. ``num_slices`` must be bounded.

    Duplicate rows match in every column, so no key can separate them. Slices over four times the average
    size are therefore salted with each row's index in its file, which is deterministic across reads.
    """
    base_slice = pmod(key, lit(num_slices))
    slice_ids, counts = (
        column.to_numpy()
        for column in parquet_df.groupBy(base_slice).count().toArrow().columns
    )
    skewed_ids = slice_ids[
        counts > max(_SKEW_FACTOR * counts.sum() / num_slices, _MIN_SKEWED_ROWS)
    ]
    salted = pmod(xxhash64(key, "_metadata.row_index"), lit(num_slices))
    return parquet_df.withColumn(
        "slice",
        when(base_slice.isin(skewed_ids.tolist()), salted).otherwise(base_slice),
    )


def with_row_numbers(
    df: DataFrame, name: str, group: str, slice_: str, order_by: list[str]
) -> DataFrame:
    """Add a zero-based row number column ``name`` within each ``group``, ordered by ``slice_`` then ``order_by``.

    Neither ``group`` nor ``slice_`` may be null. Slices are sorted independently, and only their row counts
    are shuffled to a single partition per group. ``df`` is scanned twice.
    """
    running_count = F.sum("count").over(Window.partitionBy(group).orderBy(slice_))
    offsets = (
        df.groupBy(group, slice_)
        .count()
        .select(group, slice_, (running_count - col("count")).alias(name))
    )
    slice_row_number = row_number().over(
        Window.partitionBy(group, slice_).orderBy(*order_by)
    )
    return df.join(offsets.hint("merge"), [group, slice_]).withColumn(
        name, col(name) + slice_row_number - 1
    )
