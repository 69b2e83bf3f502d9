from collections import Counter

import pytest
from pyspark.sql.functions import col

from starsift.llm.numbering import with_row_numbers, with_slices
from starsift.workspace import store

ROWS, SLICES = 9000, 64


@pytest.fixture(scope="module")
def sliced(spark):
    """Return a sliced DataFrame in which one hot key accounts for a third of the rows."""
    skewed_df = (
        spark.range(ROWS)
        .selectExpr("if(id % 3 = 0, 0, id) AS key")
        .withColumn("shard", col("key") % 2)
    )
    return with_slices(store(skewed_df, "repeated-rows"), col("key"), SLICES)


def test_hot_key_is_redistributed_without_moving_rows_from_other_slices(sliced):
    rows = sliced.collect()
    assert max(Counter(row.slice for row in rows).values()) < 2 * ROWS / SLICES
    assert all(row.slice == row.key % SLICES for row in rows if row.key % SLICES)


def test_row_numbers_are_contiguous_after_redistribution(sliced):
    positions = (
        with_row_numbers(sliced, "slot", "shard", "slice", ["key"])
        .select("shard", "slot")
        .collect()
    )
    assert sorted(positions) == [(0, slot) for slot in range(6000)] + [
        (1, slot) for slot in range(3000)
    ]
