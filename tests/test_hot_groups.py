"""Check that skew-handling operators return exact results and keep partitions balanced."""

import random
from collections import Counter

import pandas as pd
import pytest

from starsift.operators import authors, bank_matrix, joins, ordered, ranking
from starsift.plans import inputs
from tests.builders import make_df

ROWS = 9000


@pytest.fixture(autouse=True)
def cluster_like(configure):
    """Disable partition coalescing and auto-broadcast so Spark does not process this small table in one task."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    return pd.DataFrame(
        dict(
            id=range(ROWS),
            key=[
                rng.choice(["hot", "hot", "z", f"k{rng.randrange(300)}"])
                for _ in range(ROWS)
            ],
            value=[float(rng.choice([7, rng.randrange(1000)])) for _ in range(ROWS)],
        )
    )


@pytest.fixture
def skewed(spark, rows):
    return make_df(spark, **rows).repartition(16, "id")


def largest_task_share(df):
    partition_sizes = Counter(
        df.selectExpr("spark_partition_id()").toArrow()[0].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_duplicate_sort_keys_spread_across_partitions(skewed, rows):
    indexed = (
        ordered.add_row_index(ordered.sort_into_range_partitions(skewed, ["key"]))
        .toPandas()
        .sort_values("position")
    )
    assert list(indexed.position) == list(range(ROWS))
    assert list(indexed.key) == sorted(rows.key)
    assert indexed["_slice"].value_counts().max() < ROWS / 4


@pytest.mark.parametrize("every", [1, 4001])
def test_previous_non_null_propagates_across_partitions_but_not_groups(
    skewed, rows, every
):
    partitioned_df = ordered.sort_into_range_partitions(skewed, ["key", "id"])
    result = ordered.add_previous_non_null(
        partitioned_df, ["key"], f"if(id % {every} = 0, id, NULL)", "before"
    ).toPandas()
    expected = (
        rows.id.where(rows.id % every == 0)
        .groupby(rows.key)
        .transform(lambda ids: ids.ffill().shift())
    )
    assert list(result.sort_values("id").before.fillna(-1)) == list(expected.fillna(-1))


def test_running_total(skewed, rows):
    result = ordered.add_running_total(
        ordered.sort_into_range_partitions(skewed, ["key", "id"]),
        ["key"],
        "value",
        "total",
    )
    assert list(result.toPandas().sort_values("id").total) == list(
        rows.groupby("key").value.cumsum()
    )


def test_exact_quantiles(skewed, rows):
    quantiles = dict(least=0.0, middle=0.5, tail=0.95, greatest=1.0)
    result = ordered.compute_exact_quantiles(
        ordered.sort_into_range_partitions(skewed, ["key", "value"]),
        ["key"],
        "value",
        quantiles,
    )
    result = result.toPandas().sort_values("key")
    for name, quantile in quantiles.items():
        assert list(result[name]) == pytest.approx(
            list(rows.groupby("key").value.quantile(quantile))
        )


@pytest.mark.parametrize("count", [3, 1500])
def test_top_n_per_group(skewed, rows, count):
    result = ranking.get_top_n_per_group(
        skewed, ["key"], ["value DESC", "id"], count
    ).toPandas()
    expected = (
        rows.sort_values(["key", "value", "id"], ascending=[True, False, True])
        .groupby("key")
        .head(count)
    )
    assert list(result.sort_values(["key", "position"]).id) == list(expected.id)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, how):
    fact_df = skewed.selectExpr("id", "nullif(key, 'z') AS key")
    lookup_df = make_df(spark, key=["hot", "k1", "unused"], name=["a", "b", "c"])
    expected = Counter(fact_df.join(lookup_df, "key", how).collect())
    assert (
        Counter(joins.salted_join(fact_df, lookup_df, "key", how).collect()) == expected
    )


def test_salted_join_distributes_hot_and_null_keys(spark, skewed):
    fact_df = skewed.repartition(64, "id").selectExpr("nullif(key, 'z') AS key")
    lookup_df = make_df(spark, key=["hot"], name=["a"])
    assert largest_task_share(fact_df.join(lookup_df, "key", "left")) > 0.45
    assert (
        largest_task_share(joins.salted_join(fact_df, lookup_df, "key", "left")) < 0.25
    )


def test_bank_comparisons_are_independent_of_block_size(
    spark, awkward_dir, monkeypatch
):
    cleaned_df = inputs.load_cleaned_reviews(spark, awkward_dir)
    single_block_result = sorted(authors.compare_bank_pairs(cleaned_df).collect())
    monkeypatch.setattr(bank_matrix, "_CELLS_PER_BLOCK", 20)
    assert (
        sorted(authors.compare_bank_pairs(cleaned_df).collect()) == single_block_result
    )
