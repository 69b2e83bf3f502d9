"""Check histograms, quantiles and sketches against exact computations."""

import numpy as np
import pytest

from starsift.operators import lengths, wording
from starsift.plans.ratings.queries import approx_distinct_reviewers
from starsift.plans.text.queries import approx_length_quantiles, approx_stock_phrases
from tests.builders import make_df


@pytest.mark.parametrize("values", [range(1, 30), range(3, 59), range(1, 112), [5, 5]])
def test_histogram_matches_numpy_including_bin_edges(spark, values):
    counts = lengths.count_by_length(
        make_df(spark, bank_code=["A"] * len(values), text_length=list(values))
    )
    bins = lengths.histogram(counts).toPandas().sort_values("bin")
    expected, edges = np.histogram(values, 50)
    assert list(bins.reviews) == list(expected)
    assert [*bins.bin_start, bins.bin_end.iloc[-1]] == list(edges)


def test_length_percentiles_are_exact(spark, data_dir, cleaned_rows):
    expected = {
        (
            bank,
            percentile,
            len(rows),
            sorted(rows.text_length)[-(-percentile * len(rows) // 100) - 1],
        )
        for bank, rows in cleaned_rows.groupby("bank_code")
        for percentile in (25, 50, 75, 90, 99)
    }
    assert sorted(approx_length_quantiles(spark, data_dir).collect()) == sorted(
        expected
    )


def test_approx_distinct_reviewers_is_within_five_percent(
    spark, data_dir, cleaned_rows
):
    named_reviews = cleaned_rows.dropna(subset=["bank_code", "review_date"]).query(
        "user_name != 'Anonymous'"
    )
    names_by_group = {}
    for bank, day, name in zip(
        named_reviews.bank_code, named_reviews.review_date, named_reviews.user_name
    ):
        for group in (
            ("month", bank, day.replace(day=1)),
            ("bank", bank, None),
            ("all", None, None),
        ):
            names_by_group.setdefault(group, []).append(name)

    result = approx_distinct_reviewers(spark, data_dir).collect()
    assert {row[:3]: row.reviews for row in result} == {
        group: len(names) for group, names in names_by_group.items()
    }
    for row in result:
        assert row.reviewers == pytest.approx(
            len(set(names_by_group[row[:3]])), rel=0.05, abs=2
        )


def assert_frequent_phrases(result, rows):
    group_sizes = rows.stars.value_counts()
    counts = rows.groupby(["stars", rows.review_text.str.lower()]).size().to_dict()
    assert {
        key for key, count in counts.items() if count >= 0.005 * group_sizes[key[0]]
    } <= {row[:2] for row in result}
    for stars, phrase, estimated_count, group_size in result:
        assert group_size == group_sizes[stars]
        assert counts[stars, phrase] >= 0.004 * group_size
        assert abs(estimated_count - counts[stars, phrase]) <= 0.001 * group_size


def test_frequent_phrases_are_within_error_bounds(spark, data_dir, cleaned_rows):
    assert_frequent_phrases(
        approx_stock_phrases(spark, data_dir).collect(), cleaned_rows
    )


def test_frequent_phrases_when_cardinality_exceeds_sketch_capacity(spark):
    text_expr = "CASE WHEN id % 200 = 0 THEN 'Just enough' WHEN id % 260 = 1 THEN 'Too rare' ELSE string(id) END"
    df = spark.range(200_000).selectExpr(
        "5D AS rating", "5 AS stars", f"{text_expr} AS review_text"
    )
    assert_frequent_phrases(
        wording.find_frequent_phrases(df).collect(), df.toArrow().to_pandas()
    )
