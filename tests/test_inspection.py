"""Check invariants of results that involve random sampling or unspecified tie-breaking."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from starsift.operators import cleaning, inspection, sampling
from starsift.plans import catalog, inputs
from starsift.plans.cleaning.queries import preprocess_reviews, row_position
from starsift.plans.quality.queries import inspection_sample
from starsift.plans.stages.queries import sort_reviews
from tests.builders import raw_table, review
from tests.comparison import assert_same_table, run_sql

STRATUM_KEYS = ["bank_code", "stars"]


def test_row_positions_and_sort_order_match_reference_sql(spark, data_dir):
    indexed = row_position(spark, data_dir).toArrow().sort_by("position")
    assert indexed["position"].to_pylist() == list(range(len(indexed)))
    assert_same_table(
        indexed.drop_columns("position"),
        run_sql(catalog.load_query_sql(preprocess_reviews), data_dir),
    )

    sort_keys = ["bank_code", "review_date", "review_id"]
    expected = (
        run_sql(catalog.load_query_sql(sort_reviews), data_dir)
        .select(sort_keys)
        .to_pylist()
    )
    assert indexed.select(sort_keys).to_pylist() == expected
    assert (
        sort_reviews(spark, data_dir).toArrow().select(sort_keys).to_pylist()
        == expected
    )


def test_first_rows_sorts_nulls_last_for_each_key(spark):
    sorted_reviews = [
        review(review_id="z", review_date="2024-03-05T23:00:00+09:00"),
        *[review(review_id="a")] * 2,
        review(review_id="N/A"),
        review(review_id="undated", review_date="yesterday"),
        review(review_id="lower", bank_code="a"),
        review(review_id="no bank", bank_code=""),
    ]
    result = (
        inspection.first_rows(raw_table(spark, sorted_reviews[::-1]), count=6)
        .select("position", "review_id")
        .collect()
    )
    assert result == list(enumerate(["z", "a", "a", None, "undated", "lower"]))


def test_sample_is_subset_of_input_without_length_bias(spark, data_dir, cleaned_rows):
    sample = inspection_sample(spark, data_dir).toArrow().to_pandas()
    strata = dict(iter(cleaned_rows.groupby(STRATUM_KEYS)))
    assert sample.groupby(STRATUM_KEYS).ngroups == len(strata)

    def to_multiset(rows):
        return Counter(zip(rows.review_id, rows.review_date, rows.review_text))

    percentile_ranks = []
    for key, sampled_rows in sample.groupby(STRATUM_KEYS):
        stratum = strata[key]
        assert sorted(sampled_rows.draw) == list(range(1, min(5, len(stratum)) + 1))
        assert set(sampled_rows.stratum_reviews) == {len(stratum)}
        assert to_multiset(sampled_rows) <= to_multiset(stratum)
        percentile_ranks += [
            (np.sign(len(text) - stratum.text_length.to_numpy()).mean() + 1) / 2
            for text in sampled_rows.review_text
        ]
    assert abs(np.mean(percentile_ranks) - 0.5) <= 2 / np.sqrt(len(percentile_ranks))


def test_sample_is_independent_of_row_order(spark, awkward_dir):
    cleaned_df = inputs.load_cleaned_reviews(spark, awkward_dir)
    first, second = (
        set(sampling.stratified_sample(df).collect())
        for df in (cleaned_df, cleaned_df.repartition(5))
    )
    assert first == second


@pytest.mark.parametrize("column", ["review_id", "review_text"])
def test_duplicates_are_sampled_at_same_rate_as_other_rows(spark, column):
    values = ["copy"] * 20 + [str(n) for n in range(40)]
    rows = [
        review(bank_code=f"bank {bank}", **{column: value})
        for bank in range(200)
        for value in values
    ]
    sample = sampling.stratified_sample(
        cleaning.clean(raw_table(spark, rows))
    ).toArrow()
    assert 0.28 < (pd.Series(sample[column]) == "copy").mean() < 0.39
