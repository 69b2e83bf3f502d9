from collections import Counter

import duckdb
import pytest
from pyspark.sql.functions import length

from starsift.llm import exact_dedup, queries
from tests.llm.corpora import corpus, make_edge_case_rows, add_colliding_columns

COLUMNS = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
SKEWED_ROWS = [(n, ["hot", "hog", "Hot", f"{n:03}"][n % 4]) for n in range(400)] + [
    (396, "hot"),
    (None, "hot"),
]


def run_reference_sql(documents_df):
    with duckdb.connect() as connection:
        connection.register("documents", documents_df.toArrow())
        return Counter(connection.sql(queries.EXACT_DUPLICATES_SQL).fetchall())


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), SKEWED_ROWS, []], ids=["odd", "crowds", "empty"]
)
def test_duplicate_groups_match_reference_sql(spark, rows):
    documents_df = corpus(spark, rows)
    assert Counter(
        exact_dedup.group_exact_duplicates(add_colliding_columns(documents_df))
        .select(COLUMNS)
        .collect()
    ) == run_reference_sql(documents_df)


@pytest.mark.parametrize(
    "rows", [SKEWED_ROWS[:9], SKEWED_ROWS], ids=["unsalted", "salted"]
)
def test_hash_collisions_do_not_merge_distinct_texts(spark, rows):
    documents_df = corpus(spark, rows)
    assert Counter(
        exact_dedup.group_exact_duplicates(documents_df, digest=length)
        .select(COLUMNS)
        .collect()
    ) == run_reference_sql(documents_df)


def test_keeps_one_row_per_text_and_preserves_schema(spark):
    rows = [
        (1, "a"),
        (2, "a"),
        (2, "a"),
        (3, None),
        (4, ""),
        (None, "b"),
        (None, "b"),
        (5, "a "),
        (5, "c"),
    ]
    documents_df = add_colliding_columns(corpus(spark, rows))
    deduped_df = exact_dedup.drop_exact_duplicates(documents_df)
    assert deduped_df.dtypes == documents_df.dtypes
    expected = [(2, "a"), (4, ""), (None, "b"), (5, "a "), (5, "c")]
    assert Counter(deduped_df.select("doc_id", "text").collect()) == Counter(expected)


def test_query_matches_reference_sql(spark, sample_dir):
    assert Counter(
        queries.exact_duplicates(spark, sample_dir).collect()
    ) == run_reference_sql(queries.documents(spark, sample_dir))
