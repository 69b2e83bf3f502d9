import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from starsift.llm import queries, substring_dedup, suffix_array
from starsift.llm.anchors import find_anchor_runs
from starsift.llm.arrays import flatten_to_bytes, rebatch_by_key
from tests.llm.corpora import (
    corpus,
    nulls_last,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    add_colliding_columns,
)

byte_patterns = st.binary(min_size=1, max_size=3) | st.just(b"\0")
repetitive_bytes = st.lists(
    st.tuples(byte_patterns, st.integers(1, 90)), max_size=5
).map(lambda runs: b"".join(pattern * count for pattern, count in runs))


def reference_substring_dedup(rows, length=100):
    """Return each row's ID, size, removed spans and retained bytes, deduplicating against all earlier windows."""
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: nulls_last(row[0])):
        data = (text or "").encode()
        is_duplicate = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                is_duplicate[start : start + length] = True
            seen.add(data[start : start + length])
        spans = np.flatnonzero(
            np.diff(is_duplicate, prepend=False, append=False)
        ).reshape(-1, 2)
        results[doc_id, text] = (
            doc_id,
            len(data),
            tuple(map(tuple, spans)),
            bytes(np.frombuffer(data, "u1")[~is_duplicate]),
        )
    return Counter(results[row] for row in rows)


def run_substring_dedup(docs_df, **options):
    rows = substring_dedup.remove_duplicate_substrings(docs_df, **options).collect()
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in rows
    )


def test_difference_cover_generates_all_residues():
    assert (
        len(
            set(
                np.subtract.outer(
                    suffix_array.DIFFERENCE_COVER, suffix_array.DIFFERENCE_COVER
                ).ravel()
                % suffix_array.PERIOD
            )
        )
        == 32
    )


@settings(max_examples=150)
@given(repetitive_bytes, st.sampled_from([1, 40, 1 << 16]))
@example(b"\0" * 200, 1)
@example(b"ab" * 500 + b"c" + b"ab" * 500, 40)
def test_sorted_buckets_concatenate_to_suffix_array(text, bucket_size):
    sorter = suffix_array.SuffixSorter(np.frombuffer(text, np.uint8))
    order = [
        start
        for bucket in sorter.sorted_buckets(np.arange(len(text)), bucket_size)
        for start in bucket
    ]
    assert order == sorted(range(len(text)), key=lambda start: text[start:])


@given(
    st.lists(repetitive_bytes, min_size=1, max_size=4), st.sampled_from([8, 31, 100])
)
def test_runs_cover_each_window_once_and_equal_windows_share_an_anchor(texts, length):
    data, offsets = flatten_to_bytes(pa.array(texts, pa.binary()))
    anchors, starts = {}, []
    for _, run_start, count, anchor, repeats_anchor in zip(
        *find_anchor_runs(data, offsets, length)
    ):
        windows = [
            bytes(data[start : start + length])
            for start in range(run_start, run_start + count)
        ]
        assert all(anchors.setdefault(window, anchor) == anchor for window in windows)
        assert repeats_anchor or len(set(windows)) == count
        starts += range(run_start, run_start + count)
    assert starts == [
        start
        for doc_start, doc_end in zip(offsets, offsets[1:])
        for start in range(doc_start, doc_end - length + 1)
    ]


@given(st.lists(st.integers(0, 9)), st.integers(1, 7), st.sampled_from([1, 40, 999]))
def test_rebatch_preserves_rows_and_keeps_each_key_in_one_batch(
    keys, batch_rows, target_size
):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_rows
    )
    groups = [
        batch["key"].to_pylist()
        for batch in rebatch_by_key(batches, ["key"], target_size)
    ]
    assert sum(groups, []) == sorted(keys) and all(groups)
    assert sum(len(set(group)) for group in groups) == len(set(keys))


def test_duplicate_must_reach_minimum_length_within_one_document(spark):
    passage = generate_text(1, 60)[:100]
    rows = list(
        enumerate(
            [
                passage,
                f"[{passage[:99]}]",
                f"<{passage}>",
                passage[:50],
                passage[50:],
                "x" * 101,
            ],
            1,
        )
    )
    spans = {row[0]: row[2] for row in run_substring_dedup(corpus(spark, rows))}
    assert spans == {1: (), 2: (), 3: ((1, 101),), 4: (), 5: (), 6: ((1, 101),)}


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_edge_case_rows_match_reference(spark, rows):
    assert run_substring_dedup(
        add_colliding_columns(corpus(spark, rows))
    ) == reference_substring_dedup(rows)


@pytest.mark.parametrize("length", [12, 100])
def test_redistributing_skewed_anchors_preserves_results(spark, monkeypatch, length):
    monkeypatch.setattr(substring_dedup, "_CROWD_BOUNDS", (10, 10))
    rng = random.Random(0)
    shared_text = generate_text(0, 25)
    rows = [
        (
            n,
            f"{generate_text(n % 40, 12)} {shared_text[: rng.randint(40, 130)]} {generate_text(n, 9)}",
        )
        for n in range(1, 120)
    ]
    assert run_substring_dedup(
        corpus(spark, rows), length=length
    ) == reference_substring_dedup(rows, length)


def test_repeated_passages_query_matches_reference(spark, sample_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in reference_substring_dedup(
            read_table_rows(sample_dir)
        )
    ]
    assert sorted(queries.repeated_passages(spark, sample_dir).collect()) == sorted(
        expected
    )
