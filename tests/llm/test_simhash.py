import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from starsift.llm import queries, simhash
from starsift.llm.components import connected_components, find_local_roots
from starsift.llm.gray_index import GrayIndex, gray_rank
from tests.llm.corpora import (
    corpus,
    nulls_last,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    add_colliding_columns,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(ids, fingerprints, max_distance=3):
    """Return the smallest ID in each row's connected component, using all-pairs Hamming distances."""
    fingerprints = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    component_ids = {}
    for root in sorted(range(len(ids)), key=lambda node: nulls_last(ids[node])):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = ids[root]
                stack.extend(np.flatnonzero(adjacency[node]))
    return [component_ids[node] for node in range(len(ids))]


def reference_groups(rows):
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    return Counter(zip(ids, fingerprints, reference_components(ids, fingerprints)))


def make_clustered_fingerprints(count, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.integers(0, 2**64, 3, np.uint64)
    bit_flips = np.uint64(1) << rng.choice(
        np.arange(0, 64, 3, dtype=np.uint64), (count, 6)
    )
    return rng.choice(centres, count) ^ np.bitwise_or.reduce(
        bit_flips * (rng.random(bit_flips.shape) < 0.7), axis=1
    )


def test_adjacent_gray_codes_differ_by_one_bit():
    codes = np.arange(256, dtype=np.uint64) << 56
    sorted_codes = codes[np.argsort(gray_rank(codes))]
    assert set(np.bitwise_count(sorted_codes[1:] ^ sorted_codes[:-1])) == {1}


@pytest.mark.parametrize(
    ("count", "distance"), [(0, 3), (1, 3), (5, 64), (1500, 0), (1500, 3), (700, 6)]
)
def test_gray_index_finds_each_close_pair_within_a_bucket_once(count, distance):
    fingerprints = make_clustered_fingerprints(count)
    buckets = np.minimum(np.arange(count) // 3, 4)
    is_close = (np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= distance) & (
        buckets[:, None] == buckets
    )
    pairs = [
        sorted(pair)
        for batch in GrayIndex(fingerprints, buckets).close_pairs(distance)
        for pair in zip(*batch)
    ]
    assert sorted(pairs) == np.argwhere(np.triu(is_close, 1)).tolist()


def test_long_chain_forms_one_connected_component(spark):
    chain = np.random.default_rng(0).permutation(40)
    assert not find_local_roots(
        40, [(chain[:-1:2], chain[1::2]), (chain[1:-1:2], chain[2::2])]
    ).any()
    edges = pa.table(
        {
            "node": np.maximum(chain[1:], chain[:-1]),
            "root": np.minimum(chain[1:], chain[:-1]),
        }
    )
    assert sorted(connected_components(spark.createDataFrame(edges)).collect()) == [
        (node, 0) for node in range(1, 40)
    ]


def test_splitting_large_buckets_preserves_components(spark):
    fingerprints = make_clustered_fingerprints(400)
    ids = list(range(400))
    table = pa.table(
        {
            "doc_id": ids,
            "doc_rank": ids,
            "doc_hash": ids,
            "fingerprint": fingerprints.view(np.int64),
        }
    )
    clustered_df = simhash.cluster_fingerprints(
        spark.createDataFrame(table), bucket_size=20
    ).orderBy("doc_id")
    assert [row.component_id for row in clustered_df.collect()] == reference_components(
        ids, fingerprints
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_edge_case_rows_match_reference(spark, rows):
    groups = simhash.group_near_duplicates(
        add_colliding_columns(corpus(spark, rows))
    ).collect()
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in groups
    ) == reference_groups(rows)


def test_skewed_fingerprints_are_clustered_without_broadcast_join(
    spark, no_small_tables
):
    skewed_df = spark.range(3000).selectExpr(
        *(f"id AS {name}" for name in ("doc_id", "doc_rank", "doc_hash")),
        "if(id < 3, shiftleft(1L, int(id)), 7 - 8 * (id % 2)) AS fingerprint",
    )
    assert dict(
        simhash.cluster_fingerprints(skewed_df)
        .groupBy("component_id")
        .count()
        .collect()
    ) == {0: 1501, 3: 1499}


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    text = generate_text(1, 3000)
    other_text = generate_text(2, 50)
    rows = [
        (None, text),
        *[(7, text.upper())] * 2,
        (9, f"{text} more"),
        (7, other_text),
        (None, None),
        (None, " "),
    ]
    deduplicated_df = simhash.drop_near_duplicates(
        add_colliding_columns(corpus(spark, rows))
    ).selectExpr("doc_id", "trim(coalesce(text, ''))")
    assert Counter(deduplicated_df.collect()) == Counter(
        [(7, text.upper()), (7, other_text), (None, "")]
    )


def test_near_duplicates_query_matches_reference(spark, sample_dir):
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in reference_groups(
            read_table_rows(sample_dir)
        )
    ]
    assert sorted(queries.near_duplicates(spark, sample_dir).collect()) == expected
