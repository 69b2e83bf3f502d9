import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starsift.llm import packing, queries, tokenizing
from starsift.llm.bin_plan import plan_bins
from tests.llm.corpora import (
    corpus,
    make_edge_case_rows,
    read_table_rows,
    add_colliding_columns,
)

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u2028\u3000\u200b",
    *"aéà👍'.,1",
    "  ",
    "'s",
    "<|endoftext|>",
]
CHUNK_BOUNDARY_ROWS = [(20 + tokens, " a" * tokens) for tokens in (62, 63, 64, 127)]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(tokenizing.read_vocabulary())


@pytest.fixture(scope="module")
def word_encoder():
    return tokenizing.CachingWordEncoder(tokenizing.read_vocabulary())


def reference_chunks(tokenizer, rows, capacity):
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for chunk_index, end in enumerate(
            range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
        ):
            start = max(0, end - capacity)
            yield doc_id, chunk_index, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def reference_bin_loads(lengths, capacity):
    """Return sorted bin loads after pairing large items and packing the rest one at a time by best-fit decreasing."""
    large_items = sorted(length for length in lengths if 3 * length > capacity)
    loads = []
    while large_items:
        loads.append(large_items.pop())
        if candidate_items := [
            length for length in large_items if loads[-1] + length <= capacity
        ]:
            large_items.remove(candidate_items[-1])
            loads[-1] += candidate_items[-1]
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidate_loads := [load for load in loads if load + length <= capacity]:
            loads[loads.index(max(candidate_loads))] += length
        else:
            loads.append(length)
    return sorted(loads)


def capacity_and_histogram(capacity):
    return st.tuples(
        st.just(capacity), st.dictionaries(st.integers(1, capacity), st.integers(0, 15))
    )


def get_validated_bin_loads(placements):
    """Return sorted bin loads from ``(bin, offset, length)`` placements, asserting there are no gaps or overlaps."""
    loads = defaultdict(int)
    for bin_id, offset, length in sorted(placements):
        assert offset == loads[bin_id]
        loads[bin_id] += length
    return sorted(loads.values())


@settings(max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=4)
)
def test_word_encoding_matches_full_text_encoding(tokenizer, word_encoder, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert word_encoder.encode(pa.array(texts)).to_pylist() == expected


def test_cache_eviction_preserves_token_ids(tokenizer, word_encoder, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MOST_REMEMBERED_BYTES", 20)
    for text in ("one two three", "three two four", "four"):
        assert word_encoder.encode(pa.array([text])).to_pylist() == [
            tokenizer.encode(text).ids
        ]


def test_incompatible_vocabulary_falls_back_to_full_text_encoding(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(1, "Some  MADE-up text")]
    assert not tokenizing.CachingWordEncoder.suits(tokenizing.read_vocabulary(path))
    chunks_df = packing.token_pieces(corpus(spark, rows), 4, vocabulary_path=path).drop(
        "doc_rank", "doc_hash"
    )
    assert chunks_df.collect() == list(
        reference_chunks(Tokenizer.from_file(path), rows, 4)
    )


@settings(max_examples=300)
@given(st.integers(1, 40).flatmap(capacity_and_histogram))
def test_histogram_plan_matches_reference_packing(case):
    capacity, histogram = case
    lengths = list(Counter(histogram).elements())
    placements = {
        (run.length, rank): (
            run.first_bin + n // run.per_bin,
            run.first_offset + n % run.per_bin * run.length,
            run.length,
        )
        for run in plan_bins(histogram, capacity)
        for n, rank in enumerate(range(run.first_rank, run.end_rank))
    }
    assert set(placements) == {
        (length, rank) for length, count in histogram.items() for rank in range(count)
    }
    assert get_validated_bin_loads(placements.values()) == reference_bin_loads(
        lengths, capacity
    )


def test_plan_stays_small_for_a_trillion_items():
    counts = np.random.default_rng(0).integers(1, 2 * 10**9, 1024).tolist()
    assert len(plan_bins(dict(enumerate(counts, 1)), 1024)) < 10 * 1024


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows() + CHUNK_BOUNDARY_ROWS, []], ids=["odd", "empty"]
)
def test_sequences_contain_every_token_exactly_once(spark, tokenizer, rows):
    packed_df = packing.pack_pieces(
        packing.token_pieces(add_colliding_columns(corpus(spark, rows)), capacity=64),
        capacity=64,
    )
    chunks = packed_df.collect()
    sequences = dict(
        packing.build_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            row.length,
            sequences[row.sequence_id][4 * row.offset :][: 4 * row.length],
        )
        for row in chunks
    ]
    assert Counter(actual) == Counter(reference_chunks(tokenizer, rows, 64))
    assert (
        max(
            get_validated_bin_loads(
                (row.sequence_id, row.offset, row.length) for row in chunks
            ),
            default=0,
        )
        <= 64
    )


def test_packed_sequences_query_matches_reference(spark, tokenizer, sample_dir):
    chunks = queries.packed_sequences(spark, sample_dir).collect()
    expected = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in reference_chunks(
            tokenizer, read_table_rows(sample_dir), 1024
        )
    ]
    assert sorted(row[:5] for row in chunks) == expected
    loads = get_validated_bin_loads(
        (row.sequence_id, row.offset, row.length) for row in chunks
    )
    assert loads == reference_bin_loads([row.length for row in chunks], 1024)
