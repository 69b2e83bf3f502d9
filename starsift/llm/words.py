"""Vectorized word hashing for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starsift.llm.arrays import (
    WORD_BYTES,
    flatten_to_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    sliding_uint64_words,
)

_IS_WORD_BYTE = np.array([code >= 0x80 or chr(code).isalnum() for code in range(256)])
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(WORD_BYTES + 1)], np.uint64
)

# UTF-8 lead byte -> sequence length, for ranges that are almost entirely punctuation, symbols or emoji.
_SYMBOL_BLOCKS = {0xC2: 2, 0xE2: 3, 0xF0: 4}


class HashedWords(NamedTuple):
    """Flattened word hashes and byte sizes for a batch. The words of text i are at ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray


def hash_words(texts: pa.Array) -> HashedWords:
    """Tokenize texts into lower-cased alphanumeric words and return each word's unsigned 64-bit hash and byte size."""
    data, offsets = flatten_to_bytes(pc.utf8_lower(texts))
    in_word = np.append(_IS_WORD_BYTE.take(data), False)
    for lead_byte, size in _SYMBOL_BLOCKS.items():
        in_word[np.add.outer(np.flatnonzero(data == lead_byte), np.arange(size))] = (
            False
        )

    prev_in_word = np.roll(in_word, 1)
    continues_word = in_word & prev_in_word
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word)
    sizes = np.flatnonzero(prev_in_word & ~continues_word) - starts
    return HashedWords(
        hash_spans(data, starts, sizes), sizes, np.searchsorted(starts, offsets)
    )


def word_lists(texts: pa.Array) -> pa.ListArray:
    """Return the hashes from :func:`hash_words` as one list of signed longs per text."""
    words = hash_words(texts)
    return pa.ListArray.from_arrays(
        words.offsets.astype(np.int32), words.hashes.view(np.int64)
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash the full contents of each byte span. Spans must be non-empty."""
    chunk_counts = (sizes + WORD_BYTES - 1) // WORD_BYTES
    chunk_offsets = concat_ranges(np.zeros_like(starts), chunk_counts) * WORD_BYTES
    chunks = sliding_uint64_words(data)[np.repeat(starts, chunk_counts) + chunk_offsets]
    chunks &= _LOW_BYTE_MASKS[
        np.minimum(np.repeat(sizes, chunk_counts) - chunk_offsets, WORD_BYTES)
    ]
    return np.add.reduceat(
        mix64(mix64(chunks) + chunk_offsets.view(np.uint64)),
        lengths_to_offsets(chunk_counts)[:-1],
    )
