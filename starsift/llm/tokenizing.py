"""Encode full texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from starsift.llm.arrays import to_binary_array, flatten_to_bytes, lengths_to_offsets

_MOST_REMEMBERED_BYTES = 48 << 20
_WORDS_PER_BATCH = 1 << 14
_WORDS_PER_STRING = 64

_WHITESPACE_BYTES = [
    chr(code).encode() for code in range(0x3001) if chr(code).isspace()
]
_IS_SPACE = np.isin(
    np.arange(256), [space[0] for space in _WHITESPACE_BYTES if len(space) == 1]
)
_IS_LETTER = np.array([code < 128 and chr(code).isalpha() for code in range(256)])
_IS_MULTIBYTE_SPACE_SUFFIX = np.isin(
    np.arange(1 << 16),
    [int.from_bytes(space[-2:]) for space in _WHITESPACE_BYTES if len(space) > 1],
)


def read_vocabulary(path: str | None = None) -> str:
    """Read a vocabulary file, defaulting to ``$TOKENIZER_DIR/byte_bpe_50k.json``."""
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
        encoding="utf-8",
    ) as file:
        return file.read()


class Encoder:
    """Batch encoder matching ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding."""

    def __init__(self, vocabulary: str):
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        encodings = self._tokenizer.encode_batch_fast(
            texts.cast(pa.string()).to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))


class CachingWordEncoder(Encoder):
    """Encoder that produces the same token ids several times faster using a size-limited per-word cache."""

    @staticmethod
    def suits(vocabulary: str) -> bool:
        """Return whether the vocabulary is plain byte-level BPE, whose tokens are lossless and never span two words."""
        config = json.loads(vocabulary)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        model = config["model"]
        added_tokens = config["added_tokens"]
        return (
            (config.get("normalizer"), pre_tokenizer.get("type"), model.get("type"))
            == (None, "ByteLevel", "BPE")
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and not any(
                map(
                    model.get,
                    ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
                )
            )
            and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
            and not any(
                token["lstrip"]
                or token["rstrip"]
                or re.search(r"[\s.,]", token["content"])
                for token in added_tokens
            )
        )

    def __init__(self, vocabulary: str):
        super().__init__(vocabulary)
        token_sizes = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            token_sizes[token_id] = len(token.content.encode())
        self._token_bytes = np.bincount(
            list(token_sizes), list(token_sizes.values())
        ).astype(np.int64)
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        data, offsets = flatten_to_bytes(texts)
        is_boundary = _find_word_boundaries(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pc.dictionary_encode(to_binary_array(data, boundaries))
        cache_indices = self._remember(words.dictionary)
        ids = self._ids.take(cache_indices).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(boundaries, offsets)), ids.values
        )

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Cache any uncached ``words`` and return every word's cache index. ``words`` must be distinct."""
        if self._words.nbytes + self._ids.nbytes > _MOST_REMEMBERED_BYTES:
            self._forget()
        # Build the hash table on the input words, because one built on the cache would be several times the cache's size.
        matches = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1, np.int32)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))

        batches = (
            new_words.slice(start, _WORDS_PER_BATCH)
            for start in range(0, len(new_words), _WORDS_PER_BATCH)
        )
        self._ids = pa.concat_arrays([self._ids, *map(self._encode_words, batches)])
        self._words = pa.concat_arrays([self._words, new_words])
        return cache_indices

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.int32())
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode each word. To reduce per-call overhead, concatenate words wherever that preserves their boundary."""
        data, offsets = flatten_to_bytes(words)
        needs_split = ~_find_word_boundaries(data)[offsets]
        needs_split[::_WORDS_PER_STRING] = True
        ids = super().encode(to_binary_array(data, offsets[needs_split])).flatten()
        token_offsets = lengths_to_offsets(self._token_bytes[ids.to_numpy()])
        return pa.ListArray.from_arrays(
            np.searchsorted(token_offsets, offsets).astype(np.int32), ids
        )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of offsets no token can span: where whitespace begins, or a period or comma follows a letter."""
    is_boundary = np.zeros(len(data) + 1, bool)
    space_offsets = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    prev_byte, second_prev_byte = (
        data.take(space_offsets - lag, mode="clip") for lag in (1, 2)
    )
    is_boundary[space_offsets] = ~(
        _IS_SPACE[prev_byte]
        | _IS_MULTIBYTE_SPACE_SUFFIX[
            second_prev_byte.astype(np.uint16) << 8 | prev_byte
        ]
    )
    punctuation_offsets = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    is_boundary[punctuation_offsets] = _IS_LETTER[data[punctuation_offsets - 1]]
    return is_boundary
