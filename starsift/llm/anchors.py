"""Content-defined chunking, used to group identical substrings from anywhere in a corpus under the same key.

A *window* is a fixed-length byte string. Its *anchor* (minimizer) is the smallest hash among its
substrings of about a third of that length, so identical windows have the same anchor. Consecutive windows
usually share an anchor and form a *run*.
"""

from typing import NamedTuple

import numpy as np

from starsift.llm.arrays import WORD_BYTES, changes, mix64, sliding_uint64_words

_WINDOWS_PER_BLOCK = 1 << 15
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class Runs(NamedTuple):
    """Runs of windows in concatenated texts. Only runs with ``repeats_anchor`` set can contain duplicate windows."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    repeats_anchor: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> "Runs":
        """Return the runs selected by a mask or slice."""
        return Runs(*(column[indexer] for column in self))


def find_anchor_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> Runs:
    """Return runs that cover every ``length``-byte window within each text exactly once."""
    start_limits = np.maximum(offsets[:-1], offsets[1:] - length + 1)
    boundaries = np.union1d(offsets, start_limits)
    block_runs = [(np.empty(0, np.int64),) * 3 + (np.empty(0, bool),)]
    for block_start in range(0, len(data) - length + 1, _WINDOWS_PER_BLOCK):
        block = data[block_start : block_start + _WINDOWS_PER_BLOCK + length - 1]
        boundary_slice = slice(
            *np.searchsorted(
                boundaries, [block_start, block_start + len(block) - length + 1]
            )
        )
        run_starts, *other_fields = _find_block_runs(
            block, boundaries[boundary_slice] - block_start, length
        )
        block_runs.append((block_start + run_starts, *other_fields))
    run_starts, *other_fields = map(np.concatenate, zip(*block_runs))
    text_indices = np.searchsorted(offsets, run_starts, "right") - 1
    return Runs(text_indices, run_starts, *other_fields).take(
        run_starts < start_limits[text_indices]
    )


def _find_block_runs(
    block: np.ndarray, boundaries: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    anchor_width = WORD_BYTES * max(1, length // (3 * WORD_BYTES))
    word_hashes = mix64(sliding_uint64_words(block).copy())
    hashes = word_hashes[: len(block) - anchor_width + 1].copy()
    for offset in range(WORD_BYTES, anchor_width, WORD_BYTES):
        hashes *= _HASH_MULTIPLIER
        hashes += word_hashes[offset : offset + len(hashes)]
    hashes = hashes.view(np.int64)

    anchors = _sliding_minimum(hashes, length - anchor_width + 1)
    is_run_start = changes(anchors)
    is_run_start[boundaries] = True
    run_starts = np.flatnonzero(is_run_start)
    anchor_recurs_in_next_window = (hashes[: len(anchors)] == anchors) & ~np.roll(
        is_run_start, -1
    )
    repeats_anchor = np.logical_or.reduceat(anchor_recurs_in_next_window, run_starts)
    return (
        run_starts,
        np.diff(run_starts, append=len(anchors)),
        anchors[run_starts],
        repeats_anchor,
    )


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values
