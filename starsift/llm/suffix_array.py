"""Blockwise suffix sorting with a difference cover (Kärkkäinen, "Fast BWT in small space", 2007).

For any two positions, some shift below 32 moves both into the cover. Once the suffixes starting in the
cover are ranked, two suffixes with the same first 32 bytes can be compared with one rank lookup each,
however long their common prefix. Only the text, 7 ranks per 32 bytes and one bucket are held in memory.
"""

from collections.abc import Iterator

import numpy as np

from starsift.llm.arrays import WORD_BYTES, changes, sliding_uint64_words

PERIOD = 32

# Every residue modulo 32 is the difference of two of these values.
DIFFERENCE_COVER = np.array([0, 1, 2, 3, 7, 11, 19])

_SLOT = np.searchsorted(DIFFERENCE_COVER, np.arange(PERIOD))
_IS_IN_COVER = np.isin(
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, DIFFERENCE_COVER
)
_SHIFT = np.argmax(_IS_IN_COVER[:, None, :] & _IS_IN_COVER[None, :, :], axis=2)


class SuffixSorter:
    """Suffix sorter for one shard smaller than 2 GB. A suffix that is a prefix of another sorts first."""

    def __init__(self, text: np.ndarray):
        self._size = len(text)
        self._words = sliding_uint64_words(text, PERIOD)
        self._ranks = np.zeros(
            (self._size // PERIOD + 1) * len(DIFFERENCE_COVER), np.int32
        )
        self._rank_cover_sample()

    def sorted_buckets(
        self, starts: np.ndarray, bucket_size: int = 1 << 16
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of ``starts`` in consecutive buckets. Suffixes with the same first 8 bytes share a bucket."""
        splitters = np.unique(
            np.sort(self._word(starts[::16]))[:: max(1, bucket_size // 16)][1:]
        )
        bucket_ids = np.searchsorted(splitters, self._word(starts)).astype(
            np.min_scalar_type(len(splitters))
        )
        for bucket in range(len(splitters) + 1):
            order, is_group_start = self._sort_by_period(starts[bucket_ids == bucket])
            self._settle_by_ranks(order, is_group_start)
            if len(order):
                yield order

    def prefix_groups(self, order: np.ndarray, length: int) -> np.ndarray:
        """Return the start index of each group of sorted suffixes sharing a ``length``-byte prefix.

        Every suffix must be at least ``length`` bytes long.
        """
        match_indices = np.arange(1, len(order))
        for depth in [*range(length - WORD_BYTES, 0, -WORD_BYTES), 0]:
            match_indices = match_indices[
                self._words[order[match_indices] + depth]
                == self._words[order[match_indices - 1] + depth]
            ]
        return np.delete(np.arange(len(order)), match_indices)

    def _word(self, positions: np.ndarray) -> np.ndarray:
        return self._words[positions].byteswap()

    def _rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the ranks at cover positions. Past the end they are negative and decreasing, so shorter suffixes sort first."""
        ranks = self._ranks.take(_sample_index(positions), mode="clip")
        return np.where(positions < self._size, ranks, self._size - 1 - positions)

    def _rank_cover_sample(self) -> None:
        """Rank the sampled suffixes by prefix doubling. Shifting by a multiple of the period stays in the cover."""
        sample = np.add.outer(
            np.arange(0, self._size, PERIOD), DIFFERENCE_COVER
        ).ravel()
        order, is_group_start = self._sort_by_period(sample[sample < self._size])
        tied_indices = np.arange(len(order))
        depth = PERIOD
        while len(tied_indices):
            self._ranks[_sample_index(order[tied_indices])] = np.maximum.accumulate(
                np.where(is_group_start[tied_indices], tied_indices, 0)
            )
            tied_indices = _find_unresolved_ties(is_group_start, tied_indices)
            _split_ties(
                order,
                is_group_start,
                tied_indices,
                self._rank(order[tied_indices] + depth),
            )
            depth *= 2

    def _sort_by_period(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffixes sorted by their first 32 bytes, and a mask marking the start of each tie group."""
        prefixes = self._word(starts)
        prefix_order = np.argsort(prefixes)
        order = starts[prefix_order]
        is_group_start = changes(prefixes[prefix_order])
        tied_indices = np.arange(len(starts))
        for depth in range(WORD_BYTES, PERIOD, 4):
            tied_indices = _find_unresolved_ties(is_group_start, tied_indices)
            _split_ties(
                order,
                is_group_start,
                tied_indices,
                (self._word(order[tied_indices] + depth) >> 32).view(np.int64),
            )
        return order, is_group_start

    def _settle_by_ranks(self, order: np.ndarray, is_group_start: np.ndarray) -> None:
        """Quicksort all tie groups at once, comparing each suffix with its group's pivot using two sample ranks."""
        rng = np.random.default_rng(0)
        tied_indices = np.arange(len(order))
        while len(tied_indices := _find_unresolved_ties(is_group_start, tied_indices)):
            suffixes = order[tied_indices]
            group_starts = np.flatnonzero(is_group_start[tied_indices])
            sizes = np.diff(group_starts, append=len(tied_indices))
            pivots = np.repeat(suffixes[group_starts + rng.integers(sizes)], sizes)
            shift = _SHIFT[suffixes & (PERIOD - 1), pivots & (PERIOD - 1)]
            _split_ties(
                order,
                is_group_start,
                tied_indices,
                np.sign(self._rank(suffixes + shift) - self._rank(pivots + shift)),
            )


def _sample_index(positions: np.ndarray) -> np.ndarray:
    return positions // PERIOD * len(DIFFERENCE_COVER) + _SLOT[positions & (PERIOD - 1)]


def _find_unresolved_ties(
    is_group_start: np.ndarray, indices: np.ndarray
) -> np.ndarray:
    """Return the ``indices`` in groups with more than one member. ``indices`` must cover whole groups."""
    is_first = is_group_start[indices]
    return indices[~(is_first & np.roll(is_first, -1))]


def _split_ties(
    order: np.ndarray, is_group_start: np.ndarray, indices: np.ndarray, keys: np.ndarray
) -> None:
    """Sort each group at ``indices`` by ``keys`` in place and split it where they differ. The key range must be under 2**32."""
    keys = (np.cumsum(is_group_start[indices]) << 32) + keys
    key_order = np.argsort(keys, kind="stable")
    order[indices] = order[indices[key_order]]
    is_group_start[indices] = changes(keys[key_order])
