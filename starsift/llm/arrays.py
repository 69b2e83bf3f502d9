"""Moving between Arrow batches and flat NumPy arrays inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_BYTES = 8


def flatten_to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array without nulls, end to end, and the offsets of its values."""
    _, offsets, data = (wide := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(wide) + 1, 8 * wide.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of :func:`flat_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where values of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and length, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(*keys: np.ndarray) -> np.ndarray:
    """True at the first element, and wherever any key differs from the element before."""
    differs = np.zeros(len(keys[0]), bool)
    differs[:1] = True
    for key in keys:
        differs[1:] |= key[1:] != key[:-1]
    return differs


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values, ascending, in less memory than ``np.unique`` takes."""
    ordered = np.sort(values)
    return ordered[changes(ordered)]


def sliding_uint64_words(data: np.ndarray, padding: int = 0) -> np.ndarray:
    """The little-endian 64-bit word at every byte of ``data`` and at ``padding`` zero bytes after it."""
    padded = np.concatenate([data, np.zeros(padding + WORD_BYTES, np.uint8)])
    return np.ndarray((len(data) + padding,), "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers with the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def slice_by_size(lengths: np.ndarray, size: int) -> Iterator[slice]:
    """Consecutive slices of values whose lengths add up to about ``size``."""
    cuts = [
        *np.flatnonzero(changes(lengths_to_offsets(lengths)[:-1] // size)).tolist(),
        len(lengths),
    ]
    return map(slice, cuts, cuts[1:])


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``size`` bytes in ``column``; a longer value is never cut."""
    for batch in batches:
        for portion in slice_by_size(pc.binary_length(batch[column]).to_numpy(), size):
            yield batch[portion]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], keys: list[str], size: int
) -> Iterator[pa.RecordBatch]:
    """Rows that are sorted by integer ``keys``, in batches of about ``size`` bytes that never split a key."""
    waiting, waiting_bytes = [], 0
    for batch in filter(len, batches):
        step = max(1, len(batch) * size // (2 * batch.nbytes))
        for first in range(0, len(batch), step):
            rows = batch.slice(first, step)
            last_group = np.flatnonzero(
                changes(*(rows[key].to_numpy() for key in keys))
            )[-1]
            opens_group = last_group > 0 or (
                waiting and any(waiting[-1][key][-1] != rows[key][0] for key in keys)
            )
            if opens_group and waiting_bytes + rows.nbytes >= size:
                yield pa.concat_batches([*waiting, rows.slice(0, last_group)])
                waiting, waiting_bytes, rows = [], 0, rows.slice(last_group)
            waiting.append(rows)
            waiting_bytes += rows.nbytes
    if waiting:
        yield pa.concat_batches(waiting)
