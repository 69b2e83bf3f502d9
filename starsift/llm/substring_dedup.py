"""Exact substring deduplication using a suffix array built per shard and per bucket.

One row per suffix would be tens of times larger than the corpus. Instead, suffixes are sharded by the anchor
of their first window (:mod:`starsift.llm.anchors`), with one row holding a whole run and the bytes it spans:

1. Count the anchors. A suffix whose anchor occurs only once has a unique window, so it is not shuffled.
2. Shuffle the remaining runs by anchor. To avoid skew from copies or common lines, identical runs are
   combined first, and the distinct windows of a hot anchor are partitioned individually.
3. Sort each shard using a difference cover (:mod:`starsift.llm.suffix_array`). Among adjacent suffixes that
   match on a full window, all but the earliest are duplicates.
4. Join the duplicate spans back to their documents and remove them.

Hashes are used only for partitioning. Every match is confirmed by comparing bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    desc,
    struct,
    when,
    xxhash64,
)

from starsift.llm.anchors import Runs, find_anchor_runs
from starsift.llm.arrays import (
    WORD_BYTES,
    to_binary_array,
    changes,
    flatten_to_bytes,
    lengths_to_offsets,
    slice_by_size,
    concat_ranges,
    split_batches,
    rebatch_by_key,
)
from starsift.llm.documents import DOC_KEY_COLUMNS, select_with_doc_key
from starsift.llm.suffix_array import SuffixSorter
from starsift.workspace import store

_BATCH_BYTES = 1 << 20
_SHARD_BYTES = 1 << 20
_CROWD_BOUNDS = (2_000, 50_000)
_MAX_HOT_ANCHORS = 1_000_000

_ANCHOR_SCHEMA = "doc_rank long, doc_hash long, anchor long, runs long"
_SPAN_COLUMNS = [*DOC_KEY_COLUMNS, "start", "end"]
_SPAN_SCHEMA = "doc_rank long, doc_hash long, start long, end long"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"

Batches = Iterator[pa.RecordBatch]


def remove_duplicate_substrings(documents: DataFrame, length: int = 100) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``length``-byte substring that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then by start offset. Substrings may overlap, are matched against
    the original input and never span documents. The result has one row per input row: ``doc_id``,
    ``n_bytes``, the maximal ``removed`` byte spans and the ``kept`` bytes, which may split a character.

    Null, empty and short texts have nothing removed. Duplicate rows count as one document, so neither is earlier
    and both get the same result. Null ids sort last. See :mod:`starsift.llm.documents` for other edge cases.
    """
    if length < WORD_BYTES:
        raise ValueError(f"A repeat must have at least {WORD_BYTES} bytes")
    texts = select_with_doc_key(documents).withColumn(
        "text", col("text").cast("binary")
    )
    shared_anchors = store(_find_shared_anchors(texts, length), "shared-anchors")
    runs = _build_candidate_runs(texts, shared_anchors, length)

    shards = runs.repartition("shard").sortWithinPartitions("shard")
    duplicates = shards.mapInArrow(
        partial(_find_duplicates_in_shards, length=length), _SPAN_SCHEMA
    )
    duplicates_by_doc = duplicates.repartition(*DOC_KEY_COLUMNS).groupBy(
        *DOC_KEY_COLUMNS
    )
    spans = duplicates_by_doc.agg(collect_set(struct("start", "end")).alias("repeats"))
    return texts.join(spans.hint("merge"), DOC_KEY_COLUMNS, "left").mapInArrow(
        _remove_duplicate_spans, _RESULT_SCHEMA
    )


def _find_shared_anchors(texts: DataFrame, length: int) -> DataFrame:
    """Return each document's anchors that occur more than once in the corpus. Only some rows hold the ``runs`` count."""
    # Sort for determinism: a retried task must build the same batches to partition its rows the same way.
    anchors = texts.sortWithinPartitions(*DOC_KEY_COLUMNS).mapInArrow(
        partial(_count_anchors, length=length), _ANCHOR_SCHEMA
    )
    # Rows with a zero count are already known to be shared, so they can be salted by document hash.
    anchor_window = Window.partitionBy(
        "anchor", when(col("runs") == 0, col("doc_hash"))
    )
    return anchors.withColumn("runs", F.sum("runs").over(anchor_window)).filter(
        "runs != 1"
    )


def _count_anchors(batches: Batches, length: int) -> Batches:
    """Yield one row per run. An anchor's first row in a batch holds its batch count, and its other rows hold 0."""
    for batch in split_batches(batches, "text", 8 * _BATCH_BYTES):
        runs = find_anchor_runs(*flatten_to_bytes(batch["text"]), length)
        _, first_indices, anchor_indices = np.unique(
            runs.anchor, return_index=True, return_inverse=True
        )
        counts = np.zeros(len(anchor_indices), np.int64)
        counts[first_indices] = np.bincount(anchor_indices, 1 + runs.repeats_anchor)
        yield pa.record_batch(
            {**_take_doc_keys(batch, runs.text), "anchor": runs.anchor, "runs": counts}
        )


def _find_hot_anchors(shared_anchors: DataFrame) -> np.ndarray:
    """Return anchors with more runs than an average partition or the shard limit. They affect only partitioning."""
    rows_per_partition = shared_anchors.count() // int(
        shared_anchors.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hot_anchors = (
        shared_anchors.filter(
            col("runs") > int(np.clip(rows_per_partition, *_CROWD_BOUNDS))
        )
        .select("anchor", "runs")
        .distinct()
    )
    return (
        hot_anchors.orderBy(desc("runs"), "anchor")
        .limit(_MAX_HOT_ANCHORS)
        .toArrow()["anchor"]
        .to_numpy()
    )


def _build_candidate_runs(
    texts: DataFrame, shared_anchors: DataFrame, length: int
) -> DataFrame:
    """Return the runs of shared anchors with their ``shard`` key. Null ``bytes`` marks a duplicate of an earlier run."""
    anchors = (
        shared_anchors.repartition(*DOC_KEY_COLUMNS)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(collect_set("anchor").alias("anchors"))
    )
    extract_runs = partial(
        _extract_runs, length=length, crowded=_find_hot_anchors(shared_anchors)
    )
    candidates = texts.join(anchors.hint("merge"), DOC_KEY_COLUMNS, "left")
    runs = candidates.mapInArrow(
        extract_runs, f"{_SPAN_SCHEMA}, anchor long, bytes binary"
    )
    shard = when(col("bytes").isNull(), col("doc_hash")).otherwise(
        coalesce("anchor", xxhash64("bytes"))
    )
    return runs.select(shard.alias("shard"), *_SPAN_COLUMNS, "bytes")


def _iter_shared_runs(
    batches: Batches, length: int
) -> Iterator[tuple[pa.RecordBatch, Runs]]:
    """Yield text batches with their shared-anchor runs, in chunks of bounded size regardless of text length."""
    candidates = (batch.filter(batch["anchors"].is_valid()) for batch in batches)
    for batch in split_batches(candidates, "text", 4 * _BATCH_BYTES):
        runs = find_anchor_runs(*flatten_to_bytes(batch["text"]), length)
        runs = runs.take(np.isin(runs.anchor, batch["anchors"].flatten().to_numpy()))
        for chunk in slice_by_size(runs.windows + length - 1, 2 * _BATCH_BYTES):
            yield batch, runs.take(chunk)


def _extract_runs(batches: Batches, length: int, crowded: np.ndarray) -> Batches:
    for batch, runs in _iter_shared_runs(batches, length):
        data, offsets = flatten_to_bytes(batch["text"])
        sizes = runs.windows + length - 1
        spans = _build_span_batch(
            batch, runs.text, runs.start - offsets[runs.text], sizes
        )
        run_batch = _build_run_batch(
            spans, runs.anchor, _extract_substrings(data, runs.start, sizes)
        )

        is_first, is_duplicate = _mask_first_and_duplicate_runs(run_batch)
        needs_split = is_first & np.isin(runs.anchor, crowded)
        yield run_batch.filter(is_first & ~needs_split)
        yield _build_run_batch(spans.filter(is_duplicate))
        yield from _split_runs_into_windows(
            _Shard(run_batch.filter(needs_split), length)
        )


def _split_runs_into_windows(shard: "_Shard") -> Batches:
    """Yield the shard's duplicate spans, then one row with a null anchor for each remaining window."""
    is_duplicate = shard.repeated_windows()
    yield _build_run_batch(shard.spans_of(is_duplicate))
    distinct_starts = shard.starts[~is_duplicate[shard.starts]]
    for starts in np.array_split(
        distinct_starts, len(distinct_starts) * shard.length // _BATCH_BYTES + 1
    ):
        sizes = np.full(len(starts), shard.length)
        yield _build_run_batch(
            shard.locate(starts, sizes),
            content=_extract_substrings(shard.data, starts, sizes),
        )


def _build_run_batch(
    spans: pa.RecordBatch,
    anchors: np.ndarray | None = None,
    content: pa.Array | None = None,
) -> pa.RecordBatch:
    anchors = pa.nulls(len(spans), pa.int64()) if anchors is None else pa.array(anchors)
    content = pa.nulls(len(spans), pa.binary()) if content is None else content
    return spans.append_column("anchor", anchors).append_column("bytes", content)


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    return to_binary_array(
        data[concat_ranges(starts, sizes)], lengths_to_offsets(sizes)
    )


def _mask_first_and_duplicate_runs(
    runs: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for the first and later occurrences of each run's bytes. Copies from duplicate rows are in neither."""
    content_ids = pc.dictionary_encode(runs["bytes"]).indices.to_numpy()
    positions = _compute_corpus_positions(runs)
    order = np.lexsort((positions, content_ids))
    first_indices = order[changes(content_ids[order])][content_ids]
    return first_indices == np.arange(len(runs)), positions > positions[first_indices]


def _compute_corpus_positions(runs: pa.RecordBatch) -> np.ndarray:
    """Return a corpus-order sort key for each run's first byte, leaving room to add offsets within the run."""
    doc_ranks, doc_hashes = (runs[name].to_numpy() for name in DOC_KEY_COLUMNS)
    order = np.lexsort((doc_hashes, doc_ranks))
    doc_indices = np.empty(len(runs), np.int64)
    doc_indices[order] = np.cumsum(changes(doc_ranks[order], doc_hashes[order]))
    return (doc_indices << 32) + runs["start"].to_numpy()


def _find_duplicates_in_shards(batches: Batches, length: int) -> Batches:
    for batch in rebatch_by_key(batches, ["shard"], _SHARD_BYTES):
        runs = batch.filter(batch["bytes"].is_valid())
        is_first, is_duplicate = _mask_first_and_duplicate_runs(runs)
        yield batch.filter(batch["bytes"].is_null()).select(_SPAN_COLUMNS)
        yield runs.filter(is_duplicate).select(_SPAN_COLUMNS)
        shard = _Shard(runs.filter(is_first), length)
        yield shard.spans_of(shard.repeated_windows())


class _Shard:
    """Runs concatenated into one byte buffer, with the offset of each window in ``starts``."""

    def __init__(self, runs: pa.RecordBatch, length: int):
        self.data, self._offsets = flatten_to_bytes(runs["bytes"])
        self.starts = concat_ranges(
            self._offsets[:-1], np.diff(self._offsets) - length + 1
        )
        self.length, self._runs = length, runs
        self._run_at = np.repeat(
            np.arange(len(runs), dtype=np.int32), np.diff(self._offsets)
        )

    def repeated_windows(self) -> np.ndarray:
        """Use the suffix array to build a per-byte mask of the starts of windows that duplicate an earlier one."""
        corpus_offsets = _compute_corpus_positions(self._runs) - self._offsets[:-1]
        sorter = SuffixSorter(self.data)
        is_duplicate = np.zeros(len(self.data), bool)
        for order in sorter.sorted_buckets(self.starts):
            group_starts = sorter.prefix_groups(order, self.length)
            positions = order + corpus_offsets[self._run_at[order]]
            first_positions = np.repeat(
                np.minimum.reduceat(positions, group_starts),
                np.diff(group_starts, append=len(order)),
            )
            is_duplicate[order[positions > first_positions]] = True
        return is_duplicate

    def spans_of(self, window_mask: np.ndarray) -> pa.RecordBatch:
        """Merge consecutive windows in ``window_mask`` into document spans."""
        start, end = (
            np.flatnonzero(np.diff(window_mask, prepend=False)).reshape(-1, 2).T
        )
        return self.locate(start, end - start + self.length - 1)

    def locate(self, starts: np.ndarray, sizes: np.ndarray) -> pa.RecordBatch:
        """Map byte ranges in the shard to spans in their source documents."""
        run_indices = self._run_at[starts]
        return _build_span_batch(
            self._runs,
            run_indices,
            self._runs["start"].to_numpy()[run_indices]
            + starts
            - self._offsets[run_indices],
            sizes,
        )


def _remove_duplicate_spans(batches: Batches) -> Batches:
    for batch in split_batches(batches, "text", 4 * _BATCH_BYTES):
        data, offsets = flatten_to_bytes(batch["text"])
        text_indices, start, end = _merge_spans(batch["repeats"], offsets)
        segment_lengths = np.diff(
            np.column_stack([start, end]).ravel(), prepend=0, append=len(data)
        )
        kept_bytes = data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]

        span_offsets = np.searchsorted(text_indices, np.arange(len(offsets)))
        spans = pa.StructArray.from_arrays(
            [start - offsets[text_indices], end - offsets[text_indices]],
            ["start", "end"],
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": pa.ListArray.from_arrays(
                    span_offsets.astype(np.int32), spans
                ),
                "kept": to_binary_array(
                    kept_bytes, offsets - lengths_to_offsets(end - start)[span_offsets]
                ),
            }
        )


def _merge_spans(
    spans: pa.ListArray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans. Return each one's text index, and its start and end in the concatenated texts."""
    text_indices = np.repeat(
        np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy()
    )
    start, end = (
        np.sort(bound.to_numpy() + offsets[text_indices])
        for bound in spans.flatten().flatten()
    )
    is_group_start = changes(text_indices) | (start > np.roll(end, 1))
    return (
        text_indices[is_group_start],
        start[is_group_start],
        end[np.roll(is_group_start, -1)],
    )


def _take_doc_keys(
    batch: pa.RecordBatch, row_indices: np.ndarray
) -> dict[str, pa.Array]:
    return {name: batch[name].take(row_indices) for name in DOC_KEY_COLUMNS}


def _build_span_batch(
    batch: pa.RecordBatch,
    row_indices: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
) -> pa.RecordBatch:
    return pa.record_batch(
        {**_take_doc_keys(batch, row_indices), "start": starts, "end": starts + sizes}
    )
