"""Near-duplicate detection using SimHash and a Gray-order hierarchical index.

Two fingerprints within Hamming distance d match on at least one of d + 1 disjoint bit blocks, so each
distinct fingerprint is assigned to d + 1 buckets. Oversized buckets are split recursively on their
remaining bits without losing any matching pair. Within a bucket, the index (:mod:`starsift.llm.gray_index`)
finds the near-duplicate pairs, and each task emits only a spanning forest of those edges.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    struct,
)

from starsift.llm.arrays import changes, rebatch_by_key
from starsift.llm.components import connected_components, find_local_roots
from starsift.llm.documents import (
    DOC_KEY_COLUMNS,
    rank_to_doc_id,
    select_with_doc_key,
    materialize_with_small_batches,
    survivors,
)
from starsift.llm.gray_index import GrayIndex
from starsift.operators.joins import broadcast_if_small, broadcast_or_salted_join
from starsift.workspace import store

_SEED = 42
_FINGERPRINT_BITS = 64
_SHINGLES_PER_BATCH = 60_000
_INDEX_BYTES = 2 << 20
_BUCKET_COLUMNS = ["mask", "pattern"]


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id``, the document key and the SimHash ``fingerprint`` (a signed long) for each input row.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set in more
    than half of the shingles' XXH64 hashes, counting duplicates. A text shorter than ``shingle_words`` words
    is treated as a single shingle. Null, empty and blank texts have fingerprint 0.
    """
    texts = select_with_doc_key(documents).withColumn(
        "text", col("text").cast("binary")
    )
    schema = "doc_id long, doc_rank long, doc_hash long, fingerprint long"
    return texts.mapInArrow(partial(_add_fingerprints, width=shingle_words), schema)


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_size: int = 1_000_000,
) -> DataFrame:
    """Compute :func:`fingerprints` and assign each row a ``component_id`` using :func:`cluster_fingerprints`."""
    fingerprints_df = materialize_with_small_batches(
        fingerprints(documents, shingle_words), "fingerprints"
    )
    return cluster_fingerprints(fingerprints_df, max_distance, bucket_size)


def cluster_fingerprints(
    fingerprints_df: DataFrame, max_distance: int = 3, bucket_size: int = 1_000_000
) -> DataFrame:
    """Cluster materialized :func:`fingerprints` into connected components by Hamming distance.

    Adds ``component_id``, the smallest document id in the component, and ``leader``, that document's key.
    A document with a null id is the leader only if its component has no non-null id.
    ``bucket_size`` limits the number of fingerprints per index and does not affect the result.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS:
        raise ValueError(f"The distance must be from 0 to {_FINGERPRINT_BITS - 1} bits")
    buckets = _assign_bounded_buckets(
        fingerprints_df.select("fingerprint").distinct(), max_distance, bucket_size
    )
    partitioned = buckets.repartition(*_BUCKET_COLUMNS).sortWithinPartitions(
        *_BUCKET_COLUMNS
    )
    roots = connected_components(
        partitioned.mapInArrow(
            partial(_build_spanning_forest, max_distance=max_distance),
            "node long, root long",
        )
    )

    members = broadcast_or_salted_join(
        fingerprints_df,
        roots.withColumnRenamed("node", "fingerprint"),
        "fingerprint",
        "left",
    )
    members = store(
        members.withColumn("root", coalesce("root", "fingerprint")), "component-members"
    )
    components = members.groupBy("root").agg(
        F.min(struct(*DOC_KEY_COLUMNS)).alias("leader"), count("*").alias("size")
    )
    leaders = store(components.filter("size > 1").drop("size"), "component-leaders")
    return (
        broadcast_or_salted_join(members, leaders, "root", "left")
        .withColumn("leader", coalesce("leader", struct(*DOC_KEY_COLUMNS)))
        .select(
            *fingerprints_df.columns,
            rank_to_doc_id(col("leader.doc_rank")).alias("component_id"),
            "leader",
        )
    )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep exactly one row per component, its leader. ``options`` are passed to :func:`group_near_duplicates`."""
    groups = group_near_duplicates(documents, **options)
    return survivors(
        documents, groups.withColumn("kept", col("leader") == struct(*DOC_KEY_COLUMNS))
    )


def _add_fingerprints(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = b"".join(
            _compute_fingerprint(text.as_py(), width) for text in batch["text"]
        )
        yield batch.drop_columns("text").append_column(
            "fingerprint", pa.array(np.frombuffer(values, np.int64))
        )


def _compute_fingerprint(text: bytes, width: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, offset, None) for offset in range(min(width, len(words))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _assign_bounded_buckets(
    distinct_fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return ``fingerprint``, ``mask`` and ``pattern`` rows such that every near-duplicate pair shares a bucket."""
    bucket_size = max(bucket_size, 2**max_distance)
    bounded_buckets, pending, masks = (
        [],
        distinct_fingerprints.withColumn("mask", lit(0).cast("long")),
        [0],
    )
    while masks:
        refined_masks = map_from_arrays(
            lit(masks), lit([_refine_mask(mask, max_distance) for mask in masks])
        )
        buckets = pending.select(
            "fingerprint", explode(refined_masks[col("mask")]).alias("mask")
        )
        buckets = buckets.withColumn(
            "pattern", col("fingerprint").bitwiseAND(col("mask"))
        )
        oversized = store(
            buckets.groupBy(*_BUCKET_COLUMNS)
            .count()
            .filter(col("count") > bucket_size),
            "large-buckets",
        )
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        if masks:
            pending = store(
                buckets.join(
                    broadcast_if_small(oversized), _BUCKET_COLUMNS, "left_semi"
                ),
                "crowded-fingerprints",
            )
            buckets = buckets.join(
                broadcast_if_small(oversized), _BUCKET_COLUMNS, "left_anti"
            )
        bounded_buckets.append(buckets)
    return reduce(DataFrame.unionByName, bounded_buckets)


def _refine_mask(mask: int, max_distance: int) -> list[int]:
    """Return ``mask`` ORed with each of ``max_distance + 1`` disjoint blocks of its unset bits, as signed longs."""
    unset_bits = np.array(
        [1 << bit for bit in range(_FINGERPRINT_BITS) if not mask >> bit & 1], np.uint64
    ).view(np.int64)
    return [
        mask | int(np.bitwise_or.reduce(block))
        for block in np.array_split(unset_bits, max_distance + 1)
    ]


def _build_spanning_forest(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield an edge from each non-root fingerprint to the smallest one in its batch-local connected component."""
    for batch in rebatch_by_key(batches, _BUCKET_COLUMNS, _INDEX_BYTES):
        values = batch["fingerprint"].to_numpy()
        index = GrayIndex(
            values.view(np.uint64),
            np.cumsum(changes(*(batch[key].to_numpy() for key in _BUCKET_COLUMNS))),
        )
        nodes, node_indices = np.unique(values, return_inverse=True)
        edges = (
            (node_indices[left], node_indices[right])
            for left, right in index.close_pairs(max_distance)
        )
        roots = nodes[find_local_roots(len(nodes), edges)]
        yield pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)
