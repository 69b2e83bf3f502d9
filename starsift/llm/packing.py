"""Pack documents into training sequences, splitting only those that exceed the sequence length.

Texts are tokenised once. The bin-packing plan (:mod:`starsift.llm.bin_plan`) is computed from the length
histogram of the whole corpus, so it packs as efficiently as a single-machine run. Each piece is assigned
a position in the plan by its rank among pieces of the same length.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    xxhash64,
)

from starsift.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    split_batches,
)
from starsift.llm.bin_plan import Placement, plan_bins
from starsift.llm.documents import (
    DOC_KEY_COLUMNS,
    select_with_doc_key,
    materialize_with_small_batches,
)
from starsift.llm.numbering import with_row_numbers, with_slices
from starsift.llm.tokenizing import Encoder, CachingWordEncoder, read_vocabulary

_TOKEN_ID_DTYPE = np.dtype("<u4")
_BATCH_BYTES = 2 << 20
_PIECES_PER_SLICE = 256
_MAX_SLICES = 1 << 16
_PIECE_SCHEMA = "doc_id long, doc_rank long, doc_hash long, piece int, start long, length long, ids binary"


def token_pieces(
    documents: DataFrame,
    capacity: int = 1024,
    end_id: int = 2,
    vocabulary_path: str | None = None,
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and split the result if it exceeds ``capacity`` tokens.

    Columns: ``doc_id``, the document key, ``piece`` (zero-based), ``start`` (token offset), ``length`` and
    ``ids`` (unsigned 32-bit, little-endian). All pieces but the first are full. A null or empty text yields
    one piece containing only ``end_id``. See :mod:`starsift.llm.documents` for other edge cases.
    """
    vocabulary = read_vocabulary(vocabulary_path)
    encoder_type = (
        CachingWordEncoder if CachingWordEncoder.suits(vocabulary) else Encoder
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            encoder = encoder or encoder_type(vocabulary)
            yield _split_into_pieces(
                batch.drop_columns("text"),
                encoder.encode(batch["text"]),
                capacity,
                end_id,
            )
            pa.default_memory_pool().release_unused()

    return (
        select_with_doc_key(documents)
        .withColumn("text", make_valid_utf8("text"))
        .mapInArrow(tokenize, _PIECE_SCHEMA)
    )


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add a ``sequence_id`` and a gapless ``offset`` to the output of :func:`token_pieces`.

    All other columns are carried through the shuffle, so drop ``ids`` first if only the layout is needed.
    Duplicate rows get distinct positions, and empty input produces no sequences.
    """
    pieces = materialize_with_small_batches(pieces, "token-pieces")
    histogram = dict(pieces.groupBy("length").count().collect())
    placements = np.array(plan_bins(histogram, capacity), np.int64).reshape(
        -1, len(Placement._fields)
    )
    # The plan is small enough to broadcast: a few rows for each of at most ``capacity`` lengths.
    plan = broadcast(
        pieces.sparkSession.createDataFrame(
            pa.table(dict(zip(Placement._fields, placements.T)))
        )
    )

    order_by = [f"row.{name}" for name in (*DOC_KEY_COLUMNS, "piece")]
    num_slices = min(
        _MAX_SLICES, max(histogram.values(), default=0) // _PIECES_PER_SLICE + 1
    )
    nested = pieces.select(struct("*").alias("row"), "length")
    sliced = with_slices(nested, xxhash64(*order_by), num_slices)
    joined = with_row_numbers(sliced, "rank", "length", "slice", order_by).join(
        plan, "length"
    )
    return joined.filter("first_rank <= rank AND rank < end_rank").select(
        *(
            col("row")[name].alias(name)
            for name in pieces.drop("sequence_id", "offset").columns
        ),
        expr("first_bin + (rank - first_rank) DIV per_bin AS sequence_id"),
        expr("first_offset + (rank - first_rank) % per_bin * length AS offset"),
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into sequences: ``sequence_id``, ``ids``, and per-piece ``offsets`` and ``doc_ids``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    grouped = packed.groupBy("sequence_id").agg(sorted_pieces.alias("parts"))
    return grouped.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.offset").alias("offsets"),
        col("parts.doc_id").alias("doc_ids"),
    )


def _split_into_pieces(
    doc_keys: pa.RecordBatch, tokens: pa.ListArray, capacity: int, end_id: int
) -> pa.RecordBatch:
    counts = tokens.value_lengths().to_numpy().astype(np.int64)
    ids = np.insert(
        tokens.flatten().to_numpy().astype(_TOKEN_ID_DTYPE), np.cumsum(counts), end_id
    )
    num_pieces = counts // capacity + 1
    doc_idx = np.repeat(np.arange(len(counts)), num_pieces)
    piece = concat_ranges(np.zeros_like(num_pieces), num_pieces)
    end = counts[doc_idx] % capacity + 1 + piece * capacity
    length = np.minimum(end, capacity)
    binary_ids = to_binary_array(
        ids.view(np.uint8), lengths_to_offsets(length) * _TOKEN_ID_DTYPE.itemsize
    )
    columns = [
        *doc_keys.take(doc_idx).columns,
        piece.astype(np.int32),
        end - length,
        length,
        binary_ids,
    ]
    return pa.record_batch(
        columns, names=[*doc_keys.column_names, "piece", "start", "length", "ids"]
    )
