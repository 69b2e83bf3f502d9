"""Read WARC archives in parallel splits, verifying the chain of record boundaries.

A task that starts mid-file cannot distinguish a record from an archive embedded in a payload, so it
only emits candidates: a pointer from each well-formed record in its split to its successor. The actual
records are those on the chain that starts at byte 0. Pointer jumping resolves that chain, first within each
split and then across splits in a logarithmic number of joins. Only offsets are shuffled, never payloads.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, explode, lit, sequence

from starsift.llm.warc_format import ArchiveSplit, WarcRecord, locate
from starsift.llm.warc_writer import MANIFEST_FILENAME, MANIFEST_SCHEMA
from starsift.sources import filesystem
from starsift.workspace import store

_BATCH_BYTES = 4 << 20
_TASK_BYTES = 128 << 20
_RECORD_SCHEMA = "path string, offset long, fields map<string, string>, payload binary"
_RECORD_ARROW_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``path`` and ``length`` of the archives in a folder's manifest, or of all WARC files if it has none."""
    if filesystem.count_entries(spark, folder, MANIFEST_FILENAME):
        if not filesystem.count_entries(
            spark, f"{folder}/{MANIFEST_FILENAME}", "part-*"
        ):
            raise FileNotFoundError(f"The archives in {folder} were never completed")
        manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(
            f"{folder}/{MANIFEST_FILENAME}"
        )
        return manifest.select(
            concat(lit(f"{folder}/"), "name").alias("path"), "length"
        )
    warc_files = spark.read.load(
        folder,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    return warc_files.select("path", "length")


def read_archives(files: DataFrame, split_bytes: int = 8 << 20) -> DataFrame:
    """Read ``files`` (see :func:`list_archives`) as one row per record: ``path``, ``offset``, ``fields``, ``payload``.

    Field names are lower-cased. The payload is the block without any HTTP header, so it is empty for revisits.
    Empty files yield no records. A corrupt or truncated file fails the read, reporting its path and the offset.
    """
    max_file_bytes, total_bytes = (
        files.agg(F.max("length"), F.sum("length")).fillna(0).first()
    )
    num_partitions = max(
        files.sparkSession.sparkContext.defaultParallelism, total_bytes // _TASK_BYTES
    )
    split_offsets = sequence(lit(0), col("length") - 1, lit(split_bytes))
    splits = files.filter("length > 0").select(
        "path", explode(split_offsets).alias("offset")
    )

    find_pointers = partial(_find_candidate_pointers, split_bytes=split_bytes)
    pointers = splits.repartition(num_partitions).mapInArrow(
        find_pointers, "path string, offset long, successor long"
    )
    split_starts = _resolve_split_starts(
        splits.filter("offset = 0"),
        store(pointers, "warc-pointers"),
        -(-max_file_bytes // split_bytes),
    )
    return split_starts.repartition(num_partitions).mapInArrow(
        partial(_read_records, split_bytes=split_bytes), _RECORD_SCHEMA
    )


def _resolve_split_starts(
    file_starts: DataFrame, pointers: DataFrame, max_chain_length: int
) -> DataFrame:
    """Find each split's first actual record by pointer jumping, doubling the jump distance on each iteration."""
    targets = (
        pointers.select("path", col("successor").alias("offset"))
        .union(file_starts)
        .distinct()
    )
    pointers = pointers.join(targets, ["path", "offset"], "left_semi")
    reachable, hops = file_starts, 1
    while hops < max_chain_length:
        if hops > 1:
            first_hop = pointers.toDF("path", "offset", "middle")
            second_hop = pointers.toDF("path", "middle", "successor")
            two_hop_pointers = first_hop.join(second_hop, ["path", "middle"])
            pointers = store(two_hop_pointers.drop("middle"), "warc-pointers")
        successors = reachable.join(pointers, ["path", "offset"]).select(
            "path", "successor"
        )
        reachable = store(reachable.union(successors), "warc-entries")
        hops = 2 * hops
    return reachable


def _open_splits(
    batches: Iterator[pa.RecordBatch], split_bytes: int
) -> Iterator[tuple[str, ArchiveSplit, int, int]]:
    """Yield ``(path, split, offset, end)`` for each input row, with the split opened from ``offset`` to its end."""
    for path, offset in (
        row.values() for batch in batches for row in batch.to_pylist()
    ):
        arrow_fs, file_path = locate(path)
        with arrow_fs.open_input_file(file_path) as file:
            end = min(file.size(), (offset // split_bytes + 1) * split_bytes)
            if offset < end:
                yield path, ArchiveSplit(file, offset, end), offset, end


def _find_candidate_pointers(
    batches: Iterator[pa.RecordBatch], split_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Map each candidate offset to its first successor past the split, dropping those whose chain breaks earlier."""
    for path, split, _, end in _open_splits(batches, split_bytes):
        pointers = [
            (offset, successor)
            for offset in split.magic_offsets()
            if (successor := split.successor(offset))
        ]
        offsets, successors = np.array(pointers, np.int64).reshape(-1, 2).T
        while (is_candidate := np.isin(successors, offsets)).any():
            successors[is_candidate] = successors[
                np.searchsorted(offsets, successors[is_candidate])
            ]
        batch = pa.record_batch(
            {
                "path": pa.repeat(path, len(pointers)),
                "offset": offsets,
                "successor": successors,
            }
        )
        yield batch.filter(successors >= end)


def _read_records(
    batches: Iterator[pa.RecordBatch], split_bytes: int
) -> Iterator[pa.RecordBatch]:
    for path, split, offset, end in _open_splits(batches, split_bytes):
        while offset < end:
            rows, batch_bytes = [], 0
            while offset < end and batch_bytes < _BATCH_BYTES:
                try:
                    record, successor = split.record(offset)
                except ValueError as error:
                    raise ValueError(f"{path} is damaged: {error}") from None
                rows.append(
                    {
                        "path": path,
                        "offset": offset,
                        "fields": record.fields,
                        "payload": _extract_payload(record),
                    }
                )
                offset = successor
                batch_bytes = batch_bytes + len(record.block)
            yield pa.RecordBatch.from_pylist(rows, _RECORD_ARROW_SCHEMA)


def _extract_payload(record: WarcRecord) -> bytes:
    is_http = (
        record.fields.get("content-type", "").lower().startswith("application/http")
    )
    return record.block.partition(b"\r\n\r\n")[2] if is_http else record.block
