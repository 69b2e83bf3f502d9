"""Store a corpus in shards and reshard it with minimal data movement.

Documents are hashed by text into *blocks*, which are the unit of transfer, so duplicates stay co-located.
A manifest lists each file's blocks and the shard that the file belongs to. Resharding solves a
minimum-cost flow over the shard sizes, fills each transfer with whole files and then with blocks from
a few more, and rewrites only those files, without a shuffle. The new manifest references all other files
in place; nothing is deleted.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    lit,
    octet_length,
    pmod,
    replace,
    shiftrightunsigned,
    struct,
    url_decode,
    when,
    xxhash64,
)

from starsift.llm.documents import DOC_KEY_COLUMNS, select_with_doc_key
from starsift.llm.flow import solve_min_cost_flow
from starsift.llm.numbering import with_row_numbers, with_slices
from starsift.operators.joins import broadcast_if_small
from starsift.session import ONE_TASK_PER_FILE, session_settings
from starsift.workspace import SHUFFLE_CLEANUP_SETTINGS, store

_BLOCKS_PER_FILE = 256
_MIN_FILES_PER_SHARD = 4
_MAX_SPLIT_BLOCKS = 100_000
_SLICES_PER_SHARD = 1024
_MOVE_SCHEMA = "file string, block long, target int"

# Select blocks from files totalling this multiple of the bytes needed, so their sum can closely match the target.
_CANDIDATE_SURPLUS_FACTOR = 1.25

Transfers = dict[tuple[int, int], int]


@dataclass(frozen=True)
class ShardedCorpus:
    """A committed shard layout in ``folder``, written by :func:`write_shards` or :func:`reshard`."""

    spark: SparkSession
    folder: str

    def manifest(self) -> DataFrame:
        """Read the manifest, one row per file and block: ``shard``, ``file``, ``block``, ``rows`` and ``bytes``."""
        return self.spark.read.parquet(f"{self.folder}/manifest")

    def sizes(self) -> dict[int, int]:
        """Return the size in bytes of each non-empty shard."""
        return dict(self.manifest().groupBy("shard").sum("bytes").collect())

    def read(self, shard: int | None = None) -> DataFrame:
        """Read one shard, or all shards by default.

        Columns: ``shard``, ``block``, ``size``, the document key, and the original row as ``document``.
        """
        return self.read_files(
            self.manifest().where(lit(shard).isNull() | (col("shard") == shard))
        )

    def read_files(self, entries: DataFrame) -> DataFrame:
        """Read all rows of the files referenced by the given manifest ``entries``."""
        files = [entry.file for entry in entries.select("file").distinct().collect()]
        return self.spark.read.parquet(f"{self.folder}/schema", *files)


def write_shards(
    documents: DataFrame, folder: str, shards: int, file_bytes: int = 256 << 20
) -> ShardedCorpus:
    """Write every row, with all its columns, to ``shards`` shards in a new ``folder``.

    A row's size is the UTF-8 byte length of its text plus 1, so null and empty texts have size 1. Duplicate rows
    are kept. Identical texts share a block unless it would exceed a file or half a shard; it is then split by id.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    df = select_with_doc_key(documents, struct("*").alias("document")).select(
        *DOC_KEY_COLUMNS,
        "document",
        (octet_length("text").cast("long") + 1).alias("size"),
        xxhash64("text").alias("content"),
    )
    weights = store(df.select("content", "size"), "shard-weights")
    shard_bytes = (weights.agg(F.sum("size")).first()[0] or 0) // shards
    num_files = shards * max(_MIN_FILES_PER_SHARD, shard_bytes // file_bytes + 1)

    bucketed = _with_blocks(
        df, weights, num_files * _BLOCKS_PER_FILE, min(file_bytes, shard_bytes // 2 + 1)
    )
    sharded = bucketed.withColumns(
        {"shard": (col("block") % shards).cast("int"), "part": col("block") % num_files}
    )
    return _commit_manifest(
        _write_files(
            sharded.repartitionById(num_files, col("part").cast("int")), folder
        ),
        folder,
    )


def reshard(
    corpus: ShardedCorpus,
    folder: str,
    capacities: Sequence[float],
    cost: Callable[[int, int], int] = lambda src, dst: 1,
) -> ShardedCorpus:
    """Reshard ``corpus`` into a new ``folder``, with one proportionally sized shard per entry in ``capacities``.

    A capacity of 0 drains a shard. ``cost`` returns the per-byte cost of a transfer between two different shards,
    for example higher across sites than within one. Blocks are never split, so shard sizes match their targets
    to within about one block per transfer. An empty corpus stays empty.
    """
    manifest = corpus.manifest()
    moves = store(
        _plan_block_moves(manifest, plan_transfers(corpus.sizes(), capacities, cost)),
        "block-moves",
    )
    targets = broadcast_if_small(
        moves.select(xxhash64("file").alias("old_file"), "block", "target")
    )
    df = corpus.read_files(moves).withColumn("old_file", xxhash64(_source_file_path()))
    reassigned = df.join(targets, ["old_file", "block"], "left").withColumn(
        "shard", coalesce("target", "shard")
    )
    sharded = reassigned.withColumn("part", concat_ws("_", "shard", F.hex("old_file")))
    with session_settings(corpus.spark, ONE_TASK_PER_FILE):
        new_entries = _write_files(sharded, folder)
    return _commit_manifest(
        new_entries.unionByName(
            manifest.join(moves.select("file").distinct(), "file", "left_anti")
        ),
        folder,
    )


def plan_transfers(
    sizes: dict[int, int],
    capacities: Sequence[float],
    cost: Callable[[int, int], int] = lambda src, dst: 1,
) -> Transfers:
    """Return the bytes to move per (source, target) shard pair at minimum total cost. Unmoved bytes cost nothing."""
    if min(capacities, default=0) < 0 or not sum(capacities):
        raise ValueError("Capacities must not be negative, and one must be positive")
    prefix_sums = list(accumulate(map(Fraction, capacities), initial=0))
    demand = np.diff(
        [
            sum(sizes.values()) * prefix_sum // prefix_sums[-1]
            for prefix_sum in prefix_sums
        ]
    )
    sources = sorted(sizes)
    costs = np.array(
        [
            [0 if src == dst else cost(src, dst) for dst in range(len(demand))]
            for src in sources
        ]
    )
    flow = solve_min_cost_flow(
        np.array([sizes[src] for src in sources]),
        demand,
        costs.reshape(len(sources), len(demand)),
    )
    return {
        (sources[row], int(dst)): int(flow[row, dst])
        for row, dst in np.argwhere(flow)
        if sources[row] != dst
    }


def with_slots(df: DataFrame) -> DataFrame:
    """Add a gapless, zero-based ``slot`` per shard to Parquet-backed rows that have ``shard`` and the document key.

    Slots are ordered by hash, which gives a deterministic shuffled training order that spreads out duplicates.
    """
    sliced = with_slices(df, col("doc_hash"), _SLICES_PER_SHARD)
    return with_row_numbers(
        sliced, "slot", "shard", "slice", DOC_KEY_COLUMNS[::-1]
    ).drop("slice")


def _with_blocks(
    df: DataFrame, weights: DataFrame, num_blocks: int, max_block_bytes: int
) -> DataFrame:
    """Hash texts into ``num_blocks`` blocks, splitting those over ``max_block_bytes`` into blocks with new ids."""
    block = pmod("content", lit(num_blocks)).alias("block")
    oversized_blocks = (
        weights.groupBy(block)
        .agg(ceil(F.sum("size") / max_block_bytes).alias("parts"))
        .where("parts > 1")
        .orderBy(desc("parts"), "block")
        .limit(_MAX_SPLIT_BLOCKS)
    )
    salt = pmod("doc_hash", col("parts") * _BLOCKS_PER_FILE)
    salted_block = when(
        salt.isNotNull(), shiftrightunsigned(xxhash64("block", salt), 1)
    )
    bucketed = df.select("*", block).join(broadcast(oversized_blocks), "block", "left")
    return bucketed.withColumn("block", coalesce(salted_block, "block"))


def _plan_block_moves(manifest: DataFrame, transfers: Transfers) -> DataFrame:
    """Return the ``file``, ``block`` and ``target`` shard of each block to move."""
    files = manifest.groupBy("shard", "file").agg(
        F.sum("bytes").alias("bytes"), F.min("block").alias("first_block")
    )
    selected_files, remaining = _select_files_to_move(files.toPandas(), transfers)
    entries = manifest.join(
        manifest.sparkSession.createDataFrame(selected_files), "file"
    )
    candidates = entries.where("target IS NULL").groupBy("shard")
    block_moves = candidates.applyInPandas(
        lambda blocks: _select_blocks_to_move(blocks, remaining), _MOVE_SCHEMA
    )
    return (
        entries.where("target IS NOT NULL")
        .select(block_moves.columns)
        .union(block_moves)
    )


def _select_files_to_move(
    files: pd.DataFrame, transfers: Transfers
) -> tuple[pa.Table, dict[int, dict[int, int]]]:
    """Return the selected files and the bytes still to transfer, keyed by source and then target shard.

    Files that move whole have a ``target``. Those with a null ``target`` supply candidate blocks for the remainder.
    """
    remaining, selected = defaultdict(dict), []
    for (src, dst), num_bytes in transfers.items():
        remaining[src][dst] = num_bytes
    for shard, shard_files in files.sort_values("first_block").groupby("shard"):
        unassigned = []
        for file, size in zip(shard_files.file, shard_files.bytes):
            if (target := _allocate_to_target(remaining[shard], size)) is None:
                unassigned.append((file, size))
            else:
                selected.append({"file": file, "target": target})
        bytes_needed = _CANDIDATE_SURPLUS_FACTOR * sum(remaining[shard].values())
        while unassigned and bytes_needed > 0:
            file, size = unassigned.pop()
            selected.append({"file": file})
            bytes_needed -= size
    return (
        pa.Table.from_pylist(
            selected, pa.schema({"file": pa.string(), "target": pa.int32()})
        ),
        remaining,
    )


def _select_blocks_to_move(
    blocks: pd.DataFrame, remaining_by_shard: dict[int, dict[int, int]]
) -> pd.DataFrame:
    """Greedily select blocks from one shard, largest first, to fill its remaining transfers."""
    remaining = dict(remaining_by_shard[blocks.shard.iloc[0]])
    moves = []
    surplus_bytes = blocks.bytes.sum() - sum(remaining.values())
    for entry in blocks.sort_values(["bytes", "block"], ascending=False).itertuples():
        allow_overshoot = surplus_bytes < min(entry.bytes, max(remaining.values()))
        if (
            target := _allocate_to_target(
                remaining, entry.bytes, overshoot=allow_overshoot
            )
        ) is None:
            surplus_bytes -= entry.bytes
        else:
            moves.append((entry.file, entry.block, target))
    return pd.DataFrame(moves, columns=["file", "block", "target"])


def _allocate_to_target(
    remaining: dict[int, int], size: int, overshoot: bool = False
) -> int | None:
    """Subtract ``size`` in place from the largest remaining transfer and return its target shard.

    Return None if there are no transfers, or if ``size`` exceeds that transfer and ``overshoot`` is false.
    """
    target = max(remaining, key=remaining.get, default=None)
    if target is None or (size > remaining[target] and not overshoot):
        return None
    remaining[target] -= size
    return target


def _write_files(sharded: DataFrame, folder: str) -> DataFrame:
    """Write one file per ``part`` and return their manifest entries."""
    spark = sharded.sparkSession
    df = sharded.select("shard", "block", "size", *DOC_KEY_COLUMNS, "document", "part")
    with session_settings(spark, SHUFFLE_CLEANUP_SETTINGS):
        df.sortWithinPartitions("part", "block", *DOC_KEY_COLUMNS).write.parquet(
            f"{folder}/data", partitionBy="part"
        )
    schema_df = df.drop("part").limit(0)
    schema_df.write.parquet(f"{folder}/schema")
    return (
        spark.read.schema(schema_df.schema)
        .parquet(f"{folder}/data", recursiveFileLookup=True)
        .groupBy("shard", _source_file_path().alias("file"), "block")
        .agg(count("*").alias("rows"), F.sum("size").alias("bytes"))
    )


def _commit_manifest(manifest: DataFrame, folder: str) -> ShardedCorpus:
    """Write the manifest as the final step, so that the layout is committed atomically."""
    manifest.write.parquet(f"{folder}/manifest")
    return ShardedCorpus(manifest.sparkSession, folder)


def _source_file_path() -> Column:
    return url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
