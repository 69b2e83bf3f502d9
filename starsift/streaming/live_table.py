"""A versioned table maintained by a stream, with each micro-batch applied exactly once."""

from collections.abc import Callable, Mapping
from contextlib import nullcontext
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starsift.session import session_settings
from starsift.sources.versioned import VersionedTable
from starsift.workspace import cached

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# Settings for streams with per-review state, which is never evicted because late records are always
# accepted. RocksDB keeps the state on disk, and each batch checkpoints only its changes.
PER_REVIEW_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Settings for streams with one state row per day. Use few partitions: each writes a state file in
# every batch, and rows are pre-aggregated before the shuffle.
PER_DAY_STATE_SETTINGS = {_SHUFFLE_PARTITIONS_SETTING: "4"}


@dataclass(frozen=True)
class LiveTable:
    """A stream and the tables it maintains.

    Batch ``n`` writes version ``n`` of each table. Writes are idempotent: when Spark replays the last
    batch with the same rows after a restart, tables already at that version are skipped.

    Attributes:
        changes: the streaming DataFrame.
        output_mode: its Structured Streaming output mode.
        writers: maps each table to the function that writes its next version from a batch. The first
            table is the primary output.
        checkpoint_folder: checkpoint location for the stream's progress and state.
        settings: session settings that apply to this stream only.
        view: hides rows or columns that the primary table stores only for later batches.
    """

    changes: DataFrame
    output_mode: str
    writers: Mapping[VersionedTable, Callable[[DataFrame], None]]
    checkpoint_folder: str
    settings: Mapping[str, str] = field(default_factory=dict)
    view: Callable[[DataFrame], DataFrame] = lambda df: df

    @property
    def table(self) -> VersionedTable:
        """The primary output table."""
        return next(iter(self.writers))

    def with_at_most(self, max_partitions: int) -> "LiveTable":
        """Return a copy with shuffle and state partitions capped. The count cannot change after the first run."""
        configured = int(
            self.settings.get(_SHUFFLE_PARTITIONS_SETTING)
            or self.changes.sparkSession.conf.get(_SHUFFLE_PARTITIONS_SETTING)
        )
        return replace(
            self,
            settings={
                **self.settings,
                _SHUFFLE_PARTITIONS_SETTING: str(min(configured, max_partitions)),
            },
        )

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``1 minute``, or with ``availableNow`` if none is given."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with session_settings(self.changes.sparkSession, self.settings):
            return (
                self.changes.writeStream.outputMode(self.output_mode)
                .foreachBatch(self._store)
                .option("checkpointLocation", self.checkpoint_folder)
                .trigger(**trigger)
                .start()
            )

    def catch_up(self) -> DataFrame:
        """Process all available input, then return the result of :meth:`read`."""
        self.start().awaitTermination()
        return self.read()

    def read(self) -> DataFrame:
        """Return the result as of the last written batch."""
        return self.view(self.table.read())

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        pending_writers = [
            write
            for table, write in self.writers.items()
            if _is_batch_pending(table, batch_id)
        ]
        if not pending_writers:
            # Spark commits a batch's state only when its rows are consumed.
            batch_df.write.format("noop").mode("append").save()
        with cached(batch_df) if len(pending_writers) > 1 else nullcontext():
            for write in pending_writers:
                write(batch_df)


def _is_batch_pending(table: VersionedTable, batch_id: int) -> bool:
    version = table.version()
    if version not in (batch_id - 1, batch_id):
        raise RuntimeError(
            f"{table.folder} is at version {version}, which does not fit batch {batch_id}"
        )
    return version < batch_id
