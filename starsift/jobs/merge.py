"""Jobs that update stored tables incrementally. Each is safe to interrupt at any point and rerun."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starsift.functions.expressions import with_derived_columns
from starsift.operators import cleaning, ingest, listings, merging, quality
from starsift.schemas import RAW_REVIEWS
from starsift.session import run_concurrently
from starsift.settings import HOME_MARKET, Market
from starsift.sources import filesystem, landed_files
from starsift.sources.tables import repartition_if_needed
from starsift.sources.versioned import TOMBSTONE_COLUMN, VersionedTable
from starsift.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _MergeResult:
    """The target table of a merge, and whether it contains hot keys (``crowded``)."""

    table: VersionedTable
    crowded: bool

    def rows(self) -> DataFrame:
        """Return the table's rows with the ``action`` this merge applied to each."""
        df = self.table.read(hot=None if self.crowded else [])
        return with_derived_columns(
            df, action=f"if(merged_in = {self.table.version()}, action, 'kept')"
        ).drop("merged_in")


def upsert_raw_reviews(
    initial_df: DataFrame, lines: DataFrame, registry: DataFrame, table_folder: str
) -> DataFrame:
    """Upsert the latest fetch of each review into the raw table, seeded from ``initial_df`` on the first run."""
    return (
        _upsert_fetched_reviews(initial_df, lines, registry, table_folder)
        .rows()
        .selectExpr("action", *RAW_REVIEWS.names)
    )


def refresh_processed_reviews(
    initial_df: DataFrame, lines: DataFrame, registry: DataFrame, folder: str
) -> DataFrame:
    """Upsert fetched reviews into ``raw``, propagate them to ``processed``, and return the changed rows.

    Both tables are seeded from ``initial_df``. Only reviews merged since the last completed refresh are
    cleaned and written; any that no longer pass validation are deleted.
    """
    spark = initial_df.sparkSession
    processed_table = VersionedTable(spark, f"{folder}/processed", keys=["review_id"])
    if not processed_table.exists():
        processed_table.replace(
            with_derived_columns(
                _process_reviews(initial_df),
                merged_in="0",
                **{TOMBSTONE_COLUMN: "false"},
            )
        )
    raw_table = _upsert_fetched_reviews(
        initial_df, lines, registry, f"{folder}/raw"
    ).table

    [last_version] = (
        processed_table.read(after=0).selectExpr("coalesce(max(merged_in), 0)").first()
    )
    updates_df = materialize(
        _build_processed_changes(
            raw_table.read(after=last_version).filter(f"merged_in > {last_version}")
        )
    )
    existing_df = processed_table.read(matching=updates_df.select("review_id")).drop(
        "merged_in"
    )
    changes_df = merging.diff_rows(
        existing_df,
        cleaning.select_processed_columns(updates_df.filter(f"NOT {TOMBSTONE_COLUMN}")),
        "review_id",
    )
    processed_table.add(updates_df)
    return changes_df


def upsert_app_info(
    initial_df: DataFrame,
    lines: DataFrame,
    registry: DataFrame,
    table_folder: str,
    market: Market = HOME_MARKET,
) -> DataFrame:
    """Upsert listings into the app info table, seeded from ``initial_df``. Apps without a new listing are unchanged."""
    latest_df = listings.get_latest_listings(
        ingest.select_market(lines, market), registry
    )
    return _upsert(initial_df, latest_df, "app_id", table_folder).rows()


def _process_reviews(raw: DataFrame) -> DataFrame:
    return cleaning.select_processed_columns(cleaning.clean(raw))


def _build_processed_changes(upserted_df: DataFrame) -> DataFrame:
    """Return a cleaned row for each upserted review, or a tombstone with its id if it fails validation."""
    flagged_df = quality.add_quality_flags(upserted_df)
    value_columns = (
        cleaning.select_processed_columns(flagged_df).drop("review_id").columns
    )
    value_exprs = (
        f"if({quality.IS_VALID}, {name}, NULL) AS {name}" for name in value_columns
    )
    return flagged_df.selectExpr(
        "review_id",
        *value_exprs,
        "merged_in",
        f"NOT ({quality.IS_VALID}) AS {TOMBSTONE_COLUMN}",
    )


def _upsert_fetched_reviews(
    initial_df: DataFrame, lines: DataFrame, registry: DataFrame, folder: str
) -> _MergeResult:
    latest_df = merging.get_latest_fetches(ingest.parse_landed_reviews(lines, registry))
    return _upsert(
        cleaning.null_missing_cells(initial_df), latest_df, "review_id", folder
    )


def _upsert(
    initial_df: DataFrame, source_df: DataFrame, key: str, folder: str
) -> _MergeResult:
    """Upsert by ``key``, writing only the source rows as a new delta layer."""
    table = VersionedTable(initial_df.sparkSession, folder, keys=[key])
    if not table.exists():
        table.replace(with_derived_columns(initial_df, action="'kept'", merged_in="0"))

    # Join before checkpointing: the source is partitioned by the join key, and a checkpoint loses that information.
    actions_df = materialize(
        merging.add_upsert_action(source_df, table.stored_keys(), key)
    )
    delta_df = with_derived_columns(
        actions_df.filter("action != 'kept'").drop("crowded"),
        merged_in=str(table.version() + 1),
    )
    _, hot_key_count = run_concurrently(
        table.spark, partial(table.add, delta_df), actions_df.filter("crowded").count
    )
    return _MergeResult(table, hot_key_count > 0)


class MonthlySummary:
    """Totals per bank and month, updated incrementally from landed files without rescanning history.

    Each load first records its file ids in a ledger and then writes the new totals. A ledger entry
    without totals marks an interrupted load, which is replayed with exactly the same files.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.totals = VersionedTable(spark, f"{folder}/totals")
        self.ledger = VersionedTable(spark, f"{folder}/merged_files")

    def start_from(self, raw: DataFrame) -> None:
        """Initialise the totals from existing raw reviews, unless the summary already exists."""
        if not self.totals.exists():
            self.totals.replace(
                merging.compute_monthly_totals(cleaning.clean(raw), from_files=False)
            )

    def merge(self, files_df: DataFrame) -> None:
        """Merge the files in ``files_df`` that no earlier load has processed.

        The scan is filtered to the range of new ids and landing times, so Parquet skips previously loaded contents.
        """

        def load_by_range(metadata_df: DataFrame) -> DataFrame:
            time_bound_exprs = ("string(min(landed_at))", "string(max(landed_at))")
            min_id, max_id, min_time, max_time = metadata_df.selectExpr(
                "min(file_id)", "max(file_id)", *time_bound_exprs
            ).first()
            in_time_range = (
                files_df.landed_at.between(min_time, max_time)
                | files_df.landed_at.isNull()
            )
            return repartition_if_needed(
                files_df.filter(
                    files_df.file_id.between(min_id, max_id) & in_time_range
                ),
                "file_id",
            )

        self._merge(files_df.select("file_id", "landed_at"), load_by_range)

    def merge_folder(self, folder: str) -> None:
        """Merge the new or modified CSV files in a folder, without opening any other files."""
        spark = self.totals.spark
        files_df = landed_files.load_folder(spark, folder)

        def load_by_path(metadata_df: DataFrame) -> DataFrame:
            paths = [filesystem.escape_glob(row.path) for row in metadata_df.collect()]
            return (
                landed_files.load_folder(spark, *paths) if paths else files_df.limit(0)
            )

        self._merge(files_df.select("file_id", "path"), load_by_path)

    def read(self) -> DataFrame:
        """Return review count, mean rating and mean length per bank and month; ``added`` counts reviews from files."""
        return merging.compute_monthly_means(self.totals.read())

    def _merge(
        self, metadata_df: DataFrame, load_files: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Finish any interrupted load, then merge the new files.

        ``metadata_df`` lists all files without their contents; ``load_files`` reads the contents for a subset of them.
        """
        if not self.totals.exists():
            raise FileNotFoundError(
                f"No summary at {self.totals.folder}; call start_from first"
            )
        if self.ledger.version() == self.totals.version():
            if (
                not self._latest_load()
                .join(metadata_df, "file_id", "left_anti")
                .isEmpty()
            ):
                raise ValueError(
                    "An earlier load was stopped; pass its files again so that it can be finished"
                )
            log.warning("Finishing a load that was stopped")
            self._add_latest_load(metadata_df, load_files)
        new_files_df = metadata_df.select("file_id")
        if self.ledger.exists():
            new_files_df = new_files_df.join(self.ledger.read(), "file_id", "left_anti")
        self.ledger.add(
            with_derived_columns(
                new_files_df, load=str(self.ledger.version() + 1)
            ).hint("rebalance")
        )
        self._add_latest_load(metadata_df, load_files)

    def _latest_load(self) -> DataFrame:
        return self.ledger.read().filter(f"load = {self.ledger.version()}")

    def _add_latest_load(
        self, metadata_df: DataFrame, load_files: Callable[[DataFrame], DataFrame]
    ) -> None:
        def filter_to_latest_load(files_df: DataFrame) -> DataFrame:
            return files_df.join(self._latest_load(), "file_id", "left_semi")

        records_df = landed_files.records(
            filter_to_latest_load(load_files(filter_to_latest_load(metadata_df)))
        )
        increment_df = merging.compute_monthly_totals(
            cleaning.clean(records_df), from_files=True
        )
        self.totals.replace(
            merging.merge_totals(self.totals.read(), increment_df, merging.MONTH_KEYS)
        )
