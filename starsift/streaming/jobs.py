"""Streaming jobs that maintain live tables. Each takes a feed, the registry and a folder for its tables and checkpoint.

Late records are never dropped, so there are no watermarks, and results are independent of arrival
order, batching and restarts. For tables that grow with the feed, each micro-batch writes only its changes.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, window

from starsift.functions.expressions import with_derived_columns, alias_expressions
from starsift.functions.numbers import percent
from starsift.functions.ratings import IS_COMPLAINT, quality_grade
from starsift.functions.times import seconds_between
from starsift.operators import cleaning, ingest, listings, merging
from starsift.settings import HOME_MARKET, REVIEWS_PER_BANK, Market
from starsift.sources import payloads
from starsift.sources.versioned import VersionedTable
from starsift.streaming.live_table import (
    PER_DAY_STATE_SETTINGS,
    PER_REVIEW_STATE_SETTINGS,
    LiveTable,
)
from starsift.workspace import cached

_DROP_REASONS = ("unreadable", "missing", "empty", "invalid")


def clean_reviews(
    lines: DataFrame, registry: DataFrame, folder: str, market: Market = HOME_MARKET
) -> LiveTable:
    """Append cleaned reviews to ``table``, and rejected lines with their drop reason to ``quarantine``."""
    processed = _open_table(lines, folder)
    quarantine = VersionedTable(lines.sparkSession, f"{folder}/quarantine")

    def append_valid(batch_df: DataFrame) -> None:
        processed.add(
            cleaning.select_processed_columns(
                cleaning.standardise(batch_df.filter("reason IS NULL")), "line_id"
            )
        )

    def append_rejected(batch_df: DataFrame) -> None:
        quarantine.add(
            batch_df.filter("reason IS NOT NULL").selectExpr("reason", *lines.columns)
        )

    validated_df = with_derived_columns(
        _validate_lines(lines, registry, market),
        payload="if(reason IS NULL, NULL, payload)",
    )
    return LiveTable(
        validated_df,
        "append",
        {processed: append_valid, quarantine: append_rejected},
        _checkpoint_path(folder),
    )


def quality_report(
    lines: DataFrame, registry: DataFrame, folder: str, market: Market = HOME_MARKET
) -> LiveTable:
    """Maintain the cleaning funnel counts and quality grade for each fetch day."""
    daily_counts_df = (
        with_derived_columns(
            _validate_lines(lines, registry, market), fetch_day="date(fetched_at)"
        )
        .groupBy("fetch_day")
        .agg(
            *alias_expressions(
                lines="count(*)",
                **{
                    reason: f"count_if(reason = '{reason}')" for reason in _DROP_REASONS
                },
                kept="count_if(reason IS NULL)",
            )
        )
    )
    error_rate = f"(100 - {percent('kept', 'lines')})"
    graded_df = with_derived_columns(
        daily_counts_df, error_rate=error_rate, quality_grade=quality_grade(error_rate)
    )
    table = _open_table(lines, folder)
    return LiveTable(
        graded_df,
        "complete",
        {table: table.replace},
        _checkpoint_path(folder),
        PER_DAY_STATE_SETTINGS,
    )


def newest_reviews(
    lines: DataFrame,
    registry: DataFrame,
    folder: str,
    market: Market = HOME_MARKET,
    count: int = REVIEWS_PER_BANK,
) -> LiveTable:
    """Maintain the latest ``count`` raw reviews per bank. The stored table is the only state required."""
    columns = ("line_id", "review_id", "review_date", "rating")
    table = _open_table(lines, folder)

    def merge_batch(batch_df: DataFrame) -> None:
        candidates_df = (
            table.read().drop("position").unionByName(batch_df)
            if table.exists()
            else batch_df
        )
        table.replace(
            ingest.get_latest_per_bank(candidates_df, count).selectExpr(
                "bank_code", "position", *columns
            )
        )

    reviews_df = _parse_market_reviews(lines, registry, market).selectExpr(
        "bank_code", *columns
    )
    return LiveTable(
        reviews_df, "append", {table: merge_batch}, _checkpoint_path(folder)
    )


def current_reviews(
    lines: DataFrame, registry: DataFrame, folder: str, market: Market = HOME_MARKET
) -> LiveTable:
    """Maintain one row per review with its latest cleaned values. Each batch upserts only changed rows."""
    keys = ("bank_code", "review_id")
    latest_expr = f"max_by(struct(review_text, rating, review_date, thumbs_up), struct({', '.join(ingest.FETCH_ORDER)}))"
    fetch_aggs = dict(
        first_fetched_at="min(fetched_at)",
        last_fetched_at="max(fetched_at)",
        sightings="count(*)",
    )
    reviews_df = (
        _clean_reviews_with_ids(lines, registry, market)
        .groupBy(*keys)
        .agg(*alias_expressions(latest=latest_expr, **fetch_aggs))
        .selectExpr(*keys, "latest.*", *fetch_aggs)
    )
    table = _open_table(lines, folder, keys)
    return LiveTable(
        reviews_df,
        "update",
        {table: table.add},
        _checkpoint_path(folder),
        PER_REVIEW_STATE_SETTINGS,
    )


def daily_ratings(
    lines: DataFrame, registry: DataFrame, folder: str, market: Market = HOME_MARKET
) -> LiveTable:
    """Maintain review count, complaint count and mean rating per bank and review date, deduplicating refetches."""
    keys = ("bank_code", "review_date")
    table = _open_table(lines, folder, keys)

    def upsert_batch(batch_df: DataFrame) -> None:
        aggs = alias_expressions(
            reviews="count(*)",
            complaints=f"count_if({IS_COMPLAINT})",
            rating_sum="sum(rating)",
        )
        _upsert_totals(
            table,
            batch_df.groupBy(*keys).agg(*aggs),
            mean_rating="rating_sum / reviews",
        )

    def drop_rating_sum(stored_df: DataFrame) -> DataFrame:
        return stored_df.drop("rating_sum")

    dated_df = _clean_reviews_with_ids(lines, registry, market).filter(
        "review_date IS NOT NULL"
    )
    deduped_df = _deduplicate_stream(dated_df, *keys, "review_id", "rating")
    return LiveTable(
        deduped_df,
        "update",
        {table: upsert_batch},
        _checkpoint_path(folder),
        PER_REVIEW_STATE_SETTINGS,
        view=drop_rating_sum,
    )


def complaint_alerts(
    lines: DataFrame,
    registry: DataFrame,
    folder: str,
    market: Market = HOME_MARKET,
    fresh_hours: int = 96,
    min_complaints: int = 5,
) -> LiveTable:
    """Maintain each bank's 24-hour windows that contain complaints, sliding every six hours.

    ``alert`` is set when complaints are the majority and reach ``min_complaints``. Only reviews
    fetched within ``fresh_hours`` of being written count, so a backfill raises no alerts.
    """
    keys = ("bank_code", "window_start")
    table = _open_table(lines, folder, keys)

    def upsert_batch(batch_df: DataFrame) -> None:
        counts_df = (
            batch_df.withColumn(
                "window_start", window("review_time", "24 hours", "6 hours").start
            )
            .groupBy(*keys)
            .agg(
                *alias_expressions(
                    reviews="count(*)", complaints=f"count_if({IS_COMPLAINT})"
                )
            )
        )
        _upsert_totals(
            table,
            counts_df,
            alert=f"complaints >= {min_complaints:d} AND 2 * complaints > reviews",
        )

    def filter_complaint_windows(stored_df: DataFrame) -> DataFrame:
        return stored_df.filter("complaints > 0")

    fresh_df = _clean_reviews_with_ids(lines, registry, market).filter(
        f"{seconds_between('review_time', 'fetched_at')} BETWEEN 0 AND {fresh_hours * 3600:d}"
    )
    deduped_df = _deduplicate_stream(
        fresh_df, "bank_code", "review_id", "review_time", "rating"
    )
    return LiveTable(
        deduped_df,
        "update",
        {table: upsert_batch},
        _checkpoint_path(folder),
        PER_REVIEW_STATE_SETTINGS,
        view=filter_complaint_windows,
    )


def score_drops(
    lines: DataFrame,
    registry: DataFrame,
    folder: str,
    market: Market = HOME_MARKET,
    min_drop: float = 0.05,
) -> LiveTable:
    """Track the days on which an app's store score fell, using the listing feed.

    Every closing score is stored with the previous close, because a late record can add or retract a
    drop. Each batch recomputes the days of the affected apps and upserts only changed rows.
    """
    keys = ("bank_code", "fetch_day")
    table = _open_table(lines, folder, keys)

    def upsert_batch(batch_df: DataFrame) -> None:
        if not table.exists():
            table.add(listings.add_previous_close(batch_df))
            return
        with cached(batch_df):
            stored_df = table.read(matching=batch_df.select("bank_code"))
            closing_df = (
                stored_df.join(batch_df, list(keys), "left_anti")
                .select(*batch_df.columns)
                .union(batch_df)
            )
            table.add(listings.add_previous_close(closing_df).subtract(stored_df))

    closing_df = listings.get_daily_closing_scores(
        listings.snapshots(ingest.select_market(lines, market), registry)
    )
    select_drops = partial(listings.score_drops, min_drop=min_drop)
    return LiveTable(
        closing_df,
        "update",
        {table: upsert_batch},
        _checkpoint_path(folder),
        view=select_drops,
    )


def _open_table(
    lines: DataFrame, folder: str, keys: tuple[str, ...] = ()
) -> VersionedTable:
    return VersionedTable(lines.sparkSession, f"{folder}/table", keys)


def _checkpoint_path(folder: str) -> str:
    return f"{folder}/checkpoint"


def _parse_market_reviews(
    lines: DataFrame, registry: DataFrame, market: Market
) -> DataFrame:
    return ingest.parse_landed_reviews(ingest.select_market(lines, market), registry)


def _clean_reviews_with_ids(
    lines: DataFrame, registry: DataFrame, market: Market
) -> DataFrame:
    return cleaning.clean(_parse_market_reviews(lines, registry, market)).filter(
        "review_id IS NOT NULL"
    )


def _validate_lines(lines: DataFrame, registry: DataFrame, market: Market) -> DataFrame:
    """Parse the market's lines for registered apps into raw reviews, with a drop ``reason`` on invalid rows."""
    parsed_df = payloads.parse_payload(
        ingest.join_bank_registry(ingest.select_market(lines, market), registry)
    )
    validated_df = cleaning.add_drop_reason(
        ingest.add_review_columns(
            with_derived_columns(parsed_df, readable="fields IS NOT NULL")
        )
    )
    return with_derived_columns(
        validated_df, reason="if(readable, reason, 'unreadable')"
    )


def _deduplicate_stream(df: DataFrame, *columns: str) -> DataFrame:
    """Emit each distinct combination of ``columns`` once, in the batch where it first appears.

    ``dropDuplicates`` alone would shuffle every duplicate to the task that owns its state, so rows are
    pre-aggregated. The two operators cannot share a stage; deduplicating on a struct key keeps them apart.
    """
    aggregated_df = (
        df.groupBy(*columns).count().select(struct(*columns).alias("sighting"))
    )
    return aggregated_df.dropDuplicates().select("sighting.*")


def _upsert_totals(
    table: VersionedTable, increment_df: DataFrame, **derived: str
) -> None:
    """Add a batch's totals to the stored totals by key, and upsert those rows with ``derived`` columns."""
    if not table.exists():
        table.add(with_derived_columns(increment_df, **derived))
        return
    with cached(increment_df):
        stored_df = table.read(matching=increment_df.select(*table.keys))
        table.add(
            with_derived_columns(
                merging.merge_totals(stored_df, increment_df, tuple(table.keys)),
                **derived,
            )
        )
