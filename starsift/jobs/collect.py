"""Jobs that ingest landed app-store payloads into tables."""

import logging

from pyspark.sql import DataFrame

from starsift.operators import feed_health, ingest, listings
from starsift.schemas import RAW_REVIEWS
from starsift.settings import HOME_MARKET, REVIEWS_PER_BANK, Market
from starsift.sources.csv_folders import write_csv_unless_empty
from starsift.sources.versioned import VersionedTable, write_table
from starsift.workspace import materialize

log = logging.getLogger(__name__)


def ingest_reviews(
    lines: DataFrame,
    registry: DataFrame,
    output_folder: str,
    market: Market = HOME_MARKET,
    reviews_per_bank: int = REVIEWS_PER_BANK,
) -> DataFrame:
    """Write each registered bank's latest reviews as raw CSV, and warn about banks that have none.

    Malformed lines are skipped. If nothing was ingested, existing output is left unchanged.
    Returns the ingested reviews together with their source lines.
    """
    parsed_df = ingest.parse_landed_reviews(
        ingest.select_market(lines, market), registry
    )
    ingested_df = materialize(ingest.get_latest_per_bank(parsed_df, reviews_per_bank))
    if not write_csv_unless_empty(
        ingested_df.selectExpr(*RAW_REVIEWS.names), output_folder
    ):
        log.warning("No reviews were collected; %s is left as it was", output_folder)
    for bank in ingest.banks_without_reviews(ingested_df, registry).toLocalIterator():
        log.warning("No reviews collected for %s (%s)", bank.bank_name, bank.bank_code)
    return ingested_df


def ingest_app_info(
    lines: DataFrame,
    registry: DataFrame,
    output_folder: str,
    market: Market = HOME_MARKET,
) -> DataFrame:
    """Write each registered app's latest listing as CSV. If there are none, existing output is left unchanged."""
    app_info = materialize(
        listings.get_latest_listings(ingest.select_market(lines, market), registry)
    )
    if not write_csv_unless_empty(app_info, output_folder):
        log.warning("No listing was read; %s is left as it was", output_folder)
    return app_info


def backfill_reviews(
    lines: DataFrame, registry: DataFrame, history_folder: str
) -> DataFrame:
    """Append landed reviews missing from the history table, across all markets, and return the table.

    Each run is atomic and skips lines that are already stored, so it is idempotent.
    """
    history = VersionedTable(lines.sparkSession, history_folder)
    if history.exists():
        lines = lines.join(history.read(), "line_id", "left_anti")
    history.add(ingest.parse_landed_reviews(lines, registry))
    return history.read()


def quarantine_payloads(
    review_lines: DataFrame, app_lines: DataFrame, output_folder: str
) -> DataFrame:
    """Write the failed fetches from both feeds to a quarantine table for inspection and retry."""
    return write_table(
        feed_health.find_failed_fetches(review_lines, app_lines), output_folder
    )
