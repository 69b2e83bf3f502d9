"""Write and log the summary reports produced by jobs."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from starsift.operators import quality, ratings
from starsift.session import run_concurrently
from starsift.settings import DEFAULT_RULES, CleaningRules
from starsift.sources.csv_folders import write_csv

log = logging.getLogger(__name__)


def write_reports(tables: Mapping[str, DataFrame], folder: str) -> None:
    """Write each table as CSV to ``<folder>/<name>``."""
    spark = next(iter(tables.values())).sparkSession
    run_concurrently(
        spark,
        *(partial(write_csv, df, f"{folder}/{name}") for name, df in tables.items()),
    )


def show(title: str, rows: DataFrame) -> None:
    """Log each row of a small DataFrame at INFO level."""
    if log.isEnabledFor(logging.INFO):
        for row in rows.toLocalIterator():
            log.info("%s: %s", title, row.asDict())


def warn_of_critical_gaps(profile: DataFrame) -> None:
    """Log a warning for each critical column that has missing values."""
    for column, missing_count in quality.filter_critical_missing(profile).collect():
        log.warning("Critical column %s has %d missing cells", column, missing_count)


def warn_of_invalid_ratings(summary: DataFrame) -> None:
    """Log a warning if any reviews were dropped solely because of an invalid rating."""
    if invalid_count := summary.select("invalid_ratings_removed").first()[0]:
        log.warning("%d reviews were dropped for an invalid rating", invalid_count)


@dataclass(frozen=True)
class CleaningReport:
    """Data quality metrics from cleaning one input. A poor grade is reported but never fails a run.

    Attributes:
        summary: one row with the funnel counts, quality grade, date range and text lengths.
        missing_cells: missing value counts per column before cleaning.
        date_ranges: date coverage after dropping missing values and after all cleaning steps.
        reviews_per_bank: cleaned review counts per bank name.
        rating_distribution: cleaned review counts per rating.
    """

    summary: DataFrame
    missing_cells: DataFrame
    date_ranges: DataFrame
    reviews_per_bank: DataFrame
    rating_distribution: DataFrame

    @classmethod
    def of(
        cls, flagged_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
    ) -> "CleaningReport":
        """Build the report in a single scan of the output of :func:`starsift.operators.quality.add_quality_flags`."""
        by_length, by_bank, by_rating = quality.count_outcomes_per_column(
            flagged_df, ["text_length", "bank_name", "rating"]
        )
        return cls(
            summary=quality.report(by_length, rules),
            missing_cells=quality.profile_missing_values(by_rating, rules),
            date_ranges=quality.date_ranges(by_rating),
            reviews_per_bank=ratings.rank_by_count(
                by_bank.filter(quality.IS_VALID), "bank_name", weight="reviews"
            ),
            rating_distribution=ratings.compute_rating_distribution(
                by_rating.filter(quality.IS_VALID), weight="reviews"
            ),
        )

    def publish(self, folder: str) -> None:
        """Write the tables under ``folder`` and log the summary, date ranges and any warnings."""
        run_concurrently(
            self.summary.sparkSession,
            partial(write_reports, vars(self), folder),
            partial(warn_of_critical_gaps, self.missing_cells),
            partial(warn_of_invalid_ratings, self.summary),
            partial(show, "Quality report", self.summary),
            partial(show, "Date range", self.date_ranges),
        )
