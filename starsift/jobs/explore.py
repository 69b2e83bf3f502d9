"""End-to-end job that ingests reviews, cleans them and computes chart data."""

import logging
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame

from starsift.functions.expressions import with_derived_columns, alias_expressions
from starsift.jobs import collect, preprocess
from starsift.jobs.reporting import CleaningReport, show, write_reports
from starsift.operators import charts, cleaning, ingest, inspection
from starsift.schemas import RAW_REVIEWS
from starsift.session import run_concurrently
from starsift.settings import (
    DEFAULT_RULES,
    HOME_MARKET,
    REVIEWS_PER_BANK,
    CleaningRules,
    Market,
)
from starsift.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExplorationResult:
    """The output tables of one run, for further analysis in a notebook."""

    app_info: DataFrame
    raw: DataFrame
    processed: DataFrame
    report: CleaningReport
    charts: DataFrame
    log: DataFrame


def explore_reviews(
    review_lines: DataFrame,
    app_lines: DataFrame,
    registry: DataFrame,
    output_folder: str,
    market: Market = HOME_MARKET,
    reviews_per_bank: int = REVIEWS_PER_BANK,
    rules: CleaningRules = DEFAULT_RULES,
) -> ExplorationResult:
    """Ingest, clean and summarise reviews, writing ``app_info``, ``raw``, ``processed`` and ``report``.

    Cleaning takes this run's rows directly and never reads the raw folder, which still contains
    stale data when nothing was ingested.

    The report's ``run_log`` has an ``amount`` and a ``warning`` flag for each bank's listings and reviews,
    each critical column's missing values, the invalid ratings, and the row count and date range after cleaning.
    """
    spark = registry.sparkSession
    report_folder = f"{output_folder}/report"
    app_info, ingested_df = run_concurrently(
        spark,
        partial(
            collect.ingest_app_info,
            app_lines,
            registry,
            f"{output_folder}/app_info",
            market,
        ),
        partial(
            collect.ingest_reviews,
            review_lines,
            registry,
            f"{output_folder}/raw",
            market,
            reviews_per_bank,
        ),
    )
    raw = ingested_df.selectExpr(*RAW_REVIEWS.names)

    def report_examples() -> None:
        examples = {
            "first_rows": inspection.first_rows(raw),
            "samples": ingest.samples(ingested_df),
        }
        write_reports(examples, report_folder)
        for title, df in examples.items():
            show(title, df)

    _, counts_df, cleaning_result, charts_df = run_concurrently(
        spark,
        report_examples,
        partial(_count_records_per_bank, registry, app_info, raw),
        partial(
            preprocess.clean_and_store,
            raw,
            f"{output_folder}/processed",
            report_folder,
            rules,
        ),
        partial(charts.overview, cleaning.clean(raw, rules)),
    )
    run_log_df = _build_run_log(counts_df, cleaning_result.report)
    write_reports({"run_log": run_log_df}, report_folder)
    return ExplorationResult(
        app_info,
        raw,
        cleaning_result.processed,
        cleaning_result.report,
        charts_df,
        run_log_df,
    )


def _count_records_per_bank(
    registry: DataFrame, app_info: DataFrame, raw: DataFrame
) -> DataFrame:
    """Count and log each registered bank's listings and reviews, including zero counts."""
    counts_df = materialize(
        registry.selectExpr(
            "explode(array('listing', 'collected')) AS entry",
            "bank_code AS subject",
            "0L AS amount",
        )
        .union(app_info.selectExpr("'listing'", "bank_code", "1"))
        .union(raw.selectExpr("'collected'", "bank_code", "1"))
        .groupBy("entry", "subject")
        .agg(*alias_expressions(amount="sum(amount)", warning="sum(amount) = 0"))
    )
    count_rows = sorted(counts_df.drop("warning").collect())
    for entry, bank_code, count in count_rows:
        if entry == "collected":
            log.info("Collected %d reviews for %s", count, bank_code)
        elif not count:
            log.warning("No listing was read for %s", bank_code)
    log.info(
        "Collected %d reviews in all",
        sum(count for entry, _, count in count_rows if entry == "collected"),
    )
    return counts_df


def _build_run_log(counts_df: DataFrame, report: CleaningReport) -> DataFrame:
    critical_df = report.missing_cells.filter("critical")
    missing_df = critical_df.select(
        *alias_expressions(entry="'missing'", subject="column_name", amount="missing")
    )
    issues_df = missing_df.union(
        report.summary.selectExpr(
            "'invalid_ratings'", "'all'", "invalid_ratings_removed"
        )
    )
    stage_columns = alias_expressions(
        entry="stage", subject="'all'", amount="reviews", warning="false"
    )
    log_dfs = (
        counts_df,
        with_derived_columns(issues_df, warning="amount > 0"),
        report.date_ranges.select(*stage_columns, "first_date", "last_date"),
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), log_dfs)
