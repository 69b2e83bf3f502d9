"""Jobs that clean raw reviews and handle CSV import and export."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession

from starsift.functions.expressions import with_derived_columns, alias_expressions
from starsift.jobs.reporting import CleaningReport
from starsift.operators import cleaning, quality
from starsift.schemas import (
    OPTIONAL_RAW_COLUMNS,
    RAW_REVIEWS,
    REQUIRED_RAW_COLUMNS,
    require_columns,
)
from starsift.session import run_concurrently
from starsift.settings import DEFAULT_RULES, CleaningRules
from starsift.sources import filesystem, landed_files
from starsift.sources.csv_folders import (
    read_written_csv,
    write_csv,
    write_csv_unless_empty,
)
from starsift.sources.tables import read_table, repartition_if_needed
from starsift.sources.versioned import write_table
from starsift.workspace import materialize

log = logging.getLogger(__name__)

_RECORD_KEY = ("file_id", "record_no")


@dataclass(frozen=True)
class CleaningResult:
    """A cleaning job's input rows, output rows, report, and any requested control totals."""

    raw: DataFrame
    processed: DataFrame
    report: CleaningReport
    totals: Mapping[str, float] = field(default_factory=dict)


def preprocess_reviews(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    report_folder: str,
    rules: CleaningRules = DEFAULT_RULES,
    totals: Mapping[str, str] | None = None,
) -> CleaningResult:
    """Run :func:`clean_and_store` on stored raw reviews; raise if the input or a required column is missing.

    ``totals`` maps names to SQL expressions that are summed over all input rows in the same pass that cleans them.
    """
    filesystem.require_input_outside_output(spark, input_path, output_folder)
    raw = repartition_if_needed(
        read_table(spark, input_path, RAW_REVIEWS, optional=OPTIONAL_RAW_COLUMNS)
    )
    if not totals:
        return clean_and_store(raw, output_folder, report_folder, rules)
    observation = Observation()
    result = clean_and_store(
        _observe_totals(raw, totals, observation), output_folder, report_folder, rules
    )
    return replace(result, raw=raw, totals=observation.get)


def preprocess_review_files(
    files_df: DataFrame,
    output_folder: str,
    report_folder: str,
    rules: CleaningRules = DEFAULT_RULES,
) -> CleaningResult:
    """Run :func:`clean_and_store` on landed CSV files. Each row keeps its file id and record number.

    The output is fully overwritten, so reruns do not create duplicates.
    """
    records_df = load_review_files(files_df, report_folder)
    return clean_and_store(
        records_df, output_folder, report_folder, rules, leading=_RECORD_KEY
    )


def clean_and_store(
    raw: DataFrame,
    output_folder: str,
    report_folder: str,
    rules: CleaningRules = DEFAULT_RULES,
    leading: tuple[str, ...] = (),
) -> CleaningResult:
    """Overwrite ``output_folder`` with the cleaned reviews as CSV, sorted by bank and then newest first.

    The ``leading`` columns precede the processed columns. The input is read and cleaned once,
    before the output is modified. The report is published only after the write succeeds.
    """
    require_columns(raw, REQUIRED_RAW_COLUMNS, "The raw review table")
    flagged_df = materialize(
        quality.add_quality_flags(raw, rules, unprofiled=leading).drop(
            "reply_content", "app_id"
        )
    )
    cleaned = flagged_df.filter(quality.IS_VALID)
    _, report = run_concurrently(
        raw.sparkSession,
        partial(store_processed, cleaned, output_folder, *leading),
        partial(CleaningReport.of, flagged_df, rules),
    )
    report.publish(report_folder)
    return CleaningResult(
        raw, cleaning.select_processed_columns(cleaned, *leading), report
    )


def store_processed(cleaned: DataFrame, output_folder: str, *leading: str) -> None:
    """Overwrite the folder with CSV files that are globally sorted when read in filename order."""
    write_csv(cleaning.sort_for_storage(cleaned, *leading), output_folder)


def load_review_files(files_df: DataFrame, report_folder: str) -> DataFrame:
    """Return the records of the valid files. Rejected files are listed with their reasons in ``refused_files``."""
    rejected_folder = f"{report_folder}/refused_files"
    observation = Observation()
    write_csv(
        landed_files.refused(files_df).observe(
            observation, *alias_expressions(files="count(*)")
        ),
        rejected_folder,
    )
    if rejected_count := observation.get["files"]:
        log.warning(
            "%d files were refused; %s names each with its reason",
            rejected_count,
            rejected_folder,
        )
    return landed_files.records(files_df)


def quarantine_reviews(
    raw: DataFrame, output_folder: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Write every row that cleaning drops to a quarantine table, with its rejection reason."""
    return write_table(cleaning.rejected(raw, rules), output_folder)


def export_raw_reviews(raw: DataFrame, output_folder: str) -> DataFrame:
    """Write raw reviews as CSV and return the rows read back from those files; missing values become null.

    If the input is empty, existing output is left unchanged and an empty DataFrame is returned.
    """
    normalised_df = cleaning.null_missing_cells(raw)
    if not write_csv_unless_empty(normalised_df, output_folder):
        log.warning(
            "There are no reviews to export; %s is left as it was", output_folder
        )
        return normalised_df
    return read_written_csv(raw.sparkSession, output_folder, RAW_REVIEWS)


def _observe_totals(
    raw: DataFrame, totals: Mapping[str, str], observation: Observation
) -> DataFrame:
    # The expressions are cheaper to evaluate as columns than inside the observed aggregates.
    term_exprs = {f"_term_{i}": sql for i, sql in enumerate(totals.values())}
    sum_exprs = {
        name: f"coalesce(sum({term}), 0)" for name, term in zip(totals, term_exprs)
    }
    return (
        with_derived_columns(raw, **term_exprs)
        .observe(observation, *alias_expressions(**sum_exprs))
        .drop(*term_exprs)
    )
