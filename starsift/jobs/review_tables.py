"""Bank and review tables with enforced primary and foreign keys, so consumers can join them without validation."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starsift.functions.expressions import with_derived_columns, alias_expressions
from starsift.operators import cleaning
from starsift.operators.joins import broadcast_if_small
from starsift.operators.ranking import get_earliest_per_group
from starsift.session import run_concurrently
from starsift.sources.registry import validate_registry
from starsift.sources.versioned import VersionedTable
from starsift.workspace import materialize

# When deduplicating reviews, prefer the latest record, then the most upvoted.
_DEDUP_ORDER = (
    "review_time IS NULL",
    "TIMESTAMP_NTZ '1970-01-01' - review_time",
    "~thumbs_up",
    "bank_code",
    "review_text",
    "rating",
)


class IntegrityError(RuntimeError):
    """Raised when stored tables violate a key constraint or their row counts do not match the input."""


class ReviewTables:
    """The ``banks`` (keyed by code), ``reviews`` (keyed by id, referencing a bank) and ``quarantine`` tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.banks = VersionedTable(spark, f"{folder}/banks")
        self.reviews = VersionedTable(spark, f"{folder}/reviews")
        self.quarantine = VersionedTable(spark, f"{folder}/quarantine")

    def load(self, cleaned_df: DataFrame, registry: DataFrame) -> None:
        """Overwrite all three tables so that reruns are idempotent, then :meth:`verify` them.

        Rejected rows are quarantined as ``no_id``, ``unknown_bank`` or ``duplicate`` (same id as a loaded review).
        """
        status_df = _with_status(cleaned_df, validate_registry(registry))
        run_concurrently(
            cleaned_df.sparkSession,
            partial(self.banks.replace, registry),
            partial(
                self.reviews.replace,
                status_df.filter("status = 'loaded'").drop("status", "bank_name"),
            ),
            partial(self.quarantine.replace, status_df.filter("status != 'loaded'")),
        )
        self.verify(status_df.count())

    def verify(self, input_row_count: int) -> None:
        """Check key uniqueness, referential integrity and row counts, raising :class:`IntegrityError` on failure."""
        banks = self.banks.read()
        reviews = self.reviews.read()
        checks = {
            "a bank code is null or repeated": lambda: _is_unique_key(
                banks, "bank_code"
            ),
            "a review id is null or repeated": lambda: _is_unique_key(
                reviews, "review_id"
            ),
            "a review has no bank": reviews.groupBy("bank_code")
            .count()
            .join(banks, "bank_code", "left_anti")
            .isEmpty,
            "rows were lost or added": lambda: reviews.count()
            + self.quarantine.read().count()
            == input_row_count,
        }
        results = run_concurrently(self.banks.spark, *checks.values())
        if violations := [
            message for message, passed in zip(checks, results) if not passed
        ]:
            raise IntegrityError("; ".join(violations))

    def read(self) -> DataFrame:
        """Return loaded and quarantined rows with their ``status``. Loaded rows include the bank name and package."""
        loaded_df = with_derived_columns(
            self.reviews.read().join(
                broadcast_if_small(self.banks.read()), "bank_code"
            ),
            status="'loaded'",
        )
        return loaded_df.unionByName(
            self.quarantine.read().drop("bank_name"), allowMissingColumns=True
        )


def _with_status(cleaned_df: DataFrame, registry: DataFrame) -> DataFrame:
    """Add the load ``status``. Row ids are materialized first so exactly one of several identical rows is loaded."""
    registered_banks = broadcast_if_small(
        with_derived_columns(registry.select("bank_code"), registered="true")
    )
    rejection_reason = "CASE WHEN review_id IS NULL THEN 'no_id' WHEN registered IS NULL THEN 'unknown_bank' END"
    joined_df = cleaning.select_processed_columns(cleaned_df, "review_time").join(
        registered_banks, "bank_code", "left"
    )
    indexed_df = materialize(
        with_derived_columns(
            joined_df, fault=rejection_reason, row="monotonically_increasing_id()"
        )
    )
    deduplicated_df = get_earliest_per_group(
        indexed_df.filter("fault IS NULL"), ["review_id"], [*_DEDUP_ORDER, "row"]
    )
    status_df = indexed_df.join(
        deduplicated_df.select("row", *alias_expressions(won="'loaded'")), "row", "left"
    )
    status_df = with_derived_columns(
        status_df, status="coalesce(fault, won, 'duplicate')"
    )
    return materialize(cleaning.select_processed_columns(status_df, "status"))


def _is_unique_key(df: DataFrame, column: str) -> bool:
    return df.selectExpr(f"count(DISTINCT {column}) = count(*)").first()[0]
