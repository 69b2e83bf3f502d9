"""Load and validate the registry that maps apps to banks."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from starsift.functions.missing import null_if_missing
from starsift.schemas import BANK_REGISTRY, InputError
from starsift.sources.tables import read_table


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """Read a registry and check it with :func:`validate_registry`."""
    return validate_registry(read_table(spark, path, BANK_REGISTRY))


def create_registry(
    spark: SparkSession, apps: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a validated registry from ``(bank_code, bank_name, package_id)`` tuples."""
    return validate_registry(spark.createDataFrame(list(apps), BANK_REGISTRY))


def validate_registry(registry_df: DataFrame) -> DataFrame:
    """Return the registry, or raise :class:`InputError` if it has missing values or duplicate keys.

    These would silently distort results: a duplicate package doubles its reviews, a duplicate code
    merges two apps, and a missing name makes cleaning drop all of a bank's reviews.
    """
    code_expr, name_expr, package_expr = map(null_if_missing, BANK_REGISTRY.names)
    row_count, *valid_counts = registry_df.selectExpr(
        "count(*)",
        f"count(DISTINCT {code_expr})",
        f"count({name_expr})",
        f"count(DISTINCT {package_expr})",
    ).first()
    if invalid_columns := [
        column
        for column, count in zip(BANK_REGISTRY.names, valid_counts)
        if count < row_count
    ]:
        raise InputError(
            f"The registry has missing or repeated values in: {', '.join(invalid_columns)}"
        )
    return registry_df
