"""Detection of missing values: null, NaN, or a text marker such as ``N/A``."""

from collections.abc import Sequence

from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

from starsift.functions.expressions import format_sql_literals
from starsift.settings import MISSING_MARKERS

_STRING_TYPE = StringType()


def is_missing(
    value: str, kind: DataType = _STRING_TYPE, markers: Sequence[str] = MISSING_MARKERS
) -> str:
    """Check whether a value of data type ``kind`` is missing. The predicate never evaluates to null."""
    if isinstance(kind, StringType) and markers:
        return f"({value} IS NULL OR {value} IN ({format_sql_literals(markers)}))"
    if isinstance(kind, (DoubleType, FloatType)):
        return f"({value} IS NULL OR isnan({value}))"
    return f"({value} IS NULL)"


def null_if_missing(
    value: str, kind: DataType = _STRING_TYPE, markers: Sequence[str] = MISSING_MARKERS
) -> str:
    """Replace a missing value with null."""
    return f"if({is_missing(value, kind, markers)}, NULL, {value})"
