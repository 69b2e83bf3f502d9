"""Expressions for timezone-naive timestamps, independent of the session time zone."""

from collections.abc import Sequence

from starsift.functions.expressions import literal

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
_LOCAL_TIMESTAMP_PATTERN = (
    rf"\A{_DATE_PATTERN}(?:{_TIME_PATTERN}(?={_UTC_OFFSET_PATTERN}?\z)|\z)"
)


def parse_timestamp(text: str, extra_formats: Sequence[str] = ()) -> str:
    """Parse an ISO 8601 date or timestamp, ignoring any UTC offset; return null if parsing fails.

    Ignoring the offset preserves the reviewer's local date. ``extra_formats`` are fallback
    Spark date patterns, tried in order.
    """
    iso_text = f"nullif(regexp_extract({text}, r'{_LOCAL_TIMESTAMP_PATTERN}', 0), '')"
    parse_exprs = [f"try_cast({iso_text} AS TIMESTAMP_NTZ)"]
    parse_exprs += [
        f"CAST(try_to_date({text}, {literal(fmt)}) AS TIMESTAMP_NTZ)"
        for fmt in extra_formats
    ]
    return f"coalesce({', '.join(parse_exprs)})"


def format_timestamp(timestamp: str) -> str:
    """Format a timestamp as ``YYYY-MM-DD HH:MM:SS``."""
    return f"substring_index(string({timestamp}), '.', 1)"


def truncate_to_month(date_or_timestamp: str) -> str:
    """Truncate a date or timestamp to the first day of its month."""
    return f"trunc(date({date_or_timestamp}), 'MONTH')"


def seconds_between(start: str, end: str) -> str:
    """Return the wall-clock difference from ``start`` to ``end`` in fractional seconds."""
    return f"double(CAST({end} - {start} AS DECIMAL(18, 6)))"
