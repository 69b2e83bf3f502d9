"""Expressions for parsing numbers from untrusted text and computing percentages."""

_JSON_NUMBER = r"\A-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?\z"


def parse_number(text: str) -> str:
    """Parse a finite JSON number as a double; return null for anything else."""
    number = f"try_cast({text} AS DOUBLE)"
    return f"if({text} RLIKE r'{_JSON_NUMBER}' AND abs({number}) < double('inf'), {number}, NULL)"


def parse_count(text: str) -> str:
    """Parse a JSON number and truncate it to a bigint; return null on invalid input or 64-bit overflow.

    The cast goes through a decimal because a double loses precision above 2^53. Tiny values
    skip that cast, since rescaling one with a huge negative exponent could take minutes.
    """
    return f"""CASE
        WHEN {text} NOT RLIKE r'{_JSON_NUMBER}' THEN NULL
        WHEN abs(try_cast({text} AS DOUBLE)) < 0.5D THEN 0L
        ELSE try_cast(try_cast({text} AS DECIMAL(38, 18)) AS BIGINT)
    END"""


def parse_install_tier(label: str) -> str:
    """Parse the lower bound of an install tier such as ``500,000+``; return null for any other format."""
    digits = rf"regexp_extract(replace({label}, ','), r'\A(\d{{1,18}})\+?\z', 1)"
    return f"bigint(nullif({digits}, ''))"


def percent(part: str, total: str) -> str:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is zero."""
    return f"(try_divide({part}, {total}) * 100)"


def rounded_percent(part: str, total: str, decimals: int) -> str:
    """Return the percentage for display, using half-even rounding.

    Scaling before dividing keeps a tie such as 0.15% exact in floating point.
    """
    return f"(bround(try_divide(double({part}) * {100 * 10**decimals}, {total})) / {10**decimals})"
