"""Run configuration and defaults."""

from dataclasses import dataclass

REVIEWS_PER_BANK = 400
STORE_NAME = "Google Play"
ANONYMOUS = "Anonymous"
UNKNOWN = "N/A"

# Strings that spreadsheets and DataFrame libraries use to represent missing values.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


@dataclass(frozen=True)
class Market:
    """The app store language and country of a fetch request. Both are matched exactly."""

    lang: str = "en"
    country: str = "et"


@dataclass(frozen=True)
class CleaningRules:
    """Review validation rules and data quality thresholds for a cleaning run.

    Attributes:
        critical_columns: reviews with a missing value in any of these columns are dropped.
        min_rating, max_rating: inclusive bounds for valid ratings.
        missing_markers: strings treated as null, matched exactly and without trimming.
        extra_date_formats: Spark date patterns, such as ``M/d/yyyy``, tried after ISO 8601.
        excellent_below, good_below: exclusive upper bounds on the percentage of dropped rows for each grade.
    """

    critical_columns: tuple[str, ...] = ("review_text", "rating", "bank_name")
    min_rating: float = 1
    max_rating: float = 5
    missing_markers: tuple[str, ...] = MISSING_MARKERS
    extra_date_formats: tuple[str, ...] = ()
    excellent_below: float = 5
    good_below: float = 10


HOME_MARKET = Market()
DEFAULT_RULES = CleaningRules()
