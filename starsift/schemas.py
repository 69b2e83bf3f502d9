"""Explicit schemas for the tables that the library reads and writes. Types are never inferred."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_COUNT = LongType()
_NUMBER = DoubleType()
_TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_FETCH_FIELDS = dict(
    package_id=_TEXT, lang=_TEXT, country=_TEXT, fetched_at=_TIME, payload=_TEXT
)

BANK_REGISTRY = _build_schema(bank_code=_TEXT, bank_name=_TEXT, package_id=_TEXT)
REVIEW_PAYLOADS = _build_schema(line_id=_COUNT, **_FETCH_FIELDS)
APP_PAYLOADS = _build_schema(snapshot_id=_COUNT, **_FETCH_FIELDS)
REVIEW_FILES = _build_schema(file_id=_COUNT, landed_at=_TIME, csv_text=_TEXT)
REVIEW_LABELS = _build_schema(
    label_id=_COUNT, review_id=_TEXT, sentiment=_TEXT, theme=_TEXT
)

# ``app_id`` is the app's version in a review and its package id in a listing. The two tables
# join on ``bank_code``.
RAW_REVIEWS = _build_schema(
    review_id=_TEXT,
    review_text=_TEXT,
    rating=_NUMBER,
    review_date=_TEXT,
    user_name=_TEXT,
    thumbs_up=_COUNT,
    reply_content=_TEXT,
    bank_code=_TEXT,
    bank_name=_TEXT,
    app_id=_TEXT,
    source=_TEXT,
)
APP_INFO = _build_schema(
    app_id=_TEXT,
    title=_TEXT,
    score=_NUMBER,
    ratings=_COUNT,
    reviews=_COUNT,
    installs=_TEXT,
    bank_code=_TEXT,
    bank_name=_TEXT,
)
PROCESSED_REVIEWS = _build_schema(
    review_id=_TEXT,
    review_text=_TEXT,
    rating=_NUMBER,
    review_date=DateType(),
    review_year=IntegerType(),
    review_month=IntegerType(),
    bank_code=_TEXT,
    bank_name=_TEXT,
    user_name=_TEXT,
    thumbs_up=_COUNT,
    text_length=IntegerType(),
    source=_TEXT,
)

OPTIONAL_RAW_COLUMNS = ("review_id", "app_id", "source")
REQUIRED_RAW_COLUMNS = tuple(
    name for name in RAW_REVIEWS.names if name not in OPTIONAL_RAW_COLUMNS
)

SENTIMENTS = ("negative", "neutral", "positive")
THEMES = (
    "login",
    "transfers",
    "speed",
    "stability",
    "design",
    "support",
    "fees",
    "features",
    "general",
)


class InputError(ValueError):
    """Raised when an input is invalid, for example because a required column is missing."""


def require_columns(df: DataFrame, required: Iterable[str], input_name: str) -> None:
    """Fail fast with an :class:`InputError` listing any missing required columns."""
    missing_columns = sorted(set(required) - set(df.columns))
    if missing_columns:
        raise InputError(
            f"{input_name} lacks required columns: {', '.join(missing_columns)}"
        )
