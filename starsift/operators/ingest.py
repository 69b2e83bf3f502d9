"""Parse landed review payloads into raw reviews."""

from pyspark.sql import DataFrame

from starsift.functions.expressions import (
    with_derived_columns,
    literal,
    alias_expressions,
)
from starsift.functions.ratings import star_label
from starsift.functions.text import preview
from starsift.functions.times import format_timestamp
from starsift.operators.cleaning import add_review_time
from starsift.operators.joins import broadcast_if_small
from starsift.operators.ranking import get_top_n_per_group
from starsift.schemas import RAW_REVIEWS
from starsift.settings import (
    ANONYMOUS,
    HOME_MARKET,
    REVIEWS_PER_BANK,
    STORE_NAME,
    UNKNOWN,
    Market,
)
from starsift.sources import payloads
from starsift.sources.payloads import PayloadField

# Maps each raw review column to its key in the store's response and the default used when the key is absent.
REVIEW_FIELDS = {
    "review_id": PayloadField("reviewId", default="''"),
    "review_text": PayloadField("content", default="''"),
    "rating": PayloadField("score", "number", default="'0'"),
    "review_date": PayloadField("at", default=format_timestamp("fetched_at")),
    "user_name": PayloadField("userName", default=literal(ANONYMOUS)),
    "thumbs_up": PayloadField("thumbsUpCount", "count", default="'0'"),
    "reply_content": PayloadField("replyContent"),
    "app_id": PayloadField("reviewCreatedVersion", default=literal(UNKNOWN)),
}
LINE_COLUMNS = ("line_id", "fetched_at", "lang", "country")
FETCH_ORDER = ("fetched_at", "line_id")

_NEWEST_FIRST = ("review_time DESC NULLS LAST", "review_id NULLS LAST", "line_id")


def is_in_market(market: Market) -> str:
    """Return a SQL predicate that matches lines fetched for ``market``."""
    return f"(lang = {literal(market.lang)} AND country = {literal(market.country)})"


def select_market(lines: DataFrame, market: Market = HOME_MARKET) -> DataFrame:
    """Filter lines from either feed to those fetched for ``market``."""
    return lines.filter(is_in_market(market))


def join_bank_registry(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Inner join lines to the registry, adding the bank code and name and dropping unregistered apps.

    A registry too large to broadcast uses a shuffle join, where adaptive query execution handles skewed apps.
    """
    return lines.join(
        broadcast_if_small(registry.selectExpr("package_id", "bank_code", "bank_name")),
        "package_id",
    )


def add_review_columns(parsed_lines: DataFrame) -> DataFrame:
    """Extract raw review columns from ``fields``, using defaults for absent keys. Values are not cleaned."""
    return with_derived_columns(
        payloads.extract_typed_columns(parsed_lines, REVIEW_FIELDS),
        source=literal(STORE_NAME),
    )


def parse_landed_reviews(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Return one raw review per parseable line of a registered app, with the line's id, fetch time and market."""
    reviews = add_review_columns(payloads.readable(join_bank_registry(lines, registry)))
    return reviews.selectExpr(*LINE_COLUMNS, *RAW_REVIEWS.names)


def get_latest_per_bank(landed: DataFrame, count: int = REVIEWS_PER_BANK) -> DataFrame:
    """Return the latest ``count`` landed reviews per bank, ranked by ``position``; undated reviews sort last."""
    return get_top_n_per_group(
        add_review_time(landed), ["bank_code"], _NEWEST_FIRST, count
    ).drop("review_time")


def samples(landed: DataFrame, count: int = 3, width: int = 200) -> DataFrame:
    """Return each bank's latest ``count`` reviews with a star label and text preview, for spot-checking a run."""
    return get_latest_per_bank(landed, count).selectExpr(
        "bank_code",
        "position",
        "bank_name",
        "review_id",
        f"{star_label('rating')} AS stars",
        f"{preview('review_text', width)} AS preview",
        "review_date",
    )


def count_collected_per_bank(reviews: DataFrame, registry: DataFrame) -> DataFrame:
    """Add each bank's review count to the registry as ``collected``, using 0 for banks with no reviews."""
    counts = reviews.groupBy("bank_code").agg(*alias_expressions(collected="count(*)"))
    return with_derived_columns(
        registry.join(counts, "bank_code", "left"), collected="coalesce(collected, 0)"
    )


def banks_without_reviews(reviews: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the registry rows whose ``bank_code`` has no matching review."""
    return registry.join(
        reviews.select("bank_code").distinct(), "bank_code", "left_anti"
    )


def summarise_collection(
    landed: DataFrame, registry: DataFrame, target: int = REVIEWS_PER_BANK
) -> DataFrame:
    """Count the reviews collected per bank, capped at ``target``. Capping the counts avoids ranking the rows."""
    return count_collected_per_bank(landed, registry).selectExpr(
        "bank_code",
        "bank_name",
        f"least(collected, {target:d}) AS collected",
        f"collected >= {target:d} AS target_met",
        f"sum(least(collected, {target:d})) OVER () AS total_collected",
    )
