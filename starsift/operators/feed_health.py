"""Feed health metrics: failed fetches, dropped lines, schema drift and collection lag."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from starsift.functions.expressions import (
    with_derived_columns,
    literal,
    format_sql_literals,
    alias_expressions,
)
from starsift.functions.missing import is_missing
from starsift.functions.numbers import percent
from starsift.functions.times import truncate_to_month, parse_timestamp, seconds_between
from starsift.operators import ordered
from starsift.operators.cleaning import add_drop_reason
from starsift.operators.ingest import (
    FETCH_ORDER,
    REVIEW_FIELDS,
    is_in_market,
    get_latest_per_bank,
)
from starsift.operators.ranking import get_earliest_per_group
from starsift.settings import HOME_MARKET, REVIEWS_PER_BANK, Market
from starsift.sources import payloads
from starsift.workspace import materialize


def find_failed_fetches(review_lines: DataFrame, app_lines: DataFrame) -> DataFrame:
    """Return the unparseable lines from both feeds, unchanged, with their ``feed`` and failure ``reason``."""

    def select_failures(lines: DataFrame, feed: str, id_column: str) -> DataFrame:
        return payloads.unreadable(lines).selectExpr(
            f"{literal(feed)} AS feed",
            f"{id_column} AS line_id",
            *("package_id", "lang", "country", "fetched_at", "payload", "reason"),
        )

    return select_failures(review_lines, "review", "line_id").unionByName(
        select_failures(app_lines, "app", "snapshot_id")
    )


def compute_ingest_funnel(
    lines: DataFrame,
    registry: DataFrame,
    market: Market = HOME_MARKET,
    per_bank: int = REVIEWS_PER_BANK,
) -> DataFrame:
    """Count kept and dropped lines per app, attributing each dropped line to the first filter that excludes it."""
    counts = (
        payloads.parse_payload(lines)
        .groupBy("package_id")
        .agg(
            *alias_expressions(
                lines="count(*)",
                readable="count(fields)",
                wanted=f"count(fields) FILTER (WHERE {is_in_market(market)})",
            )
        )
        .join(registry, "package_id", "left")
    )
    return with_derived_columns(
        counts, eligible="if(bank_code IS NULL, 0, wanted)"
    ).selectExpr(
        "package_id",
        "bank_code",
        "lines",
        "lines - readable AS unreadable",
        "readable - wanted AS other_market",
        "wanted - eligible AS unregistered",
        f"greatest(eligible - {per_bank:d}, 0) AS over_cap",
        f"least(eligible, {per_bank:d}) AS kept",
    )


def profile_payload_keys(lines: DataFrame) -> DataFrame:
    """Count, per month, the parseable lines in which each payload key is absent, null or populated.

    Every expected or observed key has a row for every month, so an added or removed key
    shows up as a step change in the counts.
    """
    # Append a sentinel entry with a null key to get the total line count in the same pass.
    entries = (
        "array_append(map_entries(fields), struct(string(NULL) AS key, '' AS value))"
    )
    counts = materialize(
        with_derived_columns(
            payloads.readable(lines), month=truncate_to_month("fetched_at")
        )
        .selectExpr("month", f"inline({entries}) AS (payload_key, value)")
        .groupBy("month", "payload_key")
        .agg(*alias_expressions(present="count(*)", filled="count(value)"))
    )
    monthly_totals = counts.filter("payload_key IS NULL")
    key_counts = counts.filter("payload_key IS NOT NULL")
    expected_keys = format_sql_literals(field.key for field in REVIEW_FIELDS.values())
    keys = monthly_totals.selectExpr(
        f"explode(array({expected_keys})) AS payload_key"
    ).union(key_counts.select("payload_key"))
    # One entry per calendar month, so the array stays small regardless of the number of lines and keys.
    calendar = monthly_totals.selectExpr(
        "collect_list(struct(month, present AS lines))"
    ).scalar()
    return (
        keys.distinct()
        .withColumn("calendar", calendar)
        .select("payload_key", inline("calendar"))
        .join(key_counts, ["month", "payload_key"], "left")
        .selectExpr(
            "month",
            "payload_key",
            f"payload_key IN ({expected_keys}) AS expected",
            "lines - coalesce(present, 0) AS absent",
            "coalesce(present - filled, 0) AS nulls",
            "coalesce(filled, 0) AS filled",
        )
    )


def compute_collection_lag(landed: DataFrame, late_hours: float = 168) -> DataFrame:
    """Compute each bank's exact median and 95th percentile lag, in hours, from review time to first fetch."""
    lags = landed.filter(f"NOT {is_missing('review_id')}").selectExpr(
        "bank_code",
        "review_id",
        *FETCH_ORDER,
        f"{seconds_between(parse_timestamp('review_date'), 'fetched_at')} / 3600 AS hours",
    )
    first_fetches = get_earliest_per_group(
        lags, ["bank_code", "review_id"], FETCH_ORDER
    )
    non_null_lags = first_fetches.filter("hours IS NOT NULL").select(
        "bank_code", "hours"
    )
    sorted_lags = ordered.sort_into_range_partitions(
        non_null_lags, ["bank_code", "hours"]
    )
    counts = sorted_lags.groupBy("bank_code").agg(
        *alias_expressions(
            reviews="count(*)",
            late=f"count_if(hours > {late_hours})",
            future_dated="count_if(hours < 0)",
        )
    )
    quantiles = ordered.compute_exact_quantiles(
        sorted_lags, ["bank_code"], "hours", {"median_hours": 0.5, "p95_hours": 0.95}
    )
    return counts.join(quantiles, "bank_code").selectExpr(
        "bank_code", "reviews", "median_hours", "p95_hours", "late", "future_dated"
    )


def fetch_yield(landed: DataFrame) -> DataFrame:
    """Count lines with a review id and first-seen reviews per bank and fetch month.

    A low yield means that an app is fetched more often than it is reviewed.
    """
    lines = with_derived_columns(
        landed.filter(f"NOT {is_missing('review_id')}"),
        month=truncate_to_month("fetched_at"),
    )
    monthly_counts = (
        lines.groupBy("bank_code", "review_id", "month")
        .count()
        .selectExpr(
            "*", "month = min(month) OVER (PARTITION BY bank_code, review_id) AS is_new"
        )
        .groupBy("bank_code", "month")
        .agg(*alias_expressions(lines="sum(count)", new_reviews="count_if(is_new)"))
    )
    return with_derived_columns(
        monthly_counts, yield_pct=percent("new_reviews", "lines")
    )


def compute_cap_bias(landed: DataFrame, per_bank: int = REVIEWS_PER_BANK) -> DataFrame:
    """Compare each bank's mean rating over its latest ``per_bank`` lines and over all lines, both after cleaning.

    ``bias`` is the capped mean rating minus the uncapped mean rating.
    """
    validated = materialize(
        add_drop_reason(landed).selectExpr(
            "bank_code",
            "line_id",
            "review_id",
            "review_date",
            "if(reason IS NULL, rating, NULL) AS rating",
        )
    )
    uncapped_stats = validated.groupBy("bank_code").agg(
        *alias_expressions(reviews="count(rating)", mean_rating="avg(rating)")
    )
    capped_stats = (
        get_latest_per_bank(validated, per_bank)
        .groupBy("bank_code")
        .agg(
            *alias_expressions(
                capped_reviews="count(rating)", capped_rating="avg(rating)"
            )
        )
    )
    return with_derived_columns(
        uncapped_stats.join(capped_stats, "bank_code"),
        bias="capped_rating - mean_rating",
    )
