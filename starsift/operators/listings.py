"""App store listings: current state, history, growth and comparison with reviews."""

from pyspark.sql import DataFrame

from starsift.functions.expressions import (
    with_derived_columns,
    literal,
    alias_expressions,
)
from starsift.functions.missing import is_missing
from starsift.functions.numbers import parse_install_tier, percent
from starsift.functions.times import truncate_to_month, seconds_between
from starsift.operators import ordered
from starsift.operators.ingest import join_bank_registry
from starsift.operators.ranking import get_latest_per_group
from starsift.schemas import APP_INFO
from starsift.settings import UNKNOWN
from starsift.sources import payloads
from starsift.sources.payloads import PayloadField
from starsift.workspace import cached, materialize

# Fields extracted from a listing payload, with defaults for missing keys.
LISTING_FIELDS = {
    "title": PayloadField("title", default=literal(UNKNOWN)),
    "score": PayloadField("score", "number", default="'0'"),
    "ratings": PayloadField("ratings", "count", default="'0'"),
    "reviews": PayloadField("reviews", "count", default="'0'"),
    "installs": PayloadField("installs", default=literal(UNKNOWN)),
}
SNAPSHOT_ORDER = ("fetched_at", "snapshot_id")


def add_listing_columns(parsed_df: DataFrame) -> DataFrame:
    """Extract app information columns from ``fields``, using defaults for missing keys."""
    return with_derived_columns(
        payloads.extract_typed_columns(parsed_df, LISTING_FIELDS), app_id="package_id"
    )


def get_latest_listings(lines_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Build the app information table from each registered app's latest parseable listing."""
    listings_df = add_listing_columns(
        payloads.readable(join_bank_registry(lines_df, registry_df))
    )
    candidates_df = listings_df.selectExpr(*APP_INFO.names, *SNAPSHOT_ORDER)
    return get_latest_per_group(candidates_df, ["app_id"], SNAPSHOT_ORDER).drop(
        *SNAPSHOT_ORDER
    )


def snapshots(lines_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Return all parseable listings for registered apps, leaving missing fields null."""
    listings_df = payloads.extract_typed_columns(
        payloads.readable(join_bank_registry(lines_df, registry_df)),
        LISTING_FIELDS,
        use_defaults=False,
    )
    return listings_df.selectExpr(
        *SNAPSHOT_ORDER, "bank_code", "lang", "country", *LISTING_FIELDS
    )


def listing_history(snapshots_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each app's title and install tier from :func:`snapshots`."""
    complete_df = snapshots_df.filter(
        f"NOT {is_missing('title')} AND NOT {is_missing('installs')}"
    ).selectExpr("bank_code", *SNAPSHOT_ORDER, "struct(title, installs) AS listing")
    fetch_keys = ["bank_code", "fetched_at"]
    sorted_df = ordered.sort_into_range_partitions(
        get_latest_per_group(complete_df, fetch_keys, ["snapshot_id"]), fetch_keys
    )
    with_previous_df = ordered.add_previous_non_null(
        sorted_df, ["bank_code"], "listing", "before"
    )
    with_period_df = ordered.add_running_total(
        with_previous_df,
        ["bank_code"],
        "int(listing IS DISTINCT FROM before)",
        "period",
    )
    periods_df = materialize(
        with_period_df.groupBy("bank_code", "period", "listing").agg(
            *alias_expressions(valid_from="min(fetched_at)", snapshots="count(*)")
        )
    )
    period_ends_df = periods_df.selectExpr(
        "bank_code", "period - 1 AS period", "valid_from AS valid_to"
    )
    return periods_df.join(period_ends_df, ["bank_code", "period"], "left").selectExpr(
        "bank_code",
        "int(period) AS period",
        "listing.*",
        "valid_from",
        "valid_to",
        "snapshots",
    )


def compute_monthly_growth(snapshots_df: DataFrame) -> DataFrame:
    """Compute monthly closing totals and their change since the previous close from :func:`snapshots`."""
    totals_df = snapshots_df.filter(
        "ratings IS NOT NULL AND reviews IS NOT NULL"
    ).selectExpr(
        "bank_code",
        f"{truncate_to_month('fetched_at')} AS month",
        *SNAPSHOT_ORDER,
        "ratings",
        "reviews",
    )
    closing_totals_df = with_derived_columns(
        get_latest_per_group(totals_df, ["bank_code", "month"], SNAPSHOT_ORDER),
        before="lag(struct(fetched_at, ratings, reviews)) OVER (PARTITION BY bank_code ORDER BY month)",
    )
    elapsed_days = f"({seconds_between('before.fetched_at', 'fetched_at')} / 86400)"
    return closing_totals_df.selectExpr(
        "bank_code",
        "month",
        "fetched_at AS closed_at",
        "ratings",
        "reviews",
        "try_subtract(ratings, before.ratings) AS new_ratings",
        "try_subtract(reviews, before.reviews) AS new_reviews",
        f"try_subtract(ratings, before.ratings) / {elapsed_days} AS ratings_per_day",
    )


def get_daily_closing_scores(snapshots_df: DataFrame) -> DataFrame:
    """Return each app's last valid score (1 to 5) per day from :func:`snapshots`. Supports streaming input."""
    scores_df = snapshots_df.filter("score BETWEEN 1 AND 5").selectExpr(
        "bank_code", "date(fetched_at) AS fetch_day", "score", *SNAPSHOT_ORDER
    )
    return get_latest_per_group(
        scores_df, ["bank_code", "fetch_day"], SNAPSHOT_ORDER
    ).drop(*SNAPSHOT_ORDER)


def add_previous_close(closing_scores_df: DataFrame) -> DataFrame:
    """Add each app's previous available closing day and score to :func:`get_daily_closing_scores` output."""
    bank_window = "OVER (PARTITION BY bank_code ORDER BY fetch_day)"
    return with_derived_columns(
        closing_scores_df,
        previous_day=f"lag(fetch_day) {bank_window}",
        previous_score=f"lag(score) {bank_window}",
    )


def score_drops(compared: DataFrame, min_drop: float = 0.05) -> DataFrame:
    """Filter :func:`add_previous_close` output to days when the closing score fell by more than ``min_drop``."""
    return compared.filter(f"previous_score - score > {min_drop}D")


def join_store_score_as_of(
    cleaned_lines_df: DataFrame, snapshots_df: DataFrame
) -> DataFrame:
    """Join each dated review to the latest store score for its app and market as of the review time.

    Reviews and :func:`snapshots` are sorted into one timeline and the score is forward-filled,
    so each review is compared with at most one snapshot.
    """
    app_market_keys = ["bank_code", "lang", "country"]
    scores_df = snapshots_df.filter("score IS NOT NULL").selectExpr(
        *app_market_keys,
        "fetched_at AS time",
        "false AS is_review",
        "snapshot_id AS id",
        "score AS stars",
    )
    reviews_df = cleaned_lines_df.filter("review_time IS NOT NULL").selectExpr(
        *app_market_keys,
        "review_time AS time",
        "true AS is_review",
        "line_id AS id",
        "rating AS stars",
    )
    with cached(scores_df.unionByName(reviews_df)) as events_df:
        timeline_df = ordered.sort_into_range_partitions(
            events_df, [*app_market_keys, "time", "is_review", "id"]
        )
    return (
        ordered.add_previous_non_null(
            timeline_df,
            app_market_keys,
            "if(is_review, NULL, struct(id, stars))",
            "shown",
        )
        .filter("is_review")
        .selectExpr(
            "id AS line_id",
            "bank_code",
            "time AS review_time",
            "stars AS rating",
            "shown.id AS snapshot_id",
            "shown.stars AS store_score",
            "stars - shown.stars AS rating_gap",
        )
    )


def compute_store_coverage(cleaned_df: DataFrame, app_info_df: DataFrame) -> DataFrame:
    """Compute each listing's share of store reviews collected and the gap between mean rating and store score."""
    collected_df = cleaned_df.groupBy("bank_code").agg(
        *alias_expressions(collected="count(*)", mean_rating="avg(rating)")
    )
    joined_df = with_derived_columns(
        app_info_df.join(collected_df, "bank_code", "left"),
        collected="coalesce(collected, 0)",
        store_score="nullif(nanvl(score, 0), 0)",
    )
    return joined_df.selectExpr(
        "app_id",
        "bank_code",
        "collected",
        f"if(reviews > 0, {percent('collected', 'reviews')}, NULL) AS coverage_pct",
        "mean_rating",
        "store_score",
        "mean_rating - store_score AS score_gap",
        f"{parse_install_tier('installs')} AS min_installs",
    )
