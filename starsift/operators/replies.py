"""Measure how long banks take to reply to reviews."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, product

from starsift.functions.expressions import with_derived_columns, alias_expressions
from starsift.functions.missing import is_missing
from starsift.functions.text import is_not_blank
from starsift.functions.times import parse_timestamp
from starsift.operators import ingest
from starsift.sources import payloads


def compute_reply_wait_times(lines_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Compute each review's ``answered`` flag and wait time in ``hours``, rounded up.

    Unanswered reviews are right-censored at their last fetch. Reviews without parseable timestamps are excluded.
    """
    parsed_df = with_derived_columns(
        payloads.readable(ingest.join_bank_registry(lines_df, registry_df)),
        replied_at="fields['repliedAt']",
    )
    has_reply = (
        f"(NOT {is_missing('reply_content')} AND {is_not_blank('reply_content')})"
    )
    end_time = f"if(bool_or({has_reply}), min({parse_timestamp('replied_at')}) FILTER (WHERE {has_reply}), max(fetched_at))"
    wait_seconds = (
        f"CAST({end_time} - min({parse_timestamp('review_date')}) AS DECIMAL(18, 6))"
    )
    return (
        ingest.add_review_columns(parsed_df)
        .filter(f"NOT {is_missing('review_id')}")
        .groupBy("bank_code", "review_id")
        .agg(*alias_expressions(answered=f"bool_or({has_reply})", seconds=wait_seconds))
        .filter("seconds >= 0")
        .selectExpr(
            "bank_code",
            "review_id",
            "answered",
            "bigint(ceil(seconds / 3600)) AS hours",
        )
    )


def estimate_reply_curves(wait_times_df: DataFrame) -> DataFrame:
    """Estimate each bank's cumulative reply rate (Kaplan-Meier) from :func:`compute_reply_wait_times` output.

    Unanswered reviews stay in the risk set (``waiting``) until censored, so they do not bias the estimate.
    """
    bank_window = Window.partitionBy("bank_code")
    survival_probability = product(1 - col("answered") / col("waiting")).over(
        bank_window.orderBy("hours")
    )
    return (
        wait_times_df.groupBy("bank_code", "hours")
        .agg(*alias_expressions(reviews="count(*)", answered="count_if(answered)"))
        .withColumn(
            "waiting", F.sum("reviews").over(bank_window.orderBy(desc("hours")))
        )
        .select(
            "bank_code",
            "hours",
            "waiting",
            "answered",
            (100 * (1 - survival_probability)).alias("answered_pct"),
        )
    )
