"""Review text analysis: TF-IDF keywords, complaint bigrams, frequent texts and the most upvoted reviews."""

from pyspark.sql import DataFrame

from starsift.functions.expressions import with_derived_columns, alias_expressions
from starsift.functions.ratings import IS_COMPLAINT, IS_PRAISE, STARS
from starsift.functions.text import word_bigrams, words
from starsift.operators.frequent import find_frequent_values
from starsift.operators.ranking import get_earliest_per_group, get_top_n_per_group
from starsift.workspace import materialize


def extract_keywords(
    cleaned: DataFrame, count: int = 20, min_length: int = 3
) -> DataFrame:
    """Return each bank's top words by TF-IDF, with term frequency per bank and document frequency across all banks."""
    reviews = cleaned.filter("bank_code IS NOT NULL")
    # In a sorted array, a word's first occurrence differs from the previous element, so one explode yields term
    # frequency, document frequency and the review count. An outer explode avoids an inferred filter that re-tokenises.
    aggregations = alias_expressions(
        occurrences="count(*)",
        reviews="count_if(word IS DISTINCT FROM get(words, place - 1))",
        opened_reviews="count_if(coalesce(place, 0) = 0)",
    )
    word_counts = materialize(
        reviews.selectExpr(
            "bank_code", f"sort_array({words('review_text', min_length)}) AS words"
        )
        .selectExpr("*", "posexplode_outer(words) AS (place, word)")
        .groupBy("bank_code", "word")
        .agg(*aggregations)
    )
    scored = (
        with_derived_columns(
            word_counts.filter("word IS NOT NULL"),
            rows_with_word="sum(reviews) OVER (PARTITION BY word)",
        )
        .withColumn(
            "all_reviews", word_counts.selectExpr("sum(opened_reviews)").scalar()
        )
        .selectExpr("*", "occurrences * ln(all_reviews / rows_with_word) AS score")
    )
    return get_top_n_per_group(
        scored, ["bank_code"], ["round(score, 6) DESC", "word"], count
    ).selectExpr(
        "bank_code", "position", "word", "occurrences", "rows_with_word", "score"
    )


def complaint_phrases(
    cleaned: DataFrame, count: int = 20, min_complaints: int = 2
) -> DataFrame:
    """Return each bank's top bigrams by complaint-to-praise ratio, with add-one smoothing."""
    phrases = (
        cleaned.filter(f"bank_code IS NOT NULL AND ({IS_COMPLAINT} OR {IS_PRAISE})")
        .selectExpr("bank_code", "rating", f"{words('review_text')} AS words")
        .selectExpr(
            "bank_code",
            "rating",
            f"explode(array_distinct({word_bigrams('words')})) AS phrase",
        )
        .groupBy("bank_code", "phrase")
        .agg(
            *alias_expressions(
                complaints=f"count_if({IS_COMPLAINT})", praises=f"count_if({IS_PRAISE})"
            )
        )
        .filter(f"complaints >= {min_complaints:d}")
        .selectExpr("*", "(complaints + 1) / (praises + 1) AS ratio")
    )
    return get_top_n_per_group(
        phrases, ["bank_code"], ["ratio DESC", "complaints DESC", "phrase"], count
    ).selectExpr("bank_code", "position", "phrase", "complaints", "praises", "ratio")


def find_frequent_phrases(cleaned: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find lowercased full review texts that account for at least ``min_share`` of a star level.

    Counts are approximate, with an error below a tenth of ``min_share``.
    """
    frequent_texts = find_frequent_values(
        with_derived_columns(cleaned, stars=STARS),
        ["stars"],
        "lower(review_text)",
        min_share,
        min_share / 10,
    )
    return frequent_texts.selectExpr(
        "stars", "value AS phrase", "count AS reviews", "total AS level_reviews"
    )


def get_most_helpful_reviews(cleaned: DataFrame, count: int = 10) -> DataFrame:
    """Return each bank's most upvoted complaints and praise, deduplicated by review ID before ranking."""
    output_columns = ["review_id", "rating", "thumbs_up", "review_date", "review_text"]
    sort_keys = [
        "-thumbs_up",
        "review_date IS NULL",
        "-unix_date(review_date)",
        "review_id",
        "review_text",
        "rating",
    ]
    upvoted = cleaned.filter(
        f"bank_code IS NOT NULL AND review_id IS NOT NULL AND thumbs_up > 0 AND ({IS_COMPLAINT} OR {IS_PRAISE})"
    ).selectExpr(
        "bank_code",
        f"if({IS_COMPLAINT}, 'complaint', 'praise') AS side",
        *output_columns,
    )
    deduplicated = get_earliest_per_group(
        upvoted, ["bank_code", "side", "review_id"], sort_keys
    )
    return get_top_n_per_group(
        deduplicated, ["bank_code", "side"], sort_keys, count
    ).selectExpr("bank_code", "side", "position", *output_columns)
