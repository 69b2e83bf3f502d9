"""Adjust bank ratings for each author's rating bias.

The model is ``rating = global mean + bank effect + author effect``, fitted by alternately estimating
the author effects and the bank effects. Reviews are pre-aggregated by user name and bank to handle
skew: even a name that accounts for a third of all reviews has only one row per bank.
"""

from pyspark.sql import DataFrame

from starsift.functions.expressions import with_derived_columns, alias_expressions
from starsift.operators.authors import HAS_NAMED_AUTHOR
from starsift.workspace import materialize


def compute_adjusted_ratings(
    cleaned: DataFrame, iterations: int = 10, shrinkage: float = 5
) -> DataFrame:
    """Return each bank's review count, mean rating and ``adjusted_rating`` (global mean plus bank effect).

    ``shrinkage`` is a pseudo-count of reviews with zero effect. Anonymous reviews have no author effect.
    """
    author_bank_totals = materialize(
        cleaned.filter("bank_code IS NOT NULL")
        .groupBy("user_name", "bank_code")
        .agg(*alias_expressions(reviews="count(*)", rating_sum="sum(rating)"))
    )
    global_mean = f"{author_bank_totals.selectExpr('coalesce(sum(rating_sum) / sum(reviews), 0)').first()[0]!r}D"

    def build_effect_sql(other_effect: str, over: str = "") -> str:
        return f"sum(rating_sum - reviews * ({global_mean} + {other_effect})) {over} / (sum(reviews) {over} + {shrinkage}D)"

    author_effect = f"if({HAS_NAMED_AUTHOR}, {build_effect_sql('bank_effect', 'OVER (PARTITION BY user_name)')}, 0)"
    agg_exprs = dict(
        reviews="sum(reviews)", mean_rating="sum(rating_sum) / sum(reviews)"
    )
    banks = author_bank_totals.groupBy("bank_code").agg(
        *alias_expressions(**agg_exprs, bank_effect="0D")
    )
    for _ in range(iterations):
        authors = with_derived_columns(
            author_bank_totals.join(
                banks.select("bank_code", "bank_effect"), "bank_code"
            ),
            name_effect=author_effect,
        )
        banks = materialize(
            authors.groupBy("bank_code").agg(
                *alias_expressions(
                    **agg_exprs, bank_effect=build_effect_sql("name_effect")
                )
            )
        )
    return banks.selectExpr(
        "bank_code", *agg_exprs, f"{global_mean} + bank_effect AS adjusted_rating"
    )
