"""Overview chart data, as a single long-format table suitable for any plotting tool."""

from functools import reduce

from pyspark.sql import DataFrame

from starsift.functions.expressions import literal
from starsift.operators import lengths, ratings
from starsift.workspace import materialize


def overview(cleaned: DataFrame) -> DataFrame:
    """Return one row per data point for four charts: ``ratings``, ``banks``, length ``histogram`` and ``density``."""
    length_counts = materialize(lengths.count_by_length(cleaned))
    rating_counts = ratings.count_by(cleaned, "rating")
    charts = [
        _select_chart_points(
            rating_counts,
            "ratings",
            "'all'",
            "row_number() OVER (ORDER BY rating) - 1",
            "rating",
            "reviews",
        ),
        _select_chart_points(
            ratings.count_by(length_counts, "bank_code", "reviews"),
            "banks",
            "bank_code",
            "0",
            "NULL",
            "reviews",
        ),
        _select_chart_points(
            lengths.histogram(length_counts),
            "histogram",
            "bank_code",
            "bin",
            "bin_start",
            "reviews",
        ),
        _select_chart_points(
            lengths.density(length_counts),
            "density",
            "bank_code",
            "point",
            "length",
            "curve",
        ),
    ]
    return reduce(DataFrame.unionByName, charts)


def _select_chart_points(
    df: DataFrame, chart: str, series: str, point: str, x: str, y: str
) -> DataFrame:
    return df.selectExpr(
        f"{literal(chart)} AS chart",
        f"{series} AS series",
        f"{point} AS point",
        f"double({x}) AS x",
        f"double({y}) AS y",
    )
