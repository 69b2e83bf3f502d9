"""Review length statistics, histograms and density curves.

All results are derived from counts per length. A group's number of distinct lengths is bounded by
its longest text, so exact medians and curves stay cheap regardless of the number of reviews.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starsift.functions.expressions import with_derived_columns, alias_expressions
from starsift.functions.ratings import STARS

HISTOGRAM_BINS = 50

_MEAN_LENGTH = "sum(text_length * reviews) / sum(reviews)"
_BANK_WINDOW = "OVER (PARTITION BY bank_code)"
_MIN_DENSITY = 1e-12
# At twelve bandwidths from its centre, a Gaussian kernel is below 1e-31 of its peak.
_KERNEL_CUTOFF = 12


def count_by_length(cleaned_df: DataFrame) -> DataFrame:
    """Count ``reviews`` per bank and ``text_length``, excluding reviews without a bank code."""
    return (
        cleaned_df.filter("bank_code IS NOT NULL")
        .groupBy("bank_code", "text_length")
        .agg(*alias_expressions(reviews="count(*)"))
    )


def compute_length_stats(counts_df: DataFrame) -> DataFrame:
    """Compute each bank's mean, exact median, minimum and maximum length from :func:`count_by_length` output."""
    return counts_df.groupBy("bank_code").agg(
        *alias_expressions(
            reviews="sum(reviews)",
            mean_length=_MEAN_LENGTH,
            median_length="percentile(text_length, 0.5, reviews)",
            min_length="min(text_length)",
            max_length="max(text_length)",
        )
    )


def compute_length_percentiles(
    counts_df: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute each bank's nearest-rank length percentiles from :func:`count_by_length` output."""
    cumulative_df = with_derived_columns(
        counts_df,
        within="sum(reviews) OVER (PARTITION BY bank_code ORDER BY text_length)",
        total=f"sum(reviews) {_BANK_WINDOW}",
    )
    map_entries = ", ".join(
        f"{p:d}, min(text_length) FILTER (WHERE within * 100 >= total * {p:d})"
        for p in percentiles
    )
    return (
        cumulative_df.groupBy("bank_code")
        .agg(*alias_expressions(reviews="sum(reviews)", picks=f"map({map_entries})"))
        .selectExpr(
            "bank_code", "reviews", "explode(picks) AS (percentile, text_length)"
        )
        .selectExpr("bank_code", "percentile", "reviews", "text_length")
    )


def histogram(counts_df: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Build each bank's histogram from :func:`count_by_length` output, using shared equal-width bins.

    Bins are half-open, except the last, which includes its upper edge. Empty bins are included,
    and a zero-width range is extended by 0.5 on each side.
    """

    def bin_edge(index: str) -> str:
        return f"if({index} = {bins:d}, hi, {index} * ((hi - lo) / {bins:d}) + lo)"

    with_range_df = with_derived_columns(
        _add_length_range(counts_df),
        lo="if(lo = hi, lo - 0.5, lo)",
        hi="if(lo = hi, hi + 0.5, hi)",
    )
    estimated_df = with_derived_columns(
        with_range_df, guess=f"int((text_length - lo) / (hi - lo) * {bins:d})"
    )
    # Rounding can put the estimate one bin off for a length on an edge, so correct it against the edges.
    corrected_bin = f"guess - int(text_length < {bin_edge('guess')}) + int(text_length >= {bin_edge('(guess + 1)')})"
    return (
        with_derived_columns(estimated_df, bin=f"least({corrected_bin}, {bins - 1:d})")
        .repartition("bank_code")
        .groupBy("bank_code", "lo", "hi", "bin")
        .agg(*alias_expressions(reviews="sum(reviews)"))
        .groupBy("bank_code", "lo", "hi")
        .agg(
            *alias_expressions(
                filled="map_from_entries(collect_list(struct(bin, reviews)))"
            )
        )
        .selectExpr("*", f"explode(sequence(0, {bins - 1:d})) AS bin")
        .selectExpr(
            "bank_code",
            "bin",
            f"{bin_edge('bin')} AS bin_start",
            f"{bin_edge('(bin + 1)')} AS bin_end",
            "coalesce(filled[bin], 0) AS reviews",
        )
    )


def density(
    counts_df: DataFrame, num_points: int = 200, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Estimate each bank's Gaussian kernel density on a shared grid from :func:`count_by_length` output.

    The bandwidth follows Scott's rule. ``curve`` is the density scaled to overlay a histogram
    with ``bins`` bins. Banks with a single distinct length have zero variance and are excluded.
    """
    with_mean_df = with_derived_columns(
        _add_length_range(counts_df),
        n=f"sum(reviews) {_BANK_WINDOW}",
        mean=f"sum(text_length * reviews) {_BANK_WINDOW} / sum(reviews) {_BANK_WINDOW}",
    ).filter("reviews < n")
    variance = f"sum(reviews * pow(text_length - mean, 2)) {_BANK_WINDOW} / (n - 1)"
    kernels_df = with_derived_columns(
        with_mean_df,
        bandwidth=f"sqrt({variance}) * pow(n, -0.2D)",
        shortest=f"min(text_length) {_BANK_WINDOW}",
    )

    # Evaluate each kernel only at grid points within the cutoff. The kernel for the bank's shortest
    # length is evaluated on the full grid so that every point gets a row.
    last_index = num_points - 1
    radius = f"if(text_length = shortest, hi - lo, {_KERNEL_CUTOFF} * bandwidth)"
    start = f"greatest(floor((text_length - {radius} - lo) / (hi - lo) * {last_index:d}), 0)"
    end = f"least(ceil((text_length + {radius} - lo) / (hi - lo) * {last_index:d}), {last_index:d})"
    grid_df = with_derived_columns(
        kernels_df.selectExpr(
            "*", f"explode(sequence(int({start}), int({end}))) AS point"
        ),
        length=f"lo + point * (hi - lo) / {last_index:d}",
    )
    kernel_value = "reviews * exp(-pow((length - text_length) / bandwidth, 2) / 2) / (n * bandwidth * sqrt(2 * pi()))"
    density_df = grid_df.groupBy("bank_code", "point").agg(
        *alias_expressions(
            length="max(length)",
            density=f"sum({kernel_value})",
            area=f"max(n * (hi - lo) / {bins:d})",
        )
    )
    thresholded_df = with_derived_columns(
        density_df, density=f"if(density < {_MIN_DENSITY}, 0, density)"
    )
    return thresholded_df.selectExpr(
        "bank_code", "point", "length", "density", "density * area AS curve"
    )


def summarise_by_rating(cleaned_df: DataFrame) -> DataFrame:
    """Compute length quartiles, mean votes and the correlation of length with votes per star rating.

    Votes are pre-aggregated to a mean and variance per length. The correlation over all reviews
    is then derived using the law of total variance.
    """
    per_length_df = (
        with_derived_columns(cleaned_df, stars=STARS)
        .groupBy("stars", "text_length")
        .agg(
            *alias_expressions(
                reviews="count(*)",
                votes="avg(thumbs_up)",
                votes_variance="var_pop(thumbs_up)",
                fewest="min(thumbs_up)",
                most="max(thumbs_up)",
            )
        )
    )
    stars_window = "OVER (PARTITION BY stars)"
    centred_df = with_derived_columns(
        per_length_df,
        dx=f"text_length - sum(text_length * reviews) {stars_window} / sum(reviews) {stars_window}",
        dy=f"votes - sum(votes * reviews) {stars_window} / sum(reviews) {stars_window}",
    )
    corr_denominator = (
        "sqrt(sum(reviews * dx * dx) * sum(reviews * (votes_variance + dy * dy)))"
    )
    return centred_df.groupBy("stars").agg(
        *alias_expressions(
            reviews="sum(reviews)",
            mean_length=_MEAN_LENGTH,
            q1_length="percentile(text_length, 0.25, reviews)",
            median_length="percentile(text_length, 0.5, reviews)",
            q3_length="percentile(text_length, 0.75, reviews)",
            mean_thumbs_up="sum(votes * reviews) / sum(reviews)",
            length_thumbs_corr=f"""if(count(*) > 1 AND min(fewest) < max(most),
                                      try_divide(sum(reviews * dx * dy), {corr_denominator}), NULL)""",
        )
    )


def _add_length_range(counts_df: DataFrame) -> DataFrame:
    """Add ``lo`` and ``hi``, the minimum and maximum length across all banks."""
    # Referencing the count column gives the subquery the same aggregation as the main query, which
    # lets Spark reuse one shuffle for both instead of scanning the reviews again.
    length = "double(if(reviews > 0, text_length, NULL))"
    bounds = counts_df.selectExpr(
        f"struct(min({length}) AS lo, max({length}) AS hi)"
    ).scalar()
    return counts_df.withColumn("bounds", bounds).selectExpr(
        "* EXCEPT (bounds)", "bounds.lo", "bounds.hi"
    )
