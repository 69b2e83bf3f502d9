"""Queries on review length and text content."""

from pyspark.sql import DataFrame, SparkSession

from starsift.models import length_mixture as mixture
from starsift.operators import lengths, wording
from starsift.plans import inputs


def text_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, exact median, minimum and maximum review length per bank."""
    return lengths.compute_length_stats(_load_length_counts(spark, data_dir))


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return length quartiles and tail percentiles per bank. Counting by length is exact and as cheap as a sketch."""
    return lengths.compute_length_percentiles(_load_length_counts(spark, data_dir))


def length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a review length histogram per bank, using 50 equal-width bins shared by all banks."""
    return lengths.histogram(_load_length_counts(spark, data_dir))


def length_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a Gaussian density estimate of review length per bank, scaled to overlay the histogram."""
    return lengths.density(_load_length_counts(spark, data_dir))


def length_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how review length relates to rating and upvotes."""
    return lengths.summarise_by_rating(inputs.load_cleaned_reviews(spark, data_dir))


def length_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a two-component mixture model (terse and detailed) to each bank's review lengths."""
    return mixture.fit_length_mixture(inputs.load_cleaned_reviews(spark, data_dir))


def bank_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-weighted keywords in each bank's reviews."""
    return wording.extract_keywords(inputs.load_repartitioned_reviews(spark, data_dir))


def complaint_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 bigrams per bank that best distinguish negative reviews from positive ones."""
    return wording.complaint_phrases(inputs.load_repartitioned_reviews(spark, data_dir))


def approx_stock_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent review texts, such as "good", that make up at least 0.5% of a star rating's reviews."""
    return wording.find_frequent_phrases(inputs.load_cleaned_reviews(spark, data_dir))


def most_helpful_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bank's top 10 negative and top 10 positive reviews by upvotes."""
    return wording.get_most_helpful_reviews(
        inputs.load_cleaned_reviews(spark, data_dir)
    )


def _load_length_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return lengths.count_by_length(inputs.load_cleaned_reviews(spark, data_dir))
