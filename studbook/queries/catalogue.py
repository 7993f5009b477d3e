"""Summaries, outlier detection and duplicate detection for the latest catalogue."""

from pyspark.sql import DataFrame, SparkSession

from studbook.plans import catalogue
from studbook.plans.marts import height_lifespan_pairs
from studbook.queries.shared import current_breeds
from studbook.sources.inputs import Data


def group_class_crosstab(spark: SparkSession, data: Data) -> DataFrame:
    """Cross-tabulate breed groups and weight classes, with one column per class."""
    return catalogue.group_class_crosstab(current_breeds(spark, data))


def country_group_rollup(spark: SparkSession, data: Data) -> DataFrame:
    """Roll up the catalogue by country and group, with subtotals, a total and exact medians."""
    return catalogue.country_group_rollup(current_breeds(spark, data))


def longest_lived_per_country(spark: SparkSession, data: Data) -> DataFrame:
    """Return each country's three longest-lived breeds, with ties, and the gap to its mean."""
    return catalogue.longest_lived_per_country(current_breeds(spark, data))


def size_lifespan_rank_correlation(spark: SparkSession, data: Data) -> DataFrame:
    """Compute linear and rank correlations of height, weight and life span.

    A gap between the two suggests outliers.
    """
    return catalogue.measure_correlations(current_breeds(spark, data))


def life_span_outliers(spark: SparkSession, data: Data) -> DataFrame:
    """Find breeds whose life span is far longer or shorter than their height predicts."""
    return catalogue.life_span_outliers(
        height_lifespan_pairs(current_breeds(spark, data))
    )


def robust_lifespan_trend(spark: SparkSession, data: Data) -> DataFrame:
    """A line of life span on height that mistyped life spans cannot pull far."""
    return catalogue.fit_robust_trend(
        height_lifespan_pairs(current_breeds(spark, data))
    )


def scatter_sample(spark: SparkSession, data: Data, per_class: int = 100) -> DataFrame:
    """Return a deterministic, weighted sample of scatter points to plot, stratified by class."""
    return catalogue.sample_scatter_points(current_breeds(spark, data), per_class)


def near_duplicate_names(spark: SparkSession, data: Data) -> DataFrame:
    """Find pairs of names at edit distance 1."""
    return catalogue.find_near_duplicate_names(current_breeds(spark, data))


def breed_alias_clusters(spark: SparkSession, data: Data) -> DataFrame:
    """Cluster ids that refer to one breed or its varieties, linked by names, codes or images."""
    return catalogue.find_alias_clusters(current_breeds(spark, data))
