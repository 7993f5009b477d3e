"""Temperament trait queries: frequency, co-occurrence and breed similarity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from studbook.plans import traits, vocabulary
from studbook.plans.staging import trait_bridge
from studbook.queries.shared import breed_history, current_breeds
from studbook.sources.inputs import Data


def trait_summary(spark: SparkSession, data: Data) -> DataFrame:
    """Return each trait's frequency and rank, and the mean size and life span of its breeds."""
    return traits.trait_summary(current_breeds(spark, data))


def top_traits_by_weight_class(spark: SparkSession, data: Data) -> DataFrame:
    """Return the five most frequent traits per weight class and how typical they are of it."""
    return traits.top_traits_by_weight_class(current_breeds(spark, data))


def trait_pair_affinity(spark: SparkSession, data: Data) -> DataFrame:
    """Return trait pairs shared by at least three breeds, with confidence and lift."""
    return traits.pair_affinity(trait_bridge(current_breeds(spark, data)))


def frequent_trait_sets(spark: SparkSession, data: Data) -> DataFrame:
    """Return itemsets of up to four traits with support of at least three breeds and 0.2%."""
    return traits.frequent_trait_sets(current_breeds(spark, data))


def breeds_matching_traits(
    spark: SparkSession,
    data: Data,
    wanted: Sequence[str] = ("loyal", "friendly"),
    unwanted: Sequence[str] = ("stubborn", "aloof"),
) -> DataFrame:
    """Return breeds with all wanted and no unwanted traits, ranked by life span per class."""
    return traits.breeds_matching(current_breeds(spark, data), wanted, unwanted)


def similar_breeds_by_traits(spark: SparkSession, data: Data) -> DataFrame:
    """Return up to five other breeds per breed with a trait Jaccard similarity of at least 0.8."""
    return traits.similar_breeds(trait_bridge(current_breeds(spark, data)))


def approx_frequent_traits(spark: SparkSession, data: Data) -> DataFrame:
    """Return approximate counts of the traits with at least 1% of all historical occurrences."""
    return traits.heavy_hitter_traits(breed_history(spark, data))


def merge_trait_synonyms(spark: SparkSession, data: Data) -> DataFrame:
    """Map each misspelled, qualified or synonymous trait to its canonical form, with the reason."""
    return vocabulary.canonical_traits(trait_bridge(current_breeds(spark, data)))


def canonical_trait_bridge(spark: SparkSession, data: Data) -> DataFrame:
    """Return the bridge table with all variants of a trait merged into its canonical form."""
    return vocabulary.canonical_bridge(trait_bridge(current_breeds(spark, data)))
