"""Temperament trait analyses.

Functions that take ``staged`` count rows, each with its own traits. Functions that take ``bridge``
count breed ids, with traits merged across rows that share an id.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studbook.functions.evaluation import with_pushdown_barrier
from studbook.operators.baskets import find_frequent_pairs, find_frequent_itemsets
from studbook.operators.joins import join_lookup
from studbook.operators.ranking import rank_by
from studbook.operators.rows import drop_null_rows
from studbook.operators.set_similarity import find_similar_sets
from studbook.operators.sketches import find_heavy_hitters
from studbook.plans.marts import HEIGHT, LIFE_SPAN, WEIGHT
from studbook.plans.staging import trait_list, trait_mentions
from studbook.session import checkpointed


def _trait_counts(
    staged: DataFrame, group_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Count ``n_breeds`` per group and trait; ``n_rows`` sums to the number of rows with traits."""
    mentions = staged.select(
        "*", F.posexplode(trait_list()).alias("place", "trait_key")
    )
    counts = mentions.groupBy(*group_cols, "trait_key").agg(
        F.count("*").alias("n_breeds"),
        F.count_if(F.col("place") == 0).alias("n_rows"),
        *aggregates
    )
    return checkpointed(counts)


def _trait_memberships(bridge: DataFrame) -> DataFrame:
    return (
        drop_null_rows(bridge, "breed_id")
        .select("breed_id", "trait_key")
        .toDF("owner", "item")
    )


def trait_summary(staged: DataFrame) -> DataFrame:
    """Return each trait's frequency and the mean size and life span of the breeds that have it."""
    means = {
        "avg_weight_kg": WEIGHT,
        "avg_height_cm": HEIGHT,
        "avg_life_span_years": LIFE_SPAN,
    }
    counts = _trait_counts(
        staged, [], *(F.avg(c).alias(name) for name, c in means.items())
    )
    share = F.col("n_breeds") / counts.agg(F.sum("n_rows")).scalar()
    return rank_by(counts, "n_breeds", "trait_rank").select(
        "trait_key", "n_breeds", share.alias("share_of_breeds"), "trait_rank", *means
    )


def top_traits_by_weight_class(staged: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each weight class's top traits, including ties, and their lift over all classes."""
    counts = _trait_counts(drop_null_rows(staged, "weight_class"), ["weight_class"])
    class_sizes = counts.groupBy("weight_class").agg(
        F.sum("n_rows").alias("class_rows")
    )
    trait_total = F.sum("n_breeds").over(Window.partitionBy("trait_key"))
    with_totals = counts.withColumn("in_any_class", trait_total)
    top_traits = rank_by(with_totals, "n_breeds", "trait_rank", ["weight_class"], top_n)
    share = F.col("n_breeds") / F.col("class_rows")
    overall_share = F.col("in_any_class") / counts.agg(F.sum("n_rows")).scalar()
    return join_lookup(top_traits, class_sizes, ["weight_class"]).select(
        "weight_class",
        "trait_key",
        "n_breeds",
        "trait_rank",
        share.alias("share_of_class"),
        (share / overall_share).alias("lift"),
    )


def breeds_matching(
    staged: DataFrame, required: Sequence[str], excluded: Sequence[str]
) -> DataFrame:
    """Return breeds with all required and no excluded traits, ranked by life span per class."""

    def to_key_array(traits: Sequence[str]) -> Column:
        return F.lit([trait.lower() for trait in traits]).cast("array<string>")

    matching = (
        staged.withColumn("traits", with_pushdown_barrier(trait_list()))
        .filter(F.array_size(F.array_except(to_key_array(required), "traits")) == 0)
        .filter(~F.arrays_overlap(to_key_array(excluded), "traits"))
        .select("breed_id", "breed_name", "weight_class", LIFE_SPAN)
    )
    return rank_by(checkpointed(matching), LIFE_SPAN, "rank_in_class", ["weight_class"])


def pair_affinity(bridge: DataFrame, min_breeds: int = 3) -> DataFrame:
    """Compute support, confidence and lift for trait pairs in at least ``min_breeds`` breeds."""
    memberships = checkpointed(_trait_memberships(bridge))
    n_breeds = memberships.agg(F.count_distinct("owner")).scalar()
    n_both = F.col("n_both")
    n_a = F.col("n_a")
    n_b = F.col("n_b")
    return find_frequent_pairs(memberships, min_breeds).select(
        F.col("item_a").alias("trait_a"),
        F.col("item_b").alias("trait_b"),
        n_both,
        n_a,
        n_b,
        (n_both / n_a).alias("confidence_a_to_b"),
        (n_both / n_b).alias("confidence_b_to_a"),
        ((n_both / n_a) * (n_breeds / n_b)).alias("lift"),
    )


def frequent_trait_sets(
    staged: DataFrame,
    max_size: int = 4,
    min_breeds: int = 3,
    min_support: Fraction = Fraction(1, 500),
) -> DataFrame:
    """Find frequent itemsets of up to ``max_size`` traits."""
    baskets = staged.select(with_pushdown_barrier(trait_list()).alias("items"))
    return find_frequent_itemsets(baskets, max_size, min_breeds, min_support).select(
        F.array_join("itemset", ",").alias("trait_set"),
        F.array_size("itemset").alias("set_size"),
        F.col("n").alias("n_breeds"),
        "support",
    )


def similar_breeds(
    bridge: DataFrame,
    threshold: Fraction = Fraction(4, 5),
    top_n: int = 5,
    min_traits: int = 3,
) -> DataFrame:
    """Return each breed's ``top_n`` nearest neighbours by Jaccard similarity of traits."""
    matches = find_similar_sets(
        _trait_memberships(bridge), threshold, top_n, min_traits
    )
    return matches.withColumnsRenamed({"owner": "breed_id", "neighbour": "similar_id"})


def heavy_hitter_traits(history: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find every trait with at least ``min_share`` of all mentions, regardless of cardinality."""
    heavy_hitters = find_heavy_hitters(trait_mentions(history), "trait_key", min_share)
    return heavy_hitters.toDF("trait_key", "est_mentions", "total_mentions")
