"""Cluster breeds into temperament types with a multinomial mixture model over traits.

A breed has about six traits, too few for a topic model such as LDA to find the types. The mixture
is fitted by expectation-maximisation (EM) on every trait of every breed. The model is stored as a
table and joined to the bridge, and only per-type totals are collected to the driver.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studbook.operators.baskets import find_frequent_pairs
from studbook.operators.convergence import iterate_until_converged
from studbook.operators.joins import join_lookup
from studbook.operators.ranking import top_n_per_group
from studbook.operators.rows import drop_null_rows, create_local_df
from studbook.session import scratch_table

# The model is initialised from co-occurring trait pairs. A pair must appear in at least this many
# breeds, with a correlation more than this many standard errors above zero.
MIN_PAIR_BREEDS = 3
MIN_Z_SCORE = 2.0

# EM has converged when an iteration reassigns at most this fraction of all trait mentions.
TOLERANCE = 0.01

SMOOTHING = 0.5
TRAITS_IN_LABEL = 4

_TYPE_SHARES_SCHEMA = "breed_id bigint, type_no int, type_label string, share double, is_main_type boolean"


@dataclass(frozen=True)
class Mixture:
    """Mixture model whose ``traits`` table holds expected ``mentions`` per trait and type."""

    traits: DataFrame
    n_traits: int
    totals: list[float]

    @classmethod
    def of(cls, traits: DataFrame, n_types: int) -> "Mixture":
        """Build a mixture by materialising ``traits`` and computing the per-type totals."""
        traits = scratch_table(traits)
        sums = (F.sum(F.col("mentions")[t]) for t in range(n_types))
        n_traits, *totals = traits.agg(F.count("*"), *sums).first()
        return cls(traits, n_traits, totals)

    def rates(self) -> list[Column]:
        """Return the smoothed probability of a trait within each type."""
        return [
            (F.col("mentions")[t] + SMOOTHING) / (total + SMOOTHING * self.n_traits)
            for t, total in enumerate(self.totals)
        ]

    def shares(self, bridge: DataFrame) -> DataFrame:
        """Compute each breed's ``shares``: its posterior type probabilities, given its traits."""
        log_scores = [
            F.sum(F.log(rate)) + math.log(total + SMOOTHING)
            for rate, total in zip(self.rates(), self.totals)
        ]
        joined = join_lookup(bridge, self.traits, ["trait_key"])
        weight_exprs = [
            f"exp(scores[{t}] - array_max(scores))" for t in range(len(log_scores))
        ]
        shares_sql = ", ".join(
            f"{expr} / ({' + '.join(weight_exprs)})" for expr in weight_exprs
        )
        scored = joined.groupBy("breed_id").agg(F.array(*log_scores).alias("scores"))
        return scored.selectExpr("breed_id", f"array({shares_sql}) AS shares")

    def refined(self, bridge: DataFrame) -> tuple["Mixture", float]:
        """Run one EM iteration and return the new mixture and the number of reassigned mentions."""
        types = range(len(self.totals))
        expected = (
            join_lookup(bridge, self.shares(bridge), ["breed_id"])
            .groupBy("trait_key")
            .agg(F.array(*(F.sum(F.col("shares")[t]) for t in types)).alias("expected"))
        )
        delta = (
            sum(F.abs(F.col("expected")[t] - F.col("mentions")[t]) for t in types) / 2
        )
        updated = expected.join(self.traits, "trait_key").select(
            "trait_key", "expected", delta
        )
        mixture = Mixture.of(updated.toDF("trait_key", "mentions", "moved"), len(types))
        return mixture, mixture.traits.agg(F.sum("moved")).first()[0]

    def labels(self) -> list[str]:
        """Label each type with the traits that are both frequent and over-represented in it."""
        types = range(len(self.totals))
        base_rate = (sum(F.col("mentions")[t] for t in types) + SMOOTHING) / (
            sum(self.totals) + SMOOTHING * self.n_traits
        )
        kl_terms = F.array(
            *(F.round(rate * F.log(rate / base_rate), 9) for rate in self.rates())
        )
        by_type = self.traits.select(
            "trait_key", F.posexplode(kl_terms).alias("type", "telling")
        )
        ranked = top_n_per_group(
            by_type, TRAITS_IN_LABEL, ["type"], F.desc("telling"), "trait_key"
        )
        rows = sorted(ranked.collect(), key=lambda row: row.place)
        return [
            ", ".join(row.trait_key for row in rows if row.type == t) for t in types
        ]


def type_shares(bridge: DataFrame, n_types: int) -> DataFrame:
    """Return ``type_no``, ``type_label``, ``share`` and ``is_main_type`` per breed and type.

    A breed's shares sum to 1. Types are numbered in descending order of size. There are fewer than
    ``n_types`` only if the catalogue has fewer traits than that.
    """
    bridge = scratch_table(
        drop_null_rows(bridge, "breed_id").select("breed_id", "trait_key")
    )
    if bridge.isEmpty():
        return create_local_df(bridge.sparkSession, [], _TYPE_SHARES_SCHEMA)
    mixture = _initialize_mixture(bridge, n_types)
    for _ in iterate_until_converged("temperament types"):
        mixture, delta = mixture.refined(bridge)
        if delta <= TOLERANCE * sum(mixture.totals):
            break

    by_size = sorted(
        range(len(mixture.totals)), key=lambda t: -round(mixture.totals[t], 6)
    )
    labels = mixture.labels()
    shares = F.array(*(F.col("shares")[t] for t in by_size))
    type_no = F.col("place") + 1
    main_type = F.array_position(shares, F.array_max(shares))
    return (
        mixture.shares(bridge)
        .select(
            "breed_id",
            main_type.alias("main"),
            F.posexplode(shares).alias("place", "share"),
        )
        .select(
            "breed_id",
            type_no.alias("type_no"),
            F.get(F.lit([labels[t] for t in by_size]), "place").alias("type_label"),
            "share",
            (type_no == F.col("main")).alias("is_main_type"),
        )
    )


def _trait_associations(bridge: DataFrame) -> DataFrame:
    """Return the ``z_score`` of each correlated ``trait_key``/``other`` pair, in both orders."""
    n_breeds = float(bridge.select("breed_id").distinct().count())
    p_a, p_b, p_both = (
        F.col(count_col) / n_breeds for count_col in ("n_a", "n_b", "n_both")
    )
    z_score = F.try_divide(
        p_both - p_a * p_b, F.sqrt(p_a * (1 - p_a) * p_b * (1 - p_b) / n_breeds)
    )
    edges = F.stack(F.lit(2), "item_a", "item_b", "item_b", "item_a").alias(
        "trait_key", "other"
    )
    pairs = find_frequent_pairs(bridge.toDF("owner", "item"), MIN_PAIR_BREEDS)
    associations = pairs.select(edges, F.round(z_score, 6).alias("z_score"))
    return associations.filter(F.col("z_score") > MIN_Z_SCORE)


def _initialize_mixture(bridge: DataFrame, n_types: int) -> Mixture:
    """Seed each type with the trait most associated with traits not covered by earlier seeds."""
    trait = F.col("trait_key")
    other = F.col("other")
    z_score = F.col("z_score")
    self_pairs = bridge.select(
        trait, trait.alias("other"), F.lit(0.0).alias("z_score")
    ).distinct()
    pairs = scratch_table(_trait_associations(bridge).union(self_pairs))
    seeds = []
    for _ in range(n_types):
        covered = pairs.filter(trait.isin(seeds)).select(other)
        uncovered_pairs = pairs.join(covered, "other", "left_anti")
        uncovered_pairs = uncovered_pairs.join(
            covered.toDF("trait_key"), "trait_key", "left_anti"
        )
        candidates = uncovered_pairs.unionByName(
            pairs.filter((trait == other) & ~trait.isin(seeds))
        )
        seed_scores = candidates.groupBy(trait).agg(
            F.round(F.sum(z_score**2), 6).alias("appeal")
        )
        seeds += [
            row.trait_key
            for row in seed_scores.orderBy(F.desc("appeal"), trait).take(1)
        ]

    def initial_weight(seed: str) -> Column:
        seed_weight = F.when(trait == seed, F.max(z_score) + 1)
        return seed_weight.otherwise(
            F.zeroifnull(F.max(F.when(other == seed, z_score)))
        )

    weights = F.array(*map(initial_weight, seeds)).alias("mentions")
    return Mixture.of(pairs.groupBy(trait).agg(weights), len(seeds))
