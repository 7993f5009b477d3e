"""Exact frequent pair and itemset counts that scale to very large baskets."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studbook.functions.hashing import fingerprint
from studbook.operators.joins import broadcast_if_small, join_lookup
from studbook.operators.ranking import top_n_per_group
from studbook.operators.rows import union_all
from studbook.session import checkpointed

ITEMS_PER_TILE = 64


def find_frequent_pairs(
    owner_items: DataFrame, min_owners: int, tile_size: int = ITEMS_PER_TILE
) -> DataFrame:
    """Return pairs ``item_a < item_b`` shared by at least ``min_owners`` owners, with counts.

    ``owner_items`` holds distinct ``(owner, item)`` rows. ``n_both`` counts the owners of both
    items, and ``n_a`` and ``n_b`` count the owners of each item.

    Pair generation is quadratic in basket size, and a catch-all owner has nearly every item. To
    limit skew, each item's ``min_owners - 1`` largest baskets are excluded from candidate
    generation. A frequent pair must still occur in a smaller basket, so only the candidates found
    there are looked up in the excluded baskets.
    """
    basket_sizes = owner_items.groupBy("owner").agg(F.count("*").alias("width"))
    owner_items = checkpointed(join_lookup(owner_items, basket_sizes, ["owner"]))
    item_stats = broadcast_if_small(
        _compute_item_stats(owner_items, set_aside=min_owners - 1)
    )

    candidate_items = join_lookup(owner_items, item_stats, ["item"]).filter(
        ~F.array_contains("widest", F.col("owner"))
    )
    pairs = (
        _generate_tiled_pairs(candidate_items, tile_size)
        .groupBy("item_a", "item_b")
        .count()
    )
    for side in "ab":
        side_stats = item_stats.toDF(
            *(f"{column}_{side}" for column in item_stats.columns)
        )
        pairs = join_lookup(pairs, side_stats, [f"item_{side}"])

    def build_lookup_keys(owners: Column, item: str) -> Column:
        return F.transform(
            owners, lambda o: F.struct(o.alias("owner"), F.col(item).alias("item"))
        )

    lookup_keys = F.concat(
        build_lookup_keys(F.col("widest_a"), "item_b"),
        build_lookup_keys(F.array_except("widest_b", "widest_a"), "item_a"),
    )
    joined = join_lookup(
        pairs.select("*", F.inline_outer(lookup_keys)),
        owner_items,
        ["owner", "item"],
        "left",
    )
    return (
        joined.groupBy("item_a", "item_b", "n_a", "n_b")
        .agg((F.max("count") + F.count("width")).alias("n_both"))
        .filter(F.col("n_both") >= min_owners)
    )


def _compute_item_stats(owner_items: DataFrame, set_aside: int) -> DataFrame:
    """Return the owner count ``n`` of each item with more than ``set_aside`` owners.

    ``widest`` lists the item's ``set_aside`` owners with the largest baskets.
    """
    largest_baskets = (
        top_n_per_group(owner_items, set_aside + 1, ["item"], F.desc("width"), "owner")
        .groupBy("item")
        .agg(
            F.collect_list(F.when(F.col("place") <= set_aside, F.col("owner"))).alias(
                "widest"
            )
        )
    )
    owner_counts = owner_items.groupBy("item").agg(F.count("*").alias("n"))
    return owner_counts.filter(F.col("n") > set_aside).join(largest_baskets, "item")


def _generate_tiled_pairs(owner_items: DataFrame, tile_size: int) -> DataFrame:
    """Generate each owner's item pairs.

    Large baskets are split into hash buckets, and each tile covers one pair of buckets.
    """
    n_buckets = F.ceil(F.col("width") / tile_size)
    bucket, other = F.col("strip"), F.col("other")
    tiles = (
        owner_items.withColumn("strip", F.pmod(F.xxhash64("item"), n_buckets))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_buckets - 1)))
        .groupBy(
            "owner",
            F.least(bucket, other).alias("row"),
            F.greatest(bucket, other).alias("col"),
        )
        .agg(
            F.collect_list(F.when(bucket <= other, F.col("item"))).alias("row_items"),
            F.collect_list(F.when(bucket >= other, F.col("item"))).alias("col_items"),
        )
    )
    return (
        tiles.withColumn("x", F.explode("row_items"))
        .withColumn("y", F.explode("col_items"))
        .filter((F.col("row") < F.col("col")) | (F.col("x") < F.col("y")))
        .select(F.least("x", "y").alias("item_a"), F.greatest("x", "y").alias("item_b"))
    )


def find_frequent_itemsets(
    baskets: DataFrame, max_size: int, min_baskets: int, min_share: Fraction
) -> DataFrame:
    """Return each sorted ``itemset`` of up to ``max_size`` items that meets the minimum support.

    ``baskets`` has the column ``items``, an array of distinct items; empty baskets are ignored.
    ``n`` counts the baskets that contain an itemset and ``support`` is their fraction of the total.

    The search is level-wise, as in Apriori: each level extends only frequent itemsets, by one item.
    FP-growth cannot limit itemset size, so it would enumerate every subset of a large, frequently
    repeated basket.
    """
    distinct_baskets = checkpointed(
        baskets.filter(F.array_size("items") > 0)
        .groupBy(F.sort_array("items").alias("items"))
        .agg(F.count("*").alias("copies"))
    )
    n_baskets = distinct_baskets.agg(F.sum("copies")).first()[0] or 0
    min_count = max(min_baskets, math.ceil(n_baskets * min_share))

    def count_frequent(occurrences: DataFrame) -> DataFrame:
        counts = occurrences.groupBy("itemset").agg(F.sum("copies").alias("n"))
        return counts.filter(F.col("n") >= min_count)

    singletons = (
        distinct_baskets.withColumn("basket", fingerprint("items"))
        .select("basket", "copies", F.explode("items").alias("item"))
        .withColumn("itemset", F.array("item"))
    )
    levels = [broadcast_if_small(count_frequent(singletons))]
    # Pruning infrequent items lets more baskets be deduplicated.
    pruned = checkpointed(
        join_lookup(singletons, levels[0], ["itemset"], "left_semi")
        .groupBy("basket", "copies")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .groupBy("items")
        .agg(F.sum("copies").alias("copies"))
    )
    n_partitions = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    occurrences = _add_later_item(pruned.withColumn("itemset", F.slice("items", 1, 0)))
    for size in range(2, max_size + 1):
        # Repartition to spread a large basket's itemsets before extending them. The partition
        # count is explicit because AQE would coalesce partitions based on the small input size.
        occurrences = _add_later_item(
            occurrences.repartition(n_partitions, "itemset", "items")
        )
        if size == max_size:
            levels.append(count_frequent(occurrences))
        else:
            levels.append(broadcast_if_small(count_frequent(occurrences)))
            occurrences = join_lookup(occurrences, levels[-1], ["itemset"], "left_semi")
    return union_all(levels).withColumn("support", F.try_divide("n", F.lit(n_baskets)))


def _add_later_item(occurrences: DataFrame) -> DataFrame:
    """Extend each ``itemset`` with each of its ``items``, keeping only the subsequent items."""
    return occurrences.select("*", F.posexplode("items").alias("place", "item")).select(
        F.concat("itemset", F.array("item")).alias("itemset"),
        F.slice("items", F.col("place") + 2, F.array_size("items")).alias("items"),
        "copies",
    )
