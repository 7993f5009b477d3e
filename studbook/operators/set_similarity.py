"""Exact nearest neighbours by Jaccard similarity, without comparing all sets that share an item.

Identical sets are deduplicated first. Pairs of distinct sets are then found in one of three ways:

* Small sets are joined on their intersection, which each generates by deleting up to two items.
* Large sets have too many such subsets. They are partitioned into slices, and two sets with a
  nearly identical slice become a candidate pair (Deng, Li, Wen and Feng, VLDB 2015).
* When many large sets share a slice (a hot signature), one is chosen as a pivot. Its
  near-duplicates skip pairwise comparison and are joined like small sets, on variants generated by
  editing them towards the pivot. The remaining sets are compared only if they also share one of
  their rarest items (prefix filtering; Chaudhuri, Ganti and Kaushik, ICDE 2006).

A set's ``digest`` is the XOR of its items' 128-bit hashes, so adding or removing an item takes one
more XOR, and large sets never need to be collected.
"""

import math
from fractions import Fraction
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studbook.functions.evaluation import collection_literal
from studbook.functions.hashing import fingerprint
from studbook.operators.joins import join_lookup
from studbook.operators.ranking import top_n_per_group
from studbook.operators.rows import union_all
from studbook.session import checkpointed

# A set is small if deleting more items than this would drop its similarity below the threshold.
MAX_DELETIONS = 2

# Growth factor between size classes. Large sets in the same class get the same number of slices.
SIZE_CLASS_GROWTH = 1.3

# A slice signature is hot if more large sets than this share it.
MAX_UNCROWDED = 16

# Maximum number of items in which a near-duplicate can differ from its pivot.
MAX_DIFFERENCES = 8

_PAIR_COLUMNS = ["set_id", "size", "other_id", "other_size"]


def find_similar_sets(
    members: DataFrame, threshold: Fraction, top: int, min_size: int = 1
) -> DataFrame:
    """Return each owner's ``top`` nearest neighbours with similarity of at least ``threshold``.

    ``members`` must contain distinct ``(owner, item)`` rows. The result has ``owner``,
    ``neighbour``, ``match_rank``, ``n_shared`` and ``jaccard``. Ties are broken by ascending
    ``neighbour``.
    """
    # Keep one extra match throughout, because self-matches are removed at the end.
    keep = top + 1
    items = checkpointed(members.select("owner", fingerprint("item").alias("item")))
    owners = (
        items.groupBy("owner")
        .agg(_aggregate_xor(F.col("item")).alias("digest"), F.count("*").alias("size"))
        .filter(F.col("size") >= min_size)
    )
    sets = checkpointed(
        top_n_per_group(owners, keep, ["digest", "size"], "owner")
        .groupBy("digest", "size")
        .agg(
            F.min("owner").alias("set_id"),
            F.collect_list("owner").alias("first_owners"),
        )
    )
    set_metadata = sets.drop("first_owners")
    set_items = join_lookup(
        items.withColumnRenamed("owner", "set_id"), set_metadata, ["set_id"]
    )

    self_pairs = set_metadata.select("set_id", "size", "set_id", "size", "size").toDF(
        *_PAIR_COLUMNS, "n_shared"
    )
    pair_dfs = [self_pairs, _find_small_set_pairs(set_items, threshold, keep)]
    pair_dfs += _find_large_set_pairs(set_items, set_metadata, threshold, keep)
    pairs = union_all(pair_dfs).filter(
        _meets_min_ratio(F.col("n_shared"), _union_size(), threshold)
    )

    non_self_matches = F.filter(
        "matches", lambda match: match["neighbour"] != F.col("owner")
    )
    return (
        join_lookup(owners, _select_top_matches(pairs, sets, keep), ["digest"])
        .select(
            "owner",
            F.posexplode(F.slice(non_self_matches, 1, top)).alias("place", "match"),
        )
        .select(
            "owner",
            "match.neighbour",
            (F.col("place") + 1).alias("match_rank"),
            F.col("match.n_shared").cast("int").alias("n_shared"),
            "match.jaccard",
        )
    )


def _max_small_set_size(threshold: Fraction) -> int:
    return math.ceil((MAX_DELETIONS + 1) / (1 - threshold)) - 1


def _find_small_set_pairs(
    set_items: DataFrame, threshold: Fraction, keep: int
) -> DataFrame:
    max_size = _max_small_set_size(threshold)
    small_sets = set_items.filter(F.col("size") <= max_size).groupBy(
        "set_id", "size", "digest"
    )
    max_deletions = [math.floor(size * (1 - threshold)) for size in range(max_size + 1)]
    variants = _generate_set_variants(
        small_sets.agg(F.collect_list("item").alias("flippable")), max_deletions
    )
    return _find_shared_variant_pairs(variants, keep)


def _generate_set_variants(sets: DataFrame, max_flips: list[int]) -> DataFrame:
    """Generate each set's variants by flipping (adding or removing) some ``flippable`` items.

    ``point`` is the variant's digest and ``flips`` is the number of items flipped, which is at most
    ``max_flips[n]`` for a set with ``n`` flippable items.
    """
    flips_by_size = [
        [
            indices
            for n_flips in range(limit + 1)
            for indices in combinations(range(n), n_flips)
        ]
        for n, limit in enumerate(max_flips)
    ]
    flip_indices = F.get(
        collection_literal(flips_by_size, "array<array<array<int>>>"),
        F.array_size("flippable"),
    )
    variant_digest = F.aggregate(
        "chosen", "digest", lambda digest, i: _xor(digest, F.get("flippable", i))
    )
    return sets.withColumn("chosen", F.explode(flip_indices)).select(
        "set_id",
        "size",
        variant_digest.alias("point"),
        F.array_size("chosen").alias("flips"),
    )


def _find_shared_variant_pairs(variants: DataFrame, keep: int) -> DataFrame:
    """Return pairs of sets that share a variant. ``variants`` must contain distinct rows.

    ``n_shared`` is a lower bound, and is exact for the variant where the two sets flip disjoint
    items. Sets with the same size and flip count get the same bound, so only the first ``keep`` of
    them can be among another set's top matches. A variant shared by a million sets therefore
    produces only a few rows per set.
    """
    top_variants = _rename_as_other(
        top_n_per_group(variants, keep, ["point", "size", "flips"], "set_id")
    )
    n_unflipped = (
        F.col("size") + F.col("other_size") - F.col("flips") - F.col("other_flips")
    )
    return (
        join_lookup(variants, top_variants, ["point"])
        .filter(F.col("set_id") != F.col("other_id"))
        .select(*_PAIR_COLUMNS, F.shiftright(n_unflipped, 1).alias("n_shared"))
    )


def _find_large_set_pairs(
    set_items: DataFrame, set_metadata: DataFrame, threshold: Fraction, keep: int
) -> list[DataFrame]:
    """Find potential matches among sets that are large or could be similar to a large set."""
    is_eligible = F.col("size") >= math.ceil(
        (_max_small_set_size(threshold) + 1) * threshold
    )
    set_items = checkpointed(set_items.filter(is_eligible))
    set_metadata = set_metadata.filter(is_eligible)
    slices = checkpointed(_compute_slice_signatures(set_items, set_metadata, threshold))
    hot_signatures = (
        slices.filter("is_whole")
        .groupBy("signature")
        .agg(
            F.count("*").alias("n"),
            F.min_by("set_id", F.xxhash64("set_id")).alias("pivot"),
        )
        .filter(F.col("n") > MAX_UNCROWDED)
    )
    if hot_signatures.isEmpty():
        return [
            _verify_candidates(_sharing_a_slice(slices, slices), set_items, threshold)
        ]

    slices = checkpointed(join_lookup(slices, hot_signatures, ["signature"], "left"))
    near_duplicates = checkpointed(_find_sets_near_pivot(slices, set_items))
    tagged_slices = join_lookup(slices, near_duplicates, ["pivot", "set_id"], "left")
    tagged_slices = checkpointed(
        _split_hot_signatures(tagged_slices, set_items, threshold)
    )
    near_pivot = tagged_slices.filter(F.isnotnull("flippable"))
    remaining = tagged_slices.filter(F.isnull("flippable"))
    candidates = _sharing_a_slice(remaining, tagged_slices).unionByName(
        _sharing_a_slice(near_pivot, remaining)
    )
    variants = _generate_set_variants(
        near_duplicates.join(set_metadata, "set_id"), list(range(MAX_DIFFERENCES + 1))
    )
    return [
        _verify_candidates(candidates, set_items, threshold),
        _find_shared_variant_pairs(variants.distinct(), keep),
    ]


def _compute_slice_signatures(
    set_items: DataFrame, set_metadata: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compute a ``signature`` for each slice of each set and for each single-item deletion from it.

    Items are hash-partitioned into more slices than half the number of items in which two similar
    sets can differ, so at least one slice differs by at most one item. The slice count depends on
    the larger set's size class, so a set is partitioned once for each class a match could have.
    """

    def size_class(size: Column) -> Column:
        return F.ceil(F.log(SIZE_CLASS_GROWTH, size))

    size_classes = F.sequence(
        size_class(F.greatest("size", F.lit(_max_small_set_size(threshold) + 1))),
        size_class(
            F.floor(F.col("size") * threshold.denominator / threshold.numerator)
        ),
    )
    slices_per_item = float((1 - threshold) / (1 + threshold))
    n_slices = (
        F.floor(F.pow(F.lit(SIZE_CLASS_GROWTH), "size_class") * slices_per_item) + 1
    )
    slice_key = ["set_id", "size", "size_class", "slice"]
    item_rows = (
        set_items.withColumn("size_class", F.explode(size_classes))
        .withColumn("slice", F.pmod("item.high", n_slices))
        .select(
            *slice_key, F.col("item.low").alias("hash"), F.lit(False).alias("is_whole")
        )
    )
    # A zero-hash sentinel per slice represents deleting no item, and gives empty slices a row.
    sentinel_rows = (
        set_metadata.withColumn("size_class", F.explode(size_classes))
        .withColumn("slice", F.explode(F.sequence(F.lit(0), n_slices - 1)))
        .select(
            *slice_key,
            F.lit(0).cast("long").alias("hash"),
            F.lit(True).alias("is_whole")
        )
    )
    remaining_hash = (
        F.bit_xor("hash").over(Window.partitionBy(*slice_key)).bitwiseXOR(F.col("hash"))
    )
    signature = F.xxhash64("size_class", "slice", remaining_hash).alias("signature")
    return item_rows.unionByName(sentinel_rows).select(
        "set_id", "size", "is_whole", signature
    )


def _split_hot_signatures(
    slices: DataFrame, set_items: DataFrame, threshold: Fraction
) -> DataFrame:
    """Replace each hot ``signature`` with one signature per item in the set's prefix.

    The threshold limits how many of a set's items can be missing from a similar set. The prefix
    holds that many items plus one, rarest first, so the prefixes of similar sets always overlap.
    """
    hot_slices = slices.filter(F.isnotnull("pivot"))
    hot_set_items = set_items.join(hot_slices, "set_id", "left_semi")
    frequencies = hot_set_items.groupBy("item").agg(F.count("*").alias("frequency"))
    rarity_rank = F.row_number().over(
        Window.partitionBy("set_id").orderBy("frequency", "item")
    )
    prefix_items = (
        join_lookup(hot_set_items, frequencies, ["item"])
        .withColumn("n_left", F.col("size") - rarity_rank + 1)
        .filter(_meets_min_ratio(F.col("n_left"), F.col("size"), threshold))
    )
    split_slices = hot_slices.join(prefix_items.select("set_id", "item"), "set_id")
    split_slices = split_slices.withColumn(
        "signature", F.xxhash64("signature", "item")
    ).drop("item")
    return slices.filter(F.isnull("pivot")).unionByName(split_slices)


def _sharing_a_slice(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join ``left`` signatures to whole slices in ``right`` and return each pair in both orders."""
    columns = ["set_id", "size", "signature"]
    whole_slices = _rename_as_other(right.filter("is_whole").select(*columns))
    return (
        join_lookup(left.select(*columns), whole_slices, ["signature"])
        .filter(F.col("set_id") != F.col("other_id"))
        .select(
            F.stack(
                F.lit(2), *_PAIR_COLUMNS, *_PAIR_COLUMNS[2:], *_PAIR_COLUMNS[:2]
            ).alias(*_PAIR_COLUMNS)
        )
    )


def _verify_candidates(
    candidates: DataFrame, set_items: DataFrame, threshold: Fraction
) -> DataFrame:
    """Filter candidate pairs by size and compute their exact intersection size, ``n_shared``."""
    smaller = F.least("size", "other_size")
    larger = F.greatest("size", "other_size")
    size_filter = (larger > _max_small_set_size(threshold)) & _meets_min_ratio(
        smaller, larger, threshold
    )
    items = set_items.select("set_id", "item")
    candidate_items = join_lookup(
        candidates.filter(size_filter).distinct(), items, ["set_id"]
    )
    shared_items = join_lookup(
        candidate_items, _rename_as_other(items), ["other_id", "item"], "left_semi"
    )
    return shared_items.groupBy(*_PAIR_COLUMNS).agg(F.count("*").alias("n_shared"))


def _find_sets_near_pivot(slices: DataFrame, set_items: DataFrame) -> DataFrame:
    """Find near-duplicates of each ``pivot``, with the symmetric difference as ``flippable``."""
    pair_key = ["pivot", "set_id"]
    pivot_pairs = slices.filter(F.isnotnull("pivot")).select(*pair_key).distinct()
    items = set_items.select(F.col("set_id").alias("holder"), "item")
    pair_members = pivot_pairs.withColumn("holder", F.explode(F.array(*pair_key)))
    pair_items = join_lookup(pair_members, items, ["holder"])
    differences = (
        pair_items.groupBy(*pair_key, "item").count().filter(F.col("count") == 1)
    )
    capped_differences = top_n_per_group(
        differences, MAX_DIFFERENCES + 1, pair_key, "item"
    )
    return (
        pivot_pairs.join(capped_differences, pair_key, "left")
        .groupBy(*pair_key)
        .agg(F.collect_list("item").alias("flippable"))
        .filter(F.array_size("flippable") <= MAX_DIFFERENCES)
    )


def _select_top_matches(pairs: DataFrame, sets: DataFrame, keep: int) -> DataFrame:
    """Return each set's ``digest`` and ``matches``, its ``keep`` most similar owners in order."""
    scored_pairs = (
        pairs.groupBy(*_PAIR_COLUMNS)
        .agg(F.max("n_shared").alias("n_shared"))
        .withColumn("jaccard", F.col("n_shared") / _union_size())
    )
    owners = sets.select("set_id", F.explode("first_owners").alias("neighbour"))
    neighbours = join_lookup(scored_pairs, _rename_as_other(owners), ["other_id"])
    match = F.struct(
        (-F.col("jaccard")).alias("order"), "neighbour", "n_shared", "jaccard"
    )
    return (
        top_n_per_group(neighbours, keep, ["set_id"], F.desc("jaccard"), "neighbour")
        .groupBy("set_id")
        .agg(F.sort_array(F.collect_list(match)).alias("matches"))
        .join(sets.select("set_id", "digest"), "set_id")
    )


def _rename_as_other(df: DataFrame) -> DataFrame:
    column_mapping = {
        "set_id": "other_id",
        "size": "other_size",
        "flips": "other_flips",
    }
    return df.withColumnsRenamed(column_mapping)


def _aggregate_xor(digest: Column) -> Column:
    return F.struct(*(F.bit_xor(digest[half]).alias(half) for half in ("high", "low")))


def _xor(a: Column, b: Column) -> Column:
    return F.struct(
        *(a[half].bitwiseXOR(b[half]).alias(half) for half in ("high", "low"))
    )


def _union_size() -> Column:
    return F.col("size") + F.col("other_size") - F.col("n_shared")


def _meets_min_ratio(part: Column, total: Column, min_ratio: Fraction) -> Column:
    return part * min_ratio.denominator >= total * min_ratio.numerator
