"""Test the operators that avoid all-pairs comparison against brute-force results."""

import itertools
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from studbook.operators import baskets, set_similarity
from studbook.operators.baskets import find_frequent_pairs, find_frequent_itemsets
from studbook.operators.components import cluster_by_shared_keys
from studbook.operators.edit_distance import find_one_edit_pairs
from studbook.operators.rows import create_local_df
from studbook.operators.set_similarity import find_similar_sets
from tests.comparing import assert_same_rows, collect_sorted_rows


def make_memberships(spark, sets: list[set]):
    rows = [
        (owner, f"{item:03d}") for owner, items in enumerate(sets) for item in items
    ]
    return create_local_df(spark, rows, "owner long, item string")


@pytest.mark.parametrize("min_owners", [1, 3])
def test_frequent_pair_counts_are_exact_for_large_sets(spark, min_owners):
    rng = random.Random(3)
    sets = [set(rng.sample(range(20), rng.randint(1, 5))) for _ in range(40)]
    sets += [set(rng.sample(range(60), 35)) for _ in range(5)]
    item_counts = Counter(itertools.chain(*sets))
    pair_counts = Counter(
        pair for items in sets for pair in itertools.combinations(sorted(items), 2)
    )
    expected = [
        (f"{a:03d}", f"{b:03d}", item_counts[a], item_counts[b], n)
        for (a, b), n in pair_counts.items()
        if n >= min_owners
    ]
    result_df = find_frequent_pairs(
        make_memberships(spark, sets), min_owners, tile_size=8
    )
    assert collect_sorted_rows(
        result_df, "item_a", "item_b", "n_a", "n_b", "n_both"
    ) == sorted(expected)


def test_frequent_itemsets_respect_max_size_for_large_repeated_basket(spark):
    rng = random.Random(4)
    non_empty_baskets = [
        rng.sample(range(9), rng.randint(1, 6)) for _ in range(195)
    ] + [[*range(22)]] * 5
    counts = Counter(
        subset
        for basket, size in itertools.product(non_empty_baskets, range(1, 5))
        for subset in itertools.combinations(sorted(basket), size)
    )
    baskets_df = create_local_df(
        spark,
        [(items,) for items in [*non_empty_baskets, [], None]],
        "items array<int>",
    )
    result_df = find_frequent_itemsets(
        baskets_df, max_size=4, min_baskets=3, min_share=Fraction(1, 40)
    )
    expected = [(list(subset), n, n / 200) for subset, n in counts.items() if n >= 5]
    assert_same_rows(collect_sorted_rows(result_df), expected)


def spy_on_results(monkeypatch, module, name: str) -> list:
    """Patch a module's function and return a list that collects its return values."""
    original, results = getattr(module, name), []

    def spy(*args):
        results.append(original(*args))
        return results[-1]

    monkeypatch.setattr(module, name, spy)
    return results


def test_itemset_expansion_of_large_basket_is_distributed_across_partitions(
    spark, monkeypatch
):
    level_dfs = spy_on_results(monkeypatch, baskets, "_add_later_item")
    baskets_df = create_local_df(spark, [([*range(40)],)] * 3, "items array<int>")
    find_frequent_itemsets(baskets_df, max_size=4, min_baskets=3, min_share=Fraction(0))
    partition_sizes = dict(
        level_dfs[-1].groupBy(F.spark_partition_id()).count().collect()
    )
    assert (
        sum(partition_sizes.values()) == 91_390
        and max(partition_sizes.values()) < 15_000
    )


def test_candidate_count_stays_linear_when_sets_share_most_items(spark, monkeypatch):
    candidate_dfs = spy_on_results(monkeypatch, set_similarity, "_sharing_a_slice")
    sets = [{*range(14), *range(100 + 6 * n, 106 + 6 * n)} for n in range(600)]
    assert find_similar_sets(
        make_memberships(spark, sets), Fraction(4, 5), top=5
    ).isEmpty()
    assert sum(df.count() for df in candidate_dfs) <= len(sets)


def make_near_duplicate_sets(rng: random.Random) -> list[set]:
    """Generate near-duplicate sets above and below every size limit, plus many exact duplicates."""
    sets = [{1, 2, 3, 4}] * 20 + [{1, 2, 3, 4, extra} for extra in range(5, 25)]
    sets += [
        {*range(100, 120), *rng.sample(range(12), rng.randrange(5))} for _ in range(120)
    ]
    for size in [*range(1, 21), 26, 40, 90]:
        base_items = rng.sample(range(2 * size + 5), size)
        for _ in range(rng.choice([4, 14])):
            shared_items = rng.sample(base_items, size - rng.randint(0, size // 5))
            sets.append(
                {*shared_items, *rng.sample(range(300), rng.randint(0, 1 + size // 8))}
            )
    rng.shuffle(sets)
    return sets


def nearest_by_brute_force(
    sets: list[set], threshold: Fraction, top: int
) -> list[tuple]:
    eligible = {owner: items for owner, items in enumerate(sets) if len(items) >= 3}
    expected = []
    for owner, a in eligible.items():
        scores = [
            (-Fraction(len(a & b), len(a | b)), other, len(a & b))
            for other, b in eligible.items()
        ]
        top_matches = sorted(s for s in scores if -s[0] >= threshold and s[1] != owner)[
            :top
        ]
        expected += [
            (owner, other, rank, n, float(-neg_jaccard))
            for rank, (neg_jaccard, other, n) in enumerate(top_matches, 1)
        ]
    return expected


@pytest.mark.parametrize("max_uncrowded", [2, 1000])
@pytest.mark.parametrize(
    ("threshold", "top"), [(Fraction(4, 5), 5), (Fraction(2, 3), 2)]
)
def test_similar_sets_match_brute_force(
    spark, monkeypatch, threshold, top, max_uncrowded
):
    monkeypatch.setattr(
        "studbook.operators.set_similarity.MAX_UNCROWDED", max_uncrowded
    )
    sets = make_near_duplicate_sets(random.Random(top))
    result_df = find_similar_sets(
        make_memberships(spark, sets), threshold, top, min_size=3
    )
    assert_same_rows(
        collect_sorted_rows(result_df), nearest_by_brute_force(sets, threshold, top)
    )


@pytest.mark.parametrize("block_length", [2, 128])
def test_one_edit_pairs_measure_distance_in_code_points(
    spark, monkeypatch, block_length
):
    monkeypatch.setattr("studbook.operators.edit_distance.BLOCK_LENGTH", block_length)
    texts = [
        "".join(t) for n in range(4) for t in itertools.product("aé\uffee🐕", repeat=n)
    ]
    texts += ["a" * 300 + "bc", "a" * 300 + "cb", "a" * 300 + "bd", "a" * 299 + "bd"]

    def is_one_edit_apart(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        shorter, longer = sorted((a, b), key=len)
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    result_df = find_one_edit_pairs(
        create_local_df(spark, [(text,) for text in texts], "text string"), "text"
    )
    expected = [
        pair
        for pair in itertools.combinations(sorted(texts), 2)
        if is_one_edit_apart(*pair)
    ]
    assert collect_sorted_rows(result_df, "first.text", "second.text") == expected


def test_clustering_finds_connected_components_in_chain_and_star_graphs(spark):
    nodes = random.Random(5).sample(range(-(2**61), 2**61), 503)
    chain = nodes[:300]
    star = nodes[300:500]
    pair = nodes[500:502]
    isolated = nodes[502]
    edges = [
        (node, f"link {i + step}") for i, node in enumerate(chain) for step in (0, 1)
    ]
    edges += [(node, "hub") for node in star] + [(node, "pair") for node in pair * 2]
    edges_df = create_local_df(
        spark, [*edges, (isolated, "own"), (isolated, "own")], "id long, key string"
    )
    result_df = cluster_by_shared_keys(edges_df, "id", ["key"])
    expected = [
        (node, min(component), len(component))
        for component in (chain, star, pair)
        for node in component
    ]
    assert collect_sorted_rows(result_df) == sorted(expected)
