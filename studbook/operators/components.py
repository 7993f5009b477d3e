"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studbook.operators.joins import join_lookup
from studbook.session import scratch_table


def cluster_by_shared_keys(
    links: DataFrame, node: str, keys: Sequence[str]
) -> DataFrame:
    """Return ``cluster_id`` (minimum node ID) and ``cluster_size`` for each node sharing a key.

    ``links`` maps integer nodes to keys. Each node is connected only to the minimum node with the
    same key, so the number of edges per key is linear rather than quadratic.
    """
    hubs = (
        links.groupBy(*keys)
        .agg(F.min(node).alias("hub"), F.max(node).alias("last"))
        .filter(F.col("hub") < F.col("last"))
    )
    edges = join_lookup(links, hubs, keys).select(
        F.col("hub").alias("a"), F.col(node).alias("b")
    )
    labels = connected_components(edges)
    clusters = labels.groupBy("label").agg(
        F.min("node").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return (
        join_lookup(labels, clusters, ["label"])
        .drop("label")
        .withColumnRenamed("node", node)
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a component ``label`` for each ``node`` connected to another by an edge ``(a, b)``.

    The label is one of the component's nodes. Each iteration merges every node into a leader from
    its neighbourhood, until no edges remain. Odd iterations choose the node with the minimum hash,
    which shrinks any graph, even a long chain, by a constant factor, so the iteration count is
    logarithmic in graph size. Even iterations choose the minimum node ID, which collapses a star
    centred on its minimum node in one step.

    Each iteration is written to a table. A checkpoint would retain Spark's size estimate, a product
    whose number of digits triples with every iteration.
    """
    edges = _deduplicate_edges(edges)
    leader_maps = [_choose_leaders(edges, 0)]
    while not (edges := _contract_edges(edges, leader_maps[-1])).isEmpty():
        leader_maps.append(_choose_leaders(edges, len(leader_maps)))

    labels = leader_maps.pop().withColumnRenamed("leader", "label")
    if not leader_maps:
        return labels
    for leaders in reversed(leader_maps):
        joined = join_lookup(
            leaders, labels.withColumnRenamed("node", "leader"), ["leader"], "left"
        )
        labels = joined.select("node", F.coalesce("label", "leader").alias("label"))
    return scratch_table(labels)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return scratch_table(ordered.filter(F.col("a") < F.col("b")).distinct())


def _choose_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    def sort_key(column: str) -> Column:
        return F.xxhash64(F.lit(iteration), column) if iteration % 2 else F.col(column)

    min_node = F.when(sort_key("a") < sort_key("b"), F.col("a")).otherwise(F.col("b"))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_node.alias("offer")
    )
    leader = F.min_by("offer", sort_key("offer")).alias("leader")
    return scratch_table(candidates.groupBy("node").agg(leader))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        joined = join_lookup(
            edges, leaders.withColumnRenamed("node", endpoint), [endpoint]
        )
        edges = joined.drop(endpoint).withColumnRenamed("leader", endpoint)
    return _deduplicate_edges(edges)
