"""Sharding by weighted rendezvous hashing (Schindelhauer and Schomaker, SPAA 2005).

Each key gets a hash-based score for every shard and is assigned to the highest-scoring one. A
shard's scores are independent of the other shards, so adding a shard or increasing its weight only
moves records into it, and retiring a shard only moves records out of it.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studbook.functions.evaluation import collection_literal
from studbook.llm.columns import let, named, uniform
from studbook.llm.numbering import count_group_rows, add_group_row_numbers

ShardSpec = int | Sequence[float]
"""A number of equal shards, or each shard's weight. Weight 0 retires a shard but not its number."""


def _get_shard_weights(shards: ShardSpec) -> list[float]:
    weights = (
        [1.0] * shards
        if isinstance(shards, int)
        else [float(weight) for weight in shards]
    )
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError("Shard weights must be finite, not negative and not all zero.")
    return weights


def shard_for_key(key: Column, shards: ShardSpec) -> Column:
    """Return the shard for a key. A shard's expected share of keys is proportional to its weight.

    Keys are hashed as strings, so widening an integer column does not change assignments. Null is
    a valid key.
    """
    weights = collection_literal(_get_shard_weights(shards), "array<double>")

    def score_shards(key_hash: Column) -> Column:
        return F.transform(
            weights, lambda weight, shard: -weight / F.log(uniform(key_hash, shard))
        )

    def argmax(scores: Column) -> Column:
        return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")

    return let(let(F.xxhash64(key.cast("string")), score_shards), argmax)


def assign_shards(df: DataFrame, shards: ShardSpec, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``, the row's gapless, zero-based position within its shard.

    The shard depends only on the key, so duplicate, null, empty or long texts are distributed like
    any other rows. Slots are ordered by a hash of the key, which shuffles each shard for training.
    Rows with the same key, including null, share a shard and get adjacent slots. Other columns are
    preserved unless they share a name with an output column. Empty input returns an empty result.
    """
    sharded = df.withColumn("shard", shard_for_key(named(key), shards))
    sizes = count_group_rows(sharded, "shard", len(_get_shard_weights(shards)))
    return add_group_row_numbers(
        sharded, "shard", sizes, [named(key).cast("string")], "slot"
    )


def find_moved_rows(
    df: DataFrame, old_shards: ShardSpec, new_shards: ShardSpec, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when resharding, with their ``from_shard`` and ``to_shard``."""
    shard_cols = {
        "from_shard": shard_for_key(named(key), old_shards),
        "to_shard": shard_for_key(named(key), new_shards),
    }
    return df.withColumns(shard_cols).filter(F.col("from_shard") != F.col("to_shard"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` as Parquet to new ``shard=N`` partition directories.

    Each file holds consecutive slots in order, and large shards are written by multiple tasks.
    """
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
