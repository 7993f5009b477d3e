"""Join helpers that handle skewed keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studbook.functions.hashing import value_hash
from studbook.session import checkpointed

# At a few hundred bytes per row, this keeps a broadcast well under 100 MB.
MAX_BROADCAST_ROWS = 250_000


def broadcast_if_small(
    lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Checkpoint a narrow lookup table and add a broadcast hint if it has at most ``max_rows``.

    AQE can also switch to a broadcast join, but only after it has shuffled the large side.
    """
    lookup = checkpointed(lookup)
    return F.broadcast(lookup) if lookup.count() <= max_rows else lookup


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality. Empty ``keys`` requires a single-row lookup.

    The null-safe comparison also enables skew join optimisation. AQE splits a hot key across tasks
    only if each side has its own shuffle, and a plain join would reuse the shuffle of a lookup
    that was just grouped by the same keys.
    """
    if not keys:
        lookup_row = lookup.select(F.struct(*lookup.columns)).scalar()
        return df.withColumn("_lookup", lookup_row).select(*df.columns, "_lookup.*")
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


class BloomKeyFilter:
    """Split rows into possible matches and definite non-matches for a lookup, without a shuffle.

    The lookup is broadcast as a Bloom filter of at most ``n_words`` longs, regardless of its size.
    A larger lookup only raises the false positive rate, so ``possible`` rows still need an exact
    join. Rows with equal keys always get the same result, and null is treated as a regular key.
    """

    def __init__(
        self, lookup: DataFrame, keys: Sequence[str], n_words: int = MAX_BROADCAST_ROWS
    ) -> None:
        self._keys, self._n_words = keys, n_words
        words = (
            self._with_bits(lookup)
            .groupBy("_word")
            .agg(F.bit_or("_bits").alias("_set"))
        )
        self._words = F.broadcast(checkpointed(words))

    def possible(self, df: DataFrame, also: Column | None = None) -> DataFrame:
        """Return all rows whose key is in the lookup, plus any false positives.

        If ``also`` is given, rows matching that predicate are kept in the same pass. The added
        ``is_possible`` column is false for rows kept only because of the predicate.
        """
        if also is None:
            return self._side(df, is_possible=True)
        return self._probed(df, "is_possible").filter(F.col("is_possible") | also)

    def excluded(self, df: DataFrame) -> DataFrame:
        """Return the rows rejected by the filter, whose keys are definitely not in the lookup."""
        return self._side(df, is_possible=False)

    def _side(self, df: DataFrame, is_possible: bool) -> DataFrame:
        return (
            self._probed(df, "_found")
            .filter(F.col("_found") == is_possible)
            .drop("_found")
        )

    def _probed(self, df: DataFrame, output_col: str) -> DataFrame:
        all_bits_set = F.coalesce("_set", F.lit(0)).bitwiseAND(F.col("_bits")) == F.col(
            "_bits"
        )
        probed = self._with_bits(df).join(self._words, "_word", "left")
        return probed.select(*df.columns, all_bits_set.alias(output_col))

    def _with_bits(self, df: DataFrame) -> DataFrame:
        offsets = (
            F.shiftright("_hash", shift).bitwiseAND(63).cast("int")
            for shift in (46, 52, 58)
        )
        masks = (
            F.call_function("shiftleft", F.lit(1).cast("long"), offset)
            for offset in offsets
        )
        bits = reduce(lambda a, b: a.bitwiseOR(b), masks)
        hashed = df.withColumn("_hash", value_hash(*self._keys))
        return hashed.withColumns(
            {"_word": F.pmod("_hash", F.lit(self._n_words)), "_bits": bits}
        )


def find_unmatched_keys(
    df: DataFrame, key: str, groups: Sequence[str] = ()
) -> DataFrame:
    """Find the keys present on only one side of each group, with SQL ``NOT IN`` semantics.

    ``df`` holds the rows of both sides, distinguished by the boolean ``is_left``. The result has
    each unmatched key with ``is_left`` and ``n_rows``. As in SQL, a null key is unknown, so a null
    on one side suppresses all unmatched keys from the other. ``NOT IN`` itself would broadcast an
    entire side; this needs one pass and one shuffle of key counts.
    """
    aggs = F.count_if("is_left").alias("n_left"), F.count_if(~F.col("is_left")).alias(
        "n_right"
    )
    key_counts = df.groupBy(*groups, key).agg(*aggs)
    on_left = F.col("n_left") > 0
    on_right = F.col("n_right") > 0
    key_counts = checkpointed(key_counts.filter(F.isnull(key) | (on_left != on_right)))
    null_flags = key_counts.groupBy(*groups).agg(
        F.bool_or(F.isnull(key) & on_left).alias("null_on_left"),
        F.bool_or(F.isnull(key) & on_right).alias("null_on_right"),
    )
    return (
        join_lookup(key_counts.filter(F.isnotnull(key)), null_flags, groups)
        .filter(
            ~F.when(on_left, F.col("null_on_right")).otherwise(F.col("null_on_left"))
        )
        .select(
            *groups,
            key,
            on_left.alias("is_left"),
            F.greatest("n_left", "n_right").alias("n_rows"),
        )
    )
