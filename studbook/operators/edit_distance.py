"""Fuzzy matching of strings at Levenshtein distance 1."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studbook.operators.joins import join_lookup

BLOCK_LENGTH = 128


def find_one_edit_pairs(df: DataFrame, text_col: str) -> DataFrame:
    """Return row pairs whose ``text_col`` differs by one insertion, deletion or substitution.

    ``df`` has one row per string and is read three times. Each pair appears once, as the structs
    ``first`` and ``second``, in code-point order.

    Each string is indexed by every pattern with one wildcard replacing a character or inserted
    between characters. Two distinct strings share a pattern only if they are one edit apart, so
    the cost scales with total text length and output size, however similar the other strings are.
    """
    with_ids = df.withColumn("text_id", F.xxhash64(text_col))
    patterns = _hash_wildcard_patterns(
        with_ids.select("text_id", F.col(text_col).alias("text"))
    )
    # Force a sort-merge join: Spark estimates one pattern per string and would broadcast them.
    pairs = (
        patterns.toDF("pattern", "id_a")
        .join(patterns.toDF("pattern", "id_b").hint("merge"), "pattern")
        .filter(F.col("id_a") < F.col("id_b"))
        .drop("pattern")
        .distinct()
    )
    row_struct = F.struct(text_col, *df.drop(text_col).columns)
    for side in "ab":
        lookup = with_ids.select(
            F.col("text_id").alias(f"id_{side}"), row_struct.alias(side)
        )
        pairs = join_lookup(pairs, lookup, [f"id_{side}"])
    return pairs.filter(
        F.levenshtein(F.col("a")[text_col], F.col("b")[text_col], 1) == 1
    ).select(F.least("a", "b").alias("first"), F.greatest("a", "b").alias("second"))


def _hash_wildcard_patterns(df: DataFrame) -> DataFrame:
    """Return the hash of each wildcard ``pattern`` with its ``text_id``.

    ``added`` is 1 if the wildcard is inserted and 0 if it replaces a character. The text outside
    the wildcard's block is hashed once per block, which keeps long strings cheap to process.
    """
    added = F.col("added")
    start = F.col("start")
    offset = F.col("cut")
    pattern_length = F.length("text") + added
    block_chars = BLOCK_LENGTH - added
    context_hash = F.xxhash64(
        F.left("text", start), F.substr("text", start + block_chars + 1)
    )
    block_starts = F.sequence(F.lit(0), pattern_length - 1, F.lit(BLOCK_LENGTH))
    blocks = (
        df.withColumn("added", F.explode(F.lit([0, 1])))
        .filter(pattern_length > 0)
        .withColumn("start", F.explode(block_starts))
        .withColumns(
            {"outside": context_hash, "block": F.substr("text", start + 1, block_chars)}
        )
    )
    pattern = F.xxhash64(
        "outside", F.left("block", offset), F.substr("block", offset + 2 - added)
    )
    offsets = F.explode(F.sequence(F.lit(0), F.length("block") + added - 1))
    return blocks.withColumn("cut", offsets).select(pattern.alias("pattern"), "text_id")
