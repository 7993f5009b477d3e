"""Deterministic sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studbook.functions.hashing import value_hash
from studbook.operators.ranking import add_running_totals


def stratified_sample(
    df: DataFrame, strata: Sequence[str], sample_size: int, seed: int = 0
) -> DataFrame:
    """Sample ``sample_size`` rows per stratum without replacement, keeping smaller strata in full.

    Adds ``stratum_rows`` and ``sample_weight``, the number of rows each sampled row represents.

    Uses systematic sampling: rows are ordered by hash and selected at fixed intervals from a
    hash-derived offset. Every row, including each duplicate, has the same inclusion probability
    within its stratum, and the result does not depend on partitioning. Duplicates are aggregated
    and shuffled as a single row with a count.
    """
    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("n"))
    hashed = row_counts.withColumn("_lot", value_hash(*df.columns, seed=seed))
    running_totals = add_running_totals(hashed, strata, "_lot", tie_break=df.columns)

    stratum_size = F.col("n_total")
    n_sampled = F.least(stratum_size, F.lit(sample_size))
    offset = F.pmod(value_hash(*strata, stratum_size, seed=seed), stratum_size)

    def cumulative_draws(n_rows: Column) -> Column:
        return F.call_function("div", n_rows * n_sampled + offset, stratum_size)

    n_draws = cumulative_draws(F.col("n_before") + F.col("n")) - cumulative_draws(
        F.col("n_before")
    )
    return running_totals.select(
        *df.columns,
        stratum_size.alias("stratum_rows"),
        F.explode(F.array_repeat(stratum_size / n_sampled, n_draws.cast("int"))).alias(
            "sample_weight"
        ),
    )
