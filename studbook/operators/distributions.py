"""Exact order statistics, computed from histograms so that no task holds an entire group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studbook.operators.joins import join_lookup
from studbook.operators.ranking import histogram, add_running_totals
from studbook.operators.rows import stack_columns
from studbook.session import checkpointed


def exact_median(
    df: DataFrame, groups: Sequence[str], value: str, output_col: str
) -> DataFrame:
    """Return each group's median, ignoring nulls. Even counts average the two middle values."""
    midpoint = F.col("n_total") / 2
    n_before = F.col("n_before")
    return (
        add_running_totals(histogram(df, groups, value), groups, value)
        .filter(midpoint.between(n_before, n_before + F.col("n")))
        .groupBy(*groups)
        .agg(F.avg(value).alias(output_col))
    )


def ks_distance(
    counts: DataFrame, groups: Sequence[str], value: str, sample_a: str, sample_b: str
) -> DataFrame:
    """Return each group's two-sample Kolmogorov-Smirnov distance, or null if a sample is empty.

    ``counts`` has one row per group and value. ``sample_a`` and ``sample_b`` name the columns with
    the value's frequency in each sample. In the result, those columns hold the sample sizes.
    """

    def empirical_cdf(sample: str) -> Column:
        return F.try_divide(
            F.col(f"{sample}_before") + F.col(sample), F.col(f"{sample}_total")
        )

    return (
        add_running_totals(counts, groups, value, [sample_a, sample_b])
        .groupBy(*groups)
        .agg(
            F.sum(sample_a).alias(sample_a),
            F.sum(sample_b).alias(sample_b),
            F.max(F.abs(empirical_cdf(sample_a) - empirical_cdf(sample_b))).alias(
                "ks_distance"
            ),
        )
    )


def spearman(pairs: DataFrame, groups: Sequence[str], x: str, y: str) -> DataFrame:
    """Return each group's ``spearman_rho`` over complete pairs, using average ranks for ties."""
    joint_counts = checkpointed(
        pairs.groupBy(*groups, x, y).agg(F.count("*").alias("n"))
    )
    marginal_counts = (
        joint_counts.select(
            *groups, "n", stack_columns({x: F.col(x), y: F.col(y)}, "axis", "value")
        )
        .groupBy(*groups, "axis", "value")
        .agg(F.sum("n").alias("n"))
    )
    # Centre the ranks on zero so that no means need to be subtracted below.
    centred_rank = F.col("n_before") + (F.col("n") - F.col("n_total")) / 2
    ranks = checkpointed(
        add_running_totals(marginal_counts, [*groups, "axis"], "value")
    )
    for axis, rank_col in ((x, "x_rank"), (y, "y_rank")):
        axis_df = ranks.filter(F.col("axis") == axis)
        lookup = axis_df.select(
            *groups, F.col("value").alias(axis), centred_rank.alias(rank_col)
        )
        joint_counts = join_lookup(joint_counts, lookup, [*groups, axis])

    def sum_products(a: str, b: str) -> Column:
        return F.sum(F.col("n") * F.col(a) * F.col(b))

    denominator = F.sqrt(
        sum_products("x_rank", "x_rank") * sum_products("y_rank", "y_rank")
    )
    rho = F.try_divide(sum_products("x_rank", "y_rank"), denominator)
    return joint_counts.groupBy(*groups).agg(rho.alias("spearman_rho"))
