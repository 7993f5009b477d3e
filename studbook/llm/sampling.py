"""Deterministic, size-limited sampling for model fitting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studbook.functions.evaluation import collection_literal
from studbook.llm.columns import named, uniform
from studbook.operators.ranking import top_n_per_group
from studbook.session import scratch_table


def sample_distinct(
    df: DataFrame,
    limit: int,
    condition: Column | bool = True,
    stratum_col: str | None = None,
) -> DataFrame:
    """Sample at most ``limit`` distinct rows matching ``condition``, ranked from 1 in ``place``.

    The limit is split equally across the values of the string column ``stratum_col``, with at
    least one row each. Rows with the lowest hashes are selected, regardless of partitioning. A hash
    filter runs during the scan, so only about twice ``limit`` rows are shuffled. Its threshold is
    raised if too few rows remain after filtering and deduplication.
    """
    group_cols = [stratum_col] if stratum_col else []
    group_key = F.concat_ws("", *group_cols)
    row_hash = uniform(F.lit("sample"), *map(named, df.columns))
    sizes = dict(df.groupBy(group_key).count().collect())
    quota = max(1, limit // max(1, len(sizes)))
    fractions = {stratum: 2 * quota / size for stratum, size in sizes.items()}
    while True:
        candidates = df.filter(
            (row_hash < collection_literal(fractions, "map<string, double>")[group_key])
            & condition
        )
        sample = scratch_table(
            top_n_per_group(candidates.distinct(), quota, group_cols, row_hash)
        )
        sample_sizes = dict(sample.groupBy(group_key).count().collect())
        undersampled = [
            stratum
            for stratum in fractions
            if fractions[stratum] < 1 and 2 * sample_sizes.get(stratum, 0) < quota
        ]
        if not undersampled:
            return sample
        fractions |= {stratum: 16 * fractions[stratum] for stratum in undersampled}
