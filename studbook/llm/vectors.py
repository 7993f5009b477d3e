"""Validation helpers for embedding vectors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_valid_vector(embedding: Column) -> Column:
    """Return whether a vector is not null, has only finite components and is not all zeros."""
    is_finite = F.forall(embedding, lambda value: F.abs(value) < float("inf"))
    return F.coalesce(
        is_finite & F.exists(embedding, lambda value: value != 0), F.lit(False)
    )


def most_common_dimension(vectors: DataFrame) -> tuple[int, int]:
    """Return the most common ``embedding`` dimension and the number of vectors that have it."""
    dimension_counts = vectors.groupBy(F.size("embedding").alias("length")).count()
    return tuple(
        dimension_counts.orderBy(F.desc("count"), F.desc("length")).first() or (0, 0)
    )
