"""Helpers for building small test corpora. All texts and vectors are synthetic."""

import random
from collections.abc import Iterable
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studbook.operators.rows import create_local_df

# The operators' intermediate and output column names, plus two names that require quoting.
CLASHING_NAMES = """
    _lot _cell _stripe _before _rank _run _bitmap _verdict bucket code count decoded document given
    ids keep kept key label lang_pred licenses n_dropped n_lines n_tokens node offset position
    query_id rank row score secrets sentence_ids sequence_id Shard slot tile a.b a`b
""".split()


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_df(spark, list(rows), "doc_id long, text string")


def make_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return make_documents(spark, enumerate(texts))


def make_embeddings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_df(
        spark, list(rows), "vec_id long, embedding array<float>, label int"
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        F.lit("mine").alias(name) for name in CLASHING_NAMES if name not in df.columns
    ]
    return df.select("*", *extra_columns)


def assert_extra_columns_preserved(result: DataFrame, *replaced_columns: str) -> None:
    row = result.first().asDict()
    assert all(
        row[name] == "mine"
        for name in CLASHING_NAMES
        if name.lower() not in replaced_columns
    )
    assert len(result.columns) == len({name.lower() for name in result.columns})


def random_words(
    rng: random.Random, count: int, letters: str = ascii_lowercase
) -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(count)]


def min_component_ids(
    ids: list[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum ID in each row's connected component. Edges are pairs of row indices."""
    components = [{i} for i in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for member in components[b]:
                components[member] = components[a]
    return [
        min((ids[i] for i in component if ids[i] is not None), default=None)
        for component in components
    ]
