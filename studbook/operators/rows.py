"""Row-level helpers for filtering, reshaping, sorting and comparing DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from studbook.functions.evaluation import with_pushdown_barrier
from studbook.functions.hashing import fingerprint

COPIES_PER_CHUNK = 100_000


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which has a known size and starts no worker."""
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``, without re-evaluating parsed columns."""
    df = df.withColumns({name: with_pushdown_barrier(F.col(name)) for name in columns})
    return df.where(reduce(lambda a, b: a & b, map(F.isnotnull, columns)))


def flatten_structs(df: DataFrame) -> DataFrame:
    """Expand each struct column into ``<column>_<field>`` columns, preserving column order."""
    columns: list[Column] = []
    for column in df.schema:
        if isinstance(column.dataType, StructType):
            columns += [
                F.col(column.name)[field_name].alias(f"{column.name}_{field_name}")
                for field_name in column.dataType.names
            ]
        else:
            columns.append(F.col(column.name))
    return df.select(*columns)


def stack_columns(
    columns: Mapping[str, Column], name_col: str, value_col: str
) -> Column:
    """Return a generator for ``select`` that unpivots ``columns`` into one name-value row each."""
    entries = [
        F.struct(F.lit(k).alias(name_col), v.alias(value_col))
        for k, v in columns.items()
    ]
    return F.inline(F.array(*entries))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def union_tagged(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union the DataFrames, prepending a ``tag_col`` column that holds each one's label."""
    return union_all(
        df.select(F.lit(label).alias(tag_col), "*") for label, df in dfs.items()
    )


def repeat_rows(
    df: DataFrame, count_col: str, chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row ``count_col`` times, splitting large counts across tasks to avoid skew."""
    chunks = (
        df.where(F.col(count_col) > 0)
        .withColumn("_first", F.explode(F.sequence(F.lit(1), count_col, F.lit(chunk))))
        .repartition(df.sparkSession.sparkContext.defaultParallelism)
    )
    copy_indices = F.sequence("_first", F.least(count_col, F.col("_first") + chunk - 1))
    return chunks.withColumn("_copy", F.explode(copy_indices)).drop(
        count_col, "_first", "_copy"
    )


def sort_with_tiebreaker(stored_df: DataFrame, *sort_keys: Column) -> DataFrame:
    """Sort a file-backed DataFrame by ``sort_keys``, spreading skewed keys across tasks.

    Ties are broken by row position in the files, which is deterministic across task retries.
    """
    return stored_df.orderBy(*sort_keys, F.monotonically_increasing_id())


def count_differing_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return one row with the size of the symmetric difference of two DataFrames.

    Duplicates are counted and nulls compare equal. Fingerprint sums detect equal tables without
    shuffling any input rows. Only tables that differ are scanned again and compared row by row.
    """

    def signed_fingerprints(df: DataFrame, sign: int) -> DataFrame:
        flat_df = flatten_structs(df)
        return flat_df.select(
            fingerprint(*flat_df.columns).alias("row"), F.lit(sign).alias("sign")
        )

    combined = signed_fingerprints(left, 1).unionByName(
        signed_fingerprints(right.select(*left.columns), -1)
    )
    hash_halves = (F.col("row")[half].cast("decimal(20,0)") for half in ("high", "low"))
    signed_sums = combined.agg(
        F.sum("sign"), *(F.sum(half * F.col("sign")) for half in hash_halves)
    ).first()
    if not any(signed_sums):
        return create_local_df(left.sparkSession, [(0,)], "differing_rows bigint")
    count_diffs = combined.groupBy("row").agg(F.abs(F.sum("sign")).alias("surplus"))
    return count_diffs.agg(F.zeroifnull(F.sum("surplus")).alias("differing_rows"))
