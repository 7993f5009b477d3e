"""Helpers that control the cost of building and evaluating expressions."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def collection_literal(values: list | dict, data_type: str) -> Column:
    """Build an array or map literal, passed to Spark in one call instead of one per element."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def with_pushdown_barrier(expression: Column) -> Column:
    """Block predicate pushdown through ``expression`` without changing its value.

    Spark pushes a filter below a projection by inlining the projected expression at every
    reference, so filtering on a band derived from a parsed range would parse the text ten times.
    Non-deterministic projections are exempt, and an always-true check on the partition id marks
    the expression as non-deterministic. Column pruning still reaches the scan.
    """
    return F.when(F.spark_partition_id() >= 0, expression)


def with_codegen_barrier(expression: Column) -> Column:
    """Exclude projections of ``expression`` from whole-stage codegen without changing its value.

    Fusing a scan, a filter and dozens of columns generates a method too large for the JVM to
    compile. Spark skips whole-stage codegen for any projection that contains a lambda.
    """
    return F.get(F.transform(F.array(expression), lambda value: value), 0)
