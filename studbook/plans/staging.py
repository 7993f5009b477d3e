"""Transform string-typed landing records into typed breeds, traits and ranges by sex."""

from collections.abc import Sequence
from functools import lru_cache, reduce
from typing import NamedTuple

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studbook.functions.bands import Bands
from studbook.functions.evaluation import with_codegen_barrier
from studbook.functions.numbers import (
    array_bounds,
    extract_numbers,
    parse_integer_range,
    midpoint,
    read_integer,
)
from studbook.functions.paths import run_date_of
from studbook.functions.text import blank_to_null, comma_tokens, display_label
from studbook.sources.schemas import MEASURE_FIELDS

# Weight classes and their boundaries, in kilograms.
WEIGHT_CLASSES = Bands(
    labels=("Toy", "Small", "Medium", "Large", "Giant"), cuts=(5, 10, 25, 45)
)

# Longer temperament tokens are treated as free text rather than traits.
MAX_TRAIT_LENGTH = 30

# The columns of the staged table, in order.
STAGED_COLUMNS = """
    breed_id breed_name life_span_min_years life_span_max_years life_span_avg_years temperament
    origin country_code description breed_group history breed_image_id image_url image_width
    image_height weight_imperial_min weight_imperial_max weight_min_kg weight_max_kg
    height_imperial_min height_imperial_max height_metric_min height_metric_max alt_breed_code
    alt_breed_name run_date source_file weight_avg_kg height_avg_cm weight_class
""".split()

# Maps each staged text column to its source landing field.
TEXT_SOURCES = {
    "breed_name": "name",
    "temperament": "temperament",
    "origin": "origin",
    "country_code": "country_code",
    "description": "description",
    "breed_group": "breed_group",
    "history": "history",
    "breed_image_id": "reference_image_id",
    "image_url": "image.url",
    "alt_breed_code": "venom_code",
    "alt_breed_name": "venom_name",
}

# Landing fields that hold a range, and the staged columns of their lower and upper bounds.
RANGE_COLUMNS = {
    "life_span": ("life_span_min_years", "life_span_max_years"),
    "weight.imperial": ("weight_imperial_min", "weight_imperial_max"),
    "weight.metric": ("weight_min_kg", "weight_max_kg"),
    "height.imperial": ("height_imperial_min", "height_imperial_max"),
    "height.metric": ("height_metric_min", "height_metric_max"),
}

# The three measures used in downstream analyses, each the midpoint of a range field.
MIDPOINT_SOURCES = {
    "weight_avg_kg": "weight.metric",
    "height_avg_cm": "height.metric",
    "life_span_avg_years": "life_span",
}

# Landing fields that hold one integer, with their staged column and its type.
INTEGER_FIELDS = {
    "id": ("breed_id", "bigint"),
    "image.width": ("image_width", "int"),
    "image.height": ("image_height", "int"),
}


def _flatten_field_name(field: str) -> str:
    return field.replace(".", "_")


# String columns that numbers are parsed from, flattened so scans can prune other struct fields.
NUMERIC_TEXT_COLUMNS = [
    _flatten_field_name(field) for field in [*INTEGER_FIELDS, *RANGE_COLUMNS]
]


def stage_records(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one typed row per landing record, for any number of days, plus the ``keep`` columns.

    No filtering, deduplication, imputation or unit conversion is applied; unparseable values become
    null. This is a pure projection, so it supports streaming input and unused columns are pruned.
    """
    return with_numeric_columns(with_clean_text_columns(records)).selectExpr(
        *STAGED_COLUMNS, *keep
    )


def with_clean_text_columns(records: DataFrame) -> DataFrame:
    """Add ``run_date``, the cleaned text columns and ``NUMERIC_TEXT_COLUMNS`` (staging step 1)."""
    return records.withColumns(
        _get_staging_expressions(records.sparkSession.sparkContext).texts
    )


def with_numeric_columns(cleaned: DataFrame) -> DataFrame:
    """Add every column derived from ``NUMERIC_TEXT_COLUMNS`` (staging step 2)."""
    expressions = _get_staging_expressions(cleaned.sparkSession.sparkContext)
    return cleaned.withColumns(expressions.parsed).withColumns(expressions.derived)


class _StagingExpressions(NamedTuple):
    texts: dict[str, Column]
    parsed: dict[str, Column]
    derived: dict[str, Column]


@lru_cache(maxsize=1)
def _get_staging_expressions(_context: SparkContext) -> _StagingExpressions:
    """Build the staging expressions. Cached per context because this takes thousands of JVM calls."""
    texts = {name: blank_to_null(field) for name, field in TEXT_SOURCES.items()}
    texts |= {
        _flatten_field_name(field): F.col(field)
        for field in [*INTEGER_FIELDS, *MEASURE_FIELDS]
    }
    texts |= {
        "life_span": blank_to_null("life_span"),
        "run_date": run_date_of("source_file"),
    }
    # Put the barrier on ``history``, which is only read by queries that select every column.
    texts["history"] = with_codegen_barrier(texts["history"])

    parsed = {
        name: read_integer(F.col(_flatten_field_name(f)), dtype)
        for f, (name, dtype) in INTEGER_FIELDS.items()
    }
    parsed |= zip(RANGE_COLUMNS["life_span"], parse_integer_range(F.col("life_span")))
    parsed |= {
        _flatten_field_name(field): extract_numbers(_flatten_field_name(field))
        for field in MEASURE_FIELDS
    }

    bounds = {
        field: array_bounds(_flatten_field_name(field)) for field in MEASURE_FIELDS
    }
    derived = {
        name: bound
        for field in bounds
        for name, bound in zip(RANGE_COLUMNS[field], bounds[field])
    }
    bounds["life_span"] = tuple(map(F.col, RANGE_COLUMNS["life_span"]))
    derived |= {
        name: midpoint(*bounds[field]) for name, field in MIDPOINT_SOURCES.items()
    }
    derived["weight_class"] = WEIGHT_CLASSES.label_of(derived["weight_avg_kg"])
    return _StagingExpressions(texts, parsed, derived)


def range_midpoint(field: str) -> Column:
    """Return the midpoint of a landing field's staged bounds."""
    return midpoint(*map(F.col, RANGE_COLUMNS[field]))


def unparseable_field_flags() -> dict[str, Column]:
    """Map each landing field that must hold integers to a flag that is true when parsing fails."""
    flags = {
        field: F.isnotnull(field) & read_integer(F.col(field), dtype).isNull()
        for field, (_, dtype) in INTEGER_FIELDS.items()
    }
    life_span = blank_to_null("life_span")
    lower, upper = parse_integer_range(life_span)
    return flags | {
        "life_span": life_span.isNotNull() & (lower.isNull() | upper.isNull())
    }


def is_unparseable() -> Column:
    """Check whether any integer field of a landing record fails to parse."""
    return reduce(lambda a, b: a | b, unparseable_field_flags().values())


def trait_list() -> Column:
    """Return a row's distinct traits: non-empty ``temperament`` tokens within the length limit."""
    tokens = comma_tokens("temperament")
    return F.filter(tokens, lambda token: F.length(token).between(1, MAX_TRAIT_LENGTH))


def trait_mentions(staged: DataFrame, *columns: str) -> DataFrame:
    """Explode each staged row into one row per ``trait_key``, retaining ``columns``."""
    return staged.select(*columns, F.explode(trait_list()).alias("trait_key"))


def trait_bridge(staged: DataFrame) -> DataFrame:
    """Build the breed-trait bridge table with display labels, merging traits of duplicate ids."""
    pairs = trait_mentions(staged, "breed_id", "run_date").distinct()
    label = display_label("trait_key").alias("trait")
    return pairs.select("breed_id", "trait_key", label, "run_date")


def ranges_by_sex(records: DataFrame) -> DataFrame:
    """Return ``male`` and ``female`` rows if a record splits any measure by sex, else ``unisex``.

    A split measure looks like ``Male: 30-36; Female: 26-32``. Other measures apply to both sexes.
    """

    def label_pattern(sex: str) -> str:
        return rf"(?i)(?:\A|;)\p{{Zs}}*{sex}:"

    def is_split(field: str) -> Column:
        return F.col(field).rlike(label_pattern("(?:fe)?male"))

    def extract_numbers_for_sex(field: str) -> Column:
        male, female = (
            F.array_join(
                F.regexp_extract_all(field, F.lit(f"{label_pattern(sex)}([^;]*)"), 1),
                ";",
            )
            for sex in ("male", "female")
        )
        text = F.when(~is_split(field), F.col(field)).when(F.col("sex") == "male", male)
        return extract_numbers(text.otherwise(female)).alias(_flatten_field_name(field))

    any_split = F.array_contains(F.array(*map(is_split, MEASURE_FIELDS)), True)
    sexes = F.when(any_split, F.lit(["male", "female"])).otherwise(F.lit(["unisex"]))
    bounds = [
        bound.alias(f"{_flatten_field_name(field)}_{suffix}")
        for field in MEASURE_FIELDS
        for suffix, bound in zip(
            ("min", "max"), array_bounds(_flatten_field_name(field))
        )
    ]
    return (
        stage_records(records, keep=["weight", "height"])
        .select("breed_id", "weight", "height", F.explode(sexes).alias("sex"))
        .select("breed_id", "sex", *map(extract_numbers_for_sex, MEASURE_FIELDS))
        .select("breed_id", "sex", *bounds)
    )
