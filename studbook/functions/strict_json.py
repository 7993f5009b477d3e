"""Strict JSON parsing that accepts exactly one standard JSON value with no trailing content.

Spark's JSON functions stop at the end of the first value, so they all accept ``[1] junk``. This
module wraps the text in an envelope that ends with a random sentinel. The sentinel is parsed at
its expected position only if the text is exactly one complete value.
"""

import re
import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

_SENTINEL = f"seal_{uuid.uuid4().hex}"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
    # The parser would otherwise reject long strings, long numbers and deep nesting.
    **dict.fromkeys(["maxStringLen", "maxNumLen", "maxNestingDepth"], str(2**31 - 1)),
}

# Any non-integer JSON number, and one that round-trips through a double in the same notation.
_DECIMAL_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++(?:[eE][+-]?\d++)?|[eE][+-]?\d++)"
_SHORT_DECIMAL_PATTERN = r"-?(?:[1-9]\d{0,6}\.|0\.[1-9])\d{0,8}[\s,}]"


def _get_string_field_names(schema: StructType) -> set[str]:
    nested = [
        _get_string_field_names(f.dataType)
        for f in schema
        if isinstance(f.dataType, StructType)
    ]
    return {f.name for f in schema if isinstance(f.dataType, StringType)}.union(*nested)


def _quote_long_decimals(text: Column | str, schema: StructType) -> Column:
    """Quote long decimals in string fields so the parser does not convert them through a double.

    Inside a JSON string every quote is escaped, so a quoted name before a colon is always a key.
    """
    keys = "|".join(map(re.escape, sorted(_get_string_field_names(schema))))
    key_end = rf'"(?=\s*+:\s*+-?\d++[.eE])(?<="(?:{keys})")\s*+:\s*+'
    long_decimal = (
        rf"(?=[-\d])(?!{_SHORT_DECIMAL_PATTERN})({_DECIMAL_PATTERN})(?=\s*+[,}}])"
    )
    quoted = F.regexp_replace(text, f"({key_end}){long_decimal}", '$1"$2"')
    # Few payloads contain long decimals, and checking for one is cheaper than copying the text.
    return F.coalesce(
        F.when(F.rlike(text, F.lit(rf":\s*+{long_decimal}")), quoted), text
    )


def parse_array(text: Column | str, element_type: StructType | StringType) -> Column:
    """Parse ``text`` as an array of ``element_type``; null on invalid JSON or a schema mismatch.

    A string element type accepts any JSON value as text. A struct must start with a string field.
    """
    first_field = "seal"
    if isinstance(element_type, StructType):
        first_field = element_type.names[0]
        text = _quote_long_decimals(text, element_type)
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":['),
        text,
        F.lit(f',[{{"{first_field}":"{_SENTINEL}"}}]]}}'),
    )
    schema = StructType(
        [
            StructField(_SENTINEL, ArrayType(ArrayType(element_type))),
            StructField("damage", StringType()),
        ]
    )

    def unwrap(parsed: Column) -> Column:
        has_sentinel = F.get(parsed[_SENTINEL], 1).cast("string").contains(_SENTINEL)
        return F.when(
            parsed["damage"].isNull() & has_sentinel, F.get(parsed[_SENTINEL], 0)
        )

    # A single-element transform binds the result to a variable, so its three uses share one parse.
    return F.get(
        F.transform(
            F.array(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)), unwrap
        ),
        0,
    )


def array_length(text: Column | str) -> Column:
    """Return the number of top-level elements if ``text`` is a valid JSON array, else null."""
    return F.array_size(parse_array(text, StringType())).cast("long")


def is_json(text: Column | str) -> Column:
    """Return whether ``text`` is exactly one valid JSON value of any type; false for null."""
    return array_length(F.concat(F.lit("["), text, F.lit("]"))).eqNullSafe(1)
