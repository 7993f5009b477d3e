"""Cleaning and tokenization of free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode space separators (category Zs). Excludes tabs and line breaks.
SPACE_SEPARATORS = (
    "\u0020\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u202f\u205f\u3000"
)


def _trim_separators(text: Column) -> Column:
    return F.btrim(text, F.lit(SPACE_SEPARATORS))


def _unpadded_or_null(text: Column) -> Column:
    """Return ``text`` if it starts and ends with visible ASCII, to skip the expensive trim."""
    last_byte = F.substring(text.cast("binary"), -1, 1)
    return F.when(
        text.between("!", "~") & last_byte.between(F.lit(b"!"), F.lit(b"~")), text
    )


def trim_spaces(text: Column | str) -> Column:
    """Trim leading and trailing Unicode space separators from ``text``."""
    text = F.col(text) if isinstance(text, str) else text
    return _unpadded_or_null(text).otherwise(_trim_separators(text))


def blank_to_null(text: Column | str) -> Column:
    """Trim ``text``, returning null if the result is empty."""
    text = F.col(text) if isinstance(text, str) else text
    # Avoid ``nullif``: inside a generator, it makes Spark 4.1 lose the other selected columns.
    return _unpadded_or_null(text).when(
        _trim_separators(text) != "", _trim_separators(text)
    )


def comma_tokens(text: Column | str) -> Column:
    """Split ``text`` on commas into distinct, trimmed, lowercase tokens."""
    tokens = F.split(F.lower(text), ",")
    is_ascii = F.octet_length(text) == F.length(text)
    ascii_trimmed = F.when(is_ascii, F.transform(tokens, lambda token: F.trim(token)))
    return F.array_distinct(
        ascii_trimmed.otherwise(F.transform(tokens, _trim_separators))
    )


def display_label(text: Column | str) -> Column:
    """Uppercase the first character of ``text``, leaving the rest unchanged."""
    return F.concat(F.upper(F.substring(text, 1, 1)), F.substr(text, F.lit(2)))


def extract_words(text: Column | str) -> Column:
    """Extract lowercase words (runs of letters) from ``text``."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}]+"), 0)
