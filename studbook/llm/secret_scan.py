"""Secret detection and redaction using only column expressions, with no shuffle or Python worker.

Regular expressions detect well-known formats. Any other long token is flagged if it is far more
likely under the Markov model of random strings than under the model of identifiers.
"""

import codecs
import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studbook.llm.columns import let, prefix_scan, text_or_empty
from studbook.llm.secret_model import SecretModel

PATTERN_KINDS = ["assign", "access", "hex"]
KINDS = [*PATTERN_KINDS, "random"]

# A token must be about 160,000 times more likely as a random string than as an identifier.
MIN_LOG_RATIO = 12.0

REDACTION_MARKER = "[SECRET]"

# Patterns for credential assignments, cloud access keys, long hex strings and any long token.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
_HEX_PATTERN = "[0-9a-f]{24,}"
_LONG_TOKEN_PATTERN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}"

_MIN_ASSIGNED_CHARS = 6

_SPANS_SCHEMA = "array<struct<start:int, kind:string, value_start:int, end:int>>"


def scan_secrets(
    docs: DataFrame, model: SecretModel, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Add ``secrets``, the spans found in the whole ``text``, sorted by start then ``KINDS`` order.

    Each span has a ``kind``, a ``start``, an exclusive ``end`` and a ``value_start``, which skips
    the name in an assignment. Offsets are in code points. Spans of different kinds may overlap.
    Null or empty text has no spans, and every row is scanned independently, including duplicates.
    Other columns are preserved, except that an existing ``secrets`` column is replaced. Empty input
    returns an empty result.
    """
    text = text_or_empty()

    def extract_value(match: Column) -> Column:
        return F.regexp_extract(match, _ASSIGNMENT_PATTERN, 2)

    def sort_key(span: Column) -> Column:
        return span.start.cast("long") * len(KINDS) + F.array_position(
            F.lit(KINDS), span.kind
        )

    spans = F.concat(
        _find_secret_spans(
            text,
            "assign",
            _ASSIGNMENT_PATTERN,
            lambda v: F.length(v) >= _MIN_ASSIGNED_CHARS,
            extract_value,
        ),
        _find_secret_spans(text, "access", _ACCESS_KEY_PATTERN),
        _find_secret_spans(text, "hex", _HEX_PATTERN),
        _find_secret_spans(
            text,
            "random",
            _LONG_TOKEN_PATTERN,
            lambda token: model.score(token) >= min_log_ratio,
        ),
    )
    sorted_spans = F.array_sort(
        spans, lambda a, b: F.signum(sort_key(a) - sort_key(b)).cast("int")
    )
    return docs.withColumn("secrets", sorted_spans)


def redact_secrets(scanned: DataFrame, marker: str = REDACTION_MARKER) -> DataFrame:
    """Replace the value of each of the ``secrets`` in ``text`` with ``marker``.

    Overlapping values are merged into one marker. Null text and text without secrets are unchanged.
    """

    def get_value_ranges(spans: Column) -> Column:
        return F.array_sort(
            F.transform(spans, lambda span: F.array(span.value_start, span.end))
        )

    def build_redacted_text(
        utf32_text: Column, ranges: Column, max_ends: Column
    ) -> Column:
        def build_segment(bounds: Column, idx: Column) -> Column:
            start = F.coalesce(F.get(max_ends, idx - 1), F.lit(0))
            return F.when(
                bounds[0] >= start,
                F.concat(_slice_utf32(utf32_text, start, bounds[0]), F.lit(marker)),
            )

        tail = _slice_utf32(utf32_text, F.element_at(max_ends, -1), F.length("text"))
        return F.concat(F.array_join(F.transform(ranges, build_segment), ""), tail)

    def redact_ranges(ranges: Column) -> Column:
        max_ends = prefix_scan(
            F.transform(ranges, lambda bounds: bounds[1]), F.greatest
        )
        return let(
            F.encode("text", "UTF-32"),
            lambda text: let(
                max_ends, lambda ends: build_redacted_text(text, ranges, ends)
            ),
        )

    redacted = F.when(
        F.size("secrets") > 0, let(get_value_ranges(F.col("secrets")), redact_ranges)
    )
    return scanned.withColumn("text", redacted.otherwise(F.col("text")))


def _find_secret_spans(
    text: Column,
    kind: str,
    pattern: str,
    is_secret: Callable[[Column], Column] = lambda value: F.lit(True),
    extract_value: Callable[[Column], Column] = lambda match: match,
) -> Column:
    """Return spans of the leftmost, non-overlapping ``pattern`` matches whose value is a secret.

    Spark does not return match offsets, so they are computed as a running sum of match and gap
    lengths. The extra regex pass this needs runs only on text that contains a secret.
    """

    def locate_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        segment_lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        return F.array_compact(
            F.zip_with(matches, prefix_scan(segment_lengths, operator.add), build_span)
        )

    def build_span(match: Column, end: Column) -> Column:
        fields = [
            end - F.length(match),
            F.lit(kind),
            end - F.length(extract_value(match)),
            end,
        ]
        return F.when(is_secret(extract_value(match)), F.struct(*fields))

    def get_spans_or_empty(matches: Column) -> Column:
        has_secret = F.exists(matches, lambda match: is_secret(extract_value(match)))
        return F.when(has_secret, locate_spans(matches).cast(_SPANS_SCHEMA)).otherwise(
            F.array().cast(_SPANS_SCHEMA)
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), get_spans_or_empty)


def _slice_utf32(utf32_text: Column, start: Column, end: Column) -> Column:
    """Return code points ``start`` to ``end`` of UTF-32 text, which has constant-time indexing."""
    # The decoder strips a leading byte-order mark, so prepend one to preserve any in the text.
    bom = F.lit(codecs.BOM_UTF32_BE)
    return F.decode(
        F.concat(bom, F.substring(utf32_text, 4 * start + 1, 4 * (end - start))),
        "UTF-32",
    )
