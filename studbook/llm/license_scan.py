"""Licence detection by sentence matching (German, Manabe and Inoue, ASE 2010).

The legal sentences in a text are normalised and mapped to sentence IDs. Ordered rules then match
the sequence of IDs. The scan uses only column expressions, so it needs no shuffle.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studbook.llm.columns import let, text_or_empty
from studbook.llm.license_rules import (
    EQUIVALENT_PHRASES,
    LEGAL_STEMS,
    RULES,
    SENTENCE_PATTERNS,
    LICENSE_TAG_REWRITES,
    LicenseRule,
)

UNKNOWN = "unknown"

# End punctuation before whitespace (except in "v." or "ver."), or a line without letters or digits.
_SENTENCE_END = r"[.!?](?<!\b[vV]\.)(?<!\b[vV]er\.)\s|\n[^\p{L}\p{N}\n]*+\n"

# "All rights reserved" just before a licence is part of its copyright line, not a restriction.
_COPYRIGHT_LINE = "(?: all_rights)?(?: copyright)?"


def scan_licenses(
    docs: DataFrame,
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
) -> DataFrame:
    """Scan the full ``text`` of each row and add ``sentence_ids`` and ``licenses`` columns.

    ``sentence_ids`` lists the IDs of the legal sentences in order, with ``unknown`` for any that
    are not recognised. ``licenses`` lists the distinct licences matched by the rules, in order of
    appearance. It includes every licence in a list, even if they are alternatives, and
    ``LicenseRef-Unknown`` for a grant whose licence or version is not recognised.

    Both arrays are empty for null or empty text. Rows are scanned independently, including
    duplicates. Other columns are preserved unless they share a name with an output column. Empty
    input returns an empty DataFrame.
    """
    cleaned_sentences = F.transform(
        F.split(text_or_empty(), _SENTENCE_END), _strip_punctuation
    )
    legal_sentences = F.filter(
        cleaned_sentences, lambda sentence: sentence.rlike("|".join(LEGAL_STEMS))
    )
    ids_per_sentence = F.transform(
        legal_sentences,
        lambda sentence: let(
            _normalise(sentence), lambda s: _match_sentence_ids(s, sentences)
        ),
    )
    # Most texts have no legal sentence, and a substring prefilter rules them out much faster.
    has_keyword = let(F.lower("text"), _has_legal_keyword)
    sentence_ids = F.when(has_keyword, F.flatten(ids_per_sentence)).otherwise(F.array())
    return docs.withColumn("sentence_ids", sentence_ids).withColumn(
        "licenses", _apply_rules(F.col("sentence_ids"), rules)
    )


def filter_by_license(
    scanned_docs: DataFrame, allowed: Sequence[str], keep_unmarked: bool = True
) -> DataFrame:
    """Return rows with only ``allowed`` licences, plus rows with no licence if ``keep_unmarked``."""
    all_allowed = F.forall("licenses", lambda license_id: license_id.isin(*allowed))
    return scanned_docs.filter(
        all_allowed & (F.lit(keep_unmarked) | (F.size("licenses") > 0))
    )


def _has_legal_keyword(lower_text: Column) -> Column:
    keywords = [max(stem.split(), key=len) for stem in LEGAL_STEMS]
    return F.exists(F.lit(keywords), lambda keyword: lower_text.contains(keyword))


def _strip_punctuation(sentence: Column) -> Column:
    """Lowercase a sentence and replace punctuation, comment markers and line breaks with spaces."""
    sentence = F.lower(sentence)
    for pattern, replacement in LICENSE_TAG_REWRITES.items():
        sentence = F.regexp_replace(sentence, pattern, replacement)
    return F.trim(F.regexp_replace(sentence, r"[^\p{L}\p{N}]+", " "))


def _normalise(sentence: Column) -> Column:
    for pattern, replacement in EQUIVALENT_PHRASES.items():
        sentence = F.regexp_replace(sentence, pattern, replacement)
    return sentence


def _match_sentence_ids(sentence: Column, patterns: Mapping[str, str]) -> Column:
    """Return the matching IDs by position. A run-on or multi-clause sentence can match several."""

    def locate_pattern(sentence_id: str, pattern: str) -> Column:
        position = F.regexp_instr(sentence, F.lit(rf"\b(?:{pattern})\b"))
        return F.struct(position.alias("at"), F.lit(sentence_id).alias("id"))

    matches = map(locate_pattern, patterns.keys(), patterns.values())
    matched_ids = F.array_sort(F.filter(F.array(*matches), lambda match: match.at > 0))[
        "id"
    ]
    return let(
        matched_ids,
        lambda ids: F.when(F.size(ids) > 0, ids).otherwise(F.array(F.lit(UNKNOWN))),
    )


def _apply_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Replace each rule's matches with a ``<licence>`` marker and extract the distinct licences."""
    sequence = F.concat(F.lit(" "), F.array_join(sentence_ids, " "), F.lit(" "))
    for rule in rules:
        sequence = F.regexp_replace(
            sequence, _build_rule_pattern(rule), f" <{rule.license or ''}>"
        )
    return F.array_distinct(F.regexp_extract_all(sequence, F.lit("<([^>]+)>")))


def _build_rule_pattern(rule: LicenseRule) -> str:
    token_patterns = [
        "(?: {}){}".format(
            re.escape(token.rstrip("?")).replace(r"\*", r"\S*"), "?" * ("?" in token)
        )
        for token in rule.sentences.split()
    ]
    return _COPYRIGHT_LINE * bool(rule.license) + "".join(token_patterns) + "(?= )"
