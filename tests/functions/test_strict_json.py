"""Tests for strict JSON parsing. The malformed payloads are synthetic."""

import json
import random

from studbook.functions.strict_json import array_length, is_json, parse_array
from studbook.sources.schemas import RECORD
from tests.comparing import apply_column_function, assert_maps

MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "[1] junk",
    "[1] [2]",
    "[1]]",
    "[1],",
    "[1],[2]",
    "1],[2",
]
MALFORMED_PAYLOADS += [
    "[{'a': 1}]",
    "[{a: 1}]",
    "[01]",
    "[1.]",
    '["a\tb"]',
    "\ufeff[1]",
    "[1]\x0c",
    '["a',
]
MALFORMED_PAYLOADS += [
    "1,2",
    "[1,]",
    '[1],[0]],"x":[[2]',
    "[1],[2]]}",
    "[/* note */]",
    '["\\x"]',
    "tru",
]


def test_is_json_requires_exactly_one_complete_value(spark):
    valid = ["null", "0", '"]"', " {} ", "\n[1]\r\t", '{"a": 1, "a": 2}']
    assert_maps(
        spark,
        is_json,
        dict.fromkeys(MALFORMED_PAYLOADS, False) | dict.fromkeys(valid, True),
    )


def test_array_length_counts_elements_of_any_type(spark):
    arrays = {" [ ]\n": 0, '[null, 1, "x", [2, 3], {"a": []}]': 5}
    assert_maps(
        spark,
        array_length,
        arrays | dict.fromkeys([*MALFORMED_PAYLOADS, "null", "{}", '""', "3"]),
    )


def test_very_long_strings_and_numbers_are_valid(spark):
    texts = [f'["{"x" * 20_100_000}"]', f"[{'7' * 1200}, 0.{'7' * 1200}]"]
    assert apply_column_function(spark, array_length, texts) == [1, 2]


def test_parse_array_preserves_unquoted_decimals(spark):
    numbers = ["12345678.0", "9007199254740993.0", "1e400", "-1.5E-9", "0.00001", "7.5"]
    cases = {f'[{{"id" : {number}}}]': number for number in numbers}
    cases |= {
        json.dumps([{"id": '"id": 1e5'}]): '"id": 1e5',
        '[{"id": {"id": 1.5}}]': '{"id":1.5}',
    }
    cases |= dict.fromkeys(
        f'[{{"id": {text}}}]' for text in ["01.5e3", "1e5x", "1.e5", "1e5.5"]
    )
    assert_maps(spark, lambda text: parse_array(text, RECORD)[0]["id"], cases)


def test_is_json_matches_python_parser_on_fuzzed_input(spark):
    rng = random.Random(0)
    document = '[{"id": 1, "w": {"m": "2-4"}}, [true, -1.5e3], "a\\"b", null]'

    def mutate_document() -> str:
        start = rng.randrange(len(document) + 1)
        replacement = "".join(rng.choices('[]{}",:\\ 0', k=rng.randrange(3)))
        return document[:start] + replacement + document[start + rng.randrange(3) :]

    def is_parseable(text: str) -> bool:
        try:
            json.loads(text)
        except ValueError:
            return False
        return True

    assert_maps(
        spark,
        is_json,
        {text: is_parseable(text) for text in (mutate_document() for _ in range(3000))},
    )
