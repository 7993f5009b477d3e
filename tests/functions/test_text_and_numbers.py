import re
import sys
import unicodedata
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from studbook.functions import numbers, statistics, text
from studbook.functions.bands import Bands
from studbook.functions.hashing import fingerprint
from studbook.functions.paths import is_snapshot, run_date_of
from studbook.operators.rows import create_local_df
from studbook.plans.staging import WEIGHT_CLASSES
from tests.comparing import apply_column_function, assert_maps, collect_sorted_rows


def test_space_separators_are_unicode_category_zs():
    all_chars = map(chr, range(sys.maxunicode))
    expected = [c for c in all_chars if unicodedata.category(c) == "Zs"]
    assert list(text.SPACE_SEPARATORS) == expected


def test_blank_to_null_trims_spaces_but_not_tabs(spark):
    cases = {
        None: None,
        "": None,
        "  ": None,
        "\u00a0": None,
        "\t": "\t",
        " a b ": "a b",
    }
    cases |= {
        "\u3000 é\n\u2003": "é\n",
        "\u200ba": "\u200ba",
        "a\u00a0": "a",
        "~a~": "~a~",
    }
    assert_maps(spark, text.blank_to_null, cases)


def test_tokens_are_trimmed_lowercased_and_deduplicated(spark):
    cases = {"Calm, calm ,,\u00a0ÉLAN": ["calm", "", "élan"], None: None}
    assert_maps(spark, text.comma_tokens, cases)


def test_display_label_capitalizes_only_the_first_character(spark):
    assert_maps(
        spark,
        text.display_label,
        {"eager to please": "Eager to please", "élan": "Élan"},
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_read_integer(spark, configured, ansi):
    valid_cases = {
        " 7 ": 7,
        "+7": 7,
        "007": 7,
        "6.5": 7,
        "-6.5": -7,
        "7.49": 7,
        "\t7\x0b\n": 7,
    }
    valid_cases |= {"2147483647.4": 2**31 - 1, "0" * 50 + "1." + "9" * 50: 2}
    invalid_inputs = [
        None,
        "",
        "7.",
        ".5",
        "1e3",
        "15d",
        "\u00a07",
        "٣",
        "2147483647.5",
        "9" * 60,
    ]
    with configured({"spark.sql.ansi.enabled": ansi}):
        assert_maps(
            spark, numbers.read_integer, valid_cases | dict.fromkeys(invalid_inputs)
        )


def test_read_integer_supports_64_bit_ids(spark):
    cases = {str(2**63 - 1): 2**63 - 1, str(-(2**63)): -(2**63), str(2**63): None}
    assert_maps(spark, lambda c: numbers.read_integer(c, "bigint"), cases)


def test_integer_range_preserves_input_order(spark):
    cases = {
        "12 - 15": [12, 15],
        "15-12": [15, 12],
        "10.5-12": [11, 12],
        "10-12-14": [10, 12],
    }
    cases |= {"12": [12, None], "12-15 years": [12, None], "-3": [None, 3]}
    assert_maps(spark, lambda c: F.array(*numbers.parse_integer_range(c)), cases)


def test_extracts_min_and_max_from_free_text(spark):
    cases = {
        "Male: 55-65; Female: 45-55": [45, 65],
        "18-12": [12, 18],
        "-5": [5, 5],
        ".5": [5, 5],
    }
    cases |= {
        "1,200": [1, 200],
        "1.2.3": [1.2, 3],
        "n/a": [None, None],
        None: [None, None],
    }
    assert_maps(
        spark,
        lambda c: F.array(*numbers.array_bounds(numbers.extract_numbers(c))),
        cases,
    )


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.text("0159.+- \tx", max_size=12), min_size=40, max_size=40))
def test_parsing_agrees_with_python(spark, texts):
    def parse_integer(value: str) -> int | None:
        if not re.fullmatch(r"[+-]?\d+(\.\d+)?", value.strip()):
            return None
        rounded = int(Decimal(value).quantize(1, ROUND_HALF_UP))
        return rounded if -(2**31) <= rounded < 2**31 else None

    expected_numbers = [
        [float(n) for n in re.findall(r"\d+(?:\.\d*)?", value)] for value in texts
    ]
    assert apply_column_function(spark, numbers.read_integer, texts) == list(
        map(parse_integer, texts)
    )
    assert (
        apply_column_function(spark, numbers.extract_numbers, texts) == expected_numbers
    )


def test_midpoint_of_large_integers_does_not_overflow(spark):
    assert_maps(
        spark,
        lambda c: numbers.midpoint(c, c),
        {2**31 - 1: 2**31 - 1, None: None},
        "int",
    )


def test_halves_are_rounded_away_from_zero(spark):
    assert_maps(
        spark, lambda c: numbers.round_to(c, 1), {0.25: 0.3, -0.25: -0.3}, "double"
    )


def test_weight_class_lower_bounds_are_inclusive(spark):
    cases = {
        None: None,
        4.99: "Toy",
        5.0: "Small",
        10.0: "Medium",
        25.0: "Large",
        45.0: "Giant",
    }
    assert_maps(spark, WEIGHT_CLASSES.label_of, cases, "double")
    assert_maps(
        spark,
        WEIGHT_CLASSES.ordinal_of,
        {"Toy": 1, "Giant": 5, "Huge": None, None: None},
    )


@pytest.mark.parametrize("cuts", [(1,), (2, 1), (1, 1)])
def test_bands_reject_invalid_boundaries(cuts):
    with pytest.raises(ValueError):
        Bands(("low", "middle", "high"), cuts)


def test_is_snapshot_requires_exact_path_match(spark):
    valid_path = "raw/shard=S1/run_date=2024-01-02/breeds.json"
    invalid_paths = [
        f"{valid_path}.tmp",
        f"{valid_path}\n",
        f"old/{valid_path}",
        valid_path.replace("S1", ".."),
    ]
    assert_maps(
        spark, is_snapshot, {valid_path: True} | dict.fromkeys(invalid_paths, False)
    )
    assert_maps(
        spark,
        run_date_of,
        {valid_path: "2024-01-02", "run_date=x/run_date=7": "7", "x": ""},
    )


def test_fingerprint_distinguishes_null_positions(spark):
    pairs = [("a", None), (None, "a"), ("a", ""), ("", "a")]
    df = create_local_df(spark, pairs, "x string, y string")
    assert df.select(fingerprint("x", "y")).distinct().count() == 4


@pytest.mark.parametrize(
    ("points", "expected"),
    [
        ([], (None, None, None)),
        ([(1.0, 2.0)], (None, None, None)),
        ([(0.1, 1.0), (0.1, 2.0), (0.1, 4.0)], (None, None, None)),
        ([(1.0, 3.0), (2.0, 3.0)], (None, 0.0, 3.0)),
        ([(1.0, 5.0), (3.0, 1.0)], (-1.0, -2.0, 7.0)),
    ],
)
def test_undefined_statistics_are_null(spark, points, expected):
    agg_exprs = (
        f("x", "y")
        for f in (statistics.pearson, statistics.slope, statistics.intercept)
    )
    assert collect_sorted_rows(
        create_local_df(spark, points, "x double, y double").agg(*agg_exprs)
    ) == [expected]
