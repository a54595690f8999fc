import datetime
import math
import random

import pytest
from pyspark.sql import functions as F

from millrace.functions.hashing import murmur2, string_hash
from millrace.functions.json_values import is_json_object, json_map
from millrace.functions.numbers import is_finite, whole_number_text
from millrace.functions.parsing import parse_dotted_date, parse_integer
from millrace.functions.text import capitalise, split_full_name, tokens
from millrace.functions.times import (
    floor_div,
    from_time_list,
    to_time_list,
    window_start,
)
from tests import brute_force
from tests.building import from_epoch_ms
from tests.odd_rows import MALFORMED_BODIES


@pytest.fixture
def check(table):
    """Return a helper that asserts an expression maps each key of ``cases`` to its value."""

    def assert_cases(expression, cases: dict, data_type: str = "string") -> None:
        input_df = table(f"given {data_type}", *[(case,) for case in cases])
        results = [
            row[0] for row in input_df.select(expression(F.col("given"))).collect()
        ]
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_tokens_keeps_leading_and_drops_trailing_empty_strings(check):
    cases = {
        "All streams lead to a bay": ["all", "streams", "lead", "to", "a", "bay"],
        " a big, big apple!": ["", "a", "big", "big", "apple"],
        "café au lait": ["caf", "au", "lait"],
        "": [""],
        "...": [],
        None: None,
    }
    check(tokens, cases)


def test_split_full_name_returns_first_and_last_word(check):
    cases = {" Ann  B.\tCole ": ("Ann", "Cole"), "Ann": ("Ann", None), " ": ("", None)}
    check(lambda name: F.struct(*split_full_name(name)), cases)


def test_capitalise_uppercases_only_first_character(check):
    check(
        capitalise,
        {"SEMI_AUTOMATIC": "Semi_automatic", "two WORDS": "Two words", "": ""},
    )


def test_murmur2_matches_known_hashes(check):
    check(
        murmur2,
        {"abc": 479470107, "21": 2**32 - 973932308, "foobar": 2**32 - 790332482},
    )


def test_murmur2_handles_any_length_and_null(check):
    random_choices = random.Random(1).choices
    texts = ["".join(random_choices("a\0é😀", k=size)) for size in [*range(40), 5_000]]
    check(murmur2, {None: None, **{text: brute_force.murmur2(text) for text in texts}})
    check(murmur2, {None: None})


def test_string_hash_wraps_on_overflow_and_uses_utf16_code_units(check):
    check(
        string_hash,
        {"": 0, "ab": 3105, "Precision Products": -543241466, "😀": 1772899},
    )


def test_is_json_object_requires_single_well_formed_object(check):
    cases = dict.fromkeys([*MALFORMED_BODIES, '{"a":NaN}', '{"a":1,}', "null"], False)
    check(is_json_object, cases | dict.fromkeys(["{}", ' {"a":{"b":"}"}}\n'], True))


def test_json_map_keeps_last_value_for_duplicate_keys(check):
    cases = {
        '{"a":1,"b":[1, 2],"a":null}': {"b": "[1,2]", "a": None},
        "[1]": {},
        None: {},
    }
    check(json_map, cases)


def test_integers_are_parsed_strictly(check):
    cases = {
        "+7": 7,
        "-007": -7,
        " 7": None,
        "7\n": None,
        "7.0": None,
        "2147483648": None,
    }
    check(lambda text: parse_integer(text, "int"), cases)


def test_dates_are_parsed_strictly(check):
    invalid_cases = dict.fromkeys(
        ["29.02.2023", "1.02.2024", "01.02.2024 ", "01.01.0000"]
    )
    check(
        parse_dotted_date, {"29.02.2024": datetime.date(2024, 2, 29), **invalid_cases}
    )


def test_is_finite_rejects_infinity_and_nan(check):
    check(
        is_finite,
        {0.0: True, math.inf: False, -math.inf: False, math.nan: False},
        "double",
    )


def test_whole_number_text_rounds_half_to_even(check):
    check(whole_number_text, {0.5: "0", 1.5: "2", -0.4: "0", 1e7: "10000000"}, "double")


def test_pre_epoch_timestamps_floor_to_window_start(check):
    check(
        lambda ms: window_start(ms, 5_000),
        {-1: -5_000, 0: 0, 4_999: 0, 5_000: 5_000},
        "bigint",
    )
    check(
        lambda ms: floor_div(ms, 10),
        {-11: -2, -10: -1, 2**63 - 1: (2**63 - 1) // 10},
        "bigint",
    )


def test_time_lists_omit_trailing_zeros_and_round_trip(check):
    cases = {
        from_epoch_ms(60_000): [1970, 1, 1, 0, 1],
        from_epoch_ms(1_000): [1970, 1, 1, 0, 0, 1],
        from_epoch_ms(-0.5): [1969, 12, 31, 23, 59, 59, 999_500_000],
    }
    check(to_time_list, cases, "timestamp")
    round_trip_cases = dict.fromkeys(cases, True)
    check(
        lambda ts: from_time_list(to_time_list(ts)) == ts, round_trip_cases, "timestamp"
    )


def test_is_json_object_rejects_json_injection(check):
    # Deliberately malformed payloads, crafted to mimic the end of a JSON array.
    payloads = [
        '{"a":1}],"x":[1',
        '{"a":1},{"_seal":1}]',
        '{"a":1},{}',
        '{"a":[{}',
        "null",
        "[{}]",
    ]
    check(is_json_object, {**dict.fromkeys(payloads, False), '{"_seal":[1]}': True})


def test_json_map_preserves_numeric_literals(check):
    digits = "0.12345678901234567890123"
    cases = {
        f'{{"a": {digits}, "b": 1e400, "c": -0}}': {
            "a": digits,
            "b": "1e400",
            "c": "-0",
        },
        f'{{"a": [1.50, {{"7": {digits}}}, "8"]}}': {
            "a": f'[1.50,{{"7":{digits}}},"8"]'
        },
        r'{"a": "1 \" 2 \\", "3": 4}': {"a": '1 " 2 \\', "3": "4"},
        '{"a": "' + r"\n" * 50_000 + '", "b": 1}': {"a": "\n" * 50_000, "b": "1"},
    }
    check(json_map, cases)
