from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from calibrant.functions import numbers, rules, text, times
from tests.building import evaluate

NOON = datetime(2024, 3, 9, 12)

# Maps each function to its argument types and test cases. Each case is (*args, expected).
TRUTH_TABLES = {
    text.normalize_text: (
        "string",
        [(" Ab 0-1 ", "ab 0-1"), ("Ñ\t", "ñ\t"), ("\xa0a", "\xa0a"), (None, None)],
    ),
    text.text_to_boolean: (
        "string",
        [(" SI ", True), ("sí", False), ("si\t", False), ("", False), (None, False)],
    ),
    text.flag_to_boolean: ("int", [(1, True), (0, False), (2, False), (None, None)]),
    text.mask_invalid: (
        "string, boolean",
        [("a", True, "a"), ("a", False, None), ("a", None, None)],
    ),
    numbers.parse_decimal_comma: (
        "string",
        [
            ("23,5", 23.5),
            (" -6.7 ", -6.7),
            ("+21.", 21.0),
            (",5", 0.5),
            ("2.1e1", 21.0),
            ("007", 7.0),
        ]
        + [
            (invalid, None)
            for invalid in [
                "±0,2",
                "23 °C",
                "23F",
                "23d",
                "1.234,5",
                "NaN",
                "Infinity",
                "1e999",
                ".",
                "",
            ]
        ]
        + [(invalid, None) for invalid in ["23\t", "23\n", "2 3", "٢٣", "0x1p3", None]],
    ),
    numbers.numbers_in: (
        "string",
        [("a-1,5 b 1.234,5 07. x", [1.5, 1.234, 5.0, 7.0]), ("", [])],
    ),
    numbers.within_tolerance: (
        "double, double",
        [
            (23.0, 23.05, True),
            (16.8, 16.9, True),
            (28.9, 29.0, False),
            (None, 1.0, False),
            (1.0, float("nan"), False),
        ],
    ),
    times.parse_day_first: (
        "string",
        [
            ("05/03/2024", date(2024, 3, 5)),
            (" 5/3/2024 ", date(2024, 3, 5)),
            ("29/2/2024", date(2024, 2, 29)),
        ]
        + [
            (invalid, None)
            for invalid in [
                "31/02/2024",
                "29/02/1500",
                "1/1/0000",
                "5/3/24",
                "2024-03-05",
                "5/3/2024 10:00",
            ]
        ],
    ),
    times.format_seconds: (
        "timestamp_ntz",
        [(datetime(2024, 3, 10, 2, 30, 1, 999_999), "2024-03-10 02:30:01")],
    ),
    times.month_start: (
        "timestamp_ntz",
        [(datetime(2024, 3, 31, 23, 59), date(2024, 3, 1)), (None, None)],
    ),
    times.in_utc: ("timestamp", [(NOON.replace(tzinfo=timezone.utc), NOON)]),
    times.elapsed_days: (
        "timestamp_ntz, timestamp_ntz",
        [
            (NOON, NOON + timedelta(hours=36), 1.5),
            (NOON, NOON - timedelta(hours=12), -0.5),
            (NOON, None, None),
        ],
    ),
    times.elapsed_seconds: (
        "timestamp_ntz, timestamp_ntz",
        [
            (start + timedelta(seconds=0.9), start + timedelta(seconds=1.1), 1)
            for start in (NOON, datetime(1960, 1, 1))
        ],
    ),
    rules.is_duty_segregation_compliant: (
        "string, string",
        [("1", "2", True), ("1", "1", False), ("1", None, None), (None, None, None)],
    ),
    rules.has_missing_entry_note: (
        "string, boolean",
        [
            (None, False, True),
            (None, True, False),
            ("5", False, False),
            (None, None, False),
        ],
    ),
    rules.is_date_synchronized: (
        "date, timestamp_ntz",
        [
            (NOON.date(), NOON.replace(hour=23), True),
            (date(2024, 3, 8), NOON, False),
            (None, None, False),
        ],
    ),
    **dict.fromkeys(
        [rules.is_serial_synchronized, rules.is_serial_match],
        (
            "string, string",
            [
                (" Ab-1 ", "aB-1", True),
                ("07", "7", False),
                ("", " ", True),
                (None, None, False),
            ],
        ),
    ),
    **dict.fromkeys(
        [rules.is_temp_within_limits, rules.is_humidity_within_limits],
        (
            "double, double, double",
            [(18, 18, 27, True), (27, 18, 27, True), (17.9, 18, 27, False)]
            + [(None, 18, 27, False), (20, 18, None, False)],
        ),
    ),
    **dict.fromkeys(
        [rules.is_temp_uncertainty_valid, rules.is_hum_uncertainty_valid],
        (
            "double, double",
            [
                (0.2, 0.2, True),
                (0.2, 0.21, False),
                (0.2, None, None),
                (None, None, False),
            ],
        ),
    ),
    **dict.fromkeys(
        [rules.is_temperature_match, rules.is_humidity_match],
        (
            "double, double",
            [(23.0, 23.05, True), (23.0, 23.2, False), (None, 23.0, False)],
        ),
    ),
}


@pytest.mark.parametrize(
    "function", TRUTH_TABLES, ids=lambda function: function.__name__
)
def test_truth_table(function):
    arg_types, cases = TRUTH_TABLES[function]
    assert evaluate(function, arg_types, [case[:-1] for case in cases]) == [
        case[-1] for case in cases
    ]


def test_decode_returns_default_for_null_and_unknown_codes():
    decoded = evaluate(
        lambda code: text.decode(code, {1: "a", 2: "b"}, "z"),
        "int",
        [(1,), (2,), (3,), (None,)],
    )
    assert decoded == ["a", "b", "z", "z"]


def test_format_pattern_requires_full_match():
    cases = [("0042/25",), ("0042/25\n",), (" 0042/25",), ("x",), (None,)]
    pattern = "([0-9]{4})/[0-9]{2}"
    assert evaluate(
        lambda value: text.matches_format(value, pattern), "string", cases
    ) == [True, *[False] * 3, None]
    assert evaluate(
        lambda value: text.extract_key(value, pattern), "string", cases
    ) == ["0042", *[None] * 4]


def test_truncate_text_counts_code_points():
    truncated = evaluate(
        lambda value: F.struct(*text.truncate_text(value, 3)),
        "string",
        [("😀😀😀",), ("a😀cd",), (None,)],
    )
    assert truncated == [("😀😀😀", 3, False), ("a😀c", 4, True), (None, None, None)]


def test_only_oversized_lines_are_split_across_chunks():
    texts = [("ab\ncd\nef\ngh\n0123456789\nz",), ("a\nb",), ("",)]
    chunks = evaluate(
        lambda value: text.split_at_lines(value, 7, longest_line=3), "string", texts
    )
    assert chunks == [["ab\ncd\n", "ef\ngh\n", "0123456", "789\nz"], ["a\nb"], []]


def test_chunks_concatenate_to_original_text():
    texts = ["😀x" * 60_000, "line 😀 of text\n" * 20_000, "\n" * 25_000]
    chunked_texts = evaluate(
        lambda value: text.split_at_lines(value, 10_000),
        "string",
        [(doc,) for doc in texts],
    )
    assert ["".join(chunks) for chunks in chunked_texts] == texts
    assert max(len(chunk) for chunks in chunked_texts for chunk in chunks) == 10_000
