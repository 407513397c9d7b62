"""Tests for LLM response parsing. All responses are synthetic, and most are intentionally malformed."""

import json
from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st

from calibrant.functions.replies import (
    get_json_field,
    json_to_string_map,
    parse_response_json,
)
from calibrant.plans.models.certificates import (
    FOUR_DIGIT_CERTIFICATE_ID_PATTERN,
    filter_accepted,
    review_queue,
    stg_pdf__parsed,
)
from calibrant.sources.schemas import LEDGER
from tests.building import evaluate, make_df, make_reply

# (raw response, is_truncated, expected status, expected order ID)
TRIAGE_CASES = [
    ('{"certificate_id":"1234/25"}', False, "OK", "1234"),
    (
        'Here } it is:\n```json\n{\n"certificate_id":"1234/25"\n}\n``` Done.',
        False,
        "OK",
        "1234",
    ),
    ('{"certificate_id":null,"certificate_nro":"1234\\/25"}', False, "OK", "1234"),
    ('{"id":"0042/25"}', None, "OK", "0042"),
    ('{"id":"1234/25"} {"id":"5678/25"}', False, "OK", "1234"),
    ('{"id":"123456/25"}', False, "OK", "123456"),
    ('{"id":"1234/25"}', True, "WARN_TRUNCATED", "1234"),
    ('{"id":"123/25"}', True, "ERR_INVALID_FORMAT", None),
    ('{"certificate_id":"","id":"1234/25"}', False, "ERR_INVALID_FORMAT", None),
    ('{"id":"1234/25\\n"}', False, "ERR_INVALID_FORMAT", None),
    ('{"id":1234}', False, "ERR_INVALID_FORMAT", None),
    ('{"order_id":"1234","ID":"1234/25"}', False, "ERR_MISSING_ID", None),
    ("{}", False, "ERR_MISSING_ID", None),
    ('{"id":"1234/25","x":{"y":1}}', False, "ERR_JSON_NULL", None),
    ('{"id":"1234/25","x":"}"}', False, "ERR_JSON_NULL", None),
    ('{"id":"1234/25","id":"1234/25"}', False, "ERR_JSON_NULL", None),
    ('{"id":"1234/25",}', False, "ERR_JSON_NULL", None),
    ("{'id':'1234/25'}", False, "ERR_JSON_NULL", None),
    ("{" * 300_000, False, "ERR_JSON_NULL", None),
    ('{"x":' + "[" * 50_000 + "]" * 50_000 + "}", False, "ERR_JSON_NULL", None),
    ("", False, "ERR_JSON_NULL", None),
    (None, False, "ERR_JSON_NULL", None),
]


def make_ledger(cases):
    rows = [
        {
            "pdf_filename": str(index),
            "llm_raw_response": case[0],
            "is_truncated": case[1],
        }
        for index, case in enumerate(cases)
    ]
    return make_df(LEDGER, rows)


def test_triage_reports_first_failed_check():
    parsed_df = stg_pdf__parsed(make_ledger(TRIAGE_CASES)).select(
        "ai_status", "order_id"
    )
    assert parsed_df.collect() == [case[2:] for case in TRIAGE_CASES]


def test_certificate_id_pattern_can_require_four_digits():
    ledger_df = make_ledger([('{"id":"0042/25"}', False), ('{"id":"12345/25"}', True)])
    parsed_df = stg_pdf__parsed(ledger_df, FOUR_DIGIT_CERTIFICATE_ID_PATTERN).select(
        "certificate_id", "order_id", "ai_status"
    )
    assert parsed_df.collect() == [
        ("0042/25", "0042", "OK"),
        (None, None, "ERR_INVALID_FORMAT"),
    ]


def test_fields_are_parsed_regardless_of_status():
    rejected_response = make_reply(
        id="x",
        serial_number=" a ",
        calibration_date="5/3/2024",
        raw_temperature=21,
        raw_hum_u="2,5",
    )
    (row,) = stg_pdf__parsed(make_ledger([(rejected_response, False)])).collect()
    assert row[3:] == (
        None,
        None,
        " a ",
        date(2024, 3, 5),
        21.0,
        None,
        None,
        2.5,
        "ERR_INVALID_FORMAT",
    )


def test_json_values_are_converted_to_strings():
    expected_by_literal = {
        "23.0": "23",
        "1.50": "1.5",
        "1e2": "100",
        "2.5E10": "25000000000",
        "1e-7": "0.0000001",
        "12345678901234567890": "12345678901234567890",
        '"23.0"': "23.0",
        '"1.0E5"': "1.0E5",
        '"\\u00f1\\t"': "ñ\t",
        "true": "true",
        '[1, "a", null]': '[1,"a",null]',
        "null": None,
    }
    responses = [(f'{{"key": {value}}}',) for value in expected_by_literal]
    actual = evaluate(
        lambda raw: get_json_field(json_to_string_map(parse_response_json(raw)), "key"),
        "string",
        responses,
    )
    assert actual == list(expected_by_literal.values())


KEYS = st.sampled_from(
    [
        "id",
        "certificate_id",
        "serial_number",
        "calibration_date",
        "raw_temperature",
        "raw_hum_u",
    ]
)
VALUES = st.one_of(
    st.just("1234/25"),
    st.text(),
    st.text("0123456789/.,e+- "),
    st.floats(),
    st.integers(),
    st.none(),
)
ANY_REPLY = st.one_of(
    st.none(), st.text(), st.dictionaries(KEYS, VALUES).map(json.dumps)
)


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(st.tuples(ANY_REPLY, st.sampled_from([True, False, None])), min_size=25)
)
def test_every_response_is_either_accepted_or_queued_for_review(cases):
    ledger_df = make_ledger(cases)
    routed_rows = (
        filter_accepted(stg_pdf__parsed(ledger_df)).collect()
        + review_queue(ledger_df).collect()
    )
    assert sorted(int(row.pdf_filename) for row in routed_rows) == list(
        range(len(cases))
    )
