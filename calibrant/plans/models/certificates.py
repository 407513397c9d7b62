"""Parse raw LLM responses into typed certificate fields with a triage status."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from calibrant.functions.numbers import parse_decimal_comma
from calibrant.functions.replies import (
    OK,
    coalesce_json_fields,
    get_json_field,
    json_to_string_map,
    parse_response_json,
    classify_response,
)
from calibrant.functions.text import extract_key, mask_invalid, matches_format
from calibrant.functions.times import parse_day_first
from calibrant.operators.shaping import alias_columns
from calibrant.operators.spreading import repartition_small_input

# A certificate ID consists of the order ID, a slash and a two-digit year. Group 1 captures the order ID.
CERTIFICATE_ID_PATTERN = r"([0-9]{4,})/[0-9]{2}"
FOUR_DIGIT_CERTIFICATE_ID_PATTERN = r"([0-9]{4})/[0-9]{2}"
# JSON keys that LLMs use for the certificate ID, in order of precedence.
ID_KEYS = ("certificate_id", "certificate_nro", "id")
# Maps each measurement column to its JSON key in the response.
MEASUREMENTS = {
    "nominal_temperature_c": "raw_temperature",
    "temperature_uncertainty_c": "raw_temp_u",
    "nominal_humidity_pct": "raw_humidity",
    "humidity_uncertainty_pct": "raw_hum_u",
}
PARSED_FIELDS = (
    "certificate_id",
    "order_id",
    "serial_number",
    "calibration_date",
    *MEASUREMENTS,
    "ai_status",
)
TEXT_FIELDS = (
    "has_json",
    "raw_certificate_id",
    "serial_number",
    "raw_date",
    *MEASUREMENTS.values(),
)
REVIEW_SCHEMA = """
    pdf_filename string, file_timestamp timestamp_ntz, ai_status string, raw_certificate_id string,
    serial_number string, calibration_date date, llm_raw_response string"""


def with_response_fields(responses: DataFrame) -> DataFrame:
    """Add the ``TEXT_FIELDS``, parsed from ``clean_json`` if that column exists, otherwise from the raw response."""
    has_stored_json = "clean_json" in responses.columns
    response_json = (
        F.col("clean_json")
        if has_stored_json
        else parse_response_json(F.col("llm_raw_response"))
    )
    # The explode blocks predicate pushdown. With a plain projection, a pushed-down status filter
    # would repeat the JSON parsing for every field reference.
    pushdown_barrier = F.explode(F.array(json_to_string_map(F.col("_json"))))
    parsed = (
        repartition_small_input(responses)
        .withColumn("_json", response_json)
        .withColumn("_texts", pushdown_barrier)
    )
    field_map = F.col("_texts")
    fields = {
        "has_json": field_map.isNotNull(),
        "raw_certificate_id": coalesce_json_fields(field_map, ID_KEYS),
        "serial_number": get_json_field(field_map, "serial_number"),
        "raw_date": get_json_field(field_map, "calibration_date"),
        **{key: get_json_field(field_map, key) for key in MEASUREMENTS.values()},
    }
    return parsed.select(*responses.columns, *alias_columns(fields))


def parse_replies(
    responses: DataFrame, id_format: str = CERTIFICATE_ID_PATTERN
) -> DataFrame:
    """Add the ``TEXT_FIELDS`` and ``PARSED_FIELDS`` to any table of responses. Malformed responses never raise."""
    raw_id = F.col("raw_certificate_id")
    return with_response_fields(responses).withColumns(
        {
            "certificate_id": mask_invalid(raw_id, matches_format(raw_id, id_format)),
            "order_id": extract_key(raw_id, id_format),
            "calibration_date": parse_day_first(F.col("raw_date")),
            **{
                name: parse_decimal_comma(F.col(key))
                for name, key in MEASUREMENTS.items()
            },
            "ai_status": classify_response(
                F.col("has_json"), raw_id, F.col("is_truncated"), id_format
            ),
        }
    )


def stg_pdf__parsed(
    ledger: DataFrame, id_format: str = CERTIFICATE_ID_PATTERN
) -> DataFrame:
    """Return one parsed row per response. Malformed IDs become null; other fields are kept regardless of status."""
    return parse_replies(ledger, id_format).select(
        "pdf_filename", "file_timestamp", "is_truncated", *PARSED_FIELDS
    )


def filter_accepted(parsed: DataFrame) -> DataFrame:
    """Return the certificates with status ``OK``, which are included in the audit."""
    return parsed.filter(F.col("ai_status") == OK)


def is_incomplete() -> Column:
    """Check whether a parsed certificate is missing its serial number, calibration date or any measurement."""
    return F.greatest(
        *map(F.isnull, ("serial_number", "calibration_date", *MEASUREMENTS))
    )


def review_queue(
    ledger: DataFrame, id_format: str = CERTIFICATE_ID_PATTERN
) -> DataFrame:
    """Return all rejected responses with the columns needed for manual review."""
    rejected = parse_replies(ledger, id_format).filter(F.col("ai_status") != OK)
    return rejected.select(*StructType.fromDDL(REVIEW_SCHEMA).names)
