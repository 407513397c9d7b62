"""Expressions for building LLM prompts and for parsing and classifying the responses."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from calibrant.functions.text import matches_format

# Triage statuses. Only OK responses are audited.
OK = "OK"
WARN_TRUNCATED = "WARN_TRUNCATED"
ERR_JSON_NULL = "ERR_JSON_NULL"
ERR_MISSING_ID = "ERR_MISSING_ID"
ERR_INVALID_FORMAT = "ERR_INVALID_FORMAT"
ERRORS = (ERR_JSON_NULL, ERR_MISSING_ID, ERR_INVALID_FORMAT)
STATUSES = (OK, WARN_TRUNCATED, *ERRORS)

# Enough optional decimal places to format the smallest double without an exponent.
PLAIN_DECIMAL_FORMAT = "0." + "#" * 340


def build_prompt_header(fields: Mapping[str, str]) -> str:
    """Build the instructions that precede every document. ``fields`` maps each requested key to its description."""
    return "\n".join(
        [
            "Read the calibration certificate below and answer with one flat JSON object.",
            "Give bare JSON: no explanation and no code fence.",
            "Write null for any value that the certificate does not state.",
            "Write numbers with a decimal point, and with no units or symbols.",
            "Use exactly these keys:",
            *(f"- {key}: {description}" for key, description in fields.items()),
            "",
            "The certificate reads:",
            "",
        ]
    )


def build_prompt(text: Column, fields: Mapping[str, str]) -> Column:
    """Prepend the prompt header to the text. Return null if the text is null."""
    return F.concat(F.lit(build_prompt_header(fields)), text)


def extract_json_text(response: Column) -> Column:
    """Return the substring from the first ``{`` through the next ``}``, or an empty string.

    This strips surrounding prose and code fences. The pattern is anchored and never backtracks, so it
    runs in linear time even on a response full of opening braces.
    """
    return F.regexp_extract(response, r"\A[^{]*+(\{[^}]*+\})", 1)


def parse_json_or_null(text: Column) -> Column:
    """Parse strict JSON into a variant. Return null for malformed JSON or duplicate keys."""
    return F.try_parse_json(text)


def parse_response_json(response: Column) -> Column:
    """Parse the first flat JSON object in a raw response into a variant, or return null."""
    return parse_json_or_null(extract_json_text(response))


def json_to_string_map(json: Column) -> Column:
    """Convert an object's top-level fields to a string map, with numbers in their shortest plain decimal form."""

    def format_value(key: Column, text: Column) -> Column:
        # Only numbers written with an exponent are parsed as doubles, which render as 100.0 or 1.0E-7.
        has_double_format = text.endswith(".0") | (
            text.contains("E") & text.contains(".")
        )
        is_double = (
            F.schema_of_variant(
                F.try_variant_get(json, "$", "map<string, variant>")[key]
            )
            == "DOUBLE"
        )
        decimal = F.call_function(
            "format_number", text.try_cast("double"), F.lit(PLAIN_DECIMAL_FORMAT)
        )
        return F.when(has_double_format & is_double, decimal).otherwise(text)

    return F.transform_values(
        F.try_variant_get(json, "$", "map<string, string>"), format_value
    )


def get_json_field(json_map: Column, key: str) -> Column:
    """Look up an exact key in a ``json_to_string_map`` result. Null if the key is absent or holds JSON null."""
    return json_map[key]


def coalesce_json_fields(json_map: Column, keys: Sequence[str]) -> Column:
    """Return the first non-null value among ``keys``. An empty string counts as non-null."""
    return F.coalesce(*(get_json_field(json_map, key) for key in keys))


def classify_response(
    has_json: Column, raw_id: Column, is_truncated: Column, id_format: str
) -> Column:
    """Classify a response by its first failed check. Only the id is validated, so OK responses may lack other fields."""
    return (
        F.when(~has_json, ERR_JSON_NULL)
        .when(raw_id.isNull(), ERR_MISSING_ID)
        .when(~matches_format(raw_id, id_format), ERR_INVALID_FORMAT)
        .when(is_truncated, WARN_TRUNCATED)
        .otherwise(OK)
    )
