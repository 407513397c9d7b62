"""Grounding checks that verify extracted values appear in their source document."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calibrant.functions.numbers import numbers_in
from calibrant.functions.text import normalize_text
from calibrant.operators.joins import lookup_join
from calibrant.operators.shaping import alias_columns, explode_variants
from calibrant.operators.spreading import repartition_small_input
from calibrant.plans.models.audit import MAGNITUDES
from calibrant.plans.models.certificates import filter_accepted

GROUNDED_TEXT_FIELDS = ("certificate_id", "serial_number")
GROUNDED_FIELDS = (*GROUNDED_TEXT_FIELDS, *MAGNITUDES.values())


def field_occurs_in_text(lowercase_text: Column, field: str) -> Column:
    """Check whether a field's value appears in the text.

    Text fields match as substrings; readings match numerically on their absolute value.
    """
    if field in GROUNDED_TEXT_FIELDS:
        return lowercase_text.contains(normalize_text(F.col(field)))
    return F.array_contains(numbers_in(lowercase_text), F.abs(field))


def ungrounded_values(parsed: DataFrame, texts: DataFrame) -> DataFrame:
    """Return accepted values that appear in none of the full texts stored for their filename."""
    extracted = filter_accepted(parsed).select("pdf_filename", *GROUNDED_FIELDS)
    lowercase_texts = (
        repartition_small_input(texts)
        .dropna(subset="raw_text")
        .select("pdf_filename", F.lower("raw_text").alias("lowered"))
    )
    match_flags = {
        f"has_{field}": field_occurs_in_text(F.col("lowered"), field)
        for field in GROUNDED_FIELDS
    }
    grounding_results = (
        lookup_join(lowercase_texts, extracted, "pdf_filename", "inner")
        .select(*extracted.columns, *alias_columns(match_flags))
        .groupBy(*extracted.columns)
        .agg(*(F.bool_or(name).alias(name) for name in match_flags))
    )
    field_checks = {
        field: {
            "text_value": (
                F.col(field) if field in GROUNDED_TEXT_FIELDS else F.lit(None)
            ),
            "number_value": (
                F.lit(None) if field in GROUNDED_TEXT_FIELDS else F.col(field)
            ),
            "is_ungrounded": F.isnotnull(field) & ~F.col(f"has_{field}"),
        }
        for field in GROUNDED_FIELDS
    }
    field_results = grounding_results.select(
        "pdf_filename", explode_variants("field_name", field_checks)
    )
    return field_results.filter("is_ungrounded").drop("is_ungrounded")
