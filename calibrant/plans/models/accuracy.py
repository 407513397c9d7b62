"""Compare LLM-extracted certificate fields with manually labelled ground truth."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calibrant.functions import rules
from calibrant.operators.joins import lookup_join
from calibrant.plans.models.certificates import filter_accepted


class LabelledField(NamedTuple):
    """A labelled field's match rule and its column names in the labels, parsed responses and accuracy table."""

    label: str
    extracted: str
    predicted: str
    flag: str
    agrees: Callable[[Column, Column], Column]

    def matches(self) -> Column:
        return self.agrees(F.col(self.label), F.col(self.extracted))

    def is_missed(self) -> Column:
        """Check whether a label exists and the extracted value does not match it."""
        return F.col(self.label).isNotNull() & ~self.matches()


LABELLED_FIELDS = {
    "serial": LabelledField(
        "true_serial_number",
        "serial_number",
        "predicted_serial_number",
        "is_serial_match",
        rules.is_serial_match,
    ),
    "temperature": LabelledField(
        "true_temperature",
        "nominal_temperature_c",
        "predicted_temperature",
        "is_temperature_match",
        rules.is_temperature_match,
    ),
    "humidity": LabelledField(
        "true_humidity",
        "nominal_humidity_pct",
        "predicted_humidity",
        "is_humidity_match",
        rules.is_humidity_match,
    ),
}


def join_predictions_to_labels(
    truth: DataFrame, predictions: DataFrame, join_key: str = "pdf_filename"
) -> DataFrame:
    """Left join labels to predictions so that a missing prediction counts as a mismatch."""
    return lookup_join(truth, predictions, join_key)


def fct_ai_accuracy(truth: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return one row per label row. Blank labels and missing or rejected responses all count as mismatches."""
    columns = [
        column
        for field in LABELLED_FIELDS.values()
        for column in (
            field.label,
            F.col(field.extracted).alias(field.predicted),
            field.matches().alias(field.flag),
        )
    ]
    return join_predictions_to_labels(truth, filter_accepted(parsed)).select(
        "pdf_filename", *columns
    )
