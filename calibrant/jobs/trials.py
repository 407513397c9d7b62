"""Evaluate candidate models on the labelled certificates before deployment."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calibrant.operators.joins import lookup_join, filter_pending
from calibrant.operators.shaping import alias_columns
from calibrant.plans.documents.prompts import Extractor, documents_named
from calibrant.plans.models.accuracy import LABELLED_FIELDS
from calibrant.plans.models.certificates import filter_accepted
from calibrant.sources.schemas import LABELS, TRIALS
from calibrant.sources.warehouse import RAW, Warehouse

TRIAL_KEY = ["model_name", "pdf_filename"]


def run_trial(
    target: Warehouse, candidates: Iterable[Extractor]
) -> dict[str, DataFrame]:
    """Store each candidate's response for every labelled file that has text. Return the new responses by model.

    Responses go to ``trial_responses``, never to the ledger, and are written before the next candidate
    starts. Each candidate skips files it has already processed, so a trial can be resumed or extended
    to new labels.
    """
    trials = target.table(RAW, TRIALS)
    labelled_files = target[LABELS].select("pdf_filename").distinct()
    new_responses = {}
    for candidate in candidates:
        pending = filter_pending(
            labelled_files,
            trials.read().filter(F.col("model_name") == candidate.model),
            "pdf_filename",
        )
        new_responses[candidate.model] = trials.append(
            candidate.ledger_rows(documents_named(target.texts.read(), pending))
        )
    return new_responses


def count_matches(parsed: DataFrame, labels: DataFrame) -> DataFrame:
    """Add per-field counts of how many of its file's label rows each parsed trial response matches."""
    counts = {
        f"{name}_matches": F.count_if(field.matches())
        for name, field in LABELLED_FIELDS.items()
    }
    matches = (
        lookup_join(labels, filter_accepted(parsed), "pdf_filename", "inner")
        .groupBy(TRIAL_KEY)
        .agg(*alias_columns(counts))
    )
    return parsed.join(matches, TRIAL_KEY, "left").fillna(0, list(counts))
