"""Recognising licences by their sentences (German, Manabe and Inoue, ASE 2010), with built-in functions only.

A text is split into sentences, and each is normalised and replaced by the identifiers of the known
sentences that it holds. Rules then rewrite that sequence in order of precedence. Each uses up what
it matches, so the three clauses of one licence are not also read as the two of another.

All of it happens within the row: there is no shuffle, and no state but the catalog.
"""

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calibrant.llm.arrays import let
from calibrant.llm.license_rules import (
    CATALOG,
    CATEGORIES,
    RESERVED,
    LicenseCatalog,
    LicenseRule,
)

# A line feed alone ends no sentence, since licence texts are wrapped; a tag such as "License: MIT" ends with its line.
SENTENCE_END_PATTERN = r"(?<!\bv)[.!?]\s|\n[^a-z0-9\n]*\n"
LICENSE_TAG_PATTERN = r"(?m)^[^a-z0-9\n]*+((?:spdx-license-identifier|license):.*)"
NEGATION_LOOKBEHIND = r"(?<!\bnot )(?<!\bnever )(?<!\bno longer )(?<!n t )"
UNKNOWN, FOUND = "?", "="


def scan_licenses(
    docs: DataFrame, catalog: LicenseCatalog = CATALOG, max_gap: int = 3
) -> DataFrame:
    """One row per row of ``docs``: doc_id, ``licenses``, ``category`` and the known ``sentences``.

    Licences and sentences are arrays in order of appearance, each licence once. Up to ``max_gap``
    unknown sentences may stand between those of a rule. A grant that is denied ("not licensed
    under") is none. The category is that of the strictest licence; "all rights reserved" counts only
    where nothing is granted, and it is null where nothing is found.

    Null and empty texts have no licences, and texts of any length are scanned whole. Repeated rows
    each come back, null ids stay null, and no rows give no rows.
    """

    def recognize(sequence: Column) -> Column:
        spaced = F.concat(F.lit(" "), F.array_join(sequence, " "), F.lit(" "))
        for rule in catalog.rules:
            spaced = F.regexp_replace(
                spaced, _rule_pattern(rule, max_gap), f" {FOUND}{rule.license}"
            )
        licenses = F.array_distinct(
            F.regexp_extract_all(spaced, F.lit(rf" {FOUND}(\S+)"), 1)
        )
        return F.struct(
            F.when(F.size(sequence) > 0, licenses)
            .otherwise(F.array())
            .alias("licenses"),
            F.array_remove(sequence, UNKNOWN).alias("sentences"),
        )

    sequence = let(F.lower("text"), lambda text: _identify_sentences(text, catalog))
    found = docs.select("doc_id", F.inline(F.transform(F.array(sequence), recognize)))
    return found.select(
        "doc_id",
        "licenses",
        _strictest_category(F.col("licenses"), catalog).alias("category"),
        "sentences",
    )


def _identify_sentences(text: Column, catalog: LicenseCatalog) -> Column:
    any_known = rf"\b{NEGATION_LOOKBEHIND}(?:{'|'.join(catalog.sentences.values())})\b"

    def is_anchored(part: Column) -> Column:
        return reduce(or_, [part.contains(anchor) for anchor in catalog.anchors])

    def name(phrase: Column) -> Column:
        return F.coalesce(
            *[
                F.when(phrase.rlike(f"^(?:{known})$"), key)
                for key, known in catalog.sentences.items()
            ]
        )

    def identify(sentence: Column) -> Column:
        normalized = F.trim(F.regexp_replace(sentence, "[^a-z0-9]+", " "))
        phrases = F.when(
            is_anchored(sentence), F.regexp_extract_all(normalized, F.lit(any_known), 0)
        )
        return let(
            phrases,
            lambda held: F.when(F.size(held) > 0, F.transform(held, name)).otherwise(
                F.lit([UNKNOWN])
            ),
        )

    tagged = F.regexp_replace(
        F.replace(text, F.lit("licenc"), F.lit("licens")), LICENSE_TAG_PATTERN, ". $1. "
    )
    identifiers = F.flatten(
        F.transform(F.split(tagged, SENTENCE_END_PATTERN), identify)
    )
    return F.when(is_anchored(text), identifiers).otherwise(F.array())


def _rule_pattern(rule: LicenseRule, max_gap: int) -> str:
    gap = f"(?: {re.escape(UNKNOWN)}){{0,{max_gap}}}"
    return gap.join(f" {re.escape(sentence)}" for sentence in rule.sentences) + "(?= )"


def _strictest_category(licenses: Column, catalog: LicenseCatalog) -> Column:
    def has(category: str) -> Column:
        members = [rule.license for rule in catalog.rules if rule.category == category]
        return F.exists(licenses, lambda found: found.isin(members))

    strictest_first = [
        *reversed([category for category in CATEGORIES if category != RESERVED]),
        RESERVED,
    ]
    return F.coalesce(
        *[F.when(has(category), category) for category in strictest_first]
    )
