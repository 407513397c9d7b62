import re
from collections import Counter

import numpy as np
import pytest

from calibrant.llm.quality import (
    AGAINST,
    assess_quality,
    estimate_vote_probabilities,
    filter_quality,
    fit_label_model,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, make_edge_case_rows, generate_prose, words

# Four ways to deliberately corrupt clean text.
CORRUPTIONS = (
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", "### "),
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(
        str(len(word) * i * 7919) for i, word in enumerate(text.split())
    ),
)
CLEAN_ROWS = [(doc_id, generate_prose(doc_id)) for doc_id in range(200)]
LOW_QUALITY_ROWS = [
    (doc_id, CORRUPTIONS[doc_id % 4](generate_prose(doc_id)))
    for doc_id in range(200, 240)
]
BOUNDARY_ROWS = [
    (300, generate_prose(300) + "\nThanks." * 3),
    (301, generate_prose(301, 49)),
    (302, generate_prose(302, 50)),
    (303, " ".join(words(1, 15) + words(2, 30) + words(1, 15))),
    (304, " ".join(words(1, 15) + words(2, 29) + words(1, 15))),
    (305, "a b\n\n\na b\r\na b\n \n \nA b\na b\r"),
]
ROWS = CLEAN_ROWS + LOW_QUALITY_ROWS + BOUNDARY_ROWS + make_edge_case_rows()


def expected_quality_counts(text):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = [tuple(tokens[i : i + 3]) for i in range(len(tokens) - 2)]
    trigram_counts = Counter(trigrams)
    n_repeated_tokens = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    base_failed = len(tokens) < 50 or 100 * n_repeated_tokens > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_tokens,
        base_failed,
    )


@pytest.fixture(scope="module")
def verdicts(spark):
    return assess_quality(documents(spark, ROWS, clashing=True)).collect()


def test_quality_counts_match_python_reference(verdicts):
    assert_same_rows(
        [row[:7] for row in verdicts],
        [(row[0], *expected_quality_counts(row[1] or "")) for row in ROWS],
    )
    failed_by_id = {row.doc_id: row.base_failed for row in verdicts}
    assert [failed_by_id[doc_id] for doc_id in (301, 302, 303, 304, 9001, 9002)] == [
        True,
        False,
        False,
        True,
        True,
        True,
    ]


def test_keeps_clean_text_and_rejects_low_quality_text(verdicts):
    retained_ids = {row.doc_id for row in verdicts if row.kept}
    assert {doc_id for doc_id, _ in CLEAN_ROWS} <= retained_ids
    assert not retained_ids & {doc_id for doc_id, _ in LOW_QUALITY_ROWS}
    assert not any(row.kept and row.base_failed for row in verdicts)


def test_document_can_pass_with_one_negative_vote(verdicts):
    (row,) = (row for row in verdicts if row.doc_id == 300)
    assert row.rules_against == "repeated_lines" and row.kept


def test_filter_returns_exactly_the_rows_marked_kept(spark, verdicts):
    docs_df = documents(spark, ROWS, clashing=True)
    model = fit_label_model(docs_df)
    assert min(model.accuracies().values()) > 0.5
    filtered_rows = filter_quality(docs_df, model).collect()
    assert Counter(row.doc_id for row in filtered_rows) == Counter(
        row.doc_id for row in verdicts if row.kept
    )
    assert set(filtered_rows) <= set(docs_df.collect())


def test_recovers_rule_accuracies_without_labels():
    rng = np.random.default_rng(3)
    is_good = rng.random(50_000) < 0.7
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.5])
    predicted_good = (rng.random((50_000, 5)) < accuracies) == is_good[:, None]
    votes = np.where(rng.random((50_000, 5)) < 0.3, 1, 2 * predicted_good)
    good_prior, vote_probabilities = estimate_vote_probabilities(
        *np.unique(votes, axis=0, return_counts=True), belief_share=0
    )
    assert good_prior == pytest.approx(0.7, abs=0.02)
    assert vote_probabilities[:, 0, AGAINST] / 0.7 == pytest.approx(
        accuracies, abs=0.03
    )
