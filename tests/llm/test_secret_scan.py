import random
import re
import string

import pytest
from pyspark.sql import functions as F

from calibrant.llm.secret_scan import (
    bootstrap_samples,
    fit_randomness_model,
    scan_secrets,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    get_executed_plan,
    generate_prose,
    words,
)

# All credentials here are fake test values.
HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "MADEUP000000"
OPAQUE = "q8Zr4XvK0pWm7GyB2nJc5TfH"
ROWS = [
    (1, f"😀 é Token = \"{HEX}\" and {ACCESS}, API_KEY:'abcdefgh'"),
    (2, f"{HEX[1:]} {ACCESS[:-1]} password=1234567"),
    (3, 'token=secret = "abcdefghij" paſſword=abcdefgh toKen=abcdefgh'),
    (4, f"AKIA{ACCESS}{'1' * 32}\npasswd\n=abcdefgh"),
    (5, " ".join(f"{number:032x}" for number in range(1200))),
    (6, f"Bearer {OPAQUE} for {'_'.join(words(1, 5))}"),
    *make_edge_case_rows(),
]


def expected_pattern_matches(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        *[
            (m.start(), 0, "assign", m.end())
            for m in re.finditer(assignment_pattern, text, re.I | re.A)
            if len(m[2]) >= 8
        ],
        *[
            (m.start(), 1, "access", m.end())
            for m in re.finditer("AKIA[A-Z0-9]+", text)
            if len(m[0]) >= 16
        ],
        *[
            (m.start(), 2, "hex", m.end())
            for m in re.finditer("[0-9a-f]+", text)
            if len(m[0]) >= 32
        ],
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_randomness_model(
        bootstrap_samples(
            documents(
                spark,
                [(n, generate_prose(n, 30)) for n in range(500)]
                + make_edge_case_rows(),
            )
        )
    )


def test_scan_returns_regex_matches_and_model_detections(spark, model):
    result_df = scan_secrets(documents(spark, ROWS, clashing=True), model)
    actual = [
        (row.doc_id, [(span.kind, span.start, span.end) for span in row.spans])
        for row in result_df.collect()
    ]
    model_spans = {2: [("random", 0, 31)], 6: [("random", 7, 7 + len(OPAQUE))]}
    assert_same_rows(
        actual,
        [
            (
                row[0],
                expected_pattern_matches(row[1] or "") + model_spans.get(row[0], []),
            )
            for row in ROWS
        ],
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", get_executed_plan(result_df))


def test_model_distinguishes_unseen_keys_from_identifiers(spark, model):
    rng = random.Random(2)
    alphabets = (
        string.ascii_letters + string.digits,
        string.ascii_uppercase + string.digits,
        "0123456789abcdef",
    )
    keys = [
        ("".join(rng.choices(alphabets[n % 3], k=rng.randint(24, 40))), True)
        for n in range(300)
    ]
    naming_styles = (
        "_".join,
        lambda parts: "".join(map(str.title, parts)),
        lambda parts: "-".join(parts) + "-2024",
    )
    identifiers = [
        (naming_styles[n % 3](words(5000 + n, 4)), False) for n in range(300)
    ]
    samples_df = spark.createDataFrame(
        keys + identifiers, "value string, is_secret boolean"
    )
    misclassified_df = samples_df.where(
        (model.score(F.col("value")) >= 16) != F.col("is_secret")
    )
    assert misclassified_df.count() <= 12


def test_invalid_samples_produce_all_zero_ratios(spark):
    samples_df = spark.createDataFrame(
        [(None, True), ("abc", None), ("", True), ("é", False)],
        "value string, is_secret boolean",
    )
    assert not any(fit_randomness_model(samples_df).ratios)
