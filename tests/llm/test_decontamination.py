import re

import pytest

from calibrant.llm.decontamination import (
    WORD_PATTERN,
    MatchConfig,
    decontaminate,
    find_contamination,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    ascii_lower,
    documents,
    make_near_duplicate,
    make_edge_case_rows,
    generate_prose,
)

QUESTION = generate_prose(1, 40)
TEMPLATE = generate_prose(2, 12)
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (2, f"{TEMPLATE} {generate_prose(3, 10)}"),
    (10, f"{TEMPLATE} {generate_prose(4, 10)}"),
    (3, "Zebra"),
    (4, "Quick, quiet quail!"),
    (4, "ÉCOLE zoo"),
    (5, "ha " * 14),
    (6, generate_prose(9004, 30_000)[-90:]),
    (None, "jovial jaguars juggle"),
    (7, None),
    (8, "?!"),
]
ROWS = [
    (1, generate_prose(11)),
    (2, f"{generate_prose(12, 20)} {QUESTION.upper()} {generate_prose(13, 20)}"),
    (3, " ".join(QUESTION.split()[5:14])),
    (4, "--".join(QUESTION.split()[5:15])),
    (5, f"{TEMPLATE} {generate_prose(14, 5)} {TEMPLATE}"),
    (6, "A zebra, zebras; quick quiet"),
    (7, "quail quiet quick quiet quail école zoo École ZOO"),
    (8, "ha " * 25),
    (9, make_near_duplicate(QUESTION, 3, 1)),
    (10, "Jovial jaguars juggle."),
    (2, f"{generate_prose(12, 20)} {QUESTION.upper()} {generate_prose(13, 20)}"),
    (None, QUESTION),
    *make_edge_case_rows(),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id long, text string")


def brute_force_matches(text, config):
    """Return (item_id, start, end) matches by comparing every text window with every benchmark window."""

    def get_shingles(words, width):
        return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}

    words = re.findall(WORD_PATTERN, ascii_lower(text))
    matches = set()
    for item_id, item in BENCHMARK_ITEMS:
        item = re.findall(WORD_PATTERN, ascii_lower(item))
        window_size = min(len(item), config.window_words)
        width = min(window_size, config.shingle_words)
        for item_window in (
            item[i : i + window_size]
            for i in range(len(item) - window_size + 1)
            if item
        ):
            item_shingles = get_shingles(item_window, width)
            for start in range(max(len(words) - window_size, 0) + 1):
                text_window = words[start : start + window_size]
                if config.min_percent == 100:
                    is_match = text_window == item_window
                else:
                    is_match = 100 * len(
                        get_shingles(text_window, width) & item_shingles
                    ) >= config.min_percent * len(item_shingles)
                if is_match:
                    matches.add((item_id, start, start + len(text_window)))
    return matches


def test_per_document_contamination_matches_brute_force(spark):
    expected = []
    for doc_id, text, *_ in ROWS:
        matches = brute_force_matches(text, MatchConfig())
        matched_positions = {i for _, start, end in matches for i in range(start, end)}
        item_ids = sorted(
            {str(item_id) for item_id, _, _ in matches if item_id is not None}
        )
        expected.append(
            (
                doc_id,
                len(re.findall(WORD_PATTERN, ascii_lower(text))),
                len(matched_positions),
                item_ids,
            )
        )
    result = find_contamination(documents(spark, ROWS, clashing=True), benchmark(spark))
    assert_same_rows(result.per_document().collect(), expected)
    assert {(3, 9, 0), (4, 10, 10), (5, 29, 24), (10, 3, 3)} <= {
        row[:3] for row in expected
    }


def test_partial_containment_matches_brute_force(spark):
    config = MatchConfig(window_words=30, shingle_words=2, min_percent=70)
    rows = ROWS[:10] + [(11, " ".join(QUESTION.split()[:24]))]
    result = find_contamination(
        documents(spark, rows), benchmark(spark), config
    ).matches
    expected = [
        (doc_id, *match)
        for doc_id, text in rows
        for match in brute_force_matches(text, config)
    ]
    assert_same_rows(
        result.select("doc_id", "item_id", "start", "end").collect(), expected
    )
    assert {9, 11} <= {row[0] for row in expected}


def test_only_contaminated_rows_are_dropped(spark):
    docs = documents(spark, ROWS, clashing=True)
    expected = [
        row
        for row in docs.collect()
        if not brute_force_matches(row.text, MatchConfig())
    ]
    assert_same_rows(decontaminate(docs, benchmark(spark)).collect(), expected)


def test_empty_benchmark_produces_no_matches(spark):
    result = find_contamination(documents(spark, ROWS[:2]), benchmark(spark, []))
    assert_same_rows(result.per_document().collect(), [(1, 120, 0, []), (2, 80, 0, [])])


def test_rejects_shingle_size_larger_than_window():
    with pytest.raises(ValueError):
        MatchConfig(window_words=2, shingle_words=3)
