"""Quality filtering by weak supervision.

Each rule votes for a document, against it, or abstains. Expectation-maximisation estimates each
rule's reliability from the votes alone (Dawid and Skene, 1979). Documents are scored by their
posterior probability of being good, so that one failed rule can be outweighed.

Metrics are computed map-side, so texts are never shuffled. The model is fitted to the counts of
vote patterns over all documents; there are at most ``3 ** len(rules)`` distinct patterns.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import inf
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calibrant.llm.batches import Columns, arrow_schema, slice_bounds, to_batch
from calibrant.llm.words import (
    WHITESPACE,
    Words,
    combine_hashes,
    hash_spans,
    segment_sums,
)
from calibrant.storage import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
PHRASE_WORDS = 3

UPPERCASE_BYTES = bytes(range(ord("A"), ord("Z") + 1))
# Each non-ASCII character counts as one letter, identified by its UTF-8 lead byte.
LETTER_BYTES = UPPERCASE_BYTES + UPPERCASE_BYTES.lower() + bytes(range(0xC0, 0x100))
BYTE_COUNTS = {
    "word_chars": bytes(
        byte
        for byte in range(256)
        if byte not in WHITESPACE and not 0x80 <= byte < 0xC0
    ),
    "n_symbols": b"#*$%&|<>",
    "n_letters": LETTER_BYTES,
    "n_capitals": UPPERCASE_BYTES,
    "n_digits": b"0123456789",
    "n_stops": b".!?",
    "n_exclamations": b"!",
}
METRIC_COLUMNS = (
    "n_words",
    *BYTE_COUNTS,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_letter_words",
    "n_top_word",
)

AGAINST, ABSTAIN, FOR = range(3)
EMPTY_RANGE = (inf, inf)
# A rule's prior vote distribution for bad documents, which fail only some rules, and for good ones.
VOTE_PRIOR = np.array([[0.3, 0.12, 0.58], [0.01, 0.14, 0.85]])
# Weight of the prior, as an equivalent number of documents per class.
PRIOR_PSEUDOCOUNT = 20


class QualityRule(NamedTuple):
    """A labelling function on ``part / whole``: votes ``FOR`` within ``typical`` and ``AGAINST`` outside ``tolerated``."""

    name: str
    part: str
    whole: str
    tolerated: tuple[float, float]
    typical: tuple[float, float] = EMPTY_RANGE

    def vote(self) -> Column:
        ratio = F.try_divide(self.part, self.whole)
        is_typical = ratio.between(*self.typical)
        is_tolerated = ratio.between(*self.tolerated)
        return F.when(is_typical, FOR).when(~is_tolerated, AGAINST).otherwise(ABSTAIN)

    def belief(self) -> np.ndarray:
        """Return ``VOTE_PRIOR``, moving the ``FOR`` probability to ``ABSTAIN`` if this rule never votes ``FOR``."""
        return (
            VOTE_PRIOR
            @ np.eye(3)[
                [AGAINST, ABSTAIN, ABSTAIN if self.typical == EMPTY_RANGE else FOR]
            ]
        )


RULES = (
    QualityRule(
        "letters", "n_letters", "word_chars", tolerated=(0.75, inf), typical=(0.9, inf)
    ),
    QualityRule("symbols", "n_symbols", "n_words", tolerated=(0, 0.1)),
    QualityRule(
        "capitals", "n_capitals", "n_letters", tolerated=(0, 0.4), typical=(0.001, 0.15)
    ),
    QualityRule("exclamations", "n_exclamations", "n_words", tolerated=(0, 0.2)),
    QualityRule("digits", "n_digits", "word_chars", tolerated=(0, 0.25)),
    QualityRule(
        "words_with_letters",
        "n_letter_words",
        "n_words",
        tolerated=(0.8, inf),
        typical=(0.92, inf),
    ),
    QualityRule(
        "word_length", "word_chars", "n_words", tolerated=(2.5, 12), typical=(3.5, 8)
    ),
    QualityRule(
        "sentence_length",
        "n_stops",
        "n_words",
        tolerated=(0.005, 0.5),
        typical=(0.02, 0.25),
    ),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", tolerated=(0, 0.3)),
    QualityRule(
        "repeated_phrases",
        "n_repeat_words",
        "n_words",
        tolerated=(0, 0.5),
        typical=(0, 0.25),
    ),
    QualityRule(
        "commonest_word", "n_top_word", "n_words", tolerated=(0, 0.3), typical=(0, 0.15)
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model. ``vote_shares[rule, is_good, vote]`` is the probability of a vote given the document's class."""

    rules: Sequence[QualityRule]
    good_share: float
    vote_shares: np.ndarray

    def accuracies(self) -> dict[str, float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        joint = self.vote_shares * np.array([[1 - self.good_share], [self.good_share]])
        correct = joint[:, 0, AGAINST] + joint[:, 1, FOR]
        incorrect = joint[:, 0, FOR] + joint[:, 1, AGAINST]
        return {
            rule.name: float(accuracy)
            for rule, accuracy in zip(self.rules, correct / (correct + incorrect))
        }

    def probability(self) -> Column:
        """Return the posterior probability that a document is good, given its metric columns."""
        log_ratios = _log_likelihood_ratios(self.vote_shares).tolist()
        prior_log_odds = F.lit(float(np.log(self.good_share / (1 - self.good_share))))
        log_odds = sum(
            (
                F.lit(weights)[rule.vote()]
                for rule, weights in zip(self.rules, log_ratios)
            ),
            prior_log_odds,
        )
        return 1 / (1 + F.exp(-log_odds))


def assess_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return one row per input row with its metrics, ``quality`` probability and ``kept`` flag.

    Words are split on ASCII whitespace. A text with fewer than 50 words, or with over half of them
    in repeated three-word phrases, is ``base_failed`` and never kept. This includes null and empty texts,
    whose counts are 0. Texts are never truncated. Duplicate rows are each counted and returned, null
    ids are preserved, ``min_probability`` is inclusive, and empty input yields empty output.
    """
    metrics = materialize(_compute_metrics(docs, F.col("doc_id")))
    quality = _fit(metrics, rules).probability()
    failed_rules = F.array_compact(
        F.array(*[F.when(rule.vote() == AGAINST, rule.name) for rule in rules])
    )
    return metrics.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        _fails_base_filters().alias("base_failed"),
        (~_fails_base_filters() & (quality >= min_probability)).alias("kept"),
        quality.alias("quality"),
        F.array_join(failed_rules, ",").alias("rules_against"),
    )


def filter_quality(
    docs: DataFrame, model: LabelModel | None = None, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that ``assess_quality`` keeps, unchanged. If ``model`` is omitted, fit one to ``docs``."""
    quality = (model or fit_label_model(docs)).probability()
    metrics = _compute_metrics(docs, F.struct("*").alias("doc"))
    return metrics.filter(~_fails_base_filters() & (quality >= min_probability)).select(
        "doc.*"
    )


def fit_label_model(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES
) -> LabelModel:
    """Estimate the rules' reliability from all documents, without labels."""
    return _fit(_compute_metrics(docs), rules)


def estimate_vote_probabilities(
    patterns: np.ndarray,
    counts: np.ndarray,
    priors: np.ndarray = VOTE_PRIOR,
    belief_share: float = 0.1,
) -> tuple[float, np.ndarray]:
    """Estimate the fraction of good documents and the vote probabilities from vote pattern counts using EM.

    Initialisation assumes that any ``AGAINST`` vote indicates a bad document. The priors are mixed into each
    estimate with weight ``belief_share``, so no single rule converges to perfect accuracy at any corpus size.
    """
    one_hot_votes = np.eye(3)[patterns]
    posterior = 0.98 * 0.3 ** (patterns == AGAINST).sum(axis=1)
    for _ in range(500):
        expected_counts = np.stack([1 - posterior, posterior]) * counts
        class_counts = expected_counts.sum(axis=1)
        vote_counts = np.einsum("cp,prv->rcv", expected_counts, one_hot_votes)
        smoothed_probs = (vote_counts + PRIOR_PSEUDOCOUNT * priors) / (
            class_counts[:, None] + PRIOR_PSEUDOCOUNT
        )
        vote_probs = (1 - belief_share) * smoothed_probs + belief_share * priors
        prior_odds = (class_counts[1] + 1) / (class_counts[0] + 1)
        odds = prior_odds * np.exp(
            np.einsum("prv,rv->p", one_hot_votes, _log_likelihood_ratios(vote_probs))
        )
        prev_posterior = posterior
        posterior = odds / (1 + odds)
        if np.allclose(prev_posterior, posterior, rtol=0, atol=1e-9):
            break
    return float(prior_odds / (1 + prior_odds)), vote_probs


def _log_likelihood_ratios(vote_probs: np.ndarray) -> np.ndarray:
    """Return the log-likelihood ratio of good to bad for each rule and vote, or 0 for a vote that is never cast."""
    return np.log((vote_probs[:, 1] + 1e-12) / (vote_probs[:, 0] + 1e-12))


def _fit(metrics: DataFrame, rules: Sequence[QualityRule]) -> LabelModel:
    pattern_counts = metrics.groupBy(*[rule.vote() for rule in rules]).count().collect()
    table = np.array(sorted(pattern_counts), np.int64).reshape(-1, len(rules) + 1)
    priors = np.array([rule.belief() for rule in rules])
    return LabelModel(
        rules, *estimate_vote_probabilities(table[:, :-1], table[:, -1], priors)
    )


def _fails_base_filters() -> Column:
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def _compute_metrics(docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
    ddl = ", ".join(f"{name} long" for name in METRIC_COLUMNS)
    schema = arrow_schema(ddl)

    @F.arrow_udf(ddl)
    def metrics_udf(texts: pa.Array) -> pa.Array:
        batches = [
            to_batch(_compute_batch_metrics(texts[bounds]), schema)
            for bounds in slice_bounds(pc.binary_length(texts))
        ]
        return pa.concat_batches(batches).to_struct_array()

    return docs.select(
        F.struct(*passthrough_cols).alias("carried"), metrics_udf("text").alias("n")
    ).select("carried.*", "n.*")


def _compute_batch_metrics(texts: pa.Array) -> Columns:
    words = Words(texts)
    text_bytes = np.split(np.frombuffer(words.data, np.uint8), words.text_starts)[1:-1]
    histograms = np.array([np.bincount(text, minlength=256) for text in text_bytes])

    lines = words.lines()
    has_words = np.diff(lines.offsets) > 0
    doc_indices = lines.owners[has_words]
    line_hashes = combine_hashes(
        hash_spans(words.data, lines.starts[has_words], lines.ends[has_words]),
        doc_indices,
    )
    n_lines = np.bincount(doc_indices, minlength=len(texts))
    n_distinct_lines = np.bincount(
        doc_indices[np.unique(line_hashes, return_index=True)[1]], minlength=len(texts)
    )

    phrase_starts, phrase_hashes = words.shingles(PHRASE_WORDS)
    repeated_starts = phrase_starts[
        _occurrence_counts(combine_hashes(phrase_hashes, words.owners[phrase_starts]))
        > 1
    ]
    is_repeat = np.zeros(len(words.hashes), bool)
    is_repeat[repeated_starts[:, None] + np.arange(PHRASE_WORDS)] = True

    n_top_word = np.zeros(len(texts), np.int64)
    np.maximum.at(
        n_top_word,
        words.owners,
        _occurrence_counts(combine_hashes(words.hashes, words.owners)),
    )
    has_letter = np.logical_or.reduceat(
        words.flags(bytes(byte in LETTER_BYTES for byte in range(256))), words.starts
    )
    return {
        "n_words": words.counts,
        **{
            name: histograms[:, list(byte_values)].sum(axis=1)
            for name, byte_values in BYTE_COUNTS.items()
        },
        "n_lines": n_lines,
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": segment_sums(is_repeat, words.offsets),
        "n_letter_words": segment_sums(has_letter, words.offsets),
        "n_top_word": n_top_word,
    }


def _occurrence_counts(values: np.ndarray) -> np.ndarray:
    """Return, for each element, how many times its value occurs in ``values``."""
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse]
