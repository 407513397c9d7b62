"""Detect secrets in text using only built-in Spark functions.

Three regexes match known secret formats. In addition, every long token is scored by two
character-level Markov models, one for random strings and one for ordinary identifiers, and reported
if it is much more likely under the first. Transition counts are aggregated from labelled samples, and
the 128 x 128 log-likelihood ratios are embedded in the query plan. Scanning requires no shuffle.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calibrant.llm.arrays import constant_array, let, running_totals
from calibrant.llm.corpus import bounded_sample, document_key

# Known secret formats. Their order breaks ties between spans with the same start offset.
PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
}
MIN_ASSIGNED_CHARS = 8
RANDOM_KIND = "random"
KINDS = (*PATTERNS, RANDOM_KIND)

TOKEN_PATTERN = r"[A-Za-z0-9+/_=-]{16,}"
ASCII_SIZE = 128
SPAN_TYPE = "array<struct<start:int, rank:int, kind:string, end:int, score:double>>"


@dataclass(frozen=True)
class RandomnessModel:
    """Bigram model: ``ratios[a * 128 + b]`` is the random-vs-identifier log2 likelihood ratio of ``b`` after ``a``."""

    ratios: Sequence[float]

    def score(self, token: Column) -> Column:
        """Return the log-likelihood ratio of an ASCII token, in bits."""
        table = constant_array(self.ratios)
        return F.aggregate(
            _transitions(token),
            F.lit(0.0),
            lambda acc, transition: acc + table[transition],
        )


def fit_randomness_model(samples: DataFrame, smoothing: float = 0.5) -> RandomnessModel:
    """Fit both Markov models to all ``samples`` (value, is_secret).

    Samples with nulls or non-ASCII characters are ignored. With no valid samples, every score is 0.
    """
    valid_df = samples.filter(
        F.col("is_secret").isNotNull() & F.col("value").rlike(r"\A\p{ASCII}+\z")
    )
    transitions_df = valid_df.select(
        "is_secret", F.explode(_transitions(F.col("value"))).alias("transition")
    )
    counts, totals = Counter(), Counter()
    for is_secret, transition, count in (
        transitions_df.groupBy("is_secret", "transition").count().collect()
    ):
        counts[is_secret, transition] = count
        totals[is_secret, transition // ASCII_SIZE] += count

    def probability(is_secret: bool, transition: int) -> float:
        smoothed_total = (
            totals[is_secret, transition // ASCII_SIZE] + smoothing * ASCII_SIZE
        )
        return (counts[is_secret, transition] + smoothing) / smoothed_total

    return RandomnessModel(
        [
            round(log2(probability(True, n) / probability(False, n)), 4)
            for n in range(ASCII_SIZE**2)
        ]
    )


def bootstrap_samples(docs: DataFrame, max_documents: int = 2000) -> DataFrame:
    """Generate synthetic labelled samples from at most ``max_documents`` texts of an unlabelled corpus.

    Negative samples are three-word phrases formatted as identifiers (snake_case, PascalCase, etc.), so
    they reflect the corpus's languages, plus placeholders of one repeated character. Positive samples
    are SHA-256 digests in the encodings commonly used by key generators.
    """
    sampled_df = bounded_sample(
        docs.select(document_key().alias("key"), "text"),
        "key",
        max_documents,
        docs.count(),
    )
    phrases = F.regexp_extract_all(
        "text", F.lit("(?<![A-Za-z])[A-Za-z]++ [A-Za-z]++ [A-Za-z]++"), 0
    )
    phrase = let(
        phrases,
        lambda matches: F.get(
            matches, F.pmod("key", F.greatest(F.size(matches), F.lit(1))).cast("int")
        ),
    )
    digest = F.sha2(F.col("key").cast("string"), 256)
    seeds = sampled_df.select(
        F.lower(phrase).alias("phrase"),
        digest.alias("hex"),
        F.crc32(digest).alias("number"),
    )

    phrase, base64, number = (
        F.col("phrase"),
        F.base64(F.unhex("hex")),
        F.col("number").cast("string"),
    )
    identifiers = [
        *[F.translate(phrase, " ", separator) for separator in ("_", "-", "/", "")],
        F.translate(F.initcap(phrase), " ", ""),
        F.translate(F.upper(phrase), " ", "_"),
        F.concat(F.translate(phrase, " ", "_"), F.lit("_"), number),
        F.concat(
            F.translate(phrase, " ", "/"), F.regexp_replace(number, "(....)", "-$1")
        ),
        F.repeat(F.substring(base64, 1, 1), 8),
    ]
    url_safe = F.translate(base64, "+/=", "-_")
    alphanumeric = F.translate(base64, "+/=", "")
    secrets = [
        F.col("hex"),
        base64,
        url_safe,
        F.upper(alphanumeric),
        F.lower(alphanumeric),
    ]
    labelled_samples = [
        F.struct(value.alias("value"), F.lit(is_secret).alias("is_secret"))
        for is_secret, values in ((False, identifiers), (True, secrets))
        for value in values
    ]
    return seeds.select(F.inline(F.array(*labelled_samples)))


def scan_secrets(
    docs: DataFrame, model: RandomnessModel, min_bits: float = 16.0
) -> DataFrame:
    """Return ``doc_id`` and the detected ``spans`` for each input row, with spans sorted by start, then kind.

    Each span has a ``kind``, zero-based ``start`` and exclusive ``end`` offsets in code points, and the
    model's ``score``. Matches of the same kind are leftmost and non-overlapping; different kinds may overlap.
    A token of 16 or more characters is ``random`` if it scores at least ``min_bits`` and contains no known format.

    Null and empty texts have no spans, and long texts are not truncated. Duplicate rows and null ids
    are preserved. Empty input produces empty output.
    """

    def is_long_enough(assignment: Column) -> Column:
        return (
            F.length(F.regexp_extract(assignment, PATTERNS["assign"], 2))
            >= MIN_ASSIGNED_CHARS
        )

    def is_random(token: Column) -> Column:
        has_known_format = is_long_enough(token) | token.rlike(
            f"{PATTERNS['access']}|{PATTERNS['hex']}"
        )
        return (model.score(token) >= min_bits) & ~has_known_format

    predicates = {"assign": is_long_enough, RANDOM_KIND: is_random}
    span_arrays = [
        _find_spans(kind, pattern, predicates.get(kind, F.isnotnull), model)
        for kind, pattern in {**PATTERNS, RANDOM_KIND: TOKEN_PATTERN}.items()
    ]
    spans = F.transform(
        F.sort_array(F.concat(*span_arrays)), lambda span: span.dropFields("rank")
    )
    return docs.select("doc_id", spans.alias("spans"))


def _transitions(token: Column) -> Column:
    """Encode each character bigram as ``previous * 128 + current``, using 0 before the first character."""
    return let(
        F.transform(F.split(token, ""), lambda character: F.ascii(character)),
        lambda codes: F.transform(
            codes,
            lambda code, i: F.coalesce(F.get(codes, i - 1), F.lit(0)) * ASCII_SIZE
            + code,
        ),
    )


def _find_spans(
    kind: str,
    pattern: str,
    predicate: Callable[[Column], Column],
    model: RandomnessModel,
) -> Column:
    """Return the spans of ``pattern`` matches that satisfy ``predicate``.

    Spark returns matches without offsets, so offsets are derived from cumulative match and gap lengths.
    """

    def build_span(match: Column, end: Column) -> Column:
        fields = (
            end - F.length(match),
            F.lit(KINDS.index(kind)),
            F.lit(kind),
            end,
            model.score(match),
        )
        return F.when(predicate(match), F.struct(*fields))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split("text", pattern), 1, F.size(matches))
        ends = running_totals(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
        spans = F.array_compact(F.zip_with(matches, ends, build_span)).cast(SPAN_TYPE)
        return F.when(
            F.exists(matches, lambda match: predicate(match)), spans
        ).otherwise(F.array())

    return let(F.regexp_extract_all("text", F.lit(pattern), 0), locate_matches)
