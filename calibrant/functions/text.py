"""Expressions for comparing, validating and decoding text."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class TruncatedText(NamedTuple):
    text: Column
    length: Column
    is_truncated: Column


def normalize_text(text: Column) -> Column:
    """Lowercase and trim spaces. Tabs, inner spaces, hyphens and leading zeros are preserved."""
    return F.trim(F.lower(text))


def normalized_equals(left: Column, right: Column) -> Column:
    """Check that two strings are equal after normalization. False if either is null."""
    return F.coalesce(normalize_text(left) == normalize_text(right), F.lit(False))


def truncate_text(text: Column, max_chars: int) -> TruncatedText:
    """Truncate text to ``max_chars`` code points, and return it with its original length and a truncation flag."""
    length = F.length(text)
    return TruncatedText(F.substring(text, 1, max_chars), length, length > max_chars)


def split_at_lines(text: Column, max_chars: int, longest_line: int = 500) -> Column:
    """Split text into consecutive chunks of at most ``max_chars``, keeping lines up to ``longest_line`` intact.

    All repetition quantifiers in the pattern are possessive: Java matches greedy ones recursively, which
    overflows the stack on text that mixes in supplementary (non-BMP) characters.
    """
    line_margin = min(longest_line, max_chars // 2)
    pattern = rf"(?s).{{1,{max_chars}}}+\z|.{{{max_chars - line_margin}}}+[^\n]{{0,{line_margin - 1}}}+.?"
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def matches_format(text: Column, pattern: str) -> Column:
    """Check that the entire string matches ``pattern``. Unlike with ``$``, a trailing newline is a mismatch."""
    return text.rlike(rf"\A(?:{pattern})\z")


def mask_invalid(value: Column, is_valid: Column) -> Column:
    return F.when(is_valid, value)


def extract_key(text: Column, pattern: str) -> Column:
    """Return the first capture group of ``pattern`` if the entire string matches, otherwise null."""
    return mask_invalid(
        F.regexp_extract(text, rf"\A(?:{pattern})\z", 1), matches_format(text, pattern)
    )


def has_extension(filename: Column, extension: str) -> Column:
    """Check that a filename has the given extension, ignoring case."""
    return F.lower(filename).endswith(f".{extension.lower()}")


def decode(code: Column, labels: Mapping[object, str], default: str) -> Column:
    """Map a code to its label, falling back to ``default`` for null or unmapped codes."""
    return F.coalesce(
        *(F.when(code == key, label) for key, label in labels.items()), F.lit(default)
    )


def text_to_boolean(text: Column, truthy: Sequence[str] = ("si",)) -> Column:
    """Return true if the normalized text is in ``truthy``, otherwise false. Never null."""
    return F.coalesce(normalize_text(text).isin(*truthy), F.lit(False))


def flag_to_boolean(flag: Column) -> Column:
    """Return true for 1, false for any other number and null for null."""
    return flag.cast("long") == 1
