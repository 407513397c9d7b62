"""Bitmap encoding for sets of integer ids.

Database ids are mostly consecutive. Grouping them by ``bitmap_word_index`` and OR-ing their
``bitmap_bit_mask`` gives an exact, deduplicated set in up to 64 times fewer rows before the shuffle.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def bitmap_word_index(ids: Column) -> Column:
    """Return the index of the 64-bit word that contains each id."""
    return F.shiftright(ids.cast("long"), 6)


def bitmap_bit_mask(ids: Column) -> Column:
    """Return the single-bit mask for each id within its word."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(ids, F.lit(64)).cast("int")
    )
