"""Array column helpers built on Spark's higher-order functions."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SCAN_BLOCK = 512


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark otherwise recomputes it for each use in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def constant_array(values: Sequence[float]) -> Column:
    """Build a large array from a single literal, since ``lit`` would create one expression per element."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<double>")


def running_totals(values: Column) -> Column:
    """Return the cumulative sums of a non-empty integer array.

    ``aggregate`` copies its accumulator at each step, so prefix sums are computed per block and
    offset by the totals of the preceding blocks.
    """

    def prefix_sums(block: Column, initial: Column) -> Column:
        return F.aggregate(
            block,
            F.array(initial),
            lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x)),
        )

    def split_into_blocks(array: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(array), F.lit(SCAN_BLOCK))
        return F.transform(starts, lambda start: F.slice(array, start, SCAN_BLOCK))

    def scan_blocks(blocks: Column) -> Column:
        block_sums = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), lambda acc, x: acc + x)
        )
        return let(
            prefix_sums(block_sums, F.lit(0)),
            lambda offsets: F.transform(
                blocks,
                lambda block, i: F.slice(prefix_sums(block, offsets[i]), 2, SCAN_BLOCK),
            ),
        )

    return F.flatten(let(let(values, split_into_blocks), scan_blocks))
