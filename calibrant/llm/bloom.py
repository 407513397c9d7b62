"""A size-bounded Bloom filter for prefiltering rows in Python tasks before an exact join."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 256
MAX_BITS = 2**27


def build_bloom_filter(
    hashes: DataFrame, max_bits: int = MAX_BITS
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a probe function that returns the indexes of 64-bit hashes that may be in single-column ``hashes``.

    There are no false negatives. Spark builds the bitset, and at most ``max_bits`` (16 MB by default) are
    collected and broadcast. Beyond that, more keys only raise the false positive rate: 2% at ten million.
    """
    keys = hashes.toDF("key")
    num_bits = min(max_bits, 64 << (keys.count() * BITS_PER_KEY // 64).bit_length())
    index_mask = num_bits // 64 - 1
    # Both bits of a key are in the same 64-bit word, so a lookup needs only one memory access.
    key_bits = F.expr(
        "shiftleft(1L, int(shiftright(key, 32) & 63)) | shiftleft(1L, int(shiftright(key, 38) & 63))"
    )
    nonzero_words = (
        keys.groupBy(F.col("key").bitwiseAND(index_mask).alias("cell"))
        .agg(F.bit_or(key_bits).alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(index_mask + 1, np.int64)
    bitset[nonzero_words["cell"].to_numpy()] = nonzero_words["bits"].to_numpy()
    broadcast_bitset = hashes.sparkSession.sparkContext.broadcast(bitset)

    def probe(probe_keys: np.ndarray) -> np.ndarray:
        probe_keys = probe_keys.view(np.int64)
        words = broadcast_bitset.value[probe_keys & index_mask]
        return np.flatnonzero(
            (words >> ((probe_keys >> 32) & 63))
            & (words >> ((probe_keys >> 38) & 63))
            & 1
        )

    return probe
