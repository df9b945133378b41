"""A count-min sketch, merged from all partitions, of which only what matters is kept: which counters reached two.

A key that occurs twice brings one counter in each row of the sketch to two, so no repeated key is ever missed.
Other keys pass by chance, the more of them the fuller the sketch is, so its width follows the number of keys. Beyond the
greatest width more keys pass; those who use the sketch compare what passes exactly, so that costs time, not results.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS = 2
#: Counters in a row of the sketch, a power of two. What is broadcast is one bit for each: 16 MB in all at least, 128 MB at most.
LEAST_WIDTH, MOST_WIDTH = 1 << 26, 1 << 29
#: Counters in a row for each key: about one in a hundred keys that occur once then passes.
COUNTERS_A_KEY = 8
_BITS = 8 * 4096


def width_for(keys: int) -> int:
    """Counters in a row of a sketch for so many keys."""
    return min(max(LEAST_WIDTH, 1 << (COUNTERS_A_KEY * keys).bit_length()), MOST_WIDTH)


def cells(keys: np.ndarray, width: int) -> np.ndarray:
    """The counters of each 64-bit key, one column per row of the sketch."""
    keys = keys.view(np.uint64)
    return np.stack([((keys >> np.uint64(32 * row)) & np.uint64(width - 1)).astype(np.int64) + row * width for row in range(ROWS)], axis=1)


def repeated(counted: DataFrame, width: int) -> np.ndarray:
    """One bit for each counter whose ``n`` adds up to two or more; ``counted`` has ``cell`` and ``n``."""
    full = counted.groupBy("cell").agg(F.sum("n").alias("n")).where("n > 1").select((F.col("cell") + 1).alias("cell"))
    packed = full.groupBy(F.bitmap_bucket_number("cell").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits"))
    bits = np.zeros((ROWS * width // _BITS, _BITS // 8), np.uint8)
    for part in packed.toLocalIterator():
        bits[part["part"] - 1] = np.frombuffer(bytes(part["bits"]), np.uint8)
    return bits.ravel()


def maybe_repeated(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the sketch takes each key to be repeated: true for all that are, and for a few that are not."""
    at = cells(keys, 8 * len(bits) // ROWS)
    return ((bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1).all(axis=1)
