"""A bounded membership filter that spares shuffles the rows that cannot match."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2^27 bits are 16 MB: what every executor receives at most, however many keys there are.
MAX_LOG2 = 27


def may_hold(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which 64-bit hashes may be in the filter's set: every member and few others.

    The filter only ever stands before an exact join. With very many keys it fills up and
    lets more rows through to that join; results do not change.
    """
    place = hashes.view(np.uint64) >> np.uint64(65 - 6 - len(words).bit_length())
    return (words[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def key_filter(keys: DataFrame, column: str, max_log2: int = MAX_LOG2) -> np.ndarray:
    """Build the filter words of a column of well-mixed bigint hashes.

    Spark sets the bits; the driver receives at most ``2**max_log2`` of them.
    """
    log2 = min(max_log2, max(12, math.ceil(math.log2(max(1, keys.count()) * 32))))
    place = F.shiftrightunsigned(column, 64 - log2)
    found = (
        keys.where(F.col(column).isNotNull())
        .select(F.shiftright(place, 6).alias("word"), (place % 64).cast("int").alias("bit"))
        .groupBy("word")
        .agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
        .toArrow()
    )
    words = np.zeros(1 << (log2 - 6), np.uint64)
    words[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return words
