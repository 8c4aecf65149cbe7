"""A filter of fixed size that tells which values a column cannot hold."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2 MB at any number of values.  A fuller filter spares less of a shuffle; what it lets through is joined anyway.
FILTER_BITS = 1 << 24


def membership_bits(values: DataFrame, column: str) -> np.ndarray:
    """Bits set where the 64-bit values of ``column`` fall; at most FILTER_BITS / 64 rows reach the caller."""
    word = F.expr(f"({column} & {FILTER_BITS - 1}) >> 6")
    bit = F.expr(f"shiftleft(1L, cast({column} & 63 as int))")
    rows = values.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits")).where("word is not null").toPandas()
    bits = np.zeros(FILTER_BITS // 64, np.uint64)
    bits[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    return bits


def maybe_in(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each unsigned 64-bit value may be among those that the bits were set for."""
    at = values & np.uint64(FILTER_BITS - 1)
    return (bits[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1
