"""A filter of fixed size that tells tasks which rows cannot be wanted."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 25


def bit_filter(wanted: DataFrame) -> np.ndarray:
    """4 MB in which the bits numbered in column ``bit`` (from 0, below ``FILTER_BITS``) are set.

    Bit ``n`` is ``bits[n >> 3] >> (n & 7) & 1``. However many rows are wanted, the size stays.
    """
    place = F.col("bit") + 1  # buckets and positions count from value 1
    maps = wanted.groupBy(F.bitmap_bucket_number(place).alias("at")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for at, part in maps.collect():
        bits[(at - 1) * len(part): at * len(part)] = np.frombuffer(part, np.uint8)
    return bits
