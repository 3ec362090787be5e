"""Tells the few rows that a join needs from all others, where they lie."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MARKS = 1 << 26


def perhaps_among(keys: DataFrame, key: Column | str = "doc_id") -> Column:
    """True where ``key`` is in the only column of ``keys``, and for few others.

    Most texts are never compared, so they need not be shuffled: this tells them
    apart where they lie, by one bit per hashed key in a map of fixed size. Where
    the few others matter, an exact join has to follow.
    """
    place = F.pmod(F.xxhash64(keys.columns[0]), F.lit(_MARKS)).alias("place")
    marks = keys.select(place).groupBy(F.expr("place div 64").alias("at")).agg(F.expr("bit_or(shiftleft(1L, int(place % 64)))").alias("bits"))
    found, marked = marks.toArrow(), np.zeros(_MARKS // 64, np.int64)
    marked[found["at"].to_numpy()] = found["bits"].to_numpy()

    def among(places: pa.Array) -> pa.Array:
        at = places.to_numpy(zero_copy_only=False)
        return pa.array((marked[at // 64] >> (at % 64)) & 1 == 1)

    return F.arrow_udf(among, "boolean")(F.pmod(F.xxhash64(key), F.lit(_MARKS)))
