"""A filter of fixed size that tells which ids are surely not in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 2 ** 25


def keep_possible(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """``rows`` without most of those whose integer ``key`` is not in ``ids``.

    Every row whose key is in ``ids`` stays; join afterwards to drop the rest.
    Each id sets one of ``BITS`` bits, so what is broadcast never exceeds
    ``BITS / 64`` rows.  With far more ids than bits, hardly any row is dropped here.
    """
    word = F.shiftright(F.pmod(key, F.lit(BITS)), 6)
    place = f"cast(pmod(`{key}`, {BITS}) & 63 as int)"
    packed = (ids.where(F.col(key).isNotNull()).groupBy(word.alias("__word"))
              .agg(F.bit_or(F.expr(f"shiftleft(1L, {place})")).alias("__bits")))
    return (rows.join(F.broadcast(packed), word == F.col("__word"))
            .where(F.expr(f"getbit(__bits, {place}) = 1")).drop("__word", "__bits"))
