"""A filter of fixed size that tells which 64-bit keys are surely not in a table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 2 ** 25


def _packed(keys: DataFrame, size: int = BITS) -> DataFrame:
    """``_at`` and ``_bits``: the 64-bit words of the filter that aren't 0, size / 64 rows at most."""
    key = F.col(keys.columns[0])
    bit = F.expr(f"shiftleft(1L, cast(pmod(`{keys.columns[0]}`, {size}) & 63 as int))")
    return keys.where(key.isNotNull()).groupBy(_word_of(key, size).alias("_at")).agg(F.bit_or(bit).alias("_bits"))


def _word_of(key: Column, size: int = BITS) -> Column:
    return F.shiftright(F.pmod(key, F.lit(size)), 6)


def bit_filter(keys: DataFrame, size: int = BITS) -> np.ndarray:
    """One bit for each key of the single column ``keys``.  size / 64 rows come to the driver at most; ``size`` is a power of two."""
    packed = _packed(keys, size).toArrow()
    bits = np.zeros(size // 64, np.uint64)
    bits[packed.column("_at").to_numpy()] = packed.column("_bits").to_numpy().view(np.uint64)
    return bits


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False for keys that are not in the table; a few others pass too."""
    slots = keys.view(np.int64) & (len(bits) * 64 - 1)
    return (bits[slots >> 6] >> (slots & 63).astype(np.uint64)) & np.uint64(1) == 1


def _marked(rows: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """``rows`` with ``_may``: false where ``key`` is surely not in the single column ``ids``, as for NULL."""
    bit = F.expr(f"getbit(_bits, cast(pmod(`{key}`, {BITS}) & 63 as int)) = 1")
    return (rows.join(F.broadcast(_packed(ids)), _word_of(F.col(key)) == F.col("_at"), "left")
            .withColumn("_may", F.coalesce(bit, F.lit(False))).drop("_at", "_bits"))


def join_few(rows: DataFrame, few: DataFrame, on: list[str]) -> DataFrame:
    """``rows`` left-joined with ``few`` on the integer columns ``on``, where few rows have a partner.  Most others aren't shuffled."""
    marked = _marked(rows, few.select(on[-1]), on[-1])
    joined = marked.where("_may").drop("_may").join(few, on, "left")
    return joined.unionByName(marked.where("NOT _may").drop("_may"), allowMissingColumns=True)


def rows_with(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` whose doc_id is in the single column ``ids``.  Hardly any others are shuffled."""
    return _marked(rows, ids).where("_may").drop("_may").join(ids, "doc_id", "left_semi")


def rows_without(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` whose doc_id isn't in the single column ``ids``; NULL isn't.  Most of them aren't shuffled."""
    marked = _marked(rows, ids)
    return marked.where("NOT _may").drop("_may").union(marked.where("_may").drop("_may").join(ids, "doc_id", "left_anti").select(rows.columns))
