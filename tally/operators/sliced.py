"""Windows over groups that may be too large for one task.

A plain window sends all rows of a group to one task.  These functions cut each
group into slices along its order (months, say), compute every slice by itself
and hand over from one slice to the next a single row, which sorts before the
slice's own.  Nothing is joined, and a group that holds a third of all rows
takes as many tasks as it has slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _with_handovers(cut: DataFrame, handovers: DataFrame) -> DataFrame:
    return cut.withColumn("__own", F.lit(True)).unionByName(handovers.withColumn("__own", F.lit(False)), allowMissingColumns=True)


def previous_in_group(rows: DataFrame, keys: Sequence[str], slice_by: Column, order: Sequence[str],
                      columns: dict[str, str]) -> DataFrame:
    """``rows`` with columns of the row before each one in its group, NULL for the first.

    Groups are ``keys``, ordered by ``order``, whose values must tell the rows
    of a group apart.  ``slice_by`` must never fall along that order.
    ``columns`` maps new names to the columns they are taken from.
    """
    cut = rows.withColumn("__slice", slice_by)
    needed = list(dict.fromkeys([*order, *columns.values()]))
    last = cut.groupBy(*keys, "__slice").agg(F.max(F.struct(*needed)).alias("__last"))
    following = F.lead("__slice").over(Window.partitionBy(*keys).orderBy("__slice"))
    handovers = (last.withColumn("__next", following).where("__next IS NOT NULL")
                 .select(*keys, F.col("__next").alias("__slice"), *[F.col(f"__last.{c}").alias(c) for c in needed if c not in keys]))
    window = Window.partitionBy(*keys, "__slice").orderBy("__own", *order)
    out = _with_handovers(cut, handovers).withColumns({name: F.lag(source).over(window) for name, source in columns.items()})
    return out.where("__own").drop("__own", "__slice")


def total_before(rows: DataFrame, keys: Sequence[str], slice_by: Column, order: Sequence[str],
                 value: str, name: str) -> DataFrame:
    """``rows`` with ``name``: the sum of the integer ``value`` over the earlier rows of the group, 0 for the first."""
    cut = rows.withColumn("__slice", slice_by)
    sums = cut.groupBy(*keys, "__slice").agg(F.sum(value).alias("__sum"))
    earlier = Window.partitionBy(*keys).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    handovers = (sums.withColumn("__carried", F.sum("__sum").over(earlier)).where("__carried IS NOT NULL")
                 .select(*keys, "__slice", "__carried"))
    window = Window.partitionBy(*keys, "__slice").orderBy("__own", *order).rowsBetween(Window.unboundedPreceding, -1)
    amount = F.when(F.col("__own"), F.col(value).cast("long")).otherwise(F.col("__carried"))
    out = _with_handovers(cut, handovers).withColumn(name, F.coalesce(F.sum(amount).over(window), F.lit(0)))
    return out.where("__own").drop("__own", "__slice", "__carried")
