"""Number the rows of a table in order without sending them through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def numbered(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with ``at``, their number from 0 in that order.

    Rows are sorted by ranges and written once; each task counts its own range, and
    one count a task is all that is put together.
    """
    spot = F.monotonically_increasing_id()
    ranged = rows.orderBy(*order).withColumn("_spot", spot).checkpoint()
    part = F.shiftright("_spot", 33)
    counts = {r["part"]: r["count"] for r in ranged.groupBy(part.alias("part")).count().collect()}  # one row a task
    before, starts = 0, []
    for number in sorted(counts):
        starts.append((number, before))
        before += counts[number]
    offsets = rows.sparkSession.createDataFrame(starts, "_part long, _before long")
    return (ranged.join(F.broadcast(offsets), part == F.col("_part"))
            .withColumn("at", F.col("_before") + F.col("_spot").bitwiseAND((1 << 33) - 1)).drop("_spot", "_part", "_before"))
