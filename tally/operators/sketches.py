"""Bounded-memory sketches.

:func:`heavy_hitters` finds frequent values in one pass with the
Misra-Gries summary.  Each task folds its Arrow batches into a summary of at
most ``capacity`` counters (vectorised with pandas over Arrow), so memory per task is
bounded by the capacity and the batch size, whatever the number of distinct
values or the skew.  Summaries are mergeable: adding the per-task counts
keeps the guarantee, because each task's count for a value underestimates
its true count there by at most ``task_rows / (capacity + 1)``, and these
errors add up to at most ``rows / (capacity + 1)`` in total.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pyspark import cloudpickle

from tally.session import ensure_checkpoint_dir

# The per-task code below runs in executor Python workers.  Pickling this
# module's functions by value ships them with the task, so executors need
# pandas and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _fold(counts: pd.Series, capacity: int) -> pd.Series:
    """Keep at most ``capacity`` counters: subtract the (capacity+1)-th largest count."""
    if len(counts) <= capacity:
        return counts
    cut = counts.nlargest(capacity + 1).iloc[-1]
    kept = counts - cut
    return kept[kept > 0]


_SUMMARY_SCHEMA = pa.schema([("value", pa.int64()), ("count", pa.int64()), ("rows", pa.int64())])


def _summaries(capacity: int):
    """Per task: fold every Arrow batch into one Misra-Gries summary.

    Emits the summary's counters plus one row (value NULL) with the task's
    total row count.  Arrow keeps 64-bit values exact, NULLs included.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            column = batch.column(0)
            rows += len(column)
            values = pc.drop_null(column).to_numpy(zero_copy_only=False)
            counts = pd.Series(values, dtype="int64").value_counts()
            summary = _fold(summary.add(counts, fill_value=0).astype("int64"), capacity)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(summary.index.astype("int64")) + [None], pa.int64()),
             pa.array(list(summary.values.astype("int64")) + [0], pa.int64()),
             pa.array([0] * len(summary) + [rows], pa.int64())],
            schema=_SUMMARY_SCHEMA)
    return run


def heavy_hitters(df: DataFrame, column: str, share: float, name: str = "est_count") -> DataFrame:
    """Values holding at least ``share`` of the rows, with lower-bound counts.

    Uses ``ceil(2 / share)`` counters per task, so each estimate is at most
    ``share * N / 2`` below the true count (and never above it).  Returned
    are the values whose estimate reaches ``share * N / 2``: every value
    with at least ``share * N`` rows is included and none with fewer than
    ``share * N / 2``.  ``column`` must be a bigint column; NULLs are
    counted in N but never returned.

    The per-task summaries (at most ``capacity`` rows per task) are cut from
    the lineage with a reliable checkpoint, so the single scan is not
    repeated when N and the per-value sums are read.
    """
    if not 0 < share <= 1:
        raise ValueError("share must be in (0, 1]")
    capacity = math.ceil(2 / share)
    schema = T.StructType([T.StructField("value", T.LongType()),
                           T.StructField("count", T.LongType()),
                           T.StructField("rows", T.LongType())])
    summaries = df.select(F.col(column).cast("long").alias(column)).mapInArrow(
        _summaries(capacity), schema)
    ensure_checkpoint_dir(df.sparkSession)
    summaries = summaries.checkpoint(eager=True)
    total = summaries.select(F.sum("rows")).scalar()
    merged = (summaries.where(F.col("value").isNotNull())
              .groupBy("value").agg(F.sum("count").alias(name)))
    return (merged.where(F.col(name) * F.lit(2.0) >= total * F.lit(float(share)))
            .select(F.col("value").alias(column), name))
