"""Per-key calendar-year summaries with thresholds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from tally.functions.time import order_year


def yearly_summary(df: DataFrame, keys: Sequence[str], time_col: str,
                   measures: Sequence[Column], having: Column | None = None,
                   year_name: str = "order_year") -> DataFrame:
    """Aggregate by ``keys`` and the calendar year of ``time_col``, then filter groups."""
    out = df.groupBy(*keys, order_year(time_col).alias(year_name)).agg(*measures)
    return out.where(having) if having is not None else out

