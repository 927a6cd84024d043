"""Comparing group totals with the mean of their peers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.functions.money import truncated_ratio


def above_average(df: DataFrame, peer_keys: Sequence[str], member: str | Sequence[str],
                  measure: Column, total: str = "total", mean: str = "mean",
                  mean_of=None, strict: bool = True) -> DataFrame:
    """Members whose total beats the mean member total among their peers.

    Totals are formed per (``peer_keys``, ``member``); the mean is over
    those totals (members without rows are not zeros) per ``peer_keys``.
    With no ``peer_keys`` the mean is global and is used as a scalar
    subquery.  Otherwise it comes from a window over the totals, one row per
    member, so ``df`` is read once.

    ``mean_of`` builds the mean from the sum and the number of the totals
    (default: truncated to 4 places).
    """
    members = [member] if isinstance(member, str) else list(member)
    peer_keys = list(peer_keys)
    mean_of = mean_of or truncated_ratio
    totals = df.groupBy(*peer_keys, *members).agg(measure.alias(total))
    cmp = (lambda a, b: a > b) if strict else (lambda a, b: a >= b)
    if not peer_keys:
        m = totals.select(mean_of(F.sum(total), F.count(total))).scalar()
        return totals.withColumn(mean, m).where(cmp(F.col(total), F.col(mean)))
    peers = Window.partitionBy(*peer_keys)
    means = mean_of(F.sum(total).over(peers), F.count(total).over(peers))
    return totals.withColumn(mean, means).where(cmp(F.col(total), F.col(mean)))
