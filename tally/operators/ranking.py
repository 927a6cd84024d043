"""Top-k, top-n per group and top contributor.

Ties are always broken by explicit ascending columns so that results are
deterministic whatever the partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _names(cols) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def _order(measure: str | Sequence[str], tie_break: Sequence[str]) -> list[Column]:
    return [F.col(m).desc() for m in _names(measure)] + [F.col(c).asc() for c in tie_break]


def top_groups(df: DataFrame, keys: str | Sequence[str], measure: Column, k: int,
               name: str = "total") -> DataFrame:
    """The ``k`` groups with the largest aggregate ``measure``.

    ``groupBy`` aggregates in two phases (partial sums before the shuffle),
    and ``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: each
    task keeps only its own best ``k`` rows, so no global sort happens.
    Ties go to the smaller key.
    """
    keys = _names(keys)
    totals = df.groupBy(*keys).agg(measure.alias(name))
    return totals.orderBy(*_order(name, keys)).limit(k)


def top_n_per_group(df: DataFrame, partition_by: str | Sequence[str],
                    order_by: Sequence[Column], n: int = 1,
                    rank_col: str | None = None) -> DataFrame:
    """The first ``n`` rows of each partition under ``order_by``.

    ``row_number() <= n`` lets Spark insert a ``WindowGroupLimit`` both
    before and after the shuffle, so a hot group sends at most ``n`` rows per
    map task instead of all its rows.
    """
    parts = _names(partition_by)
    rn = "__rn" if rank_col is None else rank_col
    w = Window.partitionBy(*parts).orderBy(*order_by)
    out = df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) <= n)
    if rank_col is None:
        return out.drop(rn)
    return out.withColumn(rn, F.col(rn).cast("int"))


def attach_top_contributor(left: DataFrame, facts: DataFrame, on: str | Sequence[str],
                           contributor: str, measure: Column,
                           contributor_total: str = "contributor_total") -> DataFrame:
    """Give each ``left`` row the contributor with the largest ``measure``.

    ``facts`` is aggregated per (``on``, ``contributor``) first, the best
    contributor per ``on`` is chosen (ties to the smaller contributor), and
    the result is inner-joined to ``left``: rows without any contributor
    drop out.  The choice is made before any lookup of the contributor, so a
    contributor unknown elsewhere is not replaced by a runner-up.
    """
    on = _names(on)
    per = facts.groupBy(*on, contributor).agg(measure.alias(contributor_total))
    best = top_n_per_group(per, on, _order(contributor_total, [contributor]), 1)
    return left.join(best, on, "inner")


def best_in_group(measure: str, tie_break: str, name: str = "best") -> Column:
    """Aggregate: the ``tie_break`` value of the row with the largest ``measure``.

    Ties go to the smallest ``tie_break``; NULL measures rank last.  Used
    inside ``groupBy(...).agg``, it picks the winner in the same two-phase
    aggregation that computes the group's totals: each map task forwards one
    candidate per group, so a hot group costs no more than any other and no
    window or second pass over the rows is needed.  ``measure`` must be
    numeric.
    """
    m = F.col(measure)
    return F.min(F.struct(m.isNull().alias("null_measure"), (-m).alias("neg_measure"),
                          F.col(tie_break).alias("winner"))).getField("winner").alias(name)
