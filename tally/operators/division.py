"""Relational division: which keys relate to every required item.

Two formulations are provided:

* :func:`divide` counts.  It reduces the dividend to distinct (key, item)
  pairs that are required, counts them per key and compares with the size
  of the required set.  Its cost is linear in the dividend; this is the one
  to use at scale.
* :func:`divide_by_difference` is the textbook double negation
  ``pi(R) - pi((pi(R) x S) - R)``, built on :func:`missing_pairs`.  Its cost
  grows with candidates x required items, which is also the size of the
  gap list that :func:`missing_pairs` returns when the gaps themselves are
  wanted.

Semantics shared by both, matching SQL equality:

* a NULL item in the required set can never be met, so a group requiring
  one has no qualifying keys;
* an empty (or unknown) required set gives no rows, because candidates are
  first restricted to keys holding at least one required item;
* a NULL key never qualifies.

``groups`` lets one call divide for many groups at once (every teacher,
every category): the required set then has group columns, and keys are
judged per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _names(cols) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def _required(divisor: DataFrame, groups: list[str], items: list[str]) -> DataFrame:
    return divisor.select(*groups, *items).distinct()


def divide(dividend: DataFrame, divisor: DataFrame, keys: str | Sequence[str],
           items: str | Sequence[str], groups: str | Sequence[str] = ()) -> DataFrame:
    """Keys (per group) whose dividend rows cover every required item.

    ``dividend`` has columns ``keys + items``; ``divisor`` has
    ``groups + items``.  Returns distinct ``groups + keys``.
    """
    keys, items, groups = _names(keys), _names(items), _names(groups)
    req = _required(divisor, groups, items)
    # count('*') over distinct rows counts a NULL item too: it raises the
    # target that no dividend row can reach.
    need = req.groupBy(*groups).agg(F.count(F.lit(1)).alias("__need"))
    pairs = dividend.select(*keys, *items)
    for k in keys:
        pairs = pairs.where(F.col(k).isNotNull())
    pairs = pairs.distinct()
    if groups:
        matched = pairs.join(req, items, "inner")
    else:
        matched = pairs.join(req, items, "left_semi")
    have = matched.groupBy(*groups, *keys).agg(F.count(F.lit(1)).alias("__have"))
    if groups:
        out = have.join(need, groups).where(F.col("__have") == F.col("__need"))
    else:
        out = have.where(F.col("__have") == need.select("__need").scalar())
    return out.select(*groups, *keys)


def candidates(dividend: DataFrame, divisor: DataFrame, keys: Sequence[str],
               items: Sequence[str], groups: Sequence[str] = ()) -> DataFrame:
    """Distinct keys (NULL included) holding at least one required item, per group."""
    keys, items, groups = _names(keys), _names(items), _names(groups)
    req = _required(divisor, groups, items)
    held = dividend.select(*keys, *items)
    if groups:
        return held.join(req, items, "inner").select(*groups, *keys).distinct()
    return held.join(req, items, "left_semi").select(*keys).distinct()


def missing_pairs(dividend: DataFrame, divisor: DataFrame, keys: str | Sequence[str],
                  items: str | Sequence[str], groups: str | Sequence[str] = ()) -> DataFrame:
    """For each candidate key, the required items it lacks.

    A candidate is a key (NULL included) holding at least one required item.
    Each candidate is paired with its group's required items by an
    equi-join on the group columns (the required set is small per group;
    Spark broadcasts it when measured small, otherwise its adaptive skew
    handling splits the candidate side), and pairs present in the dividend
    are removed by an anti join with SQL equality, so NULL keys and NULL
    items never count as held.  Returns distinct ``groups + keys + items``.
    """
    keys, items, groups = _names(keys), _names(items), _names(groups)
    req = _required(divisor, groups, items)
    cands = candidates(dividend, divisor, keys, items, groups)
    if groups:
        wanted = cands.join(req, groups, "inner")
    else:
        # One implicit group: every candidate is paired with every required
        # item, as the gap list is by definition (candidates x required minus
        # held pairs).  Joining on a shared constant key lets Spark broadcast a
        # small required set, or split the candidate side when it is large.
        tag = "__group"
        wanted = (cands.withColumn(tag, F.lit(0))
                  .join(req.withColumn(tag, F.lit(0)), tag, "inner").drop(tag))
    # Distinct first: repeated dividend rows collapse map-side.
    held = dividend.select(*keys, *items).distinct()
    cond = [wanted[c] == held[c] for c in keys + items]
    return wanted.join(held, cond, "left_anti").select(*groups, *keys, *items)


def divide_by_difference(dividend: DataFrame, divisor: DataFrame, keys: str | Sequence[str],
                         items: str | Sequence[str], groups: str | Sequence[str] = ()) -> DataFrame:
    """Division as candidates minus candidates with a missing pair.

    ``subtract`` is a distinct set difference that treats NULLs as equal,
    so a NULL key (which always has missing pairs) is removed.
    """
    keys, items, groups = _names(keys), _names(items), _names(groups)
    cands = candidates(dividend, divisor, keys, items, groups)
    gaps = missing_pairs(dividend, divisor, keys, items, groups).select(*groups, *keys)
    return cands.subtract(gaps)
