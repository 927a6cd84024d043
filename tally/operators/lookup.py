"""Optional label lookups and hierarchy flattening."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def resolve_label(df: DataFrame, lookups: Sequence[tuple[DataFrame, str, str, Column]],
                  output: str, default: Column | None = None, source: str | None = None,
                  source_names: Sequence[str] | None = None,
                  default_source: str | None = None) -> DataFrame:
    """The label of the first optional dimension that has a row for each ``df`` row.

    Each lookup is ``(dim, left_key, dim_key, label_expr)``: ``df`` is
    left-joined to ``dim`` on ``left_key == dim_key`` and ``label_expr``
    (over ``dim``'s columns) is the label when a row matched - even if the
    label itself is NULL.  Rows matched by no lookup get ``default``.  With
    ``source``, a column of that name tells which lookup supplied the label
    (``source_names``, else its index) or ``default_source``.  Keys must be
    unique in each ``dim``, so no row is multiplied.
    """
    out = df
    label: Column | None = default
    origin: Column | None = F.lit(default_source)
    names = list(source_names) if source_names else [str(i) for i in range(len(lookups))]
    # Build the CASE from the last lookup up so the first match wins.
    for i in reversed(range(len(lookups))):
        dim, left_key, dim_key, expr = lookups[i]
        side = dim.select(F.col(dim_key).alias(f"__key{i}"), expr.alias(f"__label{i}"),
                          F.lit(True).alias(f"__found{i}"))
        out = out.join(side, out[left_key] == side[f"__key{i}"], "left").drop(f"__key{i}")
        hit = F.coalesce(F.col(f"__found{i}"), F.lit(False))
        label = F.when(hit, F.col(f"__label{i}")).otherwise(label if label is not None else F.lit(None))
        origin = F.when(hit, F.lit(names[i])).otherwise(origin)
    out = out.withColumn(output, label)
    if source is not None:
        out = out.withColumn(source, origin)
    return out.drop(*[c for c in out.columns if c.startswith("__label") or c.startswith("__found")])


def flatten_hierarchy(leaf: DataFrame, levels: Sequence[tuple[DataFrame, str]],
                      how: str = "inner") -> DataFrame:
    """Add ancestor attributes to each leaf by chained equi-joins.

    ``levels`` lists ``(parent_df, key)`` from the nearest ancestor up; each
    parent is joined on ``key``, which must be a column of the rows so far
    and of the parent.  With ``how='inner'`` orphans drop out; with
    ``'left'`` they keep NULL ancestors.
    """
    out = leaf
    for parent, key in levels:
        out = out.join(parent, key, how)
    return out
