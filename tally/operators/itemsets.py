"""Level-wise (Apriori) frequent itemsets over baskets.

A basket is the set of distinct items of one basket id.  Level 1 counts
items; level ``k + 1`` extends every frequent ``k``-set contained in a
basket by the basket's larger frequent items, keeps only extensions whose
every ``k``-subset is frequent (candidate pruning on the small itemset
tables), and counts them.  Only frequent items ever enter the extension
join, so a basket contributes rows in proportion to its frequent itemsets
times its frequent items - never its raw line count.

Itemsets are carried as one column per position (``i1 < i2 < ...``), so
every join and grouping is a plain multi-column equi-join that Spark
compiles; arrays are built only for the output.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.session import ensure_checkpoint_dir


def _cols(k: int) -> list[str]:
    return [f"i{j}" for j in range(1, k + 1)]


def _candidates(level: DataFrame, k: int) -> DataFrame:
    """(k+1)-sets whose every k-subset is in ``level`` (columns i1..i{k+1})."""
    cols = _cols(k)
    a = level.select(*cols)
    b = level.select(*cols[:-1], F.col(cols[-1]).alias(f"i{k + 1}"))
    cands = a.join(b, cols[:-1]).where(F.col(cols[-1]) < F.col(f"i{k + 1}"))
    names = _cols(k + 1)
    # Subsets that drop positions 1..k-1 (dropping k or k+1 gives the two
    # joined sets, frequent by construction).
    for drop in range(k - 1):
        kept = [c for j, c in enumerate(names) if j != drop]
        sub = level.select(*[F.col(c).alias(kept[j]) for j, c in enumerate(cols)])
        cands = cands.join(sub, kept, "left_semi")
    return cands


def frequent_itemsets(baskets: DataFrame, basket: str, item: str, min_count: Column,
                      max_size: int) -> DataFrame:
    """All itemsets of 1..``max_size`` items contained in at least ``min_count`` baskets.

    ``baskets`` holds (basket, item) rows (repeats allowed; NULL items are
    ignored); ``min_count`` may be a scalar subquery column.  Returns
    ``items`` (sorted array), ``size`` and ``orders`` (baskets containing all
    the items).  Every subset of a returned set is returned too.

    Each level's frequent sets and basket containments are written with a
    reliable checkpoint before the next level is built, so the lineage does
    not grow with the level and no level is recomputed.
    """
    ensure_checkpoint_dir(baskets.sparkSession)
    pairs = (baskets.select(F.col(basket).alias("basket"), F.col(item).cast("long").alias("i1"))
             .where(F.col("i1").isNotNull()).distinct())
    level = (pairs.groupBy("i1").agg(F.count(F.lit(1)).alias("orders"))
             .where(F.col("orders") >= min_count)).checkpoint()
    results = [level.select(F.array("i1").alias("items"), F.lit(1).alias("size"), "orders")]
    items = pairs.join(level.select("i1"), "i1", "left_semi").checkpoint()
    contained = items
    for k in range(1, max_size):
        cols, nxt = _cols(k), f"i{k + 1}"
        ext = (contained.join(items.select("basket", F.col("i1").alias(nxt)), "basket")
               .where(F.col(cols[-1]) < F.col(nxt)))
        if k > 1:
            # Pairs need no pruning: both items are frequent already.
            ext = ext.join(_candidates(level, k), _cols(k + 1), "left_semi")
        level = (ext.groupBy(*_cols(k + 1)).agg(F.count(F.lit(1)).alias("orders"))
                 .where(F.col("orders") >= min_count)).checkpoint()
        results.append(level.select(F.array(*_cols(k + 1)).alias("items"),
                                    F.lit(k + 1).alias("size"), "orders"))
        if k + 1 < max_size:
            contained = ext.join(level.select(*_cols(k + 1)), _cols(k + 1), "left_semi").checkpoint()
    out = reduce(DataFrame.unionByName, results)
    return out.select("items", F.col("size").cast("int"), F.col("orders").cast("long"))
