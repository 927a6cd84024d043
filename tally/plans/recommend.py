"""Product recommendations learned from what all buyers bought."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.ranking import top_n_per_group
from tally.session import ensure_checkpoint_dir
from tally.sources.tables import TableSet, TablesLike, open_tables

# A pair of products counts as related when it is shared by this many standard deviations more buyers than chance has it.
CERTAINTY = 3.0
# Purchases and related pairs that are scored together in one task.
PURCHASES = 1_000_000
PAIRS = 4_000_000


def buyer_products(t: TableSet) -> DataFrame:
    """(buyer_id, product_id) once for every product in ``product`` that a buyer has on an order.

    Lines are folded to one set per order before they meet the order headers.
    """
    baskets = t["order_line"].groupBy("order_id").agg(F.collect_set("product_id").alias("products"))
    bought = baskets.join(t["order_header"].where("buyer_id IS NOT NULL").select("order_id", "buyer_id"), "order_id").select("buyer_id", F.explode("products").alias("product_id"))
    return bought.distinct().join(t["product"].select("product_id"), "product_id", "left_semi").select("buyer_id", "product_id")


def _related(bought: DataFrame, popular: DataFrame, purchases: int) -> DataFrame:
    """For product ``product_id``, each ``other`` that its buyers have more often than chance has it, and by how much (``gain``).

    By chance, all else that a product's buyers have (``company``) falls on the
    other products by how often each is bought.  So buyers who have a lot of
    everything don't make all products look related.
    """
    pairs = (bought.groupBy("buyer_id").agg(F.sort_array(F.collect_list("product_id")).alias("own"))
             .select("own", F.posexplode("own").alias("at", "low"))
             .select("low", F.explode(F.slice("own", F.col("at") + 2, F.size("own"))).alias("high"))
             .groupBy("low", "high").agg(F.count("*").alias("both"))
             .select("both", F.inline(F.array(F.struct(F.col("low").alias("product_id"), F.col("high").alias("other")), F.struct(F.col("high").alias("product_id"), F.col("low").alias("other"))))))
    one, two = popular.select("product_id", "times", "company"), popular.select(F.col("product_id").alias("other"), F.col("times").alias("times_other"))
    chance = F.col("company") * F.col("times_other") / F.lit(float(purchases))
    gain = (F.col("both") - chance - CERTAINTY * F.sqrt(chance)) / F.col("times")
    return pairs.join(one, "product_id").join(two, "other").withColumn("gain", gain).where("gain > 0").select("product_id", "other", "gain")


def _best(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Scores some buyers' new products among some of the catalogue, and keeps each buyer's first ``k``."""
    def best(bought: pa.Table, catalogue: pa.Table) -> pa.Table:
        ids, share, near = catalogue["candidate"].to_numpy(), catalogue["share"].to_numpy(), catalogue["near"].combine_chunks()
        by_id = np.argsort(ids)
        ids, share = ids[by_id], share[by_id]
        other = np.repeat(np.argsort(by_id), pc.fill_null(pc.list_value_length(near), 0).to_numpy())
        product, gain = (near.flatten().field(name).to_numpy() for name in ("product_id", "gain"))
        by_product = np.argsort(product, kind="stable")
        product, other, gain = product[by_product], other[by_product], gain[by_product]

        buyer, item = bought["buyer_id"].to_numpy(), bought["product_id"].to_numpy()
        by_buyer = np.lexsort((item, buyer))
        buyer, item = buyer[by_buyer], item[by_buyer]
        begin, end = np.searchsorted(product, item), np.searchsorted(product, item, "right")
        buyers, first = np.unique(buyer, return_index=True)
        found = []
        for a, b in zip(first, [*first[1:], len(buyer)]):
            rows = [slice(*at) for at in zip(begin[a:b], end[a:b])]
            gains = np.bincount(np.concatenate([other[r] for r in rows]), np.concatenate([gain[r] for r in rows]), len(ids))
            score = np.round(share + gains / (b - a), 12)
            score[np.isin(ids, item[a:b], assume_unique=True)] = -1  # has it already
            least = np.partition(score, -k)[-k] if k < len(ids) else 0
            likely = np.flatnonzero(score >= max(least, 0))
            likely = likely[np.argsort(-score[likely], kind="stable")[:k]]
            found.append((ids[likely], score[likely]))
        return pa.table({"buyer_id": np.repeat(buyers, np.array([len(x) for x, _ in found], int)),
                         "product_id": np.concatenate([x for x, _ in found] or [ids[:0]]), "score": np.concatenate([x for _, x in found] or [share[:0]])})
    return best


def buyer_product_recommendations(spark: SparkSession, tables: TablesLike, k: int = 10) -> DataFrame:
    """The ``k`` products that each buyer is likeliest to buy next among those it never bought.

    A product's score starts with the share of buyers who have it.  Each product
    that the buyer owns adds what its owners have beyond chance (see
    ``CERTAINTY``), averaged over all the buyer owns.  Ties go to the smaller id.

    The scores of a buyer are summed up in memory and only its best are kept, so
    rows of buyers and products they don't have are never written or shuffled.
    For that, buyers are dealt into parts and the catalogue into blocks, and each
    part meets each block in a group of limited size.
    """
    t = open_tables(spark, tables)
    ensure_checkpoint_dir(spark)
    bought = buyer_products(t).checkpoint()
    owned = bought.groupBy("buyer_id").agg(F.count("*").alias("owned")).checkpoint()
    buyers, purchases = owned.agg(F.count("*"), F.coalesce(F.sum("owned"), F.lit(0))).first()
    popular = (bought.join(owned, "buyer_id").groupBy("product_id").agg(F.count("*").alias("times"), F.sum(F.col("owned") - 1).alias("company"))
               .withColumn("share", F.col("times") / F.lit(float(max(buyers, 1)))).checkpoint())
    related = _related(bought, popular, purchases).checkpoint()
    parts, blocks = max(spark.sparkContext.defaultParallelism, purchases // PURCHASES + 1), related.count() // PAIRS + 1
    near = related.groupBy(F.col("other").alias("product_id")).agg(F.collect_list(F.struct("product_id", "gain")).alias("near"))
    catalogue = (popular.join(near, "product_id", "left")
                 .select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.expr(f"pmod(hash(product_id), {blocks})").alias("block"), F.col("product_id").alias("candidate"), "share", "near"))
    dealt = bought.select(F.expr(f"pmod(hash(buyer_id), {parts})").alias("part"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "buyer_id", "product_id")
    scored = (dealt.groupBy("part", "block").cogroup(catalogue.groupBy("part", "block"))
              .applyInArrow(_best(k), "buyer_id long, product_id long, score double"))
    best = top_n_per_group(scored, ["buyer_id"], [F.desc("score"), F.asc("product_id")], k, "rank")
    return best.select("buyer_id", F.col("rank").cast("int").alias("rank"), "product_id", "score")
