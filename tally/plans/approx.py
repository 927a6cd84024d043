"""Approximate reports: distinct counts, quantiles, heavy hitters and sampling.

They trade a bounded, stated error for work that needs no exact distinct
set or sort per group: HyperLogLog++ for distinct counts, Greenwald-Khanna
style summaries for quantiles, Misra-Gries for heavy hitters.  All are
computed with partial aggregation before any shuffle, so a hot group costs
no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.functions.time import order_year
from tally.operators.sketches import heavy_hitters
from tally.plans.common import orders_with_territory
from tally.plans.coverage import order_products
from tally.sources.tables import TablesLike, open_tables

# Relative standard deviation of the HyperLogLog++ estimates: 1%, so the
# stated 5% bound is five standard deviations.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000


def approx_distinct_buyers_per_territory_year(spark: SparkSession, tables: TablesLike) -> DataFrame:
    """Estimated distinct buyers per territory name and calendar year."""
    t = open_tables(spark, tables)
    orders = orders_with_territory(t, ["buyer_id", "order_date"])
    return orders.groupBy("territory_name", order_year().alias("order_year")).agg(
        F.greatest(F.approx_count_distinct("buyer_id", DISTINCT_RSD), F.lit(1)).cast("long")
        .alias("buyers"))


def approx_distinct_products_per_seller(spark: SparkSession, tables: TablesLike) -> DataFrame:
    """Estimated distinct products sold per seller (lines of orders with a seller)."""
    t = open_tables(spark, tables)
    headers = t["order_header"].select("order_id", "seller_id").where(F.col("seller_id").isNotNull())
    # Per-order product sets collapse repeated lines before anything is shuffled.
    sold = (order_products(t).join(headers, "order_id")
            .select("seller_id", F.explode("products").alias("product_id")))
    return sold.groupBy("seller_id").agg(
        F.greatest(F.approx_count_distinct("product_id", DISTINCT_RSD), F.lit(1)).cast("long")
        .alias("products"))


def approx_subtotal_quantiles(spark: SparkSession, tables: TablesLike) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order subtotal per territory.

    Each returned value is a subtotal of some order; its rank is within
    ``n / 10000`` of the exact rank.  ``orders`` is exact.
    """
    t = open_tables(spark, tables)
    orders = orders_with_territory(t, ["subtotal"])
    q = orders.groupBy("territory_name").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("subtotal", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"))
    amount = T.DecimalType(19, 4)
    return q.select("territory_name", "orders",
                    F.col("q")[0].cast(amount).alias("p50"),
                    F.col("q")[1].cast(amount).alias("p90"),
                    F.col("q")[2].cast(amount).alias("p99"))


def approx_heavy_hitter_products(spark: SparkSession, tables: TablesLike,
                                 share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all order-line rows (repeats included), one pass."""
    t = open_tables(spark, tables)
    return heavy_hitters(t["order_line"].select("product_id"), "product_id", share,
                         name="est_lines")


def sample_orders_per_territory(spark: SparkSession, tables: TablesLike, fraction: float = 0.01,
                                seed: int = 42) -> DataFrame:
    """A stratified Bernoulli sample: each order kept with probability ``fraction``.

    The draw for an order is a hash of (seed, territory, order id) mapped to
    [0, 1), so it is independent per order, the same for the same seed and
    input whatever the partitioning, and needs no per-stratum bookkeeping
    (every stratum uses the same fraction).
    """
    t = open_tables(spark, tables)
    h = t["order_header"]
    draw = (F.xxhash64(F.lit(seed), F.col("territory_id"), F.col("order_id"))
            .bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53)))
    return h.where(draw < F.lit(float(fraction))).dropDuplicates()
