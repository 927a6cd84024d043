"""Coverage reports over sales: who sold or bought a whole catalogue slice.

These are relational divisions.  The dividend is the set of distinct
(seller or buyer, product) pairs; repeated lines and repeated sales give the
same pair, so no ``line_id`` de-duplication is needed.  Lines are first
reduced to the required products (a semi join against a small set), then
folded into one product set per order - which collapses repeated lines
before anything is shuffled - and only then joined to the order headers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.functions.names import full_name
from tally.operators.division import divide, missing_pairs
from tally.plans.common import category_products
from tally.sources.tables import TablesLike, open_tables


def order_products(t, required: DataFrame | None = None) -> DataFrame:
    """Each order's set of distinct products (optionally only the required ones).

    The aggregation is keyed by ``order_id``: repeated lines and repeated
    products collapse inside each map task, and the result is already
    partitioned for a join to the order headers.  A set holds at most the
    order's distinct products.
    """
    lines = t["order_line"].select("order_id", "product_id")
    if required is not None:
        lines = lines.join(required.select("product_id").distinct(), "product_id", "left_semi")
    return lines.groupBy("order_id").agg(F.collect_set("product_id").alias("products"))


def _sold_pairs(t, who: str, required: DataFrame | None = None) -> DataFrame:
    """Distinct (who, product_id) over lines of orders in order_header with non-NULL ``who``."""
    headers = t["order_header"].select("order_id", who).where(F.col(who).isNotNull())
    return (order_products(t, required).join(headers, "order_id")
            .select(who, F.explode("products").alias("product_id")).distinct())


def sellers_covering_category(spark: SparkSession, tables: TablesLike,
                              category: str = "Bikes") -> DataFrame:
    """Sellers who sold every product of the named category, with their names.

    Division by counting: distinct products sold per seller among the
    category's catalogue, compared with the catalogue's size.  An unknown or
    empty category gives no rows; ids missing from ``person`` drop.
    """
    t = open_tables(spark, tables)
    required = category_products(t, category)
    sold = _sold_pairs(t, "seller_id", required)
    covering = divide(sold, required, "seller_id", "product_id", groups="category_name")
    person = t["person"].select(F.col("person_id").alias("seller_id"),
                                full_name("first_name", "last_name").alias("seller_name"))
    return (covering.join(person, "seller_id").select("seller_id", "seller_name")
            .orderBy("seller_name", "seller_id"))


def sellers_covering_every_category(spark: SparkSession, tables: TablesLike) -> DataFrame:
    """For every category at once, the sellers who sold all its products."""
    t = open_tables(spark, tables)
    required = category_products(t)
    sold = _sold_pairs(t, "seller_id", required)
    return divide(sold, required, "seller_id", "product_id", groups="category_name").select(
        "category_name", "seller_id")


def seller_category_gaps(spark: SparkSession, tables: TablesLike,
                         category: str = "Bikes") -> DataFrame:
    """For sellers active in a category, the category's products they never sold."""
    t = open_tables(spark, tables)
    required = category_products(t, category)
    sold = _sold_pairs(t, "seller_id", required)
    return missing_pairs(sold, required, "seller_id", "product_id",
                         groups="category_name").select("seller_id", "product_id")


def seller_category_coverage(spark: SparkSession, tables: TablesLike) -> DataFrame:
    """How much of each category's catalogue each seller has sold."""
    t = open_tables(spark, tables)
    required = category_products(t).distinct()
    catalogue = required.groupBy("category_name").agg(F.count(F.lit(1)).alias("catalogue"))
    sold = _sold_pairs(t, "seller_id", required)
    # Both sides are distinct, so the joined rows are distinct (category, seller, product).
    per = (sold.join(required, "product_id")
           .groupBy("category_name", "seller_id").agg(F.count(F.lit(1)).alias("sold")))
    out = per.join(catalogue, "category_name")
    return out.select("category_name", "seller_id", "sold", "catalogue",
                      (F.col("sold").cast("double") / F.col("catalogue").cast("double"))
                      .cast(T.DoubleType()).alias("coverage"))


DEFAULT_SUBCATEGORY = 29


def buyers_covering_subcategory(spark: SparkSession, tables: TablesLike,
                                subcategory_id: int = DEFAULT_SUBCATEGORY) -> DataFrame:
    """Buyers who bought every product of one subcategory (sold or not)."""
    t = open_tables(spark, tables)
    required = (t["product"].where(F.col("subcategory_id") == F.lit(subcategory_id))
                .select("subcategory_id", "product_id"))
    bought = _sold_pairs(t, "buyer_id", required)
    return divide(bought, required, "buyer_id", "product_id", groups="subcategory_id").select(
        "buyer_id")
