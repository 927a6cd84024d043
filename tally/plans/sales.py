"""Sales reports: best sellers, top buyers, territory and seller totals.

Conventions shared by every report here:

* an order line counts once per ``line_id`` (repeated deliveries are exact
  copies);
* calendar years come from ``order_date``; period filters are half-open
  ``[start, end)`` ranges so they reach the Parquet scan;
* money stays decimal: sums of ``subtotal`` are decimal(29,4), line values
  decimal(38,8), means are truncated to 4 places;
* ties are broken explicitly (smaller id, or name in binary order).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.functions.money import (
    AMOUNT_SUM_TYPE, LINE_VALUE_TYPE, line_value, truncated_mean, truncated_ratio,
)
from tally.functions.names import full_name
from tally.functions.time import month_start, order_year, period_of_year, whole_days_between
from tally.operators.compare import above_average
from tally.operators.summary import yearly_summary
from tally.operators.ranking import best_in_group, top_groups, top_n_per_group
from tally.plans.common import (
    buyer_labels, categorised_products, header_lines, orders_with_territory,
)
from tally.session import ensure_checkpoint_dir
from tally.sources.tables import TablesLike, open_tables

DEFAULT_YEAR = 2024


def _orders(when=None):
    """Number of distinct orders among header rows.

    ``order_id`` is unique in ``order_header``, so counting header rows is
    the distinct count, without the extra expand-and-aggregate stage a
    distinct aggregate would add.
    """
    return F.count(F.col("order_id") if when is None else F.when(when, F.col("order_id")))


def _amount_sum(col: str = "subtotal"):
    return F.sum(col).cast(AMOUNT_SUM_TYPE)


def _value_sum(col: str = "line_value"):
    """Sum of line values, 0 when every value is NULL."""
    return F.coalesce(F.sum(col), F.lit(0).cast(LINE_VALUE_TYPE)).cast(LINE_VALUE_TYPE)


# ---------------------------------------------------------------- best sellers

def top_products_by_units(spark: SparkSession, tables: TablesLike, k: int = 10) -> DataFrame:
    """The ``k`` products with the most units sold over all time.

    Every line counts (with or without an order header, zero quantities
    included).  The cut to ``k`` is made on product ids before the name is
    looked up, so an id missing from ``product`` leaves fewer than ``k`` rows.
    """
    t = open_tables(spark, tables)
    lines = t.lines().select("product_id", "qty")
    top = top_groups(lines, "product_id", F.sum("qty"), k, name="total_qty")
    names = t["product"].select("product_id", F.col("name").alias("product_name"))
    return (top.join(names, "product_id")
            .select("product_id", "product_name", "total_qty")
            .orderBy(F.col("total_qty").desc(), "product_id"))


def order_lines_of_year(spark: SparkSession, tables: TablesLike,
                        year: int = DEFAULT_YEAR) -> DataFrame:
    """Every line (once per ``line_id``) of one calendar year's orders, with the buyer."""
    t = open_tables(spark, tables)
    start, end = period_of_year(year)
    return header_lines(t, ["buyer_id", "order_date"], ["product_id", "qty"], start, end).select(
        "order_id", "line_id", "product_id", "qty", "buyer_id")


def top_priced_products_with_top_buyer(spark: SparkSession, tables: TablesLike,
                                       start=dt.datetime(DEFAULT_YEAR, 1, 1),
                                       end=dt.datetime(DEFAULT_YEAR + 1, 1, 1),
                                       min_list_price: float = 1000, k: int = 10) -> DataFrame:
    """A period's ``k`` best-selling products above a list price, each with its biggest buyer.

    Per product: units and the unweighted, truncated mean selling price over
    the period's lines.  Products must list strictly above
    ``min_list_price``.  The top buyer (most units of the product, ties to
    the smaller id) is chosen before any lookup; if it is missing from
    ``buyer`` the product drops with no runner-up.  Then the ``k`` products
    with most units are kept, ties by product id.
    """
    t = open_tables(spark, tables)
    pricey = (t["product"].where(F.col("list_price") > F.lit(Decimal(str(min_list_price))))
              .select("product_id", F.col("name").alias("product_name"), "list_price"))
    lines = header_lines(t, ["buyer_id", "order_date"], ["product_id", "qty", "unit_price"],
                         start, end)
    # Only listed, expensive products matter: reduce the lines before grouping.
    lines = lines.join(pricey.select("product_id"), "product_id", "left_semi")
    per_buyer = lines.groupBy("product_id", "buyer_id").agg(
        F.sum("qty").alias("buyer_qty"), F.sum("unit_price").alias("price_sum"),
        F.count("unit_price").alias("price_n"))
    # One aggregation per product gives its units, its exact mean price and
    # its top buyer together.
    per_product = per_buyer.groupBy("product_id").agg(
        F.sum("buyer_qty").alias("total_qty"),
        truncated_ratio(F.sum("price_sum"), F.sum("price_n")).alias("avg_unit_price"),
        best_in_group("buyer_qty", "buyer_id", "buyer_id"))
    # A product whose top buyer is unknown drops out (no runner-up) before the
    # cut.  buyer_id is unique in buyer, so an inner join keeps each product
    # once; unlike a semi join it lets Spark build on the small product side
    # and stream the buyer ids.
    known = per_product.join(t["buyer"].select("buyer_id"), "buyer_id")
    top = (known.join(pricey, "product_id")
           .orderBy(F.col("total_qty").desc(), "product_id").limit(k))
    # At most k rows: materialise them once so the name lookups below can
    # broadcast them without recomputing the aggregation.
    top = _materialise(top)
    names = buyer_labels(t, top.select("buyer_id"), ids_bounded=True).select(
        "buyer_id", F.col("display_name").alias("buyer_name"))
    return (F.broadcast(top).join(names, "buyer_id")
            .select("product_id", "product_name", "total_qty", "buyer_id", "buyer_name",
                    "avg_unit_price", "list_price")
            .orderBy(F.col("total_qty").desc(), "product_id"))


def _materialise(small: DataFrame) -> DataFrame:
    """Write a result of proven small size to the checkpoint folder and read it back.

    The reliable checkpoint survives executor loss and cuts the lineage, so
    the aggregation behind it runs once however often the result is used.
    """
    ensure_checkpoint_dir(small.sparkSession)
    return small.checkpoint(eager=True)


def category_best_sellers(spark: SparkSession, tables: TablesLike) -> DataFrame:
    """The best-selling product *name* of each category, by units over all time.

    Lines count with or without an order header.  Products sharing an exact
    name merge.  Units are first summed per product id (a small result),
    then joined to the hierarchy and re-summed per (category, name).
    """
    t = open_tables(spark, tables)
    per_product = t.lines().groupBy("product_id").agg(F.sum("qty").alias("qty"))
    named = per_product.join(categorised_products(t), "product_id")
    per_name = named.groupBy("category_name", "product_name").agg(F.sum("qty").alias("total_qty"))
    best = top_n_per_group(per_name, "category_name",
                           [F.col("total_qty").desc(), F.col("product_name").asc()], 1)
    return best.select("category_name", "product_name", "total_qty").orderBy("category_name")


def category_best_sellers_by_year(spark: SparkSession, tables: TablesLike) -> DataFrame:
    """The best-selling product name of each category in each calendar year."""
    t = open_tables(spark, tables)
    lines = header_lines(t, ["order_date"], ["product_id", "qty"])
    per_product = lines.groupBy("product_id", order_year().alias("order_year")).agg(
        F.sum("qty").alias("qty"))
    named = per_product.join(categorised_products(t), "product_id")
    per_name = named.groupBy("category_name", "order_year", "product_name").agg(
        F.sum("qty").alias("total_qty"))
    best = top_n_per_group(per_name, ["category_name", "order_year"],
                           [F.col("total_qty").desc(), F.col("product_name").asc()], 1)
    return best.select("category_name", "order_year", "product_name", "total_qty")


def top_products_per_subcategory(spark: SparkSession, tables: TablesLike, n: int = 3) -> DataFrame:
    """The ``n`` products with most units in each subcategory, ranked 1..n."""
    t = open_tables(spark, tables)
    per_product = t.lines().groupBy("product_id").agg(F.sum("qty").alias("total_qty"))
    product = (t["product"].where(F.col("subcategory_id").isNotNull())
               .select("product_id", "subcategory_id", F.col("name").alias("product_name")))
    ranked = top_n_per_group(per_product.join(product, "product_id"), "subcategory_id",
                             [F.col("total_qty").desc(), F.col("product_id").asc()], n,
                             rank_col="rank")
    return ranked.select("subcategory_id", "rank", "product_id", "product_name", "total_qty")


def best_product_per_territory_year(spark: SparkSession, tables: TablesLike) -> DataFrame:
    """The product with most units in each territory and year (ties to the smaller id)."""
    t = open_tables(spark, tables)
    lines = header_lines(t, ["territory_id", "order_date"], ["product_id", "qty"])
    terr = t["territory"].select("territory_id", F.col("name").alias("territory_name"))
    per = (lines.join(terr, "territory_id")
           .groupBy("territory_name", order_year().alias("order_year"), "product_id")
           .agg(F.sum("qty").alias("total_qty")))
    best = top_n_per_group(per, ["territory_name", "order_year"],
                           [F.col("total_qty").desc(), F.col("product_id").asc()], 1)
    return best.select("territory_name", "order_year", "product_id", "total_qty")


def top_buyer_per_product(spark: SparkSession, tables: TablesLike) -> DataFrame:
    """For every product sold, the buyer with most units of it (ties to the smaller id)."""
    t = open_tables(spark, tables)
    lines = header_lines(t, ["buyer_id"], ["product_id", "qty"])
    per_buyer = lines.groupBy("product_id", "buyer_id").agg(F.sum("qty").alias("buyer_qty"))
    # Totals and the winning buyer (with its quantity) in one aggregation.
    per_product = per_buyer.groupBy("product_id").agg(
        F.sum("buyer_qty").alias("product_qty"),
        F.min(F.struct((-F.col("buyer_qty")).alias("neg"), F.col("buyer_id").alias("buyer_id")))
        .alias("best"))
    return per_product.select("product_id", F.col("best.buyer_id").alias("buyer_id"),
                              (-F.col("best.neg")).alias("buyer_qty"), "product_qty")


def product_price_vs_list(spark: SparkSession, tables: TablesLike) -> DataFrame:
    """Per catalogued product sold: units, list price, and the prices it sold at."""
    t = open_tables(spark, tables)
    per = t.lines().groupBy("product_id").agg(
        F.sum("qty").alias("total_qty"),
        truncated_mean("unit_price").alias("avg_unit_price"),
        F.min("unit_price").alias("min_unit_price"),
        F.max("unit_price").alias("max_unit_price"))
    return (per.join(t["product"].select("product_id", "list_price"), "product_id")
            .select("product_id", "total_qty", "avg_unit_price", "min_unit_price",
                    "max_unit_price", "list_price"))


# ---------------------------------------------------------------- buyers

def buyer_directory(spark: SparkSession, tables: TablesLike) -> DataFrame:
    """Each buyer with a display name: store name, else person's full name, else a blank."""
    return buyer_labels(open_tables(spark, tables))


def top_buyer_per_territory(spark: SparkSession, tables: TablesLike) -> DataFrame:
    """The buyer with the largest order total in each territory, with a display name.

    The buyer is chosen (ties to the smaller id) before the name lookup; its
    name is NULL when the id is missing from ``buyer``.
    """
    t = open_tables(spark, tables)
    orders = orders_with_territory(t, ["buyer_id", "subtotal"])
    per = orders.groupBy("territory_name", "buyer_id").agg(_amount_sum().alias("total_sales"))
    best = top_n_per_group(per, "territory_name",
                           [F.col("total_sales").desc(), F.col("buyer_id").asc()], 1)
    names = buyer_labels(t, best).select("buyer_id", F.col("display_name").alias("buyer_name"))
    return best.join(names, "buyer_id", "left").select(
        "territory_name", "buyer_id", "buyer_name", "total_sales")


def top_buyers_by_revenue(spark: SparkSession, tables: TablesLike, k: int = 10,
                          start=None, end=None) -> DataFrame:
    """The ``k`` buyers with the largest line revenue, optionally within a period."""
    t = open_tables(spark, tables)
    lines = header_lines(t, ["buyer_id", "order_date"],
                         ["qty", "unit_price", "unit_price_discount"], start, end)
    valued = lines.where(F.col("unit_price").isNotNull()).withColumn("line_value", line_value())
    # Revenue per order first; counting those rows per buyer then gives the
    # number of distinct orders without a distinct aggregate.
    per_order = valued.groupBy("buyer_id", "order_id").agg(F.sum("line_value").alias("line_value"))
    per = per_order.groupBy("buyer_id").agg(
        _value_sum().alias("revenue"), F.count(F.lit(1)).alias("order_count"))
    return per.orderBy(F.col("revenue").desc(), "buyer_id").limit(k).select(
        "buyer_id", "revenue", "order_count")


def buyer_year_spend(spark: SparkSession, tables: TablesLike) -> DataFrame:
    """Orders, order totals and first/last order per buyer and calendar year."""
    t = open_tables(spark, tables)
    h = t["order_header"]
    return h.groupBy("buyer_id", order_year().alias("order_year")).agg(
        _orders().alias("order_count"),
        _amount_sum().alias("total_sales"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"))


def buyer_rfm_scores(spark: SparkSession, tables: TablesLike,
                     as_of=dt.datetime(2026, 1, 1)) -> DataFrame:
    """Recency, frequency and monetary value per buyer as of ``as_of``.

    Orders placed before ``as_of`` count unless rejected (4) or cancelled (6).
    """
    t = open_tables(spark, tables)
    as_of_col = F.lit(as_of).cast("timestamp_ntz")
    h = t["order_header"].where((F.col("order_date") < as_of_col)
                                & ~F.col("status").isin(4, 6))
    per = h.groupBy("buyer_id").agg(
        F.max("order_date").alias("last_order"),
        _orders().alias("frequency"),
        _amount_sum().alias("monetary"))
    return per.select("buyer_id", "last_order",
                      whole_days_between("last_order", as_of_col).alias("recency_days"),
                      "frequency", "monetary")


# ---------------------------------------------------------------- territories

def territory_year_sales(spark: SparkSession, tables: TablesLike, min_orders: int = 5,
                         min_sales: float = 1_000_000) -> DataFrame:
    """Order count and sales per territory name and year, above two strict thresholds.

    Reads headers only, so no subtotal is multiplied by a line join.
    """
    t = open_tables(spark, tables)
    orders = orders_with_territory(t, ["order_id", "order_date", "subtotal"])
    per = yearly_summary(orders, ["territory_name"], "order_date",
                         [_orders().alias("order_count"), _amount_sum().alias("total_sales")],
                         having=(F.col("order_count") > F.lit(min_orders))
                         & (F.col("total_sales") > F.lit(min_sales)))
    return (per
            .orderBy(F.col("total_sales").desc(), "territory_name", "order_year"))


def territory_year_growth(spark: SparkSession, tables: TablesLike) -> DataFrame:
    """Sales per territory and year with the previous calendar year's sales and growth."""
    t = open_tables(spark, tables)
    orders = orders_with_territory(t, ["order_date", "subtotal"])
    per = orders.groupBy("territory_name", order_year().alias("order_year")).agg(
        _amount_sum().alias("total_sales"))
    years = Window.partitionBy("territory_name").orderBy("order_year")
    follows = F.lag("order_year").over(years) == F.col("order_year") - 1
    out = per.withColumn("prev_sales", F.when(follows, F.lag("total_sales").over(years)))
    growth = F.when(F.col("prev_sales").isNull() | (F.col("prev_sales") == 0), F.lit(None)).otherwise(
        (F.col("total_sales") - F.col("prev_sales")).cast("double")
        / F.col("prev_sales").cast("double"))
    return out.select("territory_name", "order_year", "total_sales", "prev_sales",
                      growth.cast(T.DoubleType()).alias("growth"))


def territories_above_average_sales(spark: SparkSession, tables: TablesLike) -> DataFrame:
    """Territories whose total sales beat the (truncated) mean territory total."""
    t = open_tables(spark, tables)
    orders = orders_with_territory(t, ["subtotal"])
    out = above_average(orders, [], "territory_name", _amount_sum(), total="total_sales",
                        mean="avg_sales",
                        mean_of=lambda total, n: truncated_ratio(total, n, AMOUNT_SUM_TYPE))
    return out.select("territory_name", "total_sales", "avg_sales")


def seller_territory_share(spark: SparkSession, tables: TablesLike) -> DataFrame:
    """Each seller's sales in each territory and its share of the territory total."""
    t = open_tables(spark, tables)
    orders = orders_with_territory(t, ["seller_id", "subtotal"])
    # One pass: per (territory, seller) sums, orders without a seller under a NULL seller.
    per = orders.groupBy("territory_name", "seller_id").agg(_amount_sum().alias("seller_sales"))
    total = F.sum("seller_sales").over(Window.partitionBy("territory_name")).cast(AMOUNT_SUM_TYPE)
    out = per.withColumn("territory_total", total).where(F.col("seller_id").isNotNull())
    share = F.when(F.col("territory_total") == 0, F.lit(None)).otherwise(
        F.col("seller_sales").cast("double") / F.col("territory_total").cast("double"))
    return out.select("territory_name", "seller_id", "seller_sales", "territory_total",
                      share.cast(T.DoubleType()).alias("share"))


def seller_vs_direct_orders(spark: SparkSession, tables: TablesLike) -> DataFrame:
    """Per territory and year: orders and sales through a seller versus direct."""
    t = open_tables(spark, tables)
    orders = orders_with_territory(t, ["order_id", "order_date", "seller_id", "subtotal"])
    via = F.col("seller_id").isNotNull()
    zero = F.lit(0).cast(AMOUNT_SUM_TYPE)
    return orders.groupBy("territory_name", order_year().alias("order_year")).agg(
        _orders(via).alias("seller_orders"),
        F.coalesce(F.sum(F.when(via, F.col("subtotal"))).cast(AMOUNT_SUM_TYPE), zero).alias("seller_sales"),
        _orders(~via).alias("direct_orders"),
        F.coalesce(F.sum(F.when(~via, F.col("subtotal"))).cast(AMOUNT_SUM_TYPE), zero).alias("direct_sales"))


# ---------------------------------------------------------------- sellers

def _sellers_above_average(t, territory_name: str | None) -> DataFrame:
    orders = orders_with_territory(t, ["seller_id", "subtotal"]).where(F.col("seller_id").isNotNull())
    if territory_name is not None:
        orders = orders.where(F.col("territory_name") == F.lit(territory_name))
    above = above_average(orders, ["territory_name"], "seller_id", _amount_sum(),
                          total="total_sales", mean="avg_sales",
                          mean_of=lambda total, n: truncated_ratio(total, n, AMOUNT_SUM_TYPE))
    # The mean includes every seller id; only ids in both seller and person are named.
    sellers = t["seller"].select("seller_id")
    person = t["person"].select(F.col("person_id").alias("seller_id"),
                                full_name("first_name", "last_name").alias("seller_name"))
    return above.join(sellers, "seller_id", "left_semi").join(person, "seller_id")


def sellers_above_territory_average(spark: SparkSession, tables: TablesLike,
                                    territory: str = "Northwest") -> DataFrame:
    """Sellers whose sales in one territory beat the mean seller total there.

    The order's territory counts, not the seller's; orders without a seller
    are left out; the comparison is strict, so a lone seller never qualifies.
    """
    t = open_tables(spark, tables)
    return (_sellers_above_average(t, territory)
            .select("seller_id", "seller_name", "total_sales", "avg_sales")
            .orderBy(F.col("total_sales").desc(), "seller_id"))


def sellers_above_average_every_territory(spark: SparkSession, tables: TablesLike) -> DataFrame:
    """The above-average sellers of every territory at once."""
    t = open_tables(spark, tables)
    return _sellers_above_average(t, None).select(
        "territory_name", "seller_id", "seller_name", "total_sales", "avg_sales")


def seller_year_summary(spark: SparkSession, tables: TablesLike, min_orders: int = 0,
                        min_sales: float = 0) -> DataFrame:
    """Orders and sales per seller and year, kept above strict thresholds."""
    t = open_tables(spark, tables)
    h = t["order_header"].where(F.col("seller_id").isNotNull())
    return yearly_summary(h, ["seller_id"], "order_date",
                          [_orders().alias("order_count"), _amount_sum().alias("total_sales")],
                          having=(F.col("order_count") > F.lit(min_orders))
                          & (F.col("total_sales") > F.lit(min_sales)))


def seller_month_sales(spark: SparkSession, tables: TablesLike) -> DataFrame:
    """Orders and sales per seller and calendar month (``month_start`` is the 1st)."""
    t = open_tables(spark, tables)
    h = t["order_header"].where(F.col("seller_id").isNotNull())
    return h.groupBy("seller_id", month_start("order_date").alias("month_start")).agg(
        _orders().alias("order_count"), _amount_sum().alias("total_sales"))


# ---------------------------------------------------------------- hierarchy and units

def product_hierarchy(spark: SparkSession, tables: TablesLike) -> DataFrame:
    """Each product that reaches a category through its subcategory."""
    t = open_tables(spark, tables)
    return categorised_products(t).select(
        "product_id", "product_name", "list_price", "subcategory_id", "subcategory_name",
        "category_id", "category_name")


def _units_and_revenue(lines: DataFrame, keys) -> DataFrame:
    return lines.groupBy(*keys).agg(
        F.sum("qty").alias("units"),
        _value_sum().alias("revenue"),
        F.count(F.lit(1)).alias("line_count"))


def category_year_units(spark: SparkSession, tables: TablesLike) -> DataFrame:
    """Units, exact line revenue and line count per category and calendar year.

    Lines are first summed per (product, year) - a small result - and only
    then joined to the product hierarchy.
    """
    t = open_tables(spark, tables)
    lines = header_lines(t, ["order_date"], ["product_id", "qty", "unit_price", "unit_price_discount"])
    lines = lines.withColumn("line_value", line_value())
    per_product = _units_and_revenue(lines, ["product_id", order_year().alias("order_year")])
    named = per_product.join(categorised_products(t).select("product_id", "category_name"),
                             "product_id")
    return named.groupBy("category_name", "order_year").agg(
        F.sum("units").alias("units"),
        F.sum("revenue").cast(LINE_VALUE_TYPE).alias("revenue"),
        F.sum("line_count").alias("line_count"))


def subcategory_year_sales(spark: SparkSession, tables: TablesLike) -> DataFrame:
    """Units and exact line revenue per subcategory and calendar year."""
    t = open_tables(spark, tables)
    lines = header_lines(t, ["order_date"], ["product_id", "qty", "unit_price", "unit_price_discount"])
    lines = lines.withColumn("line_value", line_value())
    per_product = _units_and_revenue(lines, ["product_id", order_year().alias("order_year")])
    sub = t["product_subcategory"].select("subcategory_id", F.col("name").alias("subcategory_name"))
    product = t["product"].select("product_id", "subcategory_id")
    named = per_product.join(product, "product_id").join(sub, "subcategory_id")
    return named.groupBy("subcategory_id", "subcategory_name", "order_year").agg(
        F.sum("units").alias("units"),
        F.sum("revenue").cast(LINE_VALUE_TYPE).alias("revenue")).select(
        "subcategory_id", "subcategory_name", "order_year", "units", "revenue")


# ---------------------------------------------------------------- gaps

def _distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """The distinct values of ``key``.

    Used as the right side of anti joins: the two-phase aggregate collapses
    a hot key (a big buyer, a best-selling product, a line delivered many
    times) inside each map task, so it cannot pile up in one join task.
    """
    return df.select(key).distinct()


def buyers_without_orders(spark: SparkSession, tables: TablesLike) -> DataFrame:
    """Buyers whose id appears on no order header."""
    t = open_tables(spark, tables)
    return (t["buyer"].join(_distinct_keys(t["order_header"], "buyer_id"), "buyer_id", "left_anti")
            .select("buyer_id", "store_id", "person_id", "territory_id"))


def products_never_sold(spark: SparkSession, tables: TablesLike) -> DataFrame:
    """Catalogue products that appear on no order line at all."""
    t = open_tables(spark, tables)
    return (t["product"].join(_distinct_keys(t["order_line"], "product_id"), "product_id", "left_anti")
            .select("product_id", F.col("name").alias("product_name"), "subcategory_id",
                    "list_price"))


def orders_without_lines(spark: SparkSession, tables: TablesLike) -> DataFrame:
    """Order headers whose id appears on no order line."""
    t = open_tables(spark, tables)
    return (t["order_header"].join(_distinct_keys(t["order_line"], "order_id"), "order_id", "left_anti")
            .select("order_id", "order_date", "status", "subtotal"))


def late_order_lines(spark: SparkSession, tables: TablesLike, max_days: int = 30) -> DataFrame:
    """Lines that arrived more than ``max_days`` days after their order was placed.

    Lines are de-duplicated before they are joined to their orders, so
    copies of a line collapse map-side and never meet in one join task.
    """
    t = open_tables(spark, tables)
    lines = t.lines().select("order_id", "line_id", "modified_at")
    headers = t["order_header"].select("order_id", "order_date")
    late = lines.join(headers, "order_id").where(
        F.col("modified_at") > F.col("order_date") + F.make_interval(days=F.lit(max_days)))
    return late.select("line_id", "order_id", "order_date",
                       F.col("modified_at").alias("arrived_at"),
                       whole_days_between("order_date", "modified_at").alias("delay_days"))


def repeated_line_deliveries(spark: SparkSession, tables: TablesLike) -> DataFrame:
    """Lines delivered more than once: copies, distinct versions, first and last arrival.

    Rows are grouped on every column first, which collapses copies map-side
    before the shuffle.  Versions compare all columns, NULLs equal.
    """
    t = open_tables(spark, tables)
    lines = t["order_line"]
    versions = lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("__copies"))
    per = versions.groupBy("line_id").agg(
        F.sum("__copies").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
        F.min("modified_at").alias("first_seen"),
        F.max("modified_at").alias("last_seen"))
    return per.where(F.col("copies") > 1).select(
        "line_id", "copies", "versions", "first_seen", "last_seen")


# ---------------------------------------------------------------- quotas and cohorts

def seller_quota_attainment(spark: SparkSession, tables: TablesLike) -> DataFrame:
    """Per seller and calendar year: sales against the seller's yearly quota.

    Sales are the subtotals of the seller's orders in the year; sellers
    missing from ``seller`` or without a quota are left out (there is
    nothing to attain).  ``attainment`` = sales / quota as a double.
    """
    t = open_tables(spark, tables)
    h = t["order_header"].where(F.col("seller_id").isNotNull())
    per = h.groupBy("seller_id", order_year().alias("order_year")).agg(
        _orders().alias("order_count"), _amount_sum().alias("total_sales"))
    quota = t["seller"].where(F.col("sales_quota").isNotNull() & (F.col("sales_quota") > 0)).select(
        "seller_id", "sales_quota")
    out = per.join(quota, "seller_id")
    return out.select("seller_id", "order_year", "order_count", "total_sales", "sales_quota",
                      (F.col("total_sales").cast("double") / F.col("sales_quota").cast("double"))
                      .alias("attainment"))


def buyer_first_purchase_cohorts(spark: SparkSession, tables: TablesLike) -> DataFrame:
    """Buyers grouped by the month of their first order, followed month by month.

    Per cohort (month of a buyer's first order) and month offset since then
    (0 = the first month): active buyers, orders and sales.  Every order and
    status counts.  Orders are summed per buyer and month once; a buyer's first
    month comes from a window over those few rows.
    """
    t = open_tables(spark, tables)
    per_buyer = (t["order_header"].groupBy("buyer_id", month_start("order_date").alias("month"))
                 .agg(_orders().alias("orders"), _amount_sum().alias("sales"))
                 .withColumn("cohort_month", F.min("month").over(Window.partitionBy("buyer_id")))
                 .withColumn("month_offset", F.months_between("month", "cohort_month").cast("int")))
    return per_buyer.groupBy("cohort_month", "month_offset").agg(
        F.count(F.lit(1)).alias("active_buyers"), F.sum("orders").alias("orders"),
        F.sum("sales").cast(AMOUNT_SUM_TYPE).alias("total_sales"))


def territory_group_year_sales(spark: SparkSession, tables: TablesLike) -> DataFrame:
    """Orders and sales per calendar year, rolled up territory -> territory group -> all.

    One aggregation with grouping sets (``rollup``) gives every level at
    once; ``level`` says which: 'territory', 'group' (``territory_name``
    NULL) or 'all' (both NULL).  Orders with an unknown territory drop.
    """
    t = open_tables(spark, tables)
    terr = t["territory"].select("territory_id", "territory_group",
                                 F.col("name").alias("territory_name"))
    orders = t["order_header"].select("order_id", "territory_id", "order_date", "subtotal").join(
        terr, "territory_id").withColumn("order_year", order_year())
    rolled = orders.rollup("order_year", "territory_group", "territory_name").agg(
        _orders().alias("order_count"), _amount_sum().alias("total_sales"),
        F.grouping_id().alias("__gid"))
    level = (F.when(F.col("__gid") == 0, F.lit("territory"))
             .when(F.col("__gid") == 1, F.lit("group")).otherwise(F.lit("all")))
    return rolled.where(F.col("__gid") <= 3).select(
        "order_year", "territory_group", "territory_name", level.alias("level"),
        "order_count", "total_sales")


def product_discount_effect(spark: SparkSession, tables: TablesLike) -> DataFrame:
    """Per product and special offer: units, gross and net line value, and the discount given.

    Each ``line_id`` counts once; lines without a price are skipped.  Gross
    is ``qty * unit_price``, net the line value after discount (both exact);
    ``discount_given`` = gross - net; ``mean_discount`` is the unweighted
    mean of the discount fraction over the lines, truncated to 4 places.
    """
    t = open_tables(spark, tables)
    lines = (t.lines().where(F.col("unit_price").isNotNull())
             .select("product_id", "special_offer_id", "qty", "unit_price", "unit_price_discount"))
    gross = (F.col("qty").cast("decimal(10,0)") * F.col("unit_price")).cast(LINE_VALUE_TYPE)
    per = lines.groupBy("product_id", "special_offer_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("qty").alias("units"),
        F.sum(gross).cast(LINE_VALUE_TYPE).alias("gross_value"),
        F.sum(line_value()).cast(LINE_VALUE_TYPE).alias("net_value"),
        truncated_mean("unit_price_discount").alias("mean_discount"))
    return per.select("product_id", "special_offer_id", "line_count", "units", "gross_value",
                      "net_value",
                      (F.col("gross_value") - F.col("net_value")).cast(LINE_VALUE_TYPE)
                      .alias("discount_given"), "mean_discount")


def ship_delay_by_method(spark: SparkSession, tables: TablesLike) -> DataFrame:
    """Per ship method and calendar year of ordering: how fast shipped orders left.

    Over orders with a ship date: ``shipped`` orders, the mean and the
    largest number of whole days from order to shipment, and the share
    shipped after their due date.
    """
    t = open_tables(spark, tables)
    h = t["order_header"].where(F.col("ship_date").isNotNull()).select(
        "order_id", "ship_method_id", order_year().alias("order_year"),
        whole_days_between("order_date", "ship_date").alias("days"),
        (F.col("ship_date") > F.col("due_date")).alias("late"))
    return h.groupBy("ship_method_id", "order_year").agg(
        _orders().alias("shipped"),
        F.avg("days").alias("mean_days"),
        F.max("days").alias("max_days"),
        (F.count(F.when(F.col("late"), F.lit(1))) / F.count(F.lit(1))).alias("late_share"))


def seller_commission_due(spark: SparkSession, tables: TablesLike) -> DataFrame:
    """Per seller and calendar year: commission earned on sales, plus the bonus if quota is met.

    Sales are the subtotals of the seller's orders placed that year, except
    rejected (4) and cancelled (6) ones.  ``commission`` = sales x
    ``commission_pct`` (exact); the seller's ``bonus`` is due when a quota
    is set and the year's sales reach it.  Only ids in ``seller`` are
    reported.
    """
    t = open_tables(spark, tables)
    h = t["order_header"].where(F.col("seller_id").isNotNull() & ~F.col("status").isin(4, 6))
    per = h.groupBy("seller_id", order_year().alias("order_year")).agg(
        _amount_sum().alias("total_sales"))
    terms = t["seller"].select("seller_id", "commission_pct", "sales_quota", "bonus")
    out = per.join(terms, "seller_id")
    commission = (F.col("total_sales").cast("decimal(27,4)") * F.col("commission_pct")).cast(
        LINE_VALUE_TYPE)
    met = F.coalesce(F.col("sales_quota").isNotNull() & (F.col("total_sales") >= F.col("sales_quota")),
                     F.lit(False))
    bonus = F.when(met, F.col("bonus")).otherwise(F.lit(0)).cast("decimal(19,4)")
    return out.select(
        "seller_id", "order_year", "total_sales", "commission_pct", commission.alias("commission"),
        met.alias("quota_met"), bonus.alias("bonus_due"),
        (commission + bonus).cast(LINE_VALUE_TYPE).alias("commission_due"))


def store_buyer_activity(spark: SparkSession, tables: TablesLike) -> DataFrame:
    """Per store: its buyers, how many of them ordered, and their orders and sales.

    Orders are summed per buyer first (a hot buyer is one row after that),
    then per store.  Every store is listed; a store without buyers or orders
    shows zeros and NULL first/last order dates.
    """
    t = open_tables(spark, tables)
    per_buyer = t["order_header"].groupBy("buyer_id").agg(
        _orders().alias("orders"), _amount_sum().alias("sales"),
        F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"))
    buyers = t["buyer"].where(F.col("store_id").isNotNull()).select("buyer_id", "store_id")
    per_store = (buyers.join(per_buyer, "buyer_id", "left").groupBy("store_id").agg(
        F.count(F.lit(1)).alias("buyers"), F.count("orders").alias("ordering_buyers"),
        F.sum("orders").alias("orders"), F.sum("sales").cast(AMOUNT_SUM_TYPE).alias("total_sales"),
        F.min("first_order").alias("first_order"), F.max("last_order").alias("last_order")))
    stores = t["store"].select("store_id", F.col("name").alias("store_name"))
    out = stores.join(per_store, "store_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "store_id", "store_name", F.coalesce("buyers", zero).alias("buyers"),
        F.coalesce("ordering_buyers", zero).alias("ordering_buyers"),
        F.coalesce("orders", zero).alias("orders"),
        F.coalesce("total_sales", F.lit(0).cast(AMOUNT_SUM_TYPE)).alias("total_sales"),
        "first_order", "last_order")


NO_OFFER = 1  # special_offer_id of lines sold without an offer


def special_offer_uplift(spark: SparkSession, tables: TablesLike) -> DataFrame:
    """Per special offer and order month: offer lines against the same products without an offer.

    Each ``line_id`` counts once and only with its order header; the month
    is that of ``order_date``.  For each offer (other than "no offer") and
    month: its lines, units and exact revenue, and - over the same products
    in the same month - the lines and units sold without an offer.
    ``uplift`` = (offer units per line) / (baseline units per line) - 1,
    NULL when the products had no baseline lines or sold no baseline units.  Lines are summed per
    (month, product, offer) once; windows over those few rows give each offer its baseline.
    """
    t = open_tables(spark, tables)
    lines = header_lines(t, ["order_date"], ["product_id", "special_offer_id", "qty", "unit_price",
                                             "unit_price_discount"])
    per = (lines.withColumn("month_start", month_start("order_date"))
           .groupBy("month_start", "product_id", "special_offer_id")
           .agg(F.count(F.lit(1)).alias("lines"), F.sum("qty").alias("units"),
                _value_sum_of(line_value()).alias("revenue")))
    same = Window.partitionBy("month_start", "product_id")
    plain = F.col("special_offer_id") == F.lit(NO_OFFER)
    offers = per.withColumns({f"base_{c}": F.max(F.when(plain, F.col(c))).over(same) for c in ("lines", "units")}).where(~plain)
    out = offers.groupBy("special_offer_id", "month_start").agg(
        F.sum("lines").alias("offer_lines"), F.sum("units").alias("offer_units"),
        F.sum("revenue").cast(LINE_VALUE_TYPE).alias("offer_revenue"),
        F.coalesce(F.sum("base_lines"), F.lit(0)).cast("long").alias("base_lines"),
        F.coalesce(F.sum("base_units"), F.lit(0)).cast("long").alias("base_units"))
    uplift = F.when((F.col("base_lines") == 0) | (F.col("base_units") == 0), F.lit(None)).otherwise(
        (F.col("offer_units").cast("double") / F.col("offer_lines").cast("double"))
        / (F.col("base_units").cast("double") / F.col("base_lines").cast("double")) - F.lit(1.0))
    return out.select("special_offer_id", "month_start", "offer_lines", "offer_units",
                      "offer_revenue", "base_lines", "base_units", uplift.alias("uplift"))


def _value_sum_of(value):
    """Sum of exact line values, 0 when all are NULL."""
    return F.coalesce(F.sum(value), F.lit(0).cast(LINE_VALUE_TYPE)).cast(LINE_VALUE_TYPE)


def product_margin_by_year(spark: SparkSession, tables: TablesLike) -> DataFrame:
    """Per catalogued product and calendar year: revenue against standard cost.

    Each ``line_id`` counts once and only with its order header; lines
    without a price are skipped.  ``revenue`` is the exact sum of line
    values, ``cost`` = units x the product's ``standard_cost``, ``margin``
    = revenue - cost, and ``margin_share`` = margin / revenue as a double
    (NULL when revenue is 0).  Lines are summed per (product, year) before
    the catalogue is joined.
    """
    t = open_tables(spark, tables)
    lines = header_lines(t, ["order_date"], ["product_id", "qty", "unit_price", "unit_price_discount"])
    per = (lines.where(F.col("unit_price").isNotNull())
           .groupBy("product_id", order_year().alias("order_year"))
           .agg(F.sum("qty").alias("units"), _value_sum_of(line_value()).alias("revenue")))
    product = t["product"].select("product_id", "standard_cost")
    out = per.join(product, "product_id")
    cost = (F.col("units").cast("decimal(20,0)") * F.col("standard_cost")).cast(LINE_VALUE_TYPE)
    margin = (F.col("revenue") - cost.cast("decimal(37,8)")).cast(LINE_VALUE_TYPE)
    share = F.when(F.col("revenue") == 0, F.lit(None)).otherwise(
        margin.cast("double") / F.col("revenue").cast("double"))
    return out.select("product_id", "order_year", "units", "revenue", cost.alias("cost"),
                      margin.alias("margin"), share.alias("margin_share"))
