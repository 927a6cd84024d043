"""Reports on how orders follow each other and how they were recorded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions.money import AMOUNT_SUM_TYPE, line_value, truncating_div
from tally.functions.time import month_start
from tally.operators.sliced import previous_in_group
from tally.plans.common import header_lines, job_output
from tally.sources.tables import TablesLike, open_tables

REJECTED, CANCELLED = 4, 6


def buyer_reorder_intervals(spark: SparkSession, tables: TablesLike) -> DataFrame:
    """Days between each order and the same buyer's previous one, with the buyer's median and longest gap.

    Orders follow each other by time, then id; gaps are counted in calendar
    dates.  A buyer's first order gives no row.  The gaps are found month by
    month, so a buyer with a large share of all orders is spread over many tasks.
    """
    orders = open_tables(spark, tables)["order_header"].select("buyer_id", "order_id", "order_date")
    following = previous_in_group(orders, ["buyer_id"], month_start("order_date"), ["order_date", "order_id"],
                                  {"previous_order_id": "order_id", "previous_date": "order_date"}).where("previous_order_id IS NOT NULL")
    gaps = following.select("buyer_id", "order_id", "previous_order_id", F.datediff("order_date", "previous_date").alias("gap_days"))
    # The median keeps a count per distinct gap, and there are only so many days.
    buyers = gaps.groupBy("buyer_id").agg(F.median("gap_days").alias("median_gap_days"), F.max("gap_days").alias("longest_gap_days"))
    return gaps.join(buyers, "buyer_id")


def month_close_restatements(spark: SparkSession, tables: TablesLike, close_days: int = 10) -> DataFrame:
    """Orders and sales per territory and month as known when the month was closed, and as known now.

    A month closes at midnight ``close_days`` days after its end.  An order is
    known from its ``modified_at`` on; one recorded at the closing instant came
    too late.  All in one aggregation over the order headers.
    """
    month = month_start("order_date")
    closes = F.date_add(F.add_months(month, 1), close_days).cast("timestamp_ntz")
    known = F.col("modified_at") < closes
    amount = F.col("subtotal")
    none = F.lit(0).cast("decimal(19,4)")
    return (open_tables(spark, tables)["order_header"].groupBy("territory_id", month.alias("month_start"))
            .agg(F.count_if(known).alias("orders_at_close"), F.sum(F.when(known, amount).otherwise(none)).cast(AMOUNT_SUM_TYPE).alias("sales_at_close"),
                 F.count("*").alias("orders_now"), F.sum(amount).cast(AMOUNT_SUM_TYPE).alias("sales_now"))
            .withColumn("restated_sales", (F.col("sales_now") - F.col("sales_at_close")).cast("decimal(30,4)")))


def repeated_orders(spark: SparkSession, tables: TablesLike, max_days: int = 7) -> DataFrame:
    """Orders that look entered twice: the buyer ordered exactly the same up to ``max_days`` times 24 hours before.

    What counts is which products an order has and how many of each; prices and
    the split over lines don't.  Rejected and cancelled orders are left out.
    ``repeat_of`` is the last such earlier order.
    """
    t = open_tables(spark, tables)
    amounts = t.lines().select("line_id", "order_id", "product_id", "qty").groupBy("order_id", "product_id").agg(F.sum("qty").alias("qty"))
    written = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("product_id", "qty"))), lambda x: F.concat_ws(":", x["product_id"], x["qty"])), ",")
    contents = amounts.groupBy("order_id").agg(F.sha2(written, 256).alias("content"))
    orders = (t["order_header"].where(~F.col("status").isin(REJECTED, CANCELLED)).select("order_id", "buyer_id", "order_date", "subtotal")
              .join(contents, "order_id"))
    again = previous_in_group(orders, ["buyer_id", "content"], month_start("order_date"), ["order_date", "order_id"],
                              {"repeat_of": "order_id", "before": "order_date"})
    soon = F.timestamp_diff("MICROSECOND", F.col("before"), F.col("order_date")) <= max_days * 86_400_000_000
    return again.where(soon).select("order_id", "repeat_of", "buyer_id", "order_date", "subtotal")


def _share(amount: str) -> Column:
    """A line's part of ``amount``: what is due up to this line less what is due up to the one before, both cut to 0.0001."""
    units = (F.col(amount) * 10_000).cast("decimal(16,0)")
    due = lambda weight: truncating_div((units * F.col(weight)).cast("decimal(38,0)"), F.col("total"))
    return ((due("upto") - due("before")).cast("decimal(18,0)") / 10_000).cast("decimal(19,4)").alias(amount.split("_")[0] + "_share")


def allocate_order_charges(spark: SparkSession, tables: TablesLike, output: str | None = None) -> DataFrame:
    """Charge every order's tax and freight to its lines in proportion to their value.

    A line without price or with a negative value weighs nothing, unless all of
    the order's lines do; then they weigh the same.  Lines are taken in order of
    ``line_id`` and each gets the difference of two running shares, so an order's
    shares add up to its charge exactly and none is off by 0.0001 or more.
    Written to ``<output>/charged_lines`` and returned; orders without lines go to
    ``<output>/uncharged_orders`` with their tax and freight.
    """
    t = open_tables(spark, tables)
    target = job_output(spark, t, "allocate_order_charges", output)
    headers = t["order_header"].select("order_id", "tax_amount", "freight")
    lines = t.lines().select("line_id", "order_id", "qty", "unit_price", "unit_price_discount")
    value = F.greatest(F.coalesce(line_value(), F.lit(0)), F.lit(0))
    weighed = lines.select("line_id", "order_id", (value * 100_000_000).cast("decimal(24,0)").alias("value"))
    order = Window.partitionBy("order_id")
    upto = order.orderBy("line_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    weight = F.when(F.sum("value").over(order) > 0, F.col("value")).otherwise(F.lit(1)).cast("decimal(24,0)")
    weighed = weighed.withColumn("weight", weight)
    weighed = weighed.withColumns({"total": F.sum("weight").over(order).cast("decimal(24,0)"), "upto": F.sum("weight").over(upto).cast("decimal(24,0)")})
    weighed = weighed.withColumn("before", (F.col("upto") - F.col("weight")).cast("decimal(24,0)"))
    shares = weighed.join(headers, "order_id").select("line_id", "order_id", _share("tax_amount"), _share("freight"))
    shares.write.mode("overwrite").parquet(f"{target}/charged_lines")
    headers.join(t["order_line"].select("order_id"), "order_id", "left_anti").write.mode("overwrite").parquet(f"{target}/uncharged_orders")
    return spark.read.schema(shares.schema).parquet(f"{target}/charged_lines")


def product_reorder_levels(spark: SparkSession, tables: TablesLike, lead_days: int = 14, service_pct: int = 95) -> DataFrame:
    """The stock of each product that would have lasted ``lead_days`` days in ``service_pct`` of 100 cases.

    A case is any run of ``lead_days`` dates from the product's first order to the
    last order of all; dates without an order of the product count as 0.  Returns
    the number of cases, that stock and the highest demand of a case.  Lines are
    summed up by product and date first, so a busy product has a row a date.
    """
    t = open_tables(spark, tables)
    daily = (header_lines(t, ["order_date"], ["product_id", "qty"]).groupBy("product_id", F.to_date("order_date").alias("day"))
             .agg(F.sum("qty").alias("units")))
    last = t["order_header"].select(F.max(F.to_date("order_date"))).scalar()
    products = daily.groupBy("product_id").agg(F.min("day").alias("first"), F.map_from_entries(F.collect_list(F.struct("day", "units"))).alias("by_day"))
    days = products.select("product_id", "by_day", F.explode(F.sequence("first", last)).alias("day"))
    days = days.select("product_id", "day", F.coalesce(F.expr("by_day[day]"), F.lit(0)).alias("units"))
    product = Window.partitionBy("product_id")
    run = product.orderBy("day").rowsBetween(0, lead_days - 1)
    cases = (days.withColumns({"demand": F.sum("units").over(run), "length": F.count("*").over(run)}).where(F.col("length") == lead_days)
             .withColumns({"place": F.row_number().over(product.orderBy("demand")), "periods": F.count("*").over(product)}))
    enough = F.col("place") * 100 >= F.col("periods") * service_pct
    return cases.groupBy("product_id").agg(F.count("*").alias("periods"), F.min(F.when(enough, F.col("demand"))).alias("reorder_level"),
                                           F.max("demand").alias("highest_demand"))
