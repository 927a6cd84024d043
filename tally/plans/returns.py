"""Returned order lines: settling them, and what share of the units comes back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.money import line_value
from tally.operators.membership import keep_possible
from tally.operators.sliced import total_before
from tally.plans.common import job_output
from tally.session import ensure_checkpoint_dir
from tally.sources.tables import TableSet, TablesLike, open_tables

# Order lines that one task holds while it drops copies and looks up returns.
LINES = 500_000


def settle_line_returns(spark: SparkSession, tables: TablesLike, output: str | None = None) -> DataFrame:
    """Credit each return of an order line, as far as the line has units left.

    A return can't be settled when its line is unknown (``no_line``), its qty is
    0 or less (``bad_qty``) or the line has no price (``no_price``).  It is written
    unchanged to ``<output>/quarantined_returns``, with the first of these as its
    ``quarantine_reason``.  All others are taken in order of
    ``returned_at``, then ``return_id``, and credited until the line's qty is
    used up.  They are written to ``<output>/settled_returns``, also those that
    found nothing left, and returned.
    """
    t = open_tables(spark, tables)
    target = job_output(spark, t, "settle_line_returns", output)
    ensure_checkpoint_dir(spark)
    returns = t["line_return"]
    lines = keep_possible(t["order_line"].select("line_id", "qty", "unit_price", "unit_price_discount"), returns, "line_id")
    lines = lines.dropDuplicates(["line_id"]).select(
        F.col("line_id").alias("__line"), F.greatest("qty", F.lit(0)).alias("__units"), "unit_price", "unit_price_discount")
    reason = (F.when(F.col("__line").isNull(), "no_line").when(F.col("qty") <= 0, "bad_qty")
              .when(F.col("unit_price").isNull(), "no_price"))
    tagged = returns.join(lines, returns["line_id"] == lines["__line"], "left").withColumn("quarantine_reason", reason).checkpoint()
    (tagged.where("quarantine_reason IS NOT NULL").select(*returns.columns, "quarantine_reason")
     .write.mode("overwrite").parquet(f"{target}/quarantined_returns"))
    usable = tagged.where("quarantine_reason IS NULL").select("return_id", "line_id", "qty", "returned_at", "__units", "unit_price", "unit_price_discount")
    queued = total_before(usable, ["line_id"], F.trunc("returned_at", "month"), ["returned_at", "return_id"], "qty", "__before")
    credited = F.greatest(F.least(F.col("qty"), F.col("__units") - F.col("__before")), F.lit(0)).cast("int")
    settled = (queued.withColumn("credited_qty", credited)
               .select("return_id", "line_id", F.col("qty").alias("returned_qty"), "credited_qty", line_value("credited_qty").alias("refund")))
    settled.write.mode("overwrite").parquet(f"{target}/settled_returns")
    return spark.read.schema(settled.schema).parquet(f"{target}/settled_returns")


def units_returned(qty: Column, returned: Column) -> Column:
    """Units of a line that came back: never more than its qty, never below 0."""
    return F.greatest(F.least(F.coalesce(returned, F.lit(0)), qty), F.lit(0))


def _tasks(t: TableSet) -> int:
    """Into how many tasks to spread the order lines, so that each gets about ``LINES``, however many there are."""
    return max(t.spark.sparkContext.defaultParallelism, t["order_line"].count() // LINES + 1)


def _lines_with_returns(t: TableSet, column: str, tasks: int) -> DataFrame:
    """``column``, sold and returned units of each order line.

    The lines are spread by ``line_id`` to drop repeated deliveries, so the
    returns join them there without moving them again.  Nearly all lines differ,
    so they are not looked through for copies before they are spread.
    """
    lines = t["order_line"].select("line_id", column, "qty").repartition(tasks, "line_id")
    if not t.lines_unique:
        lines = lines.dropDuplicates(["line_id"])
    returned = t["line_return"].where("qty > 0").repartition(tasks, "line_id").groupBy("line_id").agg(F.sum("qty").alias("__returned"))
    return (lines.join(returned, "line_id", "left")
            .select(column, F.col("qty").cast("long").alias("sold"), units_returned(F.col("qty"), F.col("__returned")).alias("returned")))


def _rates(units: DataFrame, key: str, sold: str) -> DataFrame:
    """Sum up ``units`` (sold, returned) by ``key``."""
    return (units.groupBy(key).agg(F.sum("sold").alias(sold), F.sum("returned").alias("units_returned"))
            .withColumn("return_rate", F.col("units_returned") / F.nullif(F.col(sold), F.lit(0)).cast("double")))


def product_return_rates(spark: SparkSession, tables: TablesLike) -> DataFrame:
    """Per product on any line: units sold, units sent back and their share.

    A line counts once, however often it was delivered or returned.  The share
    is NULL when no units were sold.
    """
    t = open_tables(spark, tables)
    return _rates(_lines_with_returns(t, "product_id", _tasks(t)), "product_id", "units_sold")


def buyer_return_rates(spark: SparkSession, tables: TablesLike) -> DataFrame:
    """Per buyer: units bought, units sent back and their share.

    Lines are summed up by order before they meet the order headers; lines
    whose order is unknown drop out there.
    """
    t = open_tables(spark, tables)
    tasks = _tasks(t)
    orders = (_lines_with_returns(t, "order_id", tasks).repartition(tasks, "order_id")
              .groupBy("order_id").agg(F.sum("sold").alias("sold"), F.sum("returned").alias("returned")))
    headers = t["order_header"].select("order_id", "buyer_id").repartition(tasks, "order_id")
    return _rates(orders.join(headers, "order_id"), "buyer_id", "units_bought")
