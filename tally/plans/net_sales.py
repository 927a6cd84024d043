"""Monthly net sales, kept current while orders, lines and returns arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.money import line_value
from tally.functions.time import month_start
from tally.operators.membership import keep_possible
from tally.plans.common import job_output
from tally.plans.loads import BATCH_UNITS
from tally.plans.returns import units_returned
from tally.session import ensure_checkpoint_dir
from tally.sources.storage import committed_children, remove_folder
from tally.sources.tables import TableSet, TablesLike, open_tables

KEYS = ("territory_id", "month_start", "category_id")
SCHEMA = ("territory_id bigint, month_start date, category_id bigint, gross_sales decimal(38,8), "
          "refunds decimal(38,8), net_sales decimal(38,8)")
_STAMP = "%Y%m%dT%H%M%S%f"


def _moment(value: dt.datetime):
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def _batches(t: TableSet, since: dt.datetime | None, unit: str) -> list[dt.datetime]:
    """For each period with arrivals after ``since``, the time of its last one."""
    arrivals = None
    for name in ("order_header", "order_line", "line_return"):
        times = t[name].select("modified_at")
        times = times if since is None else times.where(F.col("modified_at") > _moment(since))
        arrivals = times if arrivals is None else arrivals.union(times)
    period = F.date_trunc(unit, F.col("modified_at").cast("timestamp"))
    return sorted(r["last"] for r in arrivals.groupBy(period).agg(F.max("modified_at").alias("last")).collect())


def _changes(t: TableSet, since: dt.datetime | None, upto: dt.datetime) -> DataFrame:
    """What the rows that arrived after ``since`` and until ``upto`` add to each key.

    A line can change because it arrived itself, or because its order or one of
    its returns did.  Those lines are picked by filters of fixed size while the
    earlier ones are read, so that what is moved grows with the batch, not with
    the history.  Each is valued as known before and after the batch; a line
    picked by mistake adds nothing.
    """
    arrived = F.col("modified_at") <= _moment(upto)
    new = F.lit(True) if since is None else F.col("modified_at") > _moment(since)
    headers = t["order_header"].where(arrived).select("order_id", "territory_id", month_start("order_date").alias("month_start"), new.alias("__new_order"))
    lines = t["order_line"].where(arrived).select("line_id", "order_id", "product_id", "qty", "unit_price", "unit_price_discount", "modified_at")
    returns = t["line_return"].where(arrived & (F.col("qty") > 0)).select("line_id", "qty", new.alias("__new_return"))
    if since is not None:
        earlier = lines.where(~new)
        lines = (lines.where(new).union(keep_possible(earlier, headers.where("__new_order"), "order_id"))
                 .union(keep_possible(earlier, returns.where("__new_return"), "line_id")))
    lines = lines.withColumn("__new_line", new).drop("modified_at")
    if since is not None or not t.lines_unique:
        lines = lines.dropDuplicates(["line_id"])
    if since is not None:
        lines = lines.checkpoint()
        headers, returns = keep_possible(headers, lines, "order_id"), keep_possible(returns, lines, "line_id")
    returned = returns.groupBy("line_id").agg(F.sum("qty").alias("__after"), F.sum(F.when(~F.col("__new_return"), F.col("qty"))).alias("__before"))
    categories = (t["product"].select("product_id", "subcategory_id")
                  .join(t["product_subcategory"].select("subcategory_id", "category_id"), "subcategory_id", "left").select("product_id", "category_id"))
    counted = F.col("__new_line") | F.col("__new_order")
    worth = lambda units: line_value(units).cast("decimal(30,8)")
    refund = lambda total: worth(units_returned(F.col("qty"), F.col(total)))
    nothing = F.lit(0).cast("decimal(30,8)")
    return (lines.where("unit_price IS NOT NULL").join(returned, "line_id", "left").join(headers, "order_id").join(categories, "product_id", "left")
            .groupBy(*KEYS)
            .agg(F.sum(F.when(counted, worth("qty")).otherwise(nothing)).cast("decimal(38,8)").alias("gross_sales"),
                 F.sum(refund("__after") - F.when(counted, nothing).otherwise(refund("__before"))).cast("decimal(38,8)").alias("refunds")))


def refresh_net_sales(spark: SparkSession, tables: TablesLike, output: str | None = None, batch_unit: str = "year",
                      stop_after: int | None = None) -> DataFrame:
    """Net sales per territory, month of order and product category, brought up to date.

    Takes the order headers, order lines and returns that arrived (by
    ``modified_at``) since the last run; with much to catch up, one
    ``batch_unit`` at a time.  They may refer to each other in any order of
    arrival: a line counts from when both it and its order are there, and its
    returns from then on.  Refunds fall in the month of the order.  Lines
    without a price don't count.  Products are taken with the category they have
    at that time.

    Each batch writes the whole result, which has a few rows per territory and
    month, to a folder named for the last arrival it covers.  The write's commit
    marker is also the record of progress, so a run that was stopped anywhere
    goes on from the last complete batch, and a run without new input writes
    nothing.  Rows must arrive in order of ``modified_at``.  ``stop_after`` ends
    the run after that many batches.
    """
    if batch_unit not in BATCH_UNITS:
        raise ValueError(f"batch_unit must be one of {BATCH_UNITS}")
    t = open_tables(spark, tables)
    target = f"{job_output(spark, t, 'refresh_net_sales', output)}/net_sales"
    ensure_checkpoint_dir(spark)
    done = committed_children(spark, target, "through=")
    since = dt.datetime.strptime(done[-1].removeprefix("through="), _STAMP) if done else None
    current = f"{target}/{done[-1]}" if done else None
    replaced = None
    for upto in _batches(t, since, batch_unit)[:stop_after]:
        parts = _changes(t, since, upto)
        if current:
            parts = parts.union(spark.read.schema(SCHEMA).parquet(current).select(parts.columns))
        net = F.col("gross_sales").cast("decimal(37,8)") - F.col("refunds").cast("decimal(37,8)")
        result = (parts.groupBy(*KEYS).agg(*[F.sum(c).cast("decimal(38,8)").alias(c) for c in ("gross_sales", "refunds")])
                  .withColumn("net_sales", net.cast("decimal(38,8)")))
        since, current = upto, f"{target}/through={upto.strftime(_STAMP)}"
        result.coalesce(1).write.mode("overwrite").parquet(current)
        if replaced:  # written by this run and complete in the new folder
            remove_folder(spark, replaced)
        replaced = current
    return spark.read.schema(SCHEMA).parquet(current) if current else spark.createDataFrame([], SCHEMA)
