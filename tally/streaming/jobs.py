"""Streaming jobs over the order-line, order-header and enrolment feeds.

Each ``start_*`` function starts a query and returns its
``StreamingQuery``; ``trigger`` defaults to processing everything available
and stopping (``availableNow``), which is also how a scheduled incremental
run works.  A batch takes ``max_files`` files at most, so a backlog is worked
off in several batches.  Each ``*_result`` function reads the job's current output.

State grows with the number of distinct keys kept for de-duplication
(``line_id``, ``order_id``); the RocksDB state store keeps it off the JVM
heap and is selected for these queries unless the session chose a provider
other than Spark's default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tally.functions.time import order_year, whole_days_between
from tally.sources.schemas import ENROLMENT_SCHEMA, ORDER_LINE_SCHEMA
from tally.streaming.sinks import AppendLog, IncrementLog, SnapshotTable, UpsertLog

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
FILES_PER_BATCH = 1_000


def _use_rocksdb(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def read_feed(spark: SparkSession, source: str, schema, max_files: int = FILES_PER_BATCH,
              fmt: str = "parquet") -> DataFrame:
    """A file-stream reader with a declared schema (no inference)."""
    return spark.readStream.format(fmt).schema(schema).option("maxFilesPerTrigger", max_files).load(source)


def _trigger(writer, trigger: str | None):
    if trigger is None or trigger == "availableNow":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


# ---------------------------------------------------------------- order lines

def start_order_lines_dedupe(spark: SparkSession, source: str, target: str, checkpoint: str,
                             trigger: str | None = None, max_files: int = FILES_PER_BATCH) -> StreamingQuery:
    """Append each ``line_id`` to ``target`` once; later copies are dropped however late.

    Without a watermark the de-duplication state keeps every ``line_id``
    seen, which is what "however late" requires.  The Parquet file sink
    commits each batch in its metadata log, so output is exactly-once across
    restarts.
    """
    _use_rocksdb(spark)
    lines = read_feed(spark, source, ORDER_LINE_SCHEMA, max_files).dropDuplicates(["line_id"])
    writer = (lines.writeStream.format("parquet").outputMode("append")
              .option("path", target).option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


def order_lines_dedupe_result(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(ORDER_LINE_SCHEMA).parquet(target)


def _with_headers(batch: DataFrame, headers: DataFrame) -> DataFrame:
    """Join one (persisted) micro-batch of lines to their order headers.

    One small aggregate gives the batch's ``order_id`` range.
    The range is applied to the header scan, where Parquet statistics can
    skip row groups of orders outside it (a batch of recent lines mostly
    touches recent orders; late lines only widen the range).
    """
    rows, lo, hi = batch.agg(F.count(F.lit(1)), F.min("order_id"), F.max("order_id")).first()
    if rows == 0:
        return batch.join(headers, "order_id")
    near = headers.where(F.col("order_id").between(lo, hi))
    return batch.join(near, "order_id")


def _per_batch(fn):
    """Run ``fn(batch, batch_id)`` on a persisted batch, releasing it afterwards."""
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            fn(batch, batch_id)
        finally:
            batch.unpersist()
    return run


def start_late_line_alerts(spark: SparkSession, source: str, headers: DataFrame, target: str,
                           checkpoint: str, max_days: int = 30, trigger: str | None = None, max_files: int = FILES_PER_BATCH) -> StreamingQuery:
    """Append an alert the first time a line arrives more than ``max_days`` after its order.

    Lines are de-duplicated on ``line_id`` in the stream (state keeps every
    id seen), so each line is judged once, on its first copy.  Each
    micro-batch of new lines is then joined to ``headers`` as an ordinary
    batch job (see :func:`_with_headers`) and its alerts are written to the
    batch's own folder, replaced if the batch is replayed.
    """
    _use_rocksdb(spark)
    lines = read_feed(spark, source, ORDER_LINE_SCHEMA, max_files).select("line_id", "order_id", "modified_at")
    first = lines.dropDuplicates(["line_id"])
    h = headers.select("order_id", "order_date")
    sink = AppendLog(target)

    def alert(batch: DataFrame, batch_id: int) -> None:
        joined = _with_headers(batch, h)
        late = joined.where(
            F.col("modified_at") > F.col("order_date") + F.make_interval(days=F.lit(max_days)))
        sink.write(late.select("line_id", "order_id", "order_date",
                               F.col("modified_at").alias("arrived_at"),
                               whole_days_between("order_date", "modified_at").alias("delay_days")),
                   batch_id)

    writer = (first.writeStream.outputMode("append").foreachBatch(_per_batch(alert))
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


def late_line_alerts_result(spark: SparkSession, target: str) -> DataFrame:
    return AppendLog(target).current(spark).select("line_id", "order_id", "order_date",
                                                   "arrived_at", "delay_days")


def start_product_daily_units(spark: SparkSession, source: str, headers: DataFrame, target: str,
                              checkpoint: str, trigger: str | None = None, max_files: int = FILES_PER_BATCH) -> StreamingQuery:
    """Keep units and line counts per (product, order day) current; late lines included.

    New lines (each ``line_id`` once, however late its copy) are joined to
    their orders per micro-batch and summed per (product, order day); the
    batch writes those sums as increments, and the current table adds up
    the increments.  No watermark: a line arriving any time after its order
    still counts for its day.
    """
    _use_rocksdb(spark)
    lines = read_feed(spark, source, ORDER_LINE_SCHEMA, max_files).select("line_id", "order_id", "product_id", "qty")
    first = lines.dropDuplicates(["line_id"])
    h = headers.select("order_id", F.to_date("order_date").alias("order_day"))
    sink = IncrementLog(target, ["product_id", "order_day"])

    def add(batch: DataFrame, batch_id: int) -> None:
        per_day = (_with_headers(batch, h)
                   .groupBy("product_id", "order_day")
                   .agg(F.sum("qty").alias("units"), F.count(F.lit(1)).alias("lines")))
        sink.write(per_day, batch_id)

    writer = (first.writeStream.outputMode("append").foreachBatch(_per_batch(add))
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


def product_daily_units_result(spark: SparkSession, target: str) -> DataFrame:
    return IncrementLog(target, ["product_id", "order_day"]).current(spark).select(
        "product_id", "order_day", "units", "lines")


def start_top_products(spark: SparkSession, source: str, products: DataFrame, target: str,
                       checkpoint: str, k: int = 10, trigger: str | None = None, max_files: int = FILES_PER_BATCH) -> StreamingQuery:
    """After each batch, write the top ``k`` products by units over all lines so far.

    The running totals per product are the query's state (complete mode:
    one row per product, so the snapshot is as large as the number of
    products sold); the cut to ``k`` happens before the name lookup, so an
    id missing from ``products`` leaves fewer than ``k`` rows.
    """
    _use_rocksdb(spark)
    lines = read_feed(spark, source, ORDER_LINE_SCHEMA, max_files).select("line_id", "product_id", "qty")
    totals = (lines.dropDuplicates(["line_id"]).groupBy("product_id")
              .agg(F.sum("qty").alias("total_qty")))
    names = products.select("product_id", F.col("name").alias("product_name"))
    snapshot = SnapshotTable(target)

    def publish(batch: DataFrame, batch_id: int) -> None:
        top = batch.orderBy(F.col("total_qty").desc(), "product_id").limit(k)
        snapshot.write(top.join(names, "product_id").select("product_id", "product_name", "total_qty"),
                       batch_id)

    writer = (totals.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


def top_products_result(spark: SparkSession, target: str) -> DataFrame:
    return SnapshotTable(target).current(spark).orderBy(F.col("total_qty").desc(), "product_id")


# ---------------------------------------------------------------- order headers

def start_seller_totals(spark: SparkSession, source: str, schema, target: str, checkpoint: str,
                        trigger: str | None = None, max_files: int = FILES_PER_BATCH) -> StreamingQuery:
    """Running order count, sales and latest order per seller, updated each batch."""
    _use_rocksdb(spark)
    h = read_feed(spark, source, schema, max_files).select("order_id", "order_date", "seller_id", "subtotal")
    per = (h.where(F.col("seller_id").isNotNull()).dropDuplicates(["order_id"])
           .groupBy("seller_id").agg(F.count(F.lit(1)).alias("order_count"),
                                     F.sum("subtotal").cast("decimal(29,4)").alias("total_sales"),
                                     F.max("order_date").alias("last_order")))
    log = UpsertLog(target, ["seller_id"])
    writer = (per.writeStream.outputMode("update").foreachBatch(log.write)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


def seller_totals_result(spark: SparkSession, target: str) -> DataFrame:
    return UpsertLog(target, ["seller_id"]).current(spark).select(
        "seller_id", "order_count", "total_sales", "last_order")


def start_territory_year_sales(spark: SparkSession, source: str, schema, territory: DataFrame,
                               target: str, checkpoint: str,
                               trigger: str | None = None, max_files: int = FILES_PER_BATCH) -> StreamingQuery:
    """Order counts and sales per territory name and year, late orders included.

    Totals are kept for every group; the thresholds are applied when the
    result is read, because a group below them can still cross them later.
    """
    _use_rocksdb(spark)
    h = read_feed(spark, source, schema, max_files).select("order_id", "order_date", "territory_id", "subtotal")
    terr = territory.select("territory_id", F.col("name").alias("territory_name"))
    per = (h.dropDuplicates(["order_id"]).join(terr, "territory_id")
           .groupBy("territory_name", order_year().alias("order_year"))
           .agg(F.count(F.lit(1)).alias("order_count"),
                F.sum("subtotal").cast("decimal(29,4)").alias("total_sales")))
    log = UpsertLog(target, ["territory_name", "order_year"])
    writer = (per.writeStream.outputMode("update").foreachBatch(log.write)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


def territory_year_sales_result(spark: SparkSession, target: str, min_orders: int = 5,
                                min_sales: float = 1_000_000) -> DataFrame:
    cur = UpsertLog(target, ["territory_name", "order_year"]).current(spark)
    return (cur.where((F.col("order_count") > F.lit(min_orders)) & (F.col("total_sales") > F.lit(min_sales)))
            .select("territory_name", "order_year", "order_count", "total_sales")
            .orderBy(F.col("total_sales").desc(), "territory_name", "order_year"))


# ---------------------------------------------------------------- enrolments

def start_students_passing_all(spark: SparkSession, source: str, teaching: DataFrame, target: str,
                               checkpoint: str, teacher_id: str = "P0000001", pass_mark: int = 6,
                               trigger: str | None = None, max_files: int = FILES_PER_BATCH) -> StreamingQuery:
    """Keep, per student, how many of the teacher's courses they have passed.

    Passing rows of the teacher's courses are de-duplicated on (student,
    course) - passes are never withdrawn - and counted per student.  A
    student qualifies once the count reaches the number of the teacher's
    distinct courses (see :func:`students_passing_all_result`).
    """
    _use_rocksdb(spark)
    e = read_feed(spark, source, ENROLMENT_SCHEMA, max_files)
    courses = (teaching.where(F.col("teacher_id") == F.lit(teacher_id))
               .where(F.col("course_id").isNotNull()).select("course_id").distinct())
    passed = (e.where((F.col("grade") >= F.lit(pass_mark)) & F.col("student_id").isNotNull())
              .select("student_id", "course_id").join(courses, "course_id", "left_semi")
              .dropDuplicates(["student_id", "course_id"])
              .groupBy("student_id").agg(F.count(F.lit(1)).alias("passed_courses")))
    log = UpsertLog(target, ["student_id"])
    writer = (passed.writeStream.outputMode("update").foreachBatch(log.write)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


def students_passing_all_result(spark: SparkSession, target: str, teaching: DataFrame,
                                teacher_id: str = "P0000001") -> DataFrame:
    """Students whose passed-course count equals the teacher's distinct course count.

    The required count includes a NULL course, which can never be passed,
    so such a teacher yields no students; so does a teacher without courses.
    """
    need = (teaching.where(F.col("teacher_id") == F.lit(teacher_id)).select("course_id").distinct()
            .agg(F.count(F.lit(1)).alias("n")).select("n").scalar())
    cur = UpsertLog(target, ["student_id"]).current(spark)
    return cur.where((F.col("passed_courses") == need) & (need > 0)).select("student_id")
