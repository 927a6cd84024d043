"""Load jobs: clean feeds into written tables that later reports can trust.

Each job writes under an output folder given by the caller or, by default,
a folder for this job and input under the cluster's shared checkpoint
location (see :func:`tally.session.job_folder`).  Writes use overwrite
mode, so a rerun - including one after a stop part-way - replaces the
earlier output and leaves the same tables.
"""

from __future__ import annotations

import datetime as dt
import math
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.money import line_value
from tally.functions.time import in_period, order_year
from tally.plans.common import categorised_products, job_output
from tally.sources.schemas import ENROLMENT_SCHEMA, ORDER_LINE_SCHEMA, check_schema, read_declared
from tally.sources.storage import committed_children
from tally.sources.tables import SALES_TABLES, SCHOOL_TABLES, TableSet, TablesLike, open_tables


def _declared(spark: SparkSession, t: TableSet, name: str, schema) -> DataFrame:
    """Read a feed strictly with its declared schema (fails on any mismatch)."""
    if t.location is not None and name not in t._frames:
        return read_declared(spark, t.path(name), schema, t.fmt)
    df = t[name]
    check_schema(df.schema, schema)
    return df.select(*[f.name for f in schema.fields])


def load_order_lines(spark: SparkSession, tables: TablesLike, output: str | None = None) -> DataFrame:
    """Write the order-line feed as a clean table with one row per ``line_id``.

    The feed is read with its declared schema; a file whose columns or types
    differ fails the job instead of being coerced.  Only repeats are
    removed; lines with NULLs, zero quantities or unknown orders stay.
    Returns the written table.
    """
    t = open_tables(spark, tables)
    target = job_output(spark, t, "load_order_lines", output)
    lines = _declared(spark, t, "order_line", ORDER_LINE_SCHEMA).distinct()  # copies are exact
    lines.write.mode("overwrite").parquet(f"{target}/order_line")
    return spark.read.schema(ORDER_LINE_SCHEMA).parquet(f"{target}/order_line")


def quarantine_orphan_lines(spark: SparkSession, tables: TablesLike,
                            output: str | None = None) -> DataFrame:
    """Split lines into a clean table and a quarantine table with a reason.

    The first failing test names the reason: ``no_order`` (order missing
    from order_header), ``no_product``, ``bad_qty`` (qty <= 0), ``no_price``.
    One write puts every line into exactly one of ``<output>/lines/outcome=clean``
    and ``<output>/lines/outcome=quarantined``; clean lines have no reason.
    Returns the quarantined lines (line_id, order_id, product_id, reason).
    """
    t = open_tables(spark, tables)
    target = job_output(spark, t, "quarantine_orphan_lines", output)
    lines = t.lines()
    orders = t["order_header"].select(F.col("order_id").alias("__oid")).distinct()
    products = t["product"].select(F.col("product_id").alias("__pid")).distinct()
    tagged = (lines.join(orders, lines["order_id"] == orders["__oid"], "left")
              .join(products, lines["product_id"] == products["__pid"], "left"))
    reason = (F.when(F.col("__oid").isNull(), F.lit("no_order"))
              .when(F.col("__pid").isNull(), F.lit("no_product"))
              .when(F.col("qty") <= 0, F.lit("bad_qty"))
              .when(F.col("unit_price").isNull(), F.lit("no_price")))
    classified = tagged.select(*[lines[c] for c in lines.columns], reason.alias("reason"))
    outcome = F.when(F.col("reason").isNull(), "clean").otherwise("quarantined")
    classified.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(f"{target}/lines")
    written = spark.read.schema(classified.schema.add("outcome", "string")).parquet(f"{target}/lines")
    return written.where("outcome = 'quarantined'").select("line_id", "order_id", "product_id", "reason")


def load_enrolments(spark: SparkSession, tables: TablesLike, output: str | None = None) -> DataFrame:
    """Clean the enrolment feed and quarantine unusable rows unchanged.

    ``course_id`` is trimmed of surrounding white space and upper-cased.  A
    row is unusable when student, course or grade is NULL or the grade lies
    outside 0..10.  Usable rows equal after normalisation are kept once;
    retakes stay separate rows.  Returns the clean table.
    """
    t = open_tables(spark, tables)
    target = job_output(spark, t, "load_enrolments", output)
    raw = _declared(spark, t, "enrolment", ENROLMENT_SCHEMA)
    usable = (F.col("student_id").isNotNull() & F.col("course_id").isNotNull()
              & F.col("grade").isNotNull() & F.col("grade").between(0, 10))
    raw.where(~usable).write.mode("overwrite").parquet(f"{target}/quarantined_enrolments")
    course = F.upper(F.regexp_replace("course_id", r"^\s+|\s+$", ""))
    clean = (raw.where(usable)
             .select("student_id", course.alias("course_id"), "grade", "term", "recorded_at")
             .distinct())
    clean.write.mode("overwrite").parquet(f"{target}/enrolments")
    return spark.read.schema(clean.schema).parquet(f"{target}/enrolments")


FACT_COLUMNS = ("line_id", "order_id", "order_date", "order_year", "territory_name", "buyer_id",
                "seller_id", "product_id", "product_name", "subcategory_name", "category_name",
                "qty", "unit_price", "unit_price_discount", "line_value")


def order_line_facts(spark: SparkSession, tables: TablesLike, output: str | None = None) -> DataFrame:
    """Write a denormalised line fact table partitioned by order year.

    One row per distinct ``line_id`` whose order exists.  Territory,
    product, subcategory and category are optional lookups (left joins on
    unique keys), so a missing dimension leaves NULL names and keeps the
    line.  Before the write the rows are rebalanced on the year: adaptive
    execution then splits a large year into many tasks and merges small
    ones, so each year's folder gets files near the advisory partition size
    rather than one file per task and year (or one huge file per year).
    """
    t = open_tables(spark, tables)
    target = job_output(spark, t, "order_line_facts", output)
    lines = t.lines().select("line_id", "order_id", "product_id", "qty", "unit_price",
                             "unit_price_discount")
    headers = t["order_header"].select("order_id", "order_date", "territory_id", "buyer_id",
                                       "seller_id")
    terr = t["territory"].select("territory_id", F.col("name").alias("territory_name"))
    facts = (lines.join(headers, "order_id")
             .join(terr, "territory_id", "left")
             .join(categorised_products(t, "left"), "product_id", "left")
             .withColumn("order_year", order_year())
             .withColumn("line_value", line_value())
             .select(*FACT_COLUMNS))
    (facts.hint("rebalance", "order_year").write.mode("overwrite").partitionBy("order_year")
     .parquet(f"{target}/order_line_facts"))
    # Read back with the known schema: a table with no rows has no partition
    # folders to infer it from.
    return spark.read.schema(facts.schema).parquet(f"{target}/order_line_facts").select(
        *FACT_COLUMNS)


BATCH_UNITS = ("day", "week", "month", "quarter", "year")


def merge_order_lines_incremental(spark: SparkSession, tables: TablesLike,
                                  output: str | None = None, batch_unit: str = "month",
                                  stop_after: int | None = None) -> DataFrame:
    """Upsert the order-line feed, one arrival period at a time, into a line table.

    Batches are consecutive ``batch_unit`` periods of ``modified_at``, each
    written as the next numbered folder ``merged=<n>``.  The write's commit
    marker is the batch's progress record; a batch whose write was
    interrupted is written again.  A run continues from the newest
    period that was merged, wherever in it the last run ended, so
    ``batch_unit`` may change between runs, and a run without new input
    writes nothing.  The period in which the last run ended is read again and
    lines already merged are left out by their ids, so lines of that period
    may arrive in any order; lines of earlier periods must have arrived
    before.  Copies of a line share their ``modified_at``.  ``stop_after``
    ends the run after that many new batches (used to exercise resuming).

    The feed is not read again for every period: the new lines of several
    consecutive periods are kept on the executors' disks while these are
    merged.  Such a group has about as many periods as there are groups, so n
    periods take about sqrt(n) readings of the feed, and each group's lines are
    filtered sqrt(n) times.

    Returns the whole target table: one row per distinct ``line_id``.
    """
    if batch_unit not in BATCH_UNITS:
        raise ValueError(f"batch_unit must be one of {BATCH_UNITS}")
    t = open_tables(spark, tables)
    target = job_output(spark, t, "merge_order_lines_incremental", output)
    feed = _declared(spark, t, "order_line", ORDER_LINE_SCHEMA)
    columns = feed.columns
    moment = lambda value: F.lit(value.isoformat()).cast("timestamp_ntz")
    committed = [f"{target}/{name}" for name in committed_children(spark, target, "merged=")]
    if committed:
        newest = spark.read.schema(ORDER_LINE_SCHEMA).parquet(committed[-1])
        merged_to = moment(newest.agg(F.max("modified_at")).first()[0])
        reopened = F.date_trunc(batch_unit, merged_to.cast("timestamp")).cast("timestamp_ntz")
        merged = (spark.read.schema(ORDER_LINE_SCHEMA).parquet(*committed)
                  .where(F.col("modified_at") >= reopened).select(F.col("line_id").alias("_merged")))
        feed = (feed.where(F.col("modified_at") >= reopened)
                .join(merged, F.col("line_id").eqNullSafe(F.col("_merged")), "left_anti"))
    period = F.date_trunc(batch_unit, F.col("modified_at").cast("timestamp")).cast("timestamp_ntz")
    # The list of periods is tiny (one value per period with arrivals).
    starts = sorted(r[0] for r in feed.select(period.alias("p")).distinct().collect()
                    if r[0] is not None)
    batches = list(zip(starts, [*starts[1:], None]))[:stop_after]
    arrived = lambda start, end: in_period("modified_at", moment(start), end and moment(end))
    size = max(1, math.isqrt(len(batches)))
    for i in range(0, len(batches), size):
        group = batches[i:i + size]
        lines = feed.where(arrived(group[0][0], group[-1][1]))
        if len(group) > 1:
            lines.persist(StorageLevel.DISK_ONLY)
        try:
            for start, end in group:
                path = f"{target}/merged={len(committed):08d}"
                batch = lines.where(arrived(start, end)).dropDuplicates(["line_id"])
                batch.select(*columns).write.mode("overwrite").parquet(path)
                committed.append(path)
        finally:
            lines.unpersist()
    if not committed:
        return spark.createDataFrame([], ORDER_LINE_SCHEMA)
    return spark.read.schema(ORDER_LINE_SCHEMA).parquet(*committed)


def run_sales_reports(spark: SparkSession, tables: TablesLike, output: str | None = None,
                      year: int = 2024, parallel_writes: int = 4) -> DataFrame:
    """Run the eight standard reports with their defaults and write each as a table.

    The reports are: top products by units, the order lines of ``year``, the
    period's top priced products with their top buyer (calendar ``year``),
    sellers above the territory average, territory-year sales, sellers
    covering a category, category best sellers and students passing all of
    a teacher's courses.  Each is written in full to ``<output>/<report>``
    (overwrite, so a rerun after a stop replaces partial output).  Returns
    one row per report with the number of rows written, counted from the
    written tables.
    """
    from tally.plans import coverage, sales, school

    t = open_tables(spark, tables)
    target = job_output(spark, t, "run_sales_reports", output)
    start, end = dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1)
    reports = [
        ("top_products_by_units", sales.top_products_by_units(spark, t)),
        ("order_lines_of_year", sales.order_lines_of_year(spark, t, year=year)),
        ("top_priced_products_with_top_buyer",
         sales.top_priced_products_with_top_buyer(spark, t, start=start, end=end)),
        ("sellers_above_territory_average", sales.sellers_above_territory_average(spark, t)),
        ("territory_year_sales", sales.territory_year_sales(spark, t)),
        ("sellers_covering_category", coverage.sellers_covering_category(spark, t)),
        ("category_best_sellers", sales.category_best_sellers(spark, t)),
        ("students_passing_all_teacher_courses",
         school.students_passing_all_teacher_courses(spark, t)),
    ]
    # The reports are independent Spark jobs; submitting their writes from a
    # few driver threads lets small ones share the executors instead of
    # queueing behind each other.
    def write(item):
        name, df = item
        df.write.mode("overwrite").parquet(f"{target}/{name}")

    with ThreadPoolExecutor(max_workers=parallel_writes) as pool:
        list(pool.map(write, reports))
    counts = None
    for name, df in reports:
        written = spark.read.schema(df.schema).parquet(f"{target}/{name}").agg(
            F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("report"), "row_count")
        counts = written if counts is None else counts.unionByName(written)
    return counts


def publish_tables(spark: SparkSession, tables: TablesLike, database: str = "tally_sales",
                   buckets: int = 64, location: str | None = None) -> DataFrame:
    """Publish all tables to a catalog database, laid out for the reports.

    ``order_line`` is de-duplicated on ``line_id`` and, like
    ``order_header``, written bucketed and sorted on ``order_id`` into the
    same number of buckets.  Reports over
    :func:`tally.sources.tables.catalog_tables` then need neither the
    de-duplication shuffle nor a shuffle to join lines to their orders:
    matching buckets are joined task by task.  Dimension and school tables
    are copied as they are.  Each table's files live at
    ``<location>/<table>`` (by default under the job folder for this input,
    on the shared checkpoint storage) and are replaced on a rerun, also from
    a new session.  Returns one row per table with the rows written.
    """
    t = open_tables(spark, tables)
    if location is None:
        location = job_output(spark, t, "publish_tables", None)
    location = location.rstrip("/")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    counts = None
    for name in SALES_TABLES + SCHOOL_TABLES:
        df = t[name]
        if name == "order_line":
            df = _declared(spark, t, name, ORDER_LINE_SCHEMA).dropDuplicates(["line_id"])
        writer = df.write
        if name in ("order_line", "order_header"):
            # One task holds a whole bucket, so a bucket is one file.
            writer = df.repartition(buckets, "order_id").write.bucketBy(buckets, "order_id").sortBy("order_id")
        # An explicit path makes the table external: a rerun in a new session
        # (whose catalog may not know the table) replaces the files at that
        # path instead of refusing to reuse the location.
        (writer.mode("overwrite").format("parquet").option("path", f"{location}/{name}")
         .saveAsTable(f"`{database}`.`{name}`"))
        written = spark.table(f"`{database}`.`{name}`").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows")
        counts = written if counts is None else counts.unionByName(written)
    return counts
