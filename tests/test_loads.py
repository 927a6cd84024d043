"""Load jobs: strict schemas, idempotent reruns, exact splits and resumable merges."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tally.plans import loads, sales, school
from tally.sources.schemas import SchemaMismatch


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def ids(df, col="line_id"):
    return sorted(r[0] for r in df.select(col).collect())


def test_order_lines_load_dedupes_and_reruns_the_same(spark, small, scratch):
    first = loads.load_order_lines(spark, small, output=scratch)
    a = sorted(map(tuple, first.collect()))
    again = loads.load_order_lines(spark, small, output=scratch)
    assert sorted(map(tuple, again.collect())) == a
    raw = spark.read.parquet(f"{small}/order_line.parquet")
    assert len(a) == raw.select("line_id").distinct().count()


def test_order_lines_load_fails_on_a_retyped_column(spark, small, scratch):
    feed = os.path.join(scratch, "feed")
    raw = spark.read.parquet(f"{small}/order_line.parquet")
    raw.withColumn("qty", F.col("qty").cast("bigint")).write.parquet(f"{feed}/order_line.parquet")
    with pytest.raises(SchemaMismatch):
        loads.load_order_lines(spark, feed, output=os.path.join(scratch, "out"))


def test_order_lines_load_fails_when_one_file_lacks_a_column(spark, small, scratch):
    feed = os.path.join(scratch, "a feed", "order_line.parquet")
    raw = spark.read.parquet(f"{small}/order_line.parquet")
    raw.where("line_id % 2 = 0").coalesce(1).write.parquet(feed)
    raw.where("line_id % 2 = 1").drop("unit_price").coalesce(1).write.mode("append").parquet(feed)
    for job in (loads.load_order_lines, loads.merge_order_lines_incremental):
        with pytest.raises(SchemaMismatch, match="unit_price"):
            job(spark, os.path.dirname(feed), output=os.path.join(scratch, "out"))
    assert not os.path.exists(os.path.join(scratch, "out"))


def test_quarantine_puts_each_line_in_exactly_one_table(spark, small, scratch):
    quarantined = loads.quarantine_orphan_lines(spark, small, output=scratch)
    clean = spark.read.parquet(f"{scratch}/lines/outcome=clean").drop("reason")
    q, c = ids(quarantined), ids(clean)
    assert not set(q) & set(c)
    raw = spark.read.parquet(f"{small}/order_line.parquet")
    assert sorted(q + c) == ids(raw.select("line_id").distinct())
    assert set(clean.columns) == set(raw.columns)
    assert {r[0] for r in quarantined.select("reason").distinct().collect()} <= {
        "no_order", "no_product", "bad_qty", "no_price"}


def test_merge_resumes_after_a_stop_without_loss_or_doubles(spark, small, scratch):
    partial = loads.merge_order_lines_incremental(spark, small, output=scratch, batch_unit="quarter",
                                                  stop_after=3)
    assert 0 < partial.count()
    full = loads.merge_order_lines_incremental(spark, small, output=scratch, batch_unit="quarter")
    expected = loads.load_order_lines(spark, small, output=os.path.join(scratch, "expected"))
    assert sorted(map(tuple, full.collect())) == sorted(map(tuple, expected.collect()))
    listing = sorted(os.listdir(scratch))
    again = loads.merge_order_lines_incremental(spark, small, output=scratch, batch_unit="quarter")
    assert sorted(os.listdir(scratch)) == listing
    assert again.count() == expected.count()


def test_enrolment_load_normalises_and_quarantines_raw_rows(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    clean = loads.load_enrolments(spark, folder, output=scratch)
    raw = spark.read.parquet(f"{folder}/enrolment.parquet")
    bad = spark.read.parquet(f"{scratch}/quarantined_enrolments")
    assert bad.count() == raw.where(
        "student_id IS NULL OR course_id IS NULL OR grade IS NULL OR grade NOT BETWEEN 0 AND 10").count()
    assert clean.where(F.col("course_id") != F.upper(F.trim("course_id"))).count() == 0
    assert clean.count() == clean.distinct().count()


def test_fact_table_is_partitioned_by_year(spark, small, scratch):
    facts = loads.order_line_facts(spark, small, output=scratch)
    years = {r[0] for r in facts.select("order_year").distinct().collect()}
    folders = {d for d in os.listdir(f"{scratch}/order_line_facts") if d.startswith("order_year=")}
    assert folders == {f"order_year={y}" for y in years}


def test_report_runner_counts_what_it_wrote(spark, small, scratch):
    counts = dict(loads.run_sales_reports(spark, small, output=scratch).collect())
    assert len(counts) == 8
    assert counts["top_products_by_units"] == sales.top_products_by_units(spark, small).count()
    assert counts["students_passing_all_teacher_courses"] == \
        school.students_passing_all_teacher_courses(spark, small).count()
    rerun = dict(loads.run_sales_reports(spark, small, output=scratch).collect())
    assert rerun == counts


def test_merge_picks_up_late_arrivals_in_the_last_merged_period(spark, small, scratch):
    import datetime as dt

    from pyspark.sql import functions as F
    raw = spark.read.parquet(f"{small}/order_line.parquet")
    # The earlier feed stops part-way through a busy month.
    micros = raw.select(F.unix_micros(F.col("modified_at").cast("timestamp")).alias("u"))
    cut = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros.approxQuantile("u", [0.7], 0.0)[0])
    month_end = (cut.replace(day=28) + dt.timedelta(days=4)).replace(day=1, hour=0, minute=0, second=0,
                                                                    microsecond=0)
    later_same_month = raw.where((F.col("modified_at") >= F.lit(cut)) & (F.col("modified_at") < F.lit(month_end)))
    assert later_same_month.count() > 0
    first_feed = os.path.join(scratch, "feed1")
    raw.where(F.col("modified_at") < F.lit(cut)).write.parquet(f"{first_feed}/order_line.parquet")
    out = os.path.join(scratch, "target")
    loads.merge_order_lines_incremental(spark, first_feed, output=out, batch_unit="month")
    full = loads.merge_order_lines_incremental(spark, small, output=out, batch_unit="month")
    expected = raw.select("line_id").distinct().count()
    assert full.count() == expected == full.select("line_id").distinct().count()


def test_merge_goes_on_under_another_batch_unit_and_rewrites_nothing(spark, small, scratch):
    def files():
        return {(folder, name) for folder, _, names in os.walk(scratch) for name in names}

    loads.merge_order_lines_incremental(spark, small, output=scratch, batch_unit="month", stop_after=2)
    before = files()
    full = loads.merge_order_lines_incremental(spark, small, output=scratch, batch_unit="year")
    expected = spark.read.parquet(f"{small}/order_line.parquet").distinct()
    assert sorted(r[0] for r in full.select("line_id").collect()) == sorted(r[0] for r in expected.select("line_id").collect())
    after = files()
    assert before < after
    loads.merge_order_lines_incremental(spark, small, output=scratch, batch_unit="day")
    assert files() == after


def test_merge_takes_lines_that_arrive_at_the_instant_where_it_stopped(spark, small, scratch):
    lines = spark.read.parquet(f"{small}/order_line.parquet").distinct().limit(6)
    same = lines.withColumn("modified_at", F.lit("2024-05-01T10:00:00.000001").cast("timestamp_ntz"))
    same = spark.createDataFrame(same.collect(), same.schema)
    first = same.where(F.col("line_id") == same.agg(F.min("line_id")).first()[0])
    loads.merge_order_lines_incremental(spark, {"order_line": first}, output=scratch)
    full = loads.merge_order_lines_incremental(spark, {"order_line": same.union(first)}, output=scratch)
    assert sorted(map(tuple, full.collect())) == sorted(map(tuple, same.collect()))


def test_merge_takes_late_lines_from_earlier_in_the_last_period(spark, small, scratch):
    lines = spark.read.parquet(f"{small}/order_line.parquet").distinct().limit(6)
    day = F.row_number().over(Window.orderBy("line_id"))
    dated = lines.withColumn("modified_at", F.make_timestamp_ntz(F.lit(2024), F.lit(5), day, F.lit(10), F.lit(0), F.lit(0)))
    dated = spark.createDataFrame(dated.collect(), dated.schema)
    for feed in (dated.where("day(modified_at) IN (2, 5)"), dated.where("day(modified_at) != 3"), dated):
        full = loads.merge_order_lines_incremental(spark, {"order_line": feed}, output=scratch)
        assert sorted(map(tuple, full.collect())) == sorted(map(tuple, feed.collect()))


def test_merge_does_not_read_the_feed_again_for_every_period(spark, small, scratch):
    lines = spark.read.parquet(f"{small}/order_line.parquet")
    read = spark.sparkContext.accumulator(0)

    def counted(_):
        read.add(1)
        return True

    feed = lines.where(F.udf(counted, "boolean").asNondeterministic()("line_id"))
    full = loads.merge_order_lines_incremental(spark, {"order_line": feed}, output=scratch, batch_unit="quarter")
    periods = len(os.listdir(scratch))
    assert periods >= 16
    assert read.value <= lines.count() * (2 + periods // 2)
    assert ids(full) == ids(lines.select("line_id").distinct())


def test_merge_keeps_odd_lines_and_leaves_only_merged_folders(spark, small, scratch):
    # Made-up arrivals: lines 0 and 1 without an id, 2 and 3 without an arrival time, every line delivered twice.
    lines = spark.read.parquet(f"{small}/order_line.parquet").distinct().limit(8)
    number = F.row_number().over(Window.orderBy("line_id")) - 1
    odd = (lines.withColumn("n", number)
           .withColumn("modified_at", F.when(~F.col("n").isin(2, 3), F.make_timestamp_ntz(F.lit(2024), F.col("n") % 4 + 1, F.lit(5), F.lit(10), F.lit(0), F.lit(0))))
           .withColumn("line_id", F.when(F.col("n") > 1, F.col("line_id"))).drop("n"))
    odd = spark.createDataFrame(odd.collect(), odd.schema)
    full = loads.merge_order_lines_incremental(spark, {"order_line": odd.union(odd)}, output=scratch)
    assert sorted(map(str, full.collect())) == sorted(map(str, odd.where("modified_at IS NOT NULL").collect()))
    assert sorted(os.listdir(scratch)) == [f"merged={n:08d}" for n in range(4)]
    loads.merge_order_lines_incremental(spark, {"order_line": odd.limit(0)}, output=scratch)
    assert sorted(os.listdir(scratch)) == [f"merged={n:08d}" for n in range(4)]
