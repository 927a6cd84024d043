"""Streaming jobs on small made-up feeds, stopped and restarted between chunks."""

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from pyspark.errors import StreamingQueryException

from tally.sources.schemas import ENROLMENT_SCHEMA, ORDER_LINE_SCHEMA
from tally.streaming import jobs, sinks
from tally.streaming.sinks import SnapshotTable

T = dt.datetime


def line(order, line_id, product, qty, arrived):
    return (order, line_id, product, qty, D("2.5000"), D("0.1000"), 1, None, arrived)


def write_chunk(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(folder)


def test_dedupe_alerts_and_daily_units_survive_restarts(spark, scratch):
    # Made-up lines: line 2 arrives again in the second chunk (a late copy),
    # line 4 belongs to an unknown order, line 3 arrives 45 days after its order.
    chunks = [
        [line(1, 1, 7, 2, T(2024, 1, 2)), line(1, 2, 8, 1, T(2024, 1, 2)), line(1, 2, 8, 1, T(2024, 1, 2))],
        [line(2, 3, 7, 5, T(2024, 2, 20)), line(1, 2, 8, 1, T(2024, 1, 2)), line(9, 4, 7, 1, T(2024, 2, 21))],
    ]
    headers = spark.createDataFrame([(1, T(2024, 1, 1)), (2, T(2024, 1, 5, 12))],
                                    "order_id bigint, order_date timestamp_ntz")
    feed = f"{scratch}/feed"
    for i, rows in enumerate(chunks):
        write_chunk(spark, rows, ORDER_LINE_SCHEMA, f"{feed}/part-{i}")
        for q in (jobs.start_order_lines_dedupe(spark, f"{feed}/*", f"{scratch}/lines", f"{scratch}/c1"),
                  jobs.start_late_line_alerts(spark, f"{feed}/*", headers, f"{scratch}/alerts",
                                              f"{scratch}/c2"),
                  jobs.start_product_daily_units(spark, f"{feed}/*", headers, f"{scratch}/units",
                                                 f"{scratch}/c3")):
            q.awaitTermination()
    lines = jobs.order_lines_dedupe_result(spark, f"{scratch}/lines")
    assert sorted(r["line_id"] for r in lines.collect()) == [1, 2, 3, 4]
    alerts = [tuple(r) for r in jobs.late_line_alerts_result(spark, f"{scratch}/alerts").collect()]
    assert alerts == [(3, 2, T(2024, 1, 5, 12), T(2024, 2, 20), 45)]
    units = {(r[0], r[1]): (r[2], r[3]) for r in
             jobs.product_daily_units_result(spark, f"{scratch}/units").collect()}
    assert units == {(7, dt.date(2024, 1, 1)): (2, 1), (8, dt.date(2024, 1, 1)): (1, 1),
                     (7, dt.date(2024, 1, 5)): (5, 1)}


def test_students_passing_all_never_withdraws(spark, scratch):
    teaching = spark.createDataFrame([("T1", "A"), ("T1", "B"), ("T2", "A"), ("T2", None)],
                                     "teacher_id string, course_id string")
    # Made-up grades: s1 passes A then B; s2 passes A, later fails B; a NULL student passes both.
    chunks = [
        [("s1", "A", 7, "2024-1", T(2024, 1, 1)), ("s2", "A", 9, "2024-1", T(2024, 1, 1)),
         (None, "A", 9, "2024-1", T(2024, 1, 1))],
        [("s1", "B", 6, "2024-2", T(2024, 6, 1)), ("s1", "A", 2, "2024-2", T(2024, 6, 2)),
         ("s2", "B", 4, "2024-2", T(2024, 6, 1)), (None, "B", 9, "2024-2", T(2024, 6, 1))],
    ]
    feed = f"{scratch}/feed"
    for teacher in ("T1", "T2"):
        for i, rows in enumerate(chunks):
            write_chunk(spark, rows, ENROLMENT_SCHEMA, f"{feed}/part-{i}")
            jobs.start_students_passing_all(spark, f"{feed}/*", teaching, f"{scratch}/{teacher}",
                                            f"{scratch}/ck-{teacher}", teacher_id=teacher).awaitTermination()
    t1 = {r[0] for r in jobs.students_passing_all_result(spark, f"{scratch}/T1", teaching, "T1").collect()}
    t2 = {r[0] for r in jobs.students_passing_all_result(spark, f"{scratch}/T2", teaching, "T2").collect()}
    assert t1 == {"s1"}
    assert t2 == set()


def test_restart_without_new_files_changes_nothing(spark, scratch):
    # Made-up lines, with one repeated delivery.
    rows = [line(1, 1, 7, 2, T(2024, 3, 1)), line(1, 2, 8, 1, T(2024, 3, 1)), line(1, 2, 8, 1, T(2024, 3, 2))]
    write_chunk(spark, rows, ORDER_LINE_SCHEMA, f"{scratch}/feed/part-0")
    for _ in range(3):
        jobs.start_order_lines_dedupe(spark, f"{scratch}/feed/*", f"{scratch}/lines",
                                      f"{scratch}/ck").awaitTermination()
    lines = jobs.order_lines_dedupe_result(spark, f"{scratch}/lines")
    assert sorted(r["line_id"] for r in lines.collect()) == [1, 2]


def test_newest_snapshot_may_be_empty(spark, scratch):
    snapshots = SnapshotTable(scratch)
    rows = spark.createDataFrame([(1, "a")], "id long, name string")
    for batch_id, table in ((9, rows), (10, rows.limit(0))):
        snapshots.write(table, batch_id)
    assert snapshots.current(spark).collect() == []


def test_repeated_lines_count_once_per_batch(spark, scratch):
    # Made-up lines; line 2 is delivered twice.
    rows = [line(1, 1, 7, 2, T(2024, 3, 1)), line(1, 2, 7, 3, T(2024, 3, 1)), line(1, 2, 7, 3, T(2024, 3, 2))]
    headers = spark.createDataFrame([(1, T(2024, 1, 1))], "order_id bigint, order_date timestamp_ntz")
    write_chunk(spark, rows, ORDER_LINE_SCHEMA, f"{scratch}/feed/part-0")
    jobs.start_product_daily_units(spark, f"{scratch}/feed/*", headers, f"{scratch}/units", f"{scratch}/ck1").awaitTermination()
    jobs.start_late_line_alerts(spark, f"{scratch}/feed/*", headers, f"{scratch}/alerts", f"{scratch}/ck2").awaitTermination()
    units = [tuple(r) for r in jobs.product_daily_units_result(spark, f"{scratch}/units").collect()]
    assert units == [(7, dt.date(2024, 1, 1), 5, 2)]
    alerts = sorted(r["line_id"] for r in jobs.late_line_alerts_result(spark, f"{scratch}/alerts").collect())
    assert alerts == [1, 2]


def test_logs_fold_old_batches_together(spark, scratch, monkeypatch):
    monkeypatch.setattr(sinks, "FOLD_EVERY", 4)
    for name, log_of in (("upsert", lambda p: sinks.UpsertLog(p, ["k"])), ("increment", lambda p: sinks.IncrementLog(p, ["k"])), ("append", sinks.AppendLog)):
        path, log, seen = f"{scratch}/{name}", log_of(f"{scratch}/{name}"), []
        for batch_id in range(19):
            if batch_id in (9, 12):
                log = log_of(path)  # the stream was restarted
            rows = [(k, batch_id * 10 + k) for k in range(batch_id % 3, 5, 2)]
            batch = spark.createDataFrame(rows, "k int, v long")
            for _ in range(2 if batch_id in (8, 12) else 1):  # stopped after writing, then replayed
                log.write(batch, batch_id)
            seen += rows
        got = sorted(map(tuple, log.current(spark).collect()))
        if name == "upsert":
            assert got == sorted(dict(seen).items())
        elif name == "increment":
            assert got == sorted((k, sum(v for q, v in seen if q == k)) for k in {k for k, _ in seen})
        else:
            assert got == sorted(seen)
        assert len([n for n in os.listdir(path) if n.startswith("folded=")]) >= 1


def test_a_stop_in_the_middle_of_a_batch_doubles_nothing(spark, scratch, monkeypatch):
    # Made-up lines in three files, one a batch; the job fails twice after it has written a batch, before that is recorded.
    headers = spark.createDataFrame([(1, T(2024, 1, 1))], "order_id bigint, order_date timestamp_ntz")
    for i in range(3):
        write_chunk(spark, [line(1, i, 7, 2 ** i, T(2024, 1, 2)), line(1, 0, 7, 1, T(2024, 1, 2))], ORDER_LINE_SCHEMA, f"{scratch}/feed/part-{i}")
    write, stops = sinks.IncrementLog.write, [0, 1]

    def stopped(self, batch, batch_id):
        write(self, batch, batch_id)
        if batch_id in stops:
            stops.remove(batch_id)
            raise RuntimeError("stopped for the test")

    monkeypatch.setattr(sinks.IncrementLog, "write", stopped)
    start = lambda: jobs.start_product_daily_units(spark, f"{scratch}/feed/*", headers, f"{scratch}/units", f"{scratch}/ck", max_files=1).awaitTermination()
    for _ in range(2):
        with pytest.raises(StreamingQueryException):
            start()
    start()
    assert [tuple(r) for r in jobs.product_daily_units_result(spark, f"{scratch}/units").collect()] == [(7, dt.date(2024, 1, 1), 7, 3)]
