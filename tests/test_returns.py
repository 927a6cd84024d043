import datetime as dt
import os
import re
from decimal import Decimal as D

from pyspark.sql import functions as F

from tally.plans import returns

DAY = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def tables(spark):
    """Lines returned in several goes; all values are made up for the test."""
    lines = [(1, 10, 7, 5, D("2.5000"), D("0.1000")), (1, 10, 7, 5, D("2.5000"), D("0.1000")), (1, 11, 7, 3, None, D("0")),
             (2, 12, 8, 0, D("4"), D("0")), (2, 13, 8, -2, D("4"), D("0")), (9, 14, 8, 4, D("1"), D("0"))]
    back = [(1, 10, 2, DAY(3)), (2, 10, 2, DAY(1)), (3, 10, 4, DAY(60)), (4, 10, 1, DAY(90)), (5, 10, 0, DAY(0)), (6, 11, 1, DAY(2)),
            (7, 12, 1, DAY(2)), (8, 13, 1, DAY(2)), (9, 99, 1, DAY(2)), (10, 99, -1, DAY(2)), (11, 14, 4, DAY(2)), (12, 10, -3, DAY(2)), (13, 11, 0, DAY(9))]
    return {
        "order_line": spark.createDataFrame(lines, "order_id bigint, line_id bigint, product_id bigint, qty int, unit_price decimal(19,4), unit_price_discount decimal(10,4)"),
        "line_return": spark.createDataFrame(back, "return_id bigint, line_id bigint, qty int, returned_at timestamp_ntz").withColumn("reason", F.lit("worn")),
        "order_header": spark.createDataFrame([(1, 100), (2, 101)], "order_id bigint, buyer_id bigint"),
    }


def test_returns_are_credited_in_order_until_the_line_is_used_up(spark, scratch):
    got = returns.settle_line_returns(spark, tables(spark), output=scratch)
    assert sorted(map(tuple, got.collect())) == [
        (1, 10, 2, 2, D("4.5")), (2, 10, 2, 2, D("4.5")), (3, 10, 4, 1, D("2.25")), (4, 10, 1, 0, D("0")),
        (7, 12, 1, 0, D("0")), (8, 13, 1, 0, D("0")), (11, 14, 4, 4, D("4"))]
    aside = spark.read.parquet(f"{scratch}/quarantined_returns")
    assert aside.columns == ["return_id", "line_id", "qty", "returned_at", "reason", "quarantine_reason"]
    assert aside.where("reason = 'worn'").count() == 6
    assert {r.return_id: r.quarantine_reason for r in aside.collect()} == {5: "bad_qty", 6: "no_price", 9: "no_line", 10: "no_line", 12: "bad_qty", 13: "bad_qty"}


def test_every_return_is_settled_or_set_aside(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.01")
    settled = returns.settle_line_returns(spark, folder, output=scratch)
    aside = spark.read.parquet(f"{scratch}/quarantined_returns")
    every = spark.read.parquet(f"{folder}/line_return.parquet")
    ids = [r[0] for r in settled.select("return_id").union(aside.select("return_id")).collect()]
    assert sorted(ids) == sorted(r[0] for r in every.select("return_id").collect())
    # A line's credited units are the smaller of its qty and its settled units.
    lines = spark.read.parquet(f"{folder}/order_line.parquet").select("line_id", "qty").distinct()
    off = (settled.groupBy("line_id").agg(F.sum("returned_qty").alias("back"), F.sum("credited_qty").alias("credited"))
           .join(lines, "line_id").where("credited <> least(back, greatest(qty, 0))"))
    assert off.count() == 0 < settled.count()


def test_return_rates_count_a_line_once(spark):
    t = tables(spark)
    assert sorted(map(tuple, returns.product_return_rates(spark, t).collect())) == [(7, 8, 6, 0.75), (8, 2, 4, 2.0)]
    assert sorted(map(tuple, returns.buyer_return_rates(spark, t).collect())) == [(100, 8, 6, 0.75), (101, -2, 0, -0.0)]


def test_more_lines_take_more_tasks_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(returns, "LINES", 10)
    # 400 lines made up for the test, each delivered twice; every fourth comes back whole.
    lines = spark.range(400).selectExpr("id div 4 AS order_id", "id AS line_id", "id % 3 AS product_id", "2 AS qty")
    t = {"order_line": lines.union(lines), "line_return": spark.range(100).selectExpr("id AS return_id", "4 * id AS line_id", "2 AS qty"),
         "order_header": spark.range(100).selectExpr("id AS order_id", "id % 2 AS buyer_id")}
    for report, key, want in ((returns.product_return_rates, "line_id", [(0, 268, 68, 68 / 268), (1, 266, 66, 66 / 266), (2, 266, 66, 66 / 266)]),
                              (returns.buyer_return_rates, "order_id", [(0, 400, 100, 0.25), (1, 400, 100, 0.25)])):
        found = report(spark, t)
        spread = re.findall(rf"hashpartitioning\({key}#\d+L?, (\d+)\)", found._jdf.queryExecution().executedPlan().toString())
        assert spread == ["81", "81"]
        assert sorted(map(tuple, found.collect())) == want
