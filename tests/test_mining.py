"""Basket mining against brute force; segmentation, forecast and prediction checks."""

import datetime as dt
import itertools
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tally.operators.itemsets import frequent_itemsets
from tally.plans import mining
from tests.oracle import connect


def brute_force_sets(baskets, min_count, max_size):
    counts = Counter()
    for items in baskets.values():
        items = sorted(items)
        for size in range(1, max_size + 1):
            counts.update(itertools.combinations(items, size))
    return {k: v for k, v in counts.items() if v >= min_count}


def test_itemsets_match_brute_force_on_made_up_baskets(spark):
    # Made-up baskets: a hot item in most baskets, one very large basket, repeated lines.
    rng = np.random.default_rng(3)
    rows = []
    for b in range(300):
        items = set(rng.choice(12, size=rng.integers(1, 6), replace=False).tolist())
        if b % 4:
            items.add(99)
        rows += [(b, int(i)) for i in items] + [(b, int(next(iter(items))))]
    rows += [(1000, i) for i in range(12)] * 3
    df = spark.createDataFrame(rows, "basket long, item long")
    got = {tuple(r["items"]): r["orders"] for r in
           frequent_itemsets(df, "basket", "item", F.lit(20), 4).collect()}
    baskets = {}
    for b, i in rows:
        baskets.setdefault(b, set()).add(i)
    assert got == brute_force_sets(baskets, 20, 4)


def test_product_sets_match_brute_force(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    baskets = {}
    for o, p in connect(folder).execute("SELECT DISTINCT order_id, product_id FROM order_line").fetchall():
        baskets.setdefault(o, set()).add(p)
    support = 0.01
    got = {tuple(r["items"]): (r["size"], r["orders"]) for r in
           mining.frequent_product_sets(spark, folder, min_support=support, max_size=3).collect()}
    expected = brute_force_sets(baskets, support * len(baskets), 3)
    assert {k: v[1] for k, v in got.items()} == expected
    assert all(v[0] == len(k) for k, v in got.items())


def test_segments_cover_every_buyer_once(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    seg = mining.buyer_segments(spark, folder, k=4)
    rows = seg.collect()
    ids = [r["buyer_id"] for r in rows]
    assert len(ids) == len(set(ids))
    expected = connect(folder).execute(
        "SELECT COUNT(DISTINCT buyer_id) FROM order_header "
        "WHERE order_date < TIMESTAMP '2026-01-01' AND status NOT IN (4, 6)").fetchone()[0]
    assert len(ids) == expected
    assert {r["segment"] for r in rows} == {0, 1, 2, 3}
    spend = {}
    for r in rows:
        spend.setdefault(r["segment"], []).append(float(r["monetary"]))
    means = [np.mean(np.log1p(np.maximum(spend[s], 0))) for s in range(4)]
    assert means == sorted(means)


def test_forecast_matches_least_squares(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    until = dt.datetime(2025, 1, 1)
    fc = mining.territory_sales_forecast(spark, folder, horizon=3, until=until).collect()
    series = {}
    for name, month, sales in mining.territory_monthly_sales(spark, folder, until).collect():
        series.setdefault(name, []).append((month, sales))
    for row in fc:
        pts = sorted(series[row["territory_name"]])
        y = np.array([s for _, s in pts])
        x = np.arange(len(y), dtype=float)
        slope, intercept = np.polyfit(x, y, 1)
        step = (row["month_start"].year - pts[0][0].year) * 12 + row["month_start"].month - pts[0][0].month
        assert step >= len(y)
        assert row["month_start"] >= type(row["month_start"])(2025, 1, 1)
        assert row["forecast_sales"] == pytest.approx(intercept + slope * step, rel=1e-6)


def test_pass_prediction_beats_majority_on_held_out_terms(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    out = mining.student_pass_prediction(spark, folder).where(F.col("passed").isNotNull())
    acc, base, n = out.agg(
        F.avg((F.col("predicted") == F.col("passed")).cast("double")),
        F.avg(F.col("passed").cast("double")), F.count(F.lit(1))).first()
    assert n > 100
    assert acc > max(base, 1 - base) + 0.02


def test_support_bound_is_exact(spark):
    # 0.07 of 100 baskets is 7, which binary fractions miss.
    lines = [(b, b, 1 if b < 7 else 2) for b in range(100)]
    tables = {"order_line": spark.createDataFrame(lines, "order_id long, line_id long, product_id long"),
              "order_header": spark.range(100).withColumnRenamed("id", "order_id")}
    found = mining.frequent_product_sets(spark, tables, min_support=0.07)
    assert found.count() == 2


@pytest.mark.parametrize("as_of", [dt.datetime(2024, 6, 1), dt.datetime(2025, 9, 1)])
def test_reorder_chance_beats_the_mean_and_never_looks_ahead(spark, data_dir, as_of):
    header = spark.read.parquet(os.path.join(data_dir, "sf0.01", "order_header.parquet")).select("buyer_id", "order_date")
    got = {r.buyer_id: r for r in mining.buyer_reorder_chance(spark, {"order_header": header}, as_of=as_of).collect()}
    rows = header.collect()
    known = {r.buyer_id for r in rows if r.order_date < as_of}
    after = {r.buyer_id for r in rows if as_of <= r.order_date < as_of + dt.timedelta(days=90)}
    assert got.keys() == known and all(0 <= r.reorder_chance <= 1 and r.last_order < as_of for r in got.values())
    share = len(known & after) / len(known)
    error = lambda chance: sum((chance(b) - (b in after)) ** 2 for b in known)
    assert error(lambda b: got[b].reorder_chance) < 0.75 * error(lambda b: share)
    past = {"order_header": header.where(F.col("order_date") < F.lit(as_of).cast("timestamp_ntz"))}
    again = {r.buyer_id: r.reorder_chance for r in mining.buyer_reorder_chance(spark, past, as_of=as_of).collect()}
    assert all(abs(again[b] - r.reorder_chance) < 1e-9 for b, r in got.items())


def test_reorder_chance_without_lessons(spark):
    when = dt.datetime(2025, 12, 30)
    header = spark.createDataFrame([(1, when), (1, when), (2, when)], "buyer_id bigint, order_date timestamp_ntz")
    got = {r.buyer_id: r.reorder_chance for r in mining.buyer_reorder_chance(spark, {"order_header": header}).collect()}
    assert 0 < got[2] < got[1] < 1
    assert mining.buyer_reorder_chance(spark, {"order_header": header.limit(0)}).collect() == []
