"""Approximate reports stay within their stated error of the exact answer."""

import math
import os
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tally.operators.sketches import heavy_hitters
from tally.plans import approx
from tests.oracle import connect


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_distinct_buyers_within_five_percent(spark, folder):
    got = {(r[0], r[1]): r[2] for r in
           approx.approx_distinct_buyers_per_territory_year(spark, folder).collect()}
    exact = dict(((r[0], r[1]), r[2]) for r in connect(folder).execute(
        "SELECT t.name, CAST(year(h.order_date) AS INTEGER), COUNT(DISTINCT h.buyer_id) "
        "FROM order_header h JOIN territory t USING (territory_id) GROUP BY ALL").fetchall())
    assert got.keys() == exact.keys()
    for key, n in exact.items():
        assert got[key] >= 1 and abs(got[key] - n) <= 0.05 * n, (key, got[key], n)


def test_distinct_products_within_five_percent(spark, folder):
    got = {r[0]: r[1] for r in approx.approx_distinct_products_per_seller(spark, folder).collect()}
    exact = dict(connect(folder).execute(
        "SELECT h.seller_id, COUNT(DISTINCT l.product_id) FROM order_line l "
        "JOIN order_header h USING (order_id) WHERE h.seller_id IS NOT NULL GROUP BY 1").fetchall())
    assert got.keys() == exact.keys()
    for key, n in exact.items():
        assert got[key] >= 1 and abs(got[key] - n) <= 0.05 * n


def test_quantiles_rank_within_one_percent(spark, folder):
    con = connect(folder)
    out = approx.approx_subtotal_quantiles(spark, folder).collect()
    assert out
    for row in out:
        values = sorted(v for (v,) in con.execute(
            "SELECT h.subtotal FROM order_header h JOIN territory t USING (territory_id) "
            "WHERE t.name = ?", [row["territory_name"]]).fetchall())
        n = len(values)
        assert row["orders"] == n
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            assert v in values
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (q, lo, hi, n)


def test_heavy_hitters_bounds(spark, folder):
    share = 0.01
    got = {r[0]: r[1] for r in approx.approx_heavy_hitter_products(spark, folder, share).collect()}
    con = connect(folder)
    n = con.execute("SELECT COUNT(*) FROM order_line").fetchone()[0]
    counts = dict(con.execute("SELECT product_id, COUNT(*) FROM order_line GROUP BY 1").fetchall())
    for p, c in counts.items():
        if c >= share * n:
            assert p in got
        if c < share * n / 2:
            assert p not in got
    for p, est in got.items():
        assert counts[p] - share * n / 2 <= est <= counts[p]


def test_heavy_hitters_on_skewed_rows(spark):
    # Made-up values: one value holds a third of the rows, the rest are spread thin.
    rows = [(1,)] * 3000 + [(i,) for i in range(2, 6002)] + [(7,)] * 400 + [(None,)] * 50
    df = spark.createDataFrame(rows, "v bigint").repartition(7)
    got = {r[0]: r[1] for r in heavy_hitters(df, "v", 0.05).collect()}
    n = len(rows)
    assert 1 in got and 3000 - 0.025 * n <= got[1] <= 3000
    assert all(k in (1, 7) for k in got)


def test_sample_fraction_per_territory_and_repeatable(spark, folder):
    f = 0.2
    a = approx.sample_orders_per_territory(spark, folder, fraction=f, seed=7)
    b = approx.sample_orders_per_territory(spark, folder, fraction=f, seed=7)
    assert sorted(a.select("order_id").collect()) == sorted(b.select("order_id").collect())
    sampled = dict(a.groupBy("territory_id").count().collect())
    full = dict(spark.read.parquet(os.path.join(folder, "order_header.parquet"))
                .groupBy("territory_id").count().collect())
    for tid, n in full.items():
        k = sampled.get(tid, 0)
        assert abs(k - f * n) <= 4 * math.sqrt(n * f * (1 - f)) + 1, (tid, k, n)
    assert a.count() == a.select("order_id").distinct().count()



@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(st.none(), st.integers(0, 30)), min_size=1, max_size=400),
       share=st.sampled_from([0.05, 0.1, 0.25]), parts=st.integers(1, 6))
def test_heavy_hitter_bounds_hold_on_random_input(spark, values, share, parts):
    df = spark.createDataFrame([(v,) for v in values], "v bigint").repartition(parts)
    got = {r[0]: r[1] for r in heavy_hitters(df, "v", share).collect()}
    n = len(values)
    counts = Counter(v for v in values if v is not None)
    for value, c in counts.items():
        if c >= share * n:
            assert value in got
        if c < share * n / 2:
            assert value not in got
    for value, est in got.items():
        assert counts[value] - share * n / 2 <= est <= counts[value]


def test_sample_fraction_edges(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    orders = spark.read.parquet(os.path.join(folder, "order_header.parquet")).count()
    assert approx.sample_orders_per_territory(spark, folder, fraction=0.0).count() == 0
    everything = approx.sample_orders_per_territory(spark, folder, fraction=1.0)
    assert everything.count() == orders == everything.select("order_id").distinct().count()
