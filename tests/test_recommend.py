import math
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tally.plans import recommend
from tally.plans.recommend import buyer_product_recommendations
from tally.sources.tables import open_tables


def expected(orders, lines, products, k):
    """Scores of every buyer and product, worked out the long way."""
    buyer_of = dict(orders)
    own = {}
    for order, product in lines:
        if buyer_of.get(order) is not None and product in products:
            own.setdefault(buyer_of[order], set()).add(product)
    times = Counter(p for each in own.values() for p in each)
    both = Counter((p, q) for each in own.values() for p in each for q in each if p != q)
    company = {p: sum(len(each) - 1 for each in own.values() if p in each) for p in times}
    out = []
    for buyer, each in own.items():
        def score(q):
            gains = (both[p, q] - (chance := company[p] * times[q] / times.total()) - recommend.CERTAINTY * math.sqrt(chance) for p in each if both[p, q])
            return times[q] / len(own) + sum(max(0, g) / times[p] for g, p in zip(gains, [p for p in each if both[p, q]])) / len(each)
        best = sorted((-round(score(q), 9), q) for q in times if q not in each)[:k]
        out += [(buyer, rank, q, -s) for rank, (s, q) in enumerate(best, 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("certainty", [0.0, 3.0])
def test_scores_as_brute_force_does(spark, monkeypatch, certainty):
    monkeypatch.setattr(recommend, "CERTAINTY", certainty)
    random.seed(5)
    # Baskets made up for the test: two kinds of buyers, one who has nearly everything, unknown orders and products.
    orders = [(o, o % 23 if o % 23 else None) for o in range(160)]
    lines = [(random.randint(0, 170), random.choice([random.randint(0, 9), random.randint(0, 24)]) + 5 * (o % 2)) for o in range(420)] + [(22, p) for p in range(27)]
    tables = {"order_header": spark.createDataFrame(orders, "order_id bigint, buyer_id bigint"),
              "order_line": spark.createDataFrame([*lines, *lines[:30]], "order_id bigint, product_id bigint"),
              "product": spark.createDataFrame([(p,) for p in range(26)], "product_id bigint")}
    got = [(r.buyer_id, r.rank, r.product_id, round(r.score, 9) + 0.0) for r in buyer_product_recommendations(spark, tables, k=6).collect()]
    assert sorted(got, key=str) == expected(orders, lines, set(range(26)), 6)


def test_scores_in_parts_and_blocks_without_shuffling_buyers_times_products(spark, monkeypatch):
    monkeypatch.setattr(recommend, "PURCHASES", 20)
    monkeypatch.setattr(recommend, "PAIRS", 15)
    monkeypatch.setattr(recommend, "CERTAINTY", 0.0)
    random.seed(8)
    # Orders made up for the test: few buyers, so some parts have none.
    orders = [(o, o % 9) for o in range(60)]
    lines = [(random.randint(0, 59), random.randint(0, 9) + 5 * (o % 2)) for o in range(150)]
    tables = {"order_header": spark.createDataFrame(orders, "order_id bigint, buyer_id bigint"),
              "order_line": spark.createDataFrame(lines, "order_id bigint, product_id bigint"),
              "product": spark.createDataFrame([(p,) for p in range(15)], "product_id bigint")}
    found = buyer_product_recommendations(spark, tables, k=3)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(buyer_id#\d+L?, product_id", plan)
    got = [(r.buyer_id, r.rank, r.product_id, round(r.score, 9) + 0.0) for r in found.collect()]
    assert sorted(got, key=str) == expected(orders, lines, set(range(15)), 3)


def test_finds_the_next_purchases_about_as_well_as_popularity(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    t = {name: spark.read.parquet(f"{folder}/{name}.parquet") for name in ("order_header", "order_line", "product")}
    last = t["order_header"].groupBy("buyer_id").agg(F.max(F.struct("order_date", "order_id")).alias("last"), F.count("*").alias("n")).where("n > 1")
    known = {**t, "order_header": t["order_header"].join(last.select(F.col("last.order_id").alias("order_id")), "order_id", "left_anti")}
    before = {tuple(r) for r in recommend.buyer_products(open_tables(spark, known)).collect()}
    after = {tuple(r) for r in recommend.buyer_products(open_tables(spark, t)).collect()} - before
    popular = [p for p, _ in sorted(Counter(p for _, p in before).items(), key=lambda x: (-x[1], x[0]))]
    by_popularity = {(b, p) for b in {b for b, _ in before} for p in [p for p in popular if (b, p) not in before][:10]}
    got = {(r.buyer_id, r.product_id) for r in buyer_product_recommendations(spark, known).collect()}
    assert len(got & after) >= 0.75 * len(by_popularity & after) > 50
