"""Every report runs on empty tables (same schemas, no rows) and agrees with its SQL."""

import os
import tempfile

import pytest

from tally.plans import approx, mining
from tally.plans.sql import available, statement
from tests.oracle import compare, connect
from tests.reports import ORDERED, report

OTHERS = [approx.approx_distinct_buyers_per_territory_year, approx.approx_distinct_products_per_seller,
          approx.approx_subtotal_quantiles, approx.approx_heavy_hitter_products,
          approx.sample_orders_per_territory, mining.frequent_product_sets, mining.buyer_segments,
          mining.territory_sales_forecast, mining.student_pass_prediction]


@pytest.fixture(scope="module")
def empty(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    out = tempfile.mkdtemp(prefix="tally-empty-")
    for name in os.listdir(src):
        spark.read.parquet(os.path.join(src, name)).limit(0).write.parquet(os.path.join(out, name))
    return out


@pytest.mark.parametrize("name", available())
def test_reports_with_sql(spark, empty, name):
    compare(report(name)(spark, empty), connect(empty), statement(name), ordered=name in ORDERED)


@pytest.mark.parametrize("fn", OTHERS, ids=lambda f: f.__name__)
def test_other_reports_return_nothing(spark, empty, fn):
    assert fn(spark, empty).collect() == []
