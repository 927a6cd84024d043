"""Physical plans have the shape the reports are designed for."""

import os

import pytest
from pyspark.sql import functions as F

from tally.plans import coverage, mining, orders, quality, returns, sales, school


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_top_k_avoids_a_global_sort(spark, sf):
    p = plan(sales.top_products_by_units(spark, sf))
    assert "TakeOrderedAndProject" in p


def test_top_one_per_group_limits_before_the_shuffle(spark, sf):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for df in (sales.category_best_sellers(spark, sf), sales.top_buyer_per_territory(spark, sf)):
            p = plan(df)
            assert p.count("WindowGroupLimit") >= 2, p
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_top_buyer_is_chosen_inside_the_product_aggregation(spark, sf):
    p = plan(sales.top_buyer_per_product(spark, sf))
    assert "partial_min" in p and "Window" not in p


def test_year_filter_reaches_the_scan(spark, sf):
    p = plan(sales.order_lines_of_year(spark, sf, year=2024))
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date" in p


def test_scans_read_only_needed_columns(spark, sf):
    p = plan(sales.top_products_by_units(spark, sf))
    assert "ReadSchema: struct<line_id:bigint,product_id:bigint,qty:int>" in p


@pytest.mark.parametrize("make", [
    lambda s, d: sales.top_priced_products_with_top_buyer(s, d),
    lambda s, d: sales.sellers_above_territory_average(s, d),
    lambda s, d: sales.territories_above_average_sales(s, d),
    lambda s, d: coverage.sellers_covering_category(s, d),
    lambda s, d: coverage.seller_category_gaps(s, d),
    lambda s, d: school.students_passing_all_teacher_courses(s, d),
    lambda s, d: school.missing_teacher_courses(s, d),
    lambda s, d: quality.validate_order_headers(s, d),
])
def test_no_cartesian_products_or_row_python(spark, sf, make):
    p = plan(make(spark, sf))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in p, node


def test_period_lines_are_cut_to_the_period_before_they_are_de_duplicated(spark, sf):
    import datetime as dt

    from tally.plans.common import header_lines
    from tally.sources.tables import open_tables
    t = open_tables(spark, sf)
    start, end = dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1)
    found = header_lines(t, ["order_date"], ["product_id", "qty"], start, end)
    # Deeper plan nodes print later.
    p = plan(found)
    assert p.index("keys=[line_id") < p.index("getbit")
    every = header_lines(t, ["order_date"], ["product_id", "qty"]).where(
        (F.col("order_date") >= F.lit(start)) & (F.col("order_date") < F.lit(end)))
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, every.collect())) != []


def test_above_average_reads_the_orders_once(spark, sf):
    assert plan(sales.sellers_above_territory_average(spark, sf)).count("subtotal:decimal") == 1


@pytest.mark.parametrize("report, column", [
    (sales.special_offer_uplift, "line_id:bigint"), (sales.territory_year_growth, "subtotal:decimal"),
    (sales.seller_territory_share, "subtotal:decimal"), (sales.buyer_first_purchase_cohorts, "subtotal:decimal"),
    (mining.territory_sales_forecast, "subtotal:decimal"), (orders.month_close_restatements, "subtotal:decimal"),
    (returns.product_return_rates, "product_id:bigint")], ids=lambda x: getattr(x, "__name__", ""))
def test_large_tables_are_read_once(spark, sf, report, column):
    scans = [line for line in plan(report(spark, sf)).splitlines() if "ReadSchema" in line and column in line]
    assert len(scans) == 1, scans


def test_returns_join_the_lines_where_they_are(spark, sf):
    # Lines are spread by line_id once, to drop repeated deliveries.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        p = plan(returns.product_return_rates(spark, sf))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert p.count("Exchange hashpartitioning(line_id") == 2
