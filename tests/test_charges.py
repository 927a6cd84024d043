import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tally.plans.orders import allocate_order_charges
from tests.oracle import connect


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_charges_are_spread_to_the_last_unit(spark, data_dir, scratch, folder):
    tables = os.path.join(data_dir, folder)
    allocate_order_charges(spark, tables, output=scratch)
    duck = connect(tables)
    duck.execute(f"CREATE VIEW shares AS FROM '{scratch}/charged_lines/*.parquet'; CREATE VIEW uncharged AS FROM '{scratch}/uncharged_orders/*.parquet'")
    # Every order's shares, or its place among those without lines, account for its charges.
    assert duck.execute("""
        SELECT count(*) FROM order_header h LEFT JOIN (SELECT order_id, sum(tax_share) AS tax, sum(freight_share) AS freight FROM shares GROUP BY 1) s USING (order_id)
        LEFT JOIN uncharged u USING (order_id)
        WHERE coalesce(s.tax, u.tax_amount) IS DISTINCT FROM h.tax_amount OR coalesce(s.freight, u.freight) IS DISTINCT FROM h.freight
           OR (s.order_id IS NULL) = (u.order_id IS NULL)""").fetchone() == (0,)
    off = duck.execute("""
        WITH lines AS (SELECT DISTINCT line_id, order_id, greatest(0, coalesce(qty * CAST(unit_price * (1 - unit_price_discount) AS DOUBLE), 0)) AS weight FROM order_line),
             parts AS (SELECT *, sum(weight) OVER o AS total, count(*) OVER o AS many FROM lines WINDOW o AS (PARTITION BY order_id))
        SELECT max(abs(tax_share - tax_amount * part)), max(abs(freight_share - freight * part)), count(*), count(DISTINCT line_id)
        FROM (SELECT *, if(total > 0, weight / total, 1 / many) AS part FROM parts) JOIN order_header USING (order_id) JOIN shares USING (line_id)""").fetchone()
    assert off[0] < 0.0001 + 1e-9 and off[1] < 0.0001 + 1e-9 and off[2] == off[3] == duck.execute("SELECT count(*) FROM shares").fetchone()[0] > 0


def test_lines_without_value_share_alike(spark, scratch):
    # Made up for the test: no line of the first order has a value.
    lines = [(1, 1, 0, None), (1, 2, 3, None), (1, 3, -1, D("5")), (2, 4, 1, D("1")), (2, 5, 2, D("1")), (2, 5, 2, D("1")), (9, 6, 1, D("1"))]
    tables = {"order_line": spark.createDataFrame(lines, "order_id bigint, line_id bigint, qty int, unit_price decimal(19,4)").withColumn("unit_price_discount", F.lit(0).cast("decimal(10,4)")),
              "order_header": spark.createDataFrame([(1, D("1"), D("0")), (2, D("0.0001"), D("-10")), (3, D("7"), D("8"))], "order_id bigint, tax_amount decimal(19,4), freight decimal(19,4)")}
    got = {r.line_id: (r.tax_share, r.freight_share) for r in allocate_order_charges(spark, tables, output=scratch).collect()}
    assert got == {1: (D("0.3333"), 0), 2: (D("0.3333"), 0), 3: (D("0.3334"), 0), 4: (0, D("-3.3333")), 5: (D("0.0001"), D("-6.6667"))}
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/uncharged_orders").collect()] == [(3, D("7"), D("8"))]
