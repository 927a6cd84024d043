"""Reports stay exact when one line's copies or one buyer hold a third of all rows.

The skewed tables are built from sf0.001: one order line is delivered again
until its copies are a third of the line table, and one buyer gets a third of
the order headers.  The values are derived from the real tables; only the
repetition and the reassignment are made up.
"""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tally.plans.sql import available, statement
from tests.oracle import compare, connect
from tests.reports import ORDERED, report

SLOW = {"merge_order_lines_incremental", "run_sales_reports"}


@pytest.fixture(scope="module")
def skewed(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    out = tempfile.mkdtemp(prefix="tally-skewed-")
    for path in os.listdir(src):
        name = path[: -len(".parquet")]
        df = spark.read.parquet(os.path.join(src, path))
        if name == "order_line":
            n = df.count()
            hot = df.orderBy("line_id").limit(1)
            copies = hot.select("*", F.explode(F.sequence(F.lit(1), F.lit(n // 2))).alias("__k")).drop("__k")
            df = df.unionByName(copies)
        elif name == "order_header":
            hot_buyer = df.agg(F.min("buyer_id")).first()[0]
            df = df.withColumn("buyer_id", F.when(F.col("order_id") % 3 == 0, F.lit(hot_buyer))
                               .otherwise(F.col("buyer_id")))
        df.write.parquet(os.path.join(out, f"{name}.parquet"))
    return out


@pytest.mark.parametrize("name", [n for n in available() if n not in SLOW])
def test_matches_sql_on_skewed_tables(spark, skewed, name):
    compare(report(name)(spark, skewed), connect(skewed), statement(name), ordered=name in ORDERED)
