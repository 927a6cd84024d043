import os

import pytest
from pyspark.sql import functions as F

from tally.plans.net_sales import refresh_net_sales
from tally.plans.sql import statement
from tests.oracle import compare, connect


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def files(folder):
    return {os.path.join(at, name): os.stat(os.path.join(at, name)).st_mtime_ns for at, _, names in os.walk(folder) for name in names}


def test_resumes_after_stops_and_rests_without_new_input(spark, small, scratch):
    sql, duck = statement("refresh_net_sales"), connect(small)
    refresh_net_sales(spark, small, output=scratch, stop_after=2)
    # A stop in the middle of a batch leaves a folder without commit marker.
    broken = f"{scratch}/net_sales/through=20990101T000000000000"
    refresh_net_sales(spark, small, output=scratch, stop_after=1).write.parquet(broken)
    os.remove(f"{broken}/_SUCCESS")
    compare(refresh_net_sales(spark, small, output=scratch), duck, sql)
    before = files(scratch)
    compare(refresh_net_sales(spark, small, output=scratch), duck, sql)
    assert files(scratch) == before


def test_takes_in_what_arrives_later(spark, small, scratch):
    """Headers, lines and returns of one order reach the job in any order."""
    names = ("order_header", "order_line", "line_return", "product", "product_subcategory")
    t = {name: spark.read.parquet(f"{small}/{name}.parquet") for name in names}
    # Arrival times are made up for the test: independent of each other, copies of a line together.
    for name, key in (("order_header", "order_id"), ("order_line", "line_id"), ("line_return", "return_id")):
        later = F.timestamp_add("DAY", F.pmod(F.xxhash64(key), F.lit(900)).cast("int"), F.lit("2024-01-01").cast("timestamp_ntz"))
        t[name] = t[name].withColumn("modified_at", later)
    compare(refresh_net_sales(spark, t, output=scratch, batch_unit="quarter"), connect(small), statement("refresh_net_sales"))
    assert len(os.listdir(f"{scratch}/net_sales")) == 1
