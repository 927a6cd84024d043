"""Reports over published (de-duplicated, bucketed) tables: same rows, fewer shuffles."""

import os

import pytest

from tally.plans import coverage, loads, sales
from tally.sources.tables import catalog_tables


@pytest.fixture(scope="module")
def published(spark, data_dir):
    import tempfile
    folder = tempfile.mkdtemp(prefix="tally-published-")
    loads.publish_tables(spark, os.path.join(data_dir, "sf0.01"), "tally_published", buckets=8,
                         location=folder).collect()
    return catalog_tables(spark, "tally_published")


@pytest.mark.parametrize("report", [
    sales.category_year_units, sales.top_buyer_per_product, sales.category_best_sellers,
    sales.top_products_by_units, coverage.sellers_covering_category, sales.late_order_lines,
    sales.top_priced_products_with_top_buyer,
])
def test_same_rows_as_raw_tables(spark, data_dir, published, report):
    raw = report(spark, os.path.join(data_dir, "sf0.01"))
    assert sorted(map(tuple, report(spark, published).collect())) == sorted(map(tuple, raw.collect()))


def test_header_line_join_needs_no_shuffle(spark, published):
    """With both order tables too large to broadcast, matching buckets join in place."""
    from tally.plans.common import header_lines
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = header_lines(published, ["buyer_id"], ["product_id", "qty"])
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan
    assert "Exchange" not in plan


def test_publishing_again_after_the_catalog_forgot_the_tables(spark, data_dir):
    import tempfile
    folder = tempfile.mkdtemp(prefix="tally-republish-")
    src = os.path.join(data_dir, "sf0.001")
    first = dict(loads.publish_tables(spark, src, "tally_republish", buckets=4, location=folder).collect())
    # A new session's catalog does not know the tables; their files remain.
    for name in first:
        spark.sql(f"DROP TABLE tally_republish.{name}")
    again = dict(loads.publish_tables(spark, src, "tally_republish", buckets=4, location=folder).collect())
    assert again == first
