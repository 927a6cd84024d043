"""Every report with reference SQL agrees with it on DuckDB, at sf0.01 and on odd rows."""

import os

import pytest

from tally.plans.sql import available, statement
from tests.oracle import compare, connect
from tests.reports import ORDERED, report

NAMES = available()


@pytest.fixture(scope="module")
def duck_sf(data_dir):
    return connect(os.path.join(data_dir, "sf0.01"))


@pytest.fixture(scope="module")
def duck_odd(data_dir):
    return connect(os.path.join(data_dir, "odd"))


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_at_sf001(spark, data_dir, duck_sf, name):
    df = report(name)(spark, os.path.join(data_dir, "sf0.01"))
    compare(df, duck_sf, statement(name), ordered=name in ORDERED)


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_on_odd_rows(spark, data_dir, duck_odd, name):
    df = report(name)(spark, os.path.join(data_dir, "odd"))
    compare(df, duck_odd, statement(name), ordered=name in ORDERED)
