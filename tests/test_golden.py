"""The eight core reports on hand-sized tables with known answers."""

import datetime as dt
from decimal import Decimal as D

import pytest

from tally.plans import coverage, sales, school
from tests.fixtures import tables


@pytest.fixture(scope="module")
def t(spark):
    return tables(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_top_products_groups_by_id_and_cuts_before_names(spark, t):
    assert rows(sales.top_products_by_units(spark, t, k=3)) == [
        (5, "Pump", 15), (3, "Lamp", 13), (1, "Road", 8)]


def test_lines_of_year_include_both_boundaries(spark, t):
    got = {(r[0], r[2], r[3], r[4]) for r in rows(sales.order_lines_of_year(spark, t, year=2000))}
    assert got == {(1, 1, 3, 100), (1, 2, 1, 100), (2, 1, 3, 101), (2, 3, 9, 101), (4, 1, 1, 102),
                   (4, 6, 2, 102), (6, 2, 4, 101)}


def test_top_priced_products_with_top_buyer(spark, t):
    got = rows(sales.top_priced_products_with_top_buyer(
        spark, t, start=dt.datetime(2000, 1, 1), end=dt.datetime(2001, 1, 1), min_list_price=1000, k=10))
    assert [(r[1], r[2], r[4], r[5], r[6]) for r in got] == [
        ("Road", 7, "Hub", D("10.6666"), D("1500")),
        ("Trail", 5, "Di ", D("25"), D("2000")),
        ("Loose", 2, " ", D("40"), D("1200"))]


def test_sellers_above_average_is_strict(spark, t):
    assert rows(sales.sellers_above_territory_average(spark, t, territory="North")) == [
        (1, "Ana Ruiz", D("300"), D("200"))]


@pytest.mark.parametrize("min_orders,min_sales", [(1, 0), (0, 500)])
def test_territory_year_sales_thresholds_are_strict(spark, t, min_orders, min_sales):
    assert rows(sales.territory_year_sales(spark, t, min_orders=min_orders, min_sales=min_sales)) == [
        ("North", 2000, 3, D("1400"))]


@pytest.mark.parametrize("category,expected", [
    ("Cycles", [(1, "Ana Ruiz")]), ("Gear", [(3, "Cy Oak")]), ("Empty", []), ("Nope", [])])
def test_sellers_covering_category(spark, t, category, expected):
    assert rows(coverage.sellers_covering_category(spark, t, category=category)) == expected


def test_category_best_sellers_merges_namesakes(spark, t):
    assert rows(sales.category_best_sellers(spark, t)) == [("Cycles", "Road", 8), ("Gear", "Lamp", 16)]


@pytest.mark.parametrize("teacher,expected", [
    ("T1", {"s1", "s3"}), ("T2", {"s3"}), ("T3", set()), ("T9", set())])
def test_students_passing_all_both_ways(spark, t, teacher, expected):
    by_count = {r[0] for r in rows(school.students_passing_all_teacher_courses(spark, t, teacher))}
    by_difference = {r[0] for r in rows(school.students_passing_all_by_difference(spark, t, teacher))}
    assert by_count == by_difference == expected


def test_missing_teacher_courses(spark, t):
    got = set(rows(school.missing_teacher_courses(spark, t, "T1")))
    assert got == {("s2", "B"), ("s4", "A"), (None, "A"), (None, "B")}


def test_buyer_directory_names(spark, t):
    assert set(rows(sales.buyer_directory(spark, t))) == {
        (100, "store", "Hub"), (101, "person", "Di "), (102, "unknown", " ")}
