"""Operators on small made-up frames, including NULLs and ties."""

import pytest
from pyspark.sql import functions as F

from tally.functions.names import full_name
from tally.functions.time import parse_moment, whole_days_between
from tally.operators.compare import above_average
from tally.operators.lookup import flatten_hierarchy, resolve_label
from tally.operators.ranking import attach_top_contributor, best_in_group, top_groups, top_n_per_group
from tally.operators.summary import yearly_summary


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def sales(spark):
    # Made-up sales rows: (group, member, amount); members b and c tie in g1.
    return spark.createDataFrame(
        [("g1", "a", 5), ("g1", "b", 3), ("g1", "c", 3), ("g1", "a", 1), ("g2", "d", 4),
         ("g2", None, 9), ("g3", "e", None)],
        "grp string, member string, amount int")


def test_top_groups_breaks_ties_by_key(spark, sales):
    assert [tuple(r) for r in top_groups(sales, "member", F.sum("amount"), 3).collect()] == [
        (None, 9), ("a", 6), ("d", 4)]


def test_top_n_per_group_ranks_with_tie_break(spark, sales):
    out = top_n_per_group(sales.where("member is not null"), "grp",
                          [F.col("amount").desc_nulls_last(), F.col("member").asc()], 2, rank_col="rank")
    assert rows(out.select("grp", "rank", "member")) == [
        ("g1", 1, "a"), ("g1", 2, "b"), ("g2", 1, "d"), ("g3", 1, "e")]


def test_best_in_group_ignores_null_measures_unless_alone(spark, sales):
    per = sales.groupBy("grp", "member").agg(F.sum("amount").alias("total"))
    out = per.groupBy("grp").agg(best_in_group("total", "member", "winner"))
    assert rows(out) == [("g1", "a"), ("g2", None), ("g3", "e")]


def test_attach_top_contributor_drops_rows_without_one(spark, sales):
    left = spark.createDataFrame([("g1",), ("g9",)], "grp string")
    out = attach_top_contributor(left, sales.where("member is not null"), "grp", "member",
                                 F.sum("amount"))
    assert rows(out) == [("g1", "a", 6)]


def test_above_average_per_peer_group_and_globally(spark, sales):
    per = above_average(sales.where("amount is not null"), ["grp"], "member", F.sum("amount"),
                        mean_of=lambda total, n: total / n)
    assert rows(per.select("grp", "member")) == [("g1", "a"), ("g2", None)]
    overall = above_average(sales.where("amount is not null"), [], "member", F.sum("amount"),
                            mean_of=lambda total, n: total / n)
    assert {r[0] for r in overall.select("member").collect()} == {None, "a"}


def test_yearly_summary_groups_by_calendar_year(spark):
    df = spark.createDataFrame(
        [("x", parse_moment("20001231"), 1), ("x", parse_moment("2001-01-01T00:00:00"), 2)],
        "k string, ts timestamp_ntz, v int")
    out = yearly_summary(df, ["k"], "ts", [F.sum("v").alias("v")], having=F.col("v") > 1)
    assert rows(out) == [("x", 2001, 2)]


def test_resolve_label_takes_first_matching_lookup(spark):
    base = spark.createDataFrame([(1, 10, 20), (2, None, 21), (3, None, None)],
                                 "id long, a_id long, b_id long")
    a = spark.createDataFrame([(10, "A-ten")], "a_id long, name string")
    b = spark.createDataFrame([(20, None), (21, "B-21")], "b_id long, name string")
    out = resolve_label(base, [(a, "a_id", "a_id", F.col("name")), (b, "b_id", "b_id", F.col("name"))],
                        "label", default=F.lit("?"), source="src", source_names=["a", "b"],
                        default_source="none")
    assert rows(out.select("id", "label", "src")) == [(1, "A-ten", "a"), (2, "B-21", "b"), (3, "?", "none")]


def test_flatten_hierarchy_drops_orphans(spark):
    leaf = spark.createDataFrame([(1, 5), (2, 6), (3, None)], "leaf long, mid long")
    mid = spark.createDataFrame([(5, 7), (6, 8)], "mid long, top long")
    top = spark.createDataFrame([(7, "T7")], "top long, top_name string")
    assert rows(flatten_hierarchy(leaf, [(mid, "mid"), (top, "top")]).select("leaf", "top_name")) == [
        (1, "T7")]


def test_full_name_and_whole_days(spark):
    df = spark.createDataFrame([("Ana", None, parse_moment("20240101"), parse_moment("2024-01-31T23:59:59"))],
                               "f string, l string, a timestamp_ntz, b timestamp_ntz")
    assert df.select(full_name("f", "l"), whole_days_between("a", "b")).first() == ("Ana ", 30)
