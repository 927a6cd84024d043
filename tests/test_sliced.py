import random

from pyspark.sql import functions as F

from tally.operators.sliced import previous_in_group, total_before


def rows_of(spark):
    random.seed(4)
    # Group 1 holds most rows; values are made up for the test.
    rows = [(random.choice([1, 1, 1, 2, 3, None]), random.randint(0, 40), i, random.randint(-2, 5)) for i in range(400)]
    return rows, spark.createDataFrame(rows, "g int, day int, id int, n int").repartition(5)


def test_previous_row_across_slices(spark):
    rows, table = rows_of(spark)
    got = previous_in_group(table, ["g"], F.expr("day div 7"), ["day", "id"], {"before": "id", "n_before": "n"})
    assert got.columns == ["g", "day", "id", "n", "before", "n_before"]
    want = []
    for group in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == group), key=lambda r: r[1:3])
        want += [(*r, *(own[i - 1][2:4] if i else (None, None))) for i, r in enumerate(own)]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_running_total_across_slices(spark):
    rows, table = rows_of(spark)
    got = total_before(table, ["g"], F.expr("day div 7"), ["day", "id"], "n", "total")
    want = []
    for group in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == group), key=lambda r: r[1:3])
        want += [(*r, sum(o[3] for o in own[:i])) for i, r in enumerate(own)]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
