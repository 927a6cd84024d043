import heapq
import random
import re
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.source_mixing import apportion, mix_sources


def targets(sizes, weights=(1, 2, 3), most=3):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full = {}
    while True:
        left = sum(sizes.values()) - sum(full.values())
        rest = [s for s in order if s not in full]
        share = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        over = [s for s in rest if share[s] > most * sizes[s]]
        if not over:
            return full | share
        full |= {s: most * sizes[s] for s in over}


def test_quotas_are_the_highest_quotients(spark):
    random.seed(5)
    votes = [(i, random.choice([0.0, 1.0, 5.5, random.random() * 900])) for i in range(60)]
    for seats in (3, 40, 1_000):
        got = {r.cell: r.quota for r in apportion(spark.createDataFrame(votes, "cell int, votes double"), "votes", F.lit(seats)).collect()}
        won, heap = dict.fromkeys(range(60), 0), [(-v, -v, i) for i, v in votes if v]
        heapq.heapify(heap)
        for _ in range(seats):
            _, v, i = heapq.heappop(heap)
            won[i] += 1
            heapq.heappush(heap, (v / (2 * won[i] + 1), v, i))
        assert sum(got.values()) == seats
        quotient = [won[i] - got.get(i, 0) for i, _ in votes]
        # Cells with equal votes may trade their last seat.
        assert sum(quotient) == 0 and all(abs(q) <= 1 for q in quotient)
        assert all(got.get(i, 0) == won[i] for i, v in votes if v not in (1.0, 5.5))


def test_mixture_meets_targets(spark):
    random.seed(2)
    rows = [(i, "a\x0bb  c\n" * random.randint(0, 40), random.choice(["x", "x", "x", "x", "É", "b", "tiny", None] if i % 9 else ["tiny"])) for i in range(3_000)]
    rows += [(9_000, None, "x"), (9_001, " \t", "only blanks"), (9_002, "w " * 9_000, "b"), (None, "no id", "b"), (5, rows[5][1], rows[5][2])]
    table = spark.createDataFrame([(*r, 0, 0) for r in rows], "doc_id long, text string, source string, size int, shard int")
    out = mix_sources(table.repartition(4)).collect()
    assert sorted(map(str, out)) == sorted(map(str, mix_sources(table.repartition(7)).collect()))
    assert sorted(str((r.doc_id, r.size)) for r in out) == sorted(str((i, len(re.findall(r"[^\x20\x09-\x0D]+", t or "")))) for i, t, _ in rows)
    sizes, taken = {}, {}
    for r in out:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        assert 0 <= r.taken <= 3 * r.size
    want = targets(sizes)
    for r in out:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
    for source, target in want.items():
        assert taken[source] == pytest.approx(target, rel=0.02, abs=20)


@pytest.mark.parametrize("small, weights", [(5, (1, 2, 3)), (5_000_000, (1, 5_000))])
def test_small_targets_are_met_beside_large_ones(spark, small, weights):
    # "a" has few words, or many words and little weight; "b" has 10 million words.
    sizes = {"a": small, "b": 10_000_000}
    each = {source: min(size, 10_000) for source, size in sizes.items()}
    table = reduce(DataFrame.union, [
        spark.range(sizes[s] // each[s]).select(F.concat(F.lit(s), "id").alias("doc_id"), F.repeat(F.lit("w "), each[s]).alias("text"), F.lit(s).alias("source"))
        for s in sizes])
    taken = {r.source: r.taken for r in mix_sources(table, weights).groupBy("source").agg(F.sum("taken").alias("taken")).collect()}
    for source, target in targets(sizes, weights).items():
        assert taken[source] == pytest.approx(target, rel=0.02)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_nothing_to_mix(spark, texts):
    table = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    assert [r.taken for r in mix_sources(table).collect()] == [0] * len(texts)
