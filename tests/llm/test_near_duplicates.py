import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tally.llm.near_duplicates import _block_pairs, _pairs_apart, indexed_words, near_duplicates


def shingles(text, width):
    words = [w for w in "".join(c.lower() if c < "\x80" else c for c in text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def expected(rows, width, percent):
    sets = [(i, shingles(t, width)) for i, t in rows]
    parent = {i: i for i, _ in rows}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for n, (i, a) in enumerate(sets):
        for j, b in sets[:n]:
            if a and b and 100 * len(a & b) >= percent * len(a | b) and root(i) != root(j):
                parent[max(root(i), root(j))] = min(root(i), root(j))
    return {(i, len(s), root(i) if i is not None else None) for i, s in sets}


@pytest.mark.parametrize("percent", [80, 85])
def test_similar_sets_share_an_indexed_word(percent):
    rng = np.random.default_rng(4)
    for size in [1, 2, 5, 6, 7, 9, 13, 20, 34, 57, 130, 400, 3_000] * 8:
        base = rng.integers(0, 2 ** 63, 3 * size).astype(np.uint64)
        # Take out x and put in y so that the similarity is just high enough.
        x = int(rng.integers(0, size * (100 - percent) // 100 + 1))
        y = (size - x) * 100 // percent - size
        other = np.concatenate((base[x:size], base[size:size + max(0, y)]))
        assert set(indexed_words(np.unique(base[:size]), percent)) & set(indexed_words(np.unique(other), percent)), (size, x, y)


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80)])
def test_components_as_brute_force(spark, width, percent):
    random.seed(width)
    passage = [f"p{i}" for i in range(40)]
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "one"), (4, "ONE"), (5, "a b c"), (6, "a b\x0bc"), (7, "a b É"), (8, "a b é"), (9, "long " * 9_000)]
    for family in range(25):
        base = [f"w{random.randrange(4000)}" for _ in range(random.choice([6, 12, 30, 90, 300]))]
        if family % 3 == 0:
            base[3:3] = passage
        for _ in range(random.choice([1, 4, 12])):
            base = list(base)
            for _ in range(random.choice([0, 1, 1, 2, 5])):
                base[random.randrange(len(base))] = random.choice(["x", "y", "z", f"n{random.random()}"])
            rows.append((len(rows), " ".join(base)))
    rows += [(1_000 + i, "many copies of one and the same text here") for i in range(60)] + [(None, rows[20][1]), rows[20]]
    table = spark.createDataFrame([(*r, 0, "s") for r in rows], "doc_id long, text string, size int, word string").repartition(5)
    out = near_duplicates(table, width, percent).collect()
    assert len(out) == len(rows)
    ids = [r for r in rows if r[0] is not None]
    assert {tuple(r) for r in out if r.doc_id is not None} == expected(ids, width, percent)
    assert [r.component_id for r in out if r.doc_id is None] == [None]


def test_pairs_of_groups_under_one_word(spark):
    random.seed(6)
    # The groups of each word; all sketches are equal, so every pair of two groups may link.
    words = [[7] * 50 + [8], [1] + [7] * 50, [3] * 20 + [5] + [7] * 20, [random.randrange(9) for _ in range(45)], list(range(30)), [4] * 40, [1, 2], [2, 2]]
    rows = [(word, 1_000 * word + i, group, 9, 0, 0, 0, 0) for word, groups in enumerate(words) for i, group in enumerate(groups)]
    random.shuffle(rows)
    table = spark.createDataFrame(rows, "word long, doc_id long, group long, size long, s0 long, s1 long, s2 long, s3 long")
    want = {(x[1], y[1]) for x in rows for y in rows if x[0] == y[0] and x[1] < y[1] and x[2] != y[2]}
    for spread in (4, 10, 1_000):
        assert {tuple(r) for r in _pairs_apart(table, 80, spread).collect()} == want


def test_one_outsider_does_not_compare_a_group_with_itself(spark):
    placed = spark.range(1, 10_001).select(
        F.lit(1).alias("word"), F.col("id").alias("doc_id"), F.when(F.col("id") < 10_000, 1).otherwise(2).alias("group"), F.lit(9).alias("size"),
        *[F.lit(0).alias(f"s{i}") for i in range(4)], F.col("id").alias("at"), F.lit(10_000).alias("many"))
    pairs = _block_pairs(placed, 100).groupBy("word").agg(F.max("group").alias("group")).collect()
    assert len(pairs) == 100 and {r.group for r in pairs} == {2}


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
