import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tally.llm.decontamination import contained_items, drop_contaminated, longest_tiles, needed_seeds
from tally.llm.words import windows


def tiled(item, text, tile):
    """Words that greedy string tiling marks, found by trying every pair of places."""
    used, seen, total = set(), set(), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                n = 0
                while i + n < len(item) and j + n < len(text) and item[i + n] == text[j + n] and i + n not in used and j + n not in seen:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < tile:
            return total
        used |= set(range(i, i + n))
        seen |= set(range(j, j + n))
        total += n


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=16), st.lists(st.integers(0, 3), max_size=24), st.integers(1, 4))
def test_tiles_are_greedy(item, text, tile):
    a, b = (np.array(x, np.uint64) for x in (item, text))
    tiles = longest_tiles(a, b, tile)
    for i, j, n in tiles:
        assert n >= tile and item[i:i + n] == text[j:j + n]
    for at in (0, 1):
        marked = [x for t in tiles for x in range(t[at], t[at] + t[2])]
        assert len(marked) == len(set(marked))
    assert [n for *_, n in tiles] == sorted((n for *_, n in tiles), reverse=True)
    assert sum(n for *_, n in tiles) == tiled(item, text, tile)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(0, 3), min_size=2, max_size=16), st.lists(st.integers(0, 3), max_size=24), st.integers(0, 9))
def test_needed_seeds_miss_no_contained_item(item, text, seed):
    a, b = (np.array(x, np.uint64) for x in (item, text))
    runs = windows(a, 2)
    held = np.random.default_rng(seed).integers(1, 5, 4 ** 2)[(runs % np.uint64(16)).astype(int)]  # equal runs are held alike
    needed = needed_seeds(runs, held, 2, 0.5 * len(a))
    if sum(n for *_, n in longest_tiles(a, b, 2)) >= 0.5 * len(a):
        assert np.isin(needed, windows(b, 2)).any()


def test_a_phrase_in_many_items_pairs_nothing(spark):
    random.seed(2)
    words = lambda n: " ".join(f"w{random.randrange(100_000)}" for _ in range(n))
    phrase = "which of the following statements is true"
    tests = spark.createDataFrame([(i, f"{words(12)} {phrase}") for i in range(1_000)], "item_id long, text string").cache()
    rows = [(i, f"{words(20)} {phrase} {words(20)}") for i in range(10_000)] + [(20_000, f"{words(9)} {tests.first().text}")]
    found = contained_items(spark.createDataFrame(rows, "doc_id long, text string"), tests)
    assert [(r.doc_id, r.item_id) for r in found.collect()] == [(20_000, 0)]


def test_catches_edited_and_reordered_passages(spark):
    random.seed(1)
    words = lambda n: [f"w{random.randrange(10_000)}" for _ in range(n)]
    items = [words(n) for n in (20, 40, 60, 300)]
    benchmark = [(i, " ".join(x)) for i, x in enumerate(items)] + [(7, None), (8, ""), (9, "too short"), (None, "an item that has no id at all")]
    clean = [(100 + i, " ".join(words(200))) for i in range(200)] + [(1, None), (2, ""), (3, "too short"), (4, " ".join(words(30) + items[1][:15] + words(9)))]
    edited = [w if i % 12 else "changed" for i, w in enumerate(items[2])]
    leaks = [(500, " ".join(words(50) + items[0] + words(50))), (501, ", ".join(items[1]).upper()), (502, " ".join(items[3][150:] + words(20) + items[3][:150])),
             (503, " ".join(edited)), (504, " ".join(words(20_000) + items[0])), (None, " ".join(items[0])), (505, "So: an item that has no id at all.")]
    rows = clean + leaks + [leaks[0]]
    table = spark.createDataFrame([(*r, 1, "s") for r in rows], "doc_id long, text string, item_id int, print string").repartition(3)
    tests = spark.createDataFrame(benchmark, "item_id long, text string")
    found = [(r.doc_id, r.item_id) for r in contained_items(table, tests).collect()]
    assert sorted(found, key=str) == sorted([(500, 0), (500, 0), (501, 1), (502, 3), (503, 2), (504, 0), (None, 0), (505, None)], key=str)
    kept = drop_contaminated(table, tests)
    assert kept.columns == table.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == sorted(clean, key=lambda r: r[0])
    assert contained_items(table, tests.limit(0)).isEmpty() and contained_items(table.limit(0), tests).isEmpty()
    assert drop_contaminated(table, tests.limit(0)).count() == len(rows)
