import random
from collections import defaultdict

import numpy as np
import pytest

from tally.llm import line_dedup
from tally.llm.line_dedup import drop_repeated_lines
from tally.llm.perfect_hash import PerfectHash

BLANKS = " \t\n\x0b\x0c\r"


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def expected(rows, min_chars=20, min_documents=3):
    holders = defaultdict(list)
    for at, (doc_id, text) in enumerate(rows):
        for key in {lower(line.strip(BLANKS)) for line in (text or "").split("\n")}:
            holders[key].append((doc_id is not None, doc_id))
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        keep = []
        for line in lines:
            key = lower(line.strip(BLANKS))
            shared = len(key) >= min_chars and len(holders[key]) >= min_documents
            if not shared or max(holders[key]) == (doc_id is not None, doc_id):
                keep.append(line)
        out.append((doc_id, len(lines), len(lines) - len(keep), "\n".join(keep)))
    return sorted(out, key=str)


def test_perfect_hash_numbers_each_key_once():
    keys = np.random.default_rng(1).integers(0, 2 ** 63, (2, 50_000)).astype(np.uint64)
    built = PerfectHash.load(*PerfectHash.build(*keys).dump())
    assert sorted(built.numbers(*keys)) == list(range(50_000))


@pytest.mark.parametrize("shard_rows", [200_000, 20])
def test_drops_lines_as_brute_force_does(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(line_dedup, "SHARD_ROWS", shard_rows)
    random.seed(3)
    pool = [f"Shared line number {i} é with words" for i in range(12)] + ["short", "", " exactly twenty chars", "ééééééééééééééééééé", "éééééééééééééééééééé"]
    # Line texts made up for the test: other case, surrounding blanks, repeats within a document.
    vary = [str, str.upper, lambda s: f"\t {s}\r", lambda s: f" {s}"]
    rows = [(i, "\n".join(random.choice(vary)(random.choice(pool)) for _ in range(random.randint(0, 9)))) for i in range(150)]
    rows += [(500, None), (501, ""), (502, "one\n" * 3000 + pool[0]), (None, pool[0] + "\nown"), (7, rows[7][1])]
    rows += [(600 + i, "In nearly every document of the set") for i in range(400)]
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, n_lines string, _index int")
    got = [(r.doc_id, r.n_lines, r.n_dropped, r.text) for r in drop_repeated_lines(table.repartition(5)).collect()]
    assert sorted(got, key=str) == expected(rows)


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert drop_repeated_lines(empty).collect() == []
