import hashlib

import pytest
from pyspark.sql import functions as F

from tally.llm.manifest import prove, read_root, write_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, node string, hash int"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row, text):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)))


def climb(nodes, at):
    """Top hash of ``nodes`` and the siblings of number ``at`` on the way there."""
    siblings = []
    while len(nodes) > 1:
        run = at // 8 * 8
        siblings += [h for i, h in enumerate(nodes[run:run + 8], run) if i != at]
        nodes, at = [digest("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)], at // 8
    return nodes[0], siblings


def expected(rows, changed):
    langs = sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    order = {g: sorted((r for r in rows if r[2] == g), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[4]))) for g in langs}
    hashes = {g: [leaf(r, r[4]) for r in order[g]] for g in langs}
    tops = [climb(hashes[g], 0)[0] for g in langs]
    out = []
    for number, g in enumerate(langs):
        for at, row in enumerate(order[g]):
            now = hashes[g][:at] + [leaf(row, changed(row))] + hashes[g][at + 1:]
            folded = climb(tops[:number] + [climb(now, 0)[0]] + tops[number + 1:], 0)[0]
            root, above = climb(tops, number)
            proof = "".join(climb(hashes[g], at)[1] + above)
            out.append((row[0], hashes[g][at], tops[number], root, proof, folded, folded == root))
    return sorted(out, key=str)


# Texts and languages are made up for the test.
ODD = [(None, None, None, None, None, "x", 1), (5, "a", "en", 3, "É A", "x", 1), (5, "a", "en", 3, "É A", "x", 1), (5, "b", "en", 0, "", None, None)]
TABLES = {
    "none": [],
    "one": [(3, "s", "en", 1, "A", "x", 1)],
    "one language": [(i, "s", "en", 1, f"Text {i}", "x", 1) for i in range(65)],
    "many languages": [(i, "s", f"l{i % 11}", 1, f"Text {i}", "x", 1) for i in range(150)] + [(900, "s", "alone", 1, "B", "x", 1), *ODD],
    "runs of odd sizes": [(i * 7 % 601, None, "de" if i % 3 else None, i, f"Wort {i}" * (i % 5), "x", 1) for i in range(600)],
}


@pytest.mark.parametrize("name", TABLES)
def test_proofs_lead_to_the_root(spark, scratch, name):
    rows = TABLES[name]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))
    write_manifest(table, f"{scratch}/m", found=found)
    got = [tuple(v.hex() if isinstance(v, (bytes, bytearray)) else v for v in r) for r in prove(spark, f"{scratch}/m").collect()]
    want = expected(rows, lambda r: r[4].lower() if r[4] is not None and r[0] is not None and r[0] % 3 == 0 else r[4])
    assert sorted(got, key=str) == want
    assert (read_root(spark, f"{scratch}/m") is None) == (not rows)


def test_unchanged_documents_are_verified(spark, scratch):
    table = spark.createDataFrame(TABLES["many languages"], SCHEMA)
    write_manifest(table, f"{scratch}/m")
    assert prove(spark, f"{scratch}/m").where("verified").count() == table.count()
