import random

import numpy as np
import pyarrow as pa
import pytest

from tally.llm import repeated_passages, word_spans
from tally.llm.repeated_passages import drop_repeated_passages
from tally.llm.suffix_automaton import SuffixAutomaton
from tally.llm.word_spans import words_of

BLANKS = " \t\n\x0b\x0c\r"


def test_automaton_finds_who_said_it_first():
    random.seed(1)
    for _ in range(200):
        texts = [[random.randint(0, 2) for _ in range(random.randint(0, 12))] for _ in range(6)]
        automaton, width = SuffixAutomaton(), random.randint(1, 5)
        for label, text in enumerate(texts[:5]):
            automaton.add(text, label)
        for text in texts:
            want = [next((k for k, t in enumerate(texts[:5]) if run in [t[j:j + width] for j in range(len(t))]), None)
                    for run in (text[i:i + width] for i in range(len(text) - width + 1))]
            assert automaton.first_labels(text, width) == want


@pytest.mark.parametrize("together", [1, 40, 2 ** 19])
def test_words_of_a_column(monkeypatch, together):
    monkeypatch.setattr(word_spans, "TOGETHER", together)
    texts = [None, b"", b"  one two\tone", b"one", b"\x0b\x0c", b"two\r\n", " é one".encode(), b"x" * 500, b"one"]
    codes, split = {}, [(t or b"").split() for t in texts]
    for column, rows in ((pa.array(texts, pa.binary()), split), (pa.array(texts, pa.binary())[3:], split[3:])):
        found = []
        for words in words_of(column):
            for row in range(words.end - words.begin):
                found.append(words.codes[words.first[row]:words.first[row + 1]].tolist())
                assert (words.row[words.first[row]:words.first[row + 1]] == row).all()
        assert [len(f) for f in found] == [len(r) for r in rows]
        for word, code in zip(sum(rows, []), sum(found, [])):
            assert codes.setdefault(word, code) == code
    assert len(set(codes.values())) == len(codes)


def expected(rows, width):
    split = [(doc, (text or "").encode().split()) for doc, text in rows]
    rank = lambda doc: (doc is not None, doc or 0)
    first = {}
    for doc, words in split:
        for i in range(len(words) - width + 1):
            run = tuple(words[i:i + width])
            first[run] = min(first.get(run, rank(doc)), rank(doc))
    out = []
    for doc, words in split:
        gone = {k for i in range(len(words) - width + 1) if first[tuple(words[i:i + width])] < rank(doc) for k in range(i, i + width)}
        out.append((doc, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    return sorted(out, key=str)


@pytest.mark.parametrize("width,crowded", [(13, 20_000), (4, 20_000), (4, 3), (1, 20_000)])
def test_drops_what_brute_force_drops(spark, monkeypatch, width, crowded):
    monkeypatch.setattr(repeated_passages, "CROWDED", crowded)
    monkeypatch.setattr(repeated_passages, "SHARD_ANCHORS", 50)
    random.seed(width)
    # Passages made up for the test: shared ones with edits, other white space, repeated rows and ids.
    pool = [[random.choice("abcdefgh") + random.choice("xyé") for _ in range(random.randint(5, 40))] for _ in range(12)]

    def text():
        words = []
        for _ in range(random.randint(0, 4)):
            passage = list(random.choice(pool))
            if passage and random.random() < 0.4:
                passage[random.randrange(len(passage))] = "edit"
            words += passage + [f"own{random.randint(0, 99)}"]
        return "".join(w + random.choice(BLANKS + "  ") for w in words)

    rows = [(i * 7 % 211, text()) for i in range(211)] + [(None, text()), (400, None), (401, ""), (402, "a a " * 3000), (403, "a a " * 50)]
    rows += [rows[5], (rows[5][0], rows[9][1])] + [(500 + i, " ".join(pool[0] * 2)) for i in range(60)]
    table = spark.createDataFrame([(i, t, "x", 7) for i, t in rows], "doc_id long, text string, n_words string, row int").repartition(4)
    got = drop_repeated_passages(table, width)
    assert got.columns == ["doc_id", "text", "row", "n_words", "n_removed"]
    assert sorted([(r.doc_id, r.n_words, r.n_removed, r.text) for r in got.collect()], key=str) == expected(rows, width)


def test_no_documents(spark):
    assert drop_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_codes_keep_to_the_words():
    column = pa.array([b" ".join(b"%d" % k for k in range(200_000))], pa.binary())
    codes = np.concatenate([words.codes for words in words_of(column)])
    assert len(np.unique(codes)) == 200_000
