import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tally.llm import language_model
from tally.llm.language_model import mixture_weights, score_texts


def test_weights_maximise_the_likelihood():
    rng = np.random.default_rng(0)
    # Tokens drawn from 0.7 of one estimate and 0.3 of the other.
    estimates = rng.dirichlet(np.ones(50), 2)
    drawn = rng.choice(50, 200_000, p=0.7 * estimates[0] + 0.3 * estimates[1])
    weights = mixture_weights(np.full(50, 9), estimates.T.copy(), np.bincount(drawn, minlength=50).astype(float))
    assert weights[4] == pytest.approx([0.7, 0.3], abs=0.02)


@pytest.mark.parametrize("direct", [1_000, 2])
def test_scores(spark, monkeypatch, direct):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 10_000)
    monkeypatch.setattr(language_model, "DIRECT", direct)
    random.seed(6)
    follow = {w: random.sample(range(200), 4) for w in range(200)}

    def text():
        word, out = random.randrange(200), []
        for _ in range(random.randrange(5, 60)):
            out.append(f"W{word}")
            word = random.choice(follow[word])
        return "\x0b".join(out)

    rows = [(i, text()) for i in range(400)] + [(500, None), (501, ""), (507, " \n"), (508, "unseen words " * 5_000), (None, "w1 w2"), (3, "w1 w2")]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, block int, counts string").repartition(4)
    out = score_texts(table, F.col("doc_id") % 4 == 0).collect()
    tokens = {r: (r[1] or "").lower().split() + [None] for r in rows}
    train = Counter(t for (i, _), ts in tokens.items() if i is None or i % 4 for t in ts)
    size = sum(train.values())
    want = [(i, i is not None and i % 4 == 0, len(ts), sum(t in train for t in ts), size,
             round(sum(math.log10((train[t] + 1) / (size + len(train) + 1)) for t in ts), 6)) for (i, _), ts in tokens.items()]
    assert sorted(((*r[:5], round(r.base_score, 6)) for r in out), key=str) == sorted(want, key=str)
    # Words depend on the one before, so held-out texts are far likelier than under the word model.
    held = [r for r in out if r.held_out and r.doc_id < 400]
    assert sum(r.score for r in held) > 0.5 * sum(r.base_score for r in held)
    assert all(r.score < 0 for r in out)


def test_scores_as_worked_out_by_hand(spark, monkeypatch):
    weights = np.array([0.5, 0.3, 0.2]) + np.arange(64)[:, None] * np.array([0.001, -0.0005, -0.0005])
    monkeypatch.setattr(language_model, "mixture_weights", lambda *_: weights)
    random.seed(8)
    rows = [(i, " ".join(random.choice("abcdefg") for _ in range(random.randrange(9)))) for i in range(60)]
    tokens = {i: [None, *text.split(), None] for i, text in rows}
    train = [t for i, t in tokens.items() if i % 4]
    word, pair = Counter(w for t in train for w in t[1:]), Counter(p for t in train for p in zip(t, t[1:]))
    size = word.total()

    def chance(before, token):
        share = weights[int(math.log2(word[before])) + 1 if word[before] else 0]
        return share @ [pair[before, token] / max(word[before], 1), word[token] / size, 1 / (len(word) + 1)]

    for row in score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 4 == 0).collect():
        t = tokens[row.doc_id]
        assert row.score == pytest.approx(sum(math.log10(chance(*p)) for p in zip(t, t[1:])))


def test_nothing_to_learn_from(spark):
    table = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert score_texts(table.limit(0), F.lit(False)).collect() == []
    assert all(r.n_known == 0 and math.isfinite(r.score) for r in score_texts(table, F.lit(True)).collect())
