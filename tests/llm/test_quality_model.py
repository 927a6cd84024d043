import itertools

import numpy as np

from pyspark.sql import functions as F

from tally.llm.quality_model import LineModel, fit_quality, score_quality


def test_marginals_sum_over_all_labellings():
    rng = np.random.default_rng(3)
    model = LineModel(rng.normal(size=4), rng.normal(size=(2, 2)))
    texts = [rng.normal(size=(n, 4)) for n in (5, 1, 3)]
    shares, steps = model.marginals(texts)
    expected = np.zeros((2, 2))
    for features, share in zip(texts, shares):
        total, good = 0.0, np.zeros(len(features))
        pairs = np.zeros((2, 2))
        for labels in itertools.product((0, 1), repeat=len(features)):
            weight = np.exp(sum((features @ model.weights)[np.array(labels) == 1]) + sum(model.steps[a, b] for a, b in zip(labels, labels[1:])))
            total += weight
            good += weight * np.array(labels)
            for a, b in zip(labels, labels[1:]):
                pairs[a, b] += weight
        expected += pairs / total
        np.testing.assert_allclose(share, good / total)
    np.testing.assert_allclose(steps, expected)


def test_tells_held_out_documents_apart(spark, data_dir):
    documents, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    model = fit_quality(documents, labels.where("doc_id % 2 = 0"))
    held = score_quality(documents, model).join(labels.where("doc_id % 2 = 1"), "doc_id").select("quality", "score").collect()
    good, bad = ([r.score for r in held if r.quality == kind] for kind in (1, 0))
    right = sum(s >= 0.5 for s in good) / len(good), sum(s < 0.5 for s in bad) / len(bad)
    assert right[0] > 0.97 and right[1] > 0.8, right


def test_learns_from_the_end_of_long_texts(spark):
    # Made up for the test: the bad texts turn into junk after 300 clean lines.
    clean, junk = "The river was calm that morning.\n", "$$ 77 ## 77 77 ||\n"
    rows = [(i, clean * 900 if i % 2 else clean * 300 + junk * 600) for i in range(8)] + [(8, clean * 20), (9, junk * 20)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(8)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in score_quality(table, fit_quality(table, labels)).collect()}
    assert scores[8] > 0.8 and scores[9] < 0.1, scores


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (None, "A fine line.\n\n" * 4_000), (3, "x" * 300_000), (3, "x" * 300_000)]
    table = spark.createDataFrame([(*r, "s") for r in rows], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (2, None), (None, 1), (9, 1), (3, 0)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        out = score_quality(table, fit_quality(table, known))
        assert out.columns == ["doc_id", "text", "score"] and out.count() == 5
        assert all(0 <= r.score <= 1 for r in out.collect())
    assert score_quality(table.limit(0), fit_quality(table.limit(0), labels)).where(F.lit(True)).collect() == []
