import numpy as np

from tally.llm.nearest_vectors import nearest_vectors


def brute_force(rows, every, k):
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows], np.float32).astype(float)
    norms = np.sqrt((vectors ** 2).sum(axis=1))
    out = {}
    for i, v, n in zip(ids, vectors, norms):
        if i % every == 0:
            scores = (vectors * v).sum(axis=1) / (norms * n)
            order = [j for j in np.lexsort((ids, -scores)) if ids[j] != i][:k]
            out[int(i)] = [(int(ids[j]), scores[j]) for j in order]
    return out


def test_finds_nearly_all_neighbours(spark):
    rng = np.random.default_rng(8)
    rows = [(i, rng.normal(size=16).tolist()) for i in range(4_000)]
    rows += [(i, rows[0][1]) for i in range(4_000, 6_000)]  # copies of one vector
    odd = [(9_000, None), (9_050, [0.0] * 16), (9_100, [float("nan")] * 16), (9_150, [None] + [1.0] * 15), (9_200, [1.0] * 3), (9_250, []), (None, [1.0] * 16), rows[7]]
    table = spark.createDataFrame([(i, v, 1, 1) for i, v in rows + odd], "vec_id long, embedding array<float>, v int, query int").repartition(4)
    found = {}
    for r in sorted(nearest_vectors(table, leaf_rows=100, sample=2_000).collect(), key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    want = brute_force(rows, 50, 5)
    assert found.keys() == want.keys()
    hits = sum(len({i for i, _ in found[q]} & {i for i, _ in want[q]}) for q in want if q < 4_000)
    assert hits >= 0.9 * 5 * 80
    scores = {(q, i): s for q in want for i, s in want[q]}
    assert all(abs(s - scores.get((q, i), s)) < 1e-12 for q in found for i, s in found[q])
    # Copies have no rounding to hide behind: smallest other ids, in order.
    assert [i for i, _ in found[4_050]] == [0, 4_000, 4_001, 4_002, 4_003]
    assert [i for i, _ in found[0]] == [4_000, 4_001, 4_002, 4_003, 4_004]


def test_few_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert nearest_vectors(spark.createDataFrame([], schema)).collect() == []
    assert nearest_vectors(spark.createDataFrame([(0, [1.0, 2.0])], schema)).collect() == []
    two = nearest_vectors(spark.createDataFrame([(0, [1.0, 0.0]), (3, [1.0, 1.0])], schema)).collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in two] == [(0, 1, 3)]
