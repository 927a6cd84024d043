"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  The model sees simple measures of the line and of
both neighbours, and how likely one kind of line follows another.  Forward and
backward passes give each line's probability of being good; their mean, weighted
by line length, is the document's score.  The model is fit on documents that are
labelled as a whole, whose lines all take the document's label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_UPPER, _DIGITS = bytes(range(65, 91)), b"0123456789"
_LETTERS = _UPPER + bytes(range(97, 123)) + bytes(range(128, 256))
_SENTENCE = b".,;:'\"()-!?"
_MEASURES = 12
_CELLS = 200_000


def line_measures(line: bytes) -> tuple[float, ...]:
    """Length, kinds of characters, repeated words and how the line ends."""
    words = line.split()
    size, many = max(1, len(line)), max(1, len(words))
    other = line.translate(None, _LETTERS + b" \t\r")
    marks = other.translate(None, _DIGITS)
    symbols = marks.translate(None, _SENTENCE)
    return (1.0, np.log1p(len(line)) / 5, 3 * (size - len(line.translate(None, _UPPER))) / size, 3 * (len(other) - len(marks)) / size,
            min(3.0, 3 * len(symbols) / many), min(3.0, 2 * (len(marks) - len(symbols)) / many), len(set(words)) / many,
            3 * sum(map(eq, words, words[1:])) / many, min(3.0, size / many / 10), float(line.rstrip()[-1:] in b".!?"), float(len(words) < 4),
            float(not words))


def text_features(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """A row of features for each line, with those of its neighbours, and the lines' lengths."""
    lines = (text or b"").split(b"\n")
    own = np.zeros((len(lines) + 2, _MEASURES), np.float32)
    own[1:-1] = [line_measures(line) for line in lines]
    return np.hstack((own[1:-1], own[:-2], own[2:])), np.array([len(line) + 1 for line in lines], float)


def _batches(sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Texts of similar length together, at most _CELLS lines with padding."""
    order = np.argsort(-sizes, kind="stable")
    while len(order):
        many = max(1, _CELLS // int(sizes[order[0]]))
        yield order[:many]
        order = order[many:]


@dataclass
class LineModel:
    """Weights of the features for a good line, and of each step from one kind to the next (0 bad, 1 good)."""

    weights: np.ndarray
    steps: np.ndarray

    def marginals(self, features: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
        """Each line's probability of being good, and the expected number of each step over all texts."""
        sizes = np.array([len(each) for each in features])
        out: list[np.ndarray] = [np.empty(0)] * len(features)
        total, move = np.zeros((2, 2)), np.exp(self.steps)
        for rows in _batches(sizes):
            inside = np.arange(sizes[rows[0]])[:, None] < sizes[rows]
            odds = np.zeros(inside.shape)
            odds.T[inside.T] = np.concatenate([features[r] for r in rows]) @ self.weights
            good = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
            emit = np.stack((1 - good, good), axis=2)
            ahead, back = emit.copy(), np.ones_like(emit)
            for t in range(len(emit)):
                if t:
                    ahead[t] *= ahead[t - 1] @ move
                ahead[t] /= ahead[t].sum(axis=1, keepdims=True)
            for t in range(len(emit) - 2, -1, -1):
                after = (emit[t + 1] * back[t + 1]) @ move.T
                back[t] = np.where(inside[t + 1][:, None], after / after.sum(axis=1, keepdims=True), 1)
            pairs = ahead[:-1, :, :, None] * move * (emit * back)[1:, :, None, :]
            pairs /= pairs.sum(axis=(2, 3), keepdims=True)
            total += pairs[inside[1:]].sum(axis=0)
            both = ahead * back
            share = both[..., 1] / both.sum(axis=2)
            for at, r in enumerate(rows):
                out[r] = share[:sizes[r], at]
        return out, total

    @classmethod
    def fit(cls, features: list[np.ndarray], labels: np.ndarray, rounds: int = 150, shrink: float = 1e-3) -> LineModel:
        """Maximise the likelihood of lines that all have their text's label (Adam)."""
        every, sizes = np.concatenate(features), np.array([len(each) for each in features])
        truth = np.repeat(labels, sizes)
        seen = np.diag([(sizes - 1)[labels == kind].sum() for kind in (0, 1)])
        value = np.zeros(every.shape[1] + 4)
        first, second = np.zeros_like(value), np.zeros_like(value)
        for at in range(1, rounds + 1):
            share, steps = cls(value[:-4], value[-4:].reshape(2, 2)).marginals(features)
            slope = np.append(every.T @ (truth - np.concatenate(share)), seen - steps) / len(every) - shrink * value
            first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
            value = value + 0.1 * (first / (1 - 0.9 ** at)) / (np.sqrt(second / (1 - 0.99 ** at)) + 1e-8)
        return cls(value[:-4], value[-4:].reshape(2, 2))


def fit_quality(documents: DataFrame, labels: DataFrame, sample: int = 4_000) -> LineModel:
    """Fit on all lines of ``sample`` labelled documents at most, picked by hash.

    ``labels`` has doc_id and quality (1 good, 0 bad); rows with NULLs are left out.
    Without any labelled text every line is as likely good as bad.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_features(text.as_py())[0].tobytes() for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), pa.array(found, pa.binary())], names=["doc_id", "quality", "features"])

    # `chosen` has `sample` rows at most.
    table = (documents.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id")
             .select("doc_id", F.col("quality").cast("long").alias("quality"), "text").mapInArrow(measure, "doc_id long, quality long, features binary").toArrow()
             .sort_by("doc_id"))
    if not len(table):
        return LineModel(np.zeros(3 * _MEASURES), np.zeros((2, 2)))
    features = [np.frombuffer(each, np.float32).reshape(-1, 3 * _MEASURES) for each in table.column("features").to_pylist()]
    return LineModel.fit(features, table.column("quality").to_numpy())


def score_quality(documents: DataFrame, model: LineModel) -> DataFrame:
    """``documents`` with ``score``, the share of good text from 0 to 1.

    All columns pass through, except that a column called score is replaced.  A
    NULL or empty text is one empty line.
    """
    columns = [c for c in documents.columns if c != "score"]
    at_text = columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 1_000):
                batch = whole.slice(start, 1_000)
                found = [text_features(text.as_py()) for text in batch.column(at_text)]
                shares, _ = model.marginals([features for features, _ in found])
                scores = [min(1.0, float(np.average(share, weights=sizes))) for share, (_, sizes) in zip(shares, found)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=[*columns, "score"])

    raw = documents.select(*[F.col(c).cast("binary").alias(c) if c == "text" else F.col(c) for c in columns])
    out = raw.mapInArrow(score, raw.limit(0).withColumn("score", F.lit(0.0)).schema)
    return out.withColumn("text", F.col("text").cast("string"))
