"""Score texts with a bigram model smoothed by deleted interpolation.

The probability of a word after another mixes its maximum-likelihood estimate in
that context, its share of all words and a uniform one.  The three weights depend
on how often the context was seen.  They are learned by expectation-maximisation
on held-out counts: every training document is predicted from the counts that
remain when its own words are taken out.

Documents are dealt into blocks.  A block sends the hashes of its distinct words
and bigrams, as packed arrays, to shards by hash range.  A shard adds up the counts
of all blocks and sends each block the totals of what it asked for, in the same
order.  So every n-gram of the corpus is counted, and none is a row of its own.

With very many blocks and shards, arrays from each to each would be too many and
too short.  Then they travel in bundles: from a block to the shards of a region at
once, and on from there with those of other blocks.  The answers come back that way.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.llm.words import WordHashes, mix, split_words
from tally.session import ensure_checkpoint_dir

BLOCK_BYTES = 13_500_000
# Up to so many blocks, each writes to every shard directly.
DIRECT = 1_000
ROUNDS = 40
_END = np.uint64(xxhash.xxh3_64_intdigest(b" end of text "))
_PAIR = np.uint64(0x9E3779B97F4A7C15)
_STEPS = 8  # classes per doubling in which held-out estimates are gathered


def _grams(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sizes of the texts in tokens, and the keys of every token and of its bigram.

    Keys have 56 bits; those of words are even and those of bigrams odd.  Every text ends with a token of its
    own, which is also the context of the first word.
    """
    known, parts = WordHashes(), []
    for text in texts:
        parts += [known.of(split_words(text.as_py())), _END.reshape(1)]
    sizes = np.array([len(a) + 1 for a in parts[::2]], np.int64)
    tokens = np.concatenate(parts)
    before = np.concatenate((_END.reshape(1), tokens[:-1]))
    return sizes, _key(tokens) & ~np.uint64(1), _key(before * _PAIR + tokens) | np.uint64(1)


def _key(hashes: np.ndarray) -> np.ndarray:
    return mix(hashes) >> np.uint64(8)


def _shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    return ((keys >> np.uint64(24)) * np.uint64(shards)) >> np.uint64(32)


def _planes(values: np.ndarray) -> bytes:
    """All first bytes, then all second ones and so on: the high ones are nearly all 0 and compress away."""
    return values.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes()


def _values(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def _pack(values: np.ndarray) -> bytes:
    return zlib.compress(_planes(values), 6)


def _unpack(data: bytes) -> np.ndarray:
    return _values(zlib.decompress(data))


def _logs(counts: np.ndarray) -> np.ndarray:
    """Class of each count by size; -1 for 0."""
    return np.where(counts > 0, np.rint(np.log2(np.maximum(counts, 1)) * _STEPS), -1).astype(np.int64)


def _bundled(to: np.ndarray, columns: dict[str, pa.Array]) -> pa.Table:
    """A row for each distinct ``to``, with the messages for it as lists."""
    order = np.argsort(to, kind="stable")
    kinds, starts = np.unique(to[order], return_index=True)
    offsets = pa.array(np.append(starts, len(to)), pa.int32())
    return pa.table([pa.array(kinds, pa.int64()), *(pa.ListArray.from_arrays(offsets, c.take(pa.array(order))) for c in columns.values())], names=["to", *columns])


def _messages(table: pa.Table) -> dict[str, pa.Array]:
    return {name: table.column(name).combine_chunks().flatten() for name in table.column_names if name != "to"}


def _forward(bundles: DataFrame, to: str) -> DataFrame:
    """Bundle the messages that met in one place anew, by their field ``to``."""

    def deal(table: pa.Table) -> pa.Table:
        messages = _messages(table)
        return _bundled(messages[to].to_numpy(), messages)

    return bundles.groupBy("to").applyInArrow(deal, bundles.schema)


def _count(blocks: DataFrame, shards: int) -> DataFrame:
    """For each block and shard, the training counts of the block's keys there, in key order; bundled by block."""
    wide = int(np.ceil(np.sqrt(shards))) if shards > DIRECT else 0

    def place(own: np.ndarray, block: np.ndarray, shard: np.ndarray) -> np.ndarray:
        """Where messages between blocks and shards go first."""
        return (block // wide) * wide + shard // wide if wide else own

    def ask(table: pa.Table) -> pa.Table:
        sizes, words, pairs = _grams(table.column("text"))
        learn = np.repeat(~table.column("held_out").to_numpy(), sizes)
        keys, at = np.unique(np.concatenate((words, pairs)), return_inverse=True)
        counts = np.bincount(at, np.concatenate((learn, learn)), len(keys)).astype(np.int64)
        shard, starts = np.unique(_shard_of(keys, shards), return_index=True)
        shard, ends = shard.astype(np.int64), np.append(starts, len(keys))[1:]
        block = np.full(len(shard), table.column("block")[0].as_py(), np.int64)
        return _bundled(place(shard, block, shard), {
            "shard": pa.array(shard), "block": pa.array(block),
            "keys": pa.array([_planes(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in zip(starts, ends)], pa.binary()),
            "counts": pa.array([_pack(counts[a:b]) for a, b in zip(starts, ends)], pa.binary())})

    def answer(table: pa.Table) -> pa.Table:
        asked = _messages(table)
        keys = [np.cumsum(_values(each)) for each in asked["keys"].to_pylist()]
        counts = np.concatenate([_unpack(each) for each in asked["counts"].to_pylist()])
        ends = np.cumsum([len(each) for each in keys])
        distinct, first, at = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        totals = np.bincount(at, counts, len(distinct)).astype(np.int64)
        # Each distinct training word is counted for the first block that has it.
        new = first[(distinct & 1 == 0) & (totals > 0)]
        owned = np.bincount(np.searchsorted(ends, new, "right"), minlength=len(ends))
        block, shard = (asked[c].to_numpy() for c in ("block", "shard"))
        return _bundled(place(block, block, shard), {
            "block": asked["block"], "shard": asked["shard"],
            "totals": pa.array([_pack(each) for each in np.split(totals[at], ends[:-1])], pa.binary()), "n_new": pa.array(owned.astype(np.int64))})

    asked = blocks.groupBy("block").applyInArrow(ask, "to long, shard array<long>, block array<long>, keys array<binary>, counts array<binary>")
    asked = _forward(asked, "shard") if wide else asked
    answers = asked.groupBy("to").applyInArrow(answer, "to long, block array<long>, shard array<long>, totals array<binary>, n_new array<long>")
    return _forward(answers, "block") if wide else answers


def _evidence(blocks: DataFrame, answers: DataFrame) -> DataFrame:
    """A row for each document with the counts behind each token.

    The first row of a block also has its number of new words and its held-out
    estimates: how many tokens fell into each class of context, bigram and word count.
    """

    def look_up(table: pa.Table, answers: pa.Table) -> pa.Table:
        totals = pa.table(_messages(answers))
        sizes, words, pairs = _grams(table.column("text"))
        _, at = np.unique(np.concatenate((words, pairs)), return_inverse=True)
        counts = np.concatenate([_unpack(each) for each in totals.sort_by("shard").column("totals").to_pylist()])[at]
        word, pair = np.split(counts, 2)
        ends = np.cumsum(sizes)
        spans = list(zip(ends - sizes, ends))
        classes = [_held_out(word[a:b], pair[a:b], at[a:b], at[len(words) + a:len(words) + b])
                   for (a, b), held in zip(spans, table.column("held_out").to_pylist()) if not held]
        kinds, many = np.unique(np.concatenate(classes), return_counts=True) if classes else (np.empty(0, np.int64),) * 2
        rest = len(sizes) - 1
        return pa.table([
            table.column("doc_id"), table.column("held_out"), pa.array(sizes),
            pa.array([int((word[a:b] > 0).sum()) for a, b in spans], pa.int64()),
            pa.array([float(np.log10(word[a:b] + 1).sum()) for a, b in spans], pa.float64()),
            pa.array([_pack(np.concatenate((word[a:b], pair[a:b]))) for a, b in spans], pa.binary()),
            pa.array([sum(totals.column("n_new").to_pylist())] + [0] * rest, pa.int64()),
            pa.array([kinds] + [[]] * rest, pa.list_(pa.int64())), pa.array([many] + [[]] * rest, pa.list_(pa.int64())),
        ], names=["doc_id", "held_out", "n_tokens", "n_known", "logs", "counts", "n_new", "classes", "many"])

    return blocks.groupBy("block").cogroup(answers.groupBy("to")).applyInArrow(
        look_up, "doc_id long, held_out boolean, n_tokens long, n_known long, logs double, counts binary, n_new long, classes array<long>, many array<long>")


def _held_out(word: np.ndarray, pair: np.ndarray, word_at: np.ndarray, pair_at: np.ndarray) -> np.ndarray:
    """Class of each token of a document, by the counts without that document."""
    def without(totals: np.ndarray, at: np.ndarray) -> np.ndarray:
        _, back, own = np.unique(at, return_inverse=True, return_counts=True)
        return totals - own[back]

    word, pair = without(word, word_at), without(pair, pair_at)
    context = np.concatenate((word[-1:], word[:-1]))
    return ((_logs(context) + 1) << 32) + ((_logs(pair) + 1) << 16) + _logs(word) + 1


def _bucket(context: np.ndarray) -> np.ndarray:
    """Contexts whose counts are within a factor of two share their weights; 0 for unseen ones."""
    return np.where(context > 0, np.log2(np.maximum(context, 1)) + 1, 0).astype(np.int64)


def mixture_weights(context: np.ndarray, estimates: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Weights of the estimates (a column each) in every context bucket, by expectation-maximisation."""
    bucket = _bucket(context)
    weights = np.full((64, estimates.shape[1]), 1 / estimates.shape[1])
    for _ in range(ROUNDS):
        parts = weights[bucket] * estimates
        parts *= (times / parts.sum(axis=1))[:, None]
        sums = np.stack([np.bincount(bucket, column, 64) for column in parts.T], axis=1)
        total = sums.sum(axis=1, keepdims=True)
        weights = np.where(total > 0, sums / np.maximum(total, 1e-300), weights)
    return weights


def score_texts(documents: DataFrame, held_out: Column) -> DataFrame:
    """log10 probability of each text under a model of the rows where ``held_out`` is not true.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens seen
    in training), train_tokens, base_score (a word model with add-one smoothing)
    and score.  A NULL or empty text is its end alone.  Repeated rows count and
    are scored one by one; a NULL doc_id is kept.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = total // BLOCK_BYTES + 1
    blocks = documents.select(F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(parts)).cast("long").alias("block"), "doc_id",
                              F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("text").cast("binary").alias("text"))
    found = _evidence(blocks, _count(blocks, parts)).checkpoint()
    words, size = found.agg(F.sum("n_new"), F.sum(F.when(~F.col("held_out"), F.col("n_tokens")))).first()
    words, size = words or 0, size or 0
    uniform = 1 / (words + 1)
    seen = (found.select(F.explode(F.arrays_zip("classes", "many")).alias("x")).groupBy("x.classes").agg(F.sum("x.many").alias("many"))
            .toPandas())
    weights = mixture_weights(*_estimates(seen, size, uniform))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for packed in batch.column("counts"):
                word, pair = np.split(_unpack(packed.as_py()), 2)
                context = np.concatenate((word[-1:], word[:-1]))
                share = weights[_bucket(context)]
                mixed = share[:, 0] * pair / np.maximum(context, 1) + share[:, 1] * word / max(size, 1) + share[:, 2] * uniform
                scores.append(float(np.log10(mixed).sum()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores, pa.float64())], names=[*batch.schema.names[:-1], "score"])

    base = F.col("logs") - F.col("n_tokens") * float(np.log10(size + words + 1))
    return found.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(size).cast("long").alias("train_tokens"), base.alias("base_score"), "counts").mapInArrow(
        finish, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def _estimates(seen: pd.DataFrame, size: int, uniform: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Context counts, the three estimates and the number of tokens of every class."""
    kinds = seen["classes"].to_numpy(np.int64)
    context, pair, word = (np.where(k > 0, 2.0 ** ((k - 1) / _STEPS), 0) for k in (kinds >> 32, (kinds >> 16) & 0xFFFF, kinds & 0xFFFF))
    estimates = np.stack((np.minimum(pair / np.maximum(context, 1), 1), word / max(size, 1), np.full(len(kinds), uniform)), axis=1)
    return context, estimates, seen["many"].to_numpy(float)
