"""Drop passages that another document holds already.

Every word covered by a run of ``width`` words that a document with a smaller
``doc_id`` holds too is dropped, so each passage stays where it is found first.
Runs are compared in the input, not in what is left.

The reference is the table itself.  One suffix automaton over all of it would
fit nowhere, and broadcasting one for each block of documents would read the
table once a block.  So the reference is cut into shards in such a way that
equal runs meet:

* A run's anchor is the group of ``width // 2`` neighbouring words in it with
  the smallest hash.  Equal runs have equal anchors, and neighbouring runs mostly
  share one, so they stay together as one piece of text.
* Pieces whose anchor is in one document only can't repeat and stay at home,
  told apart by a broadcast filter of fixed size.
* Each shard builds one automaton over its pieces, every distinct one once, and
  streams them through it.  The matching statistics tell for each run which
  document holds it first, and that goes back to all documents with the piece.

A run whose anchor is in over ``CROWDED`` documents is a piece of its own, dealt
by its own hash, so the many variants of a common passage don't meet in a shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.bit_filter import bit_filter, join_few, may_hold
from tally.llm.suffix_automaton import SuffixAutomaton
from tally.llm.word_spans import Words, grams, words_of
from tally.llm.words import mix
from tally.session import ensure_checkpoint_dir

CROWDED = 20_000
# Bits of the filters for anchors that are shared and for crowded ones.
FILTER_BITS = 2 ** 26, 2 ** 23
SHARD_ANCHORS = 3_000
SEEN = 500_000
# Bytes kept of a word's code: texts are only compared within an anchor.
_CODE = 5


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def _anchors(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchor of every run of ``width`` words, and which runs lie within one text."""
    if len(words.codes) < width:
        return np.empty(0, np.uint64), np.empty(0, bool)
    short = max(1, width // 2)
    return _least(grams(words.codes, short), width - short + 1), words.row[:len(words.row) - width + 1] == words.row[width - 1:]


def _begins(key: np.ndarray, row: np.ndarray, within: np.ndarray) -> np.ndarray:
    """Where a stretch of runs with one key in one text begins."""
    begins = within.copy()
    begins[1:] &= ~within[:-1] | (key[1:] != key[:-1]) | (row[1:] != row[:-1])
    return begins


def _anchor_rows(texts: DataFrame, width: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner = batch.column(0).to_numpy()
            for words in words_of(batch.column(1)):
                anchor, within = _anchors(words, width)
                row = words.row[:len(anchor)]
                at = np.flatnonzero(_begins(anchor, row, within))
                yield pa.RecordBatch.from_arrays([pa.array(anchor[at].view(np.int64)), pa.array(owner[words.begin + row[at]])], names=["anchor", "owner"])

    return texts.select("_owner", "text").mapInArrow(find, "anchor long, owner long")


class _Pieces:
    """The stretches of ``words`` that other documents may hold, one key each."""

    def __init__(self, words: Words, width: int, shared: np.ndarray, crowded: np.ndarray):
        anchor, within = _anchors(words, width)
        row = words.row[:len(anchor)]
        self.at = self.runs = np.empty(0, np.int64)
        self.key = self.print = np.empty(0, np.uint64)
        within &= may_hold(shared, anchor)
        if not within.any():
            return
        whole = grams(words.codes, width)
        key = np.where(may_hold(crowded, anchor), whole, anchor)
        begins = _begins(key, row, within)
        spot = np.arange(len(key))
        since = spot - np.maximum.accumulate(np.where(begins, spot, 0))
        begins |= within & (since % (width - max(1, width // 2) + 1) == 0)
        since = spot - np.maximum.accumulate(np.where(begins, spot, 0))
        self.at, held = np.flatnonzero(begins), np.flatnonzero(within)
        self.runs = np.diff(np.append(np.searchsorted(held, self.at), len(held)))
        self.key = key[self.at]
        self.print = np.add.reduceat(mix(whole[held] + since[held].astype(np.uint64)), np.searchsorted(held, self.at))


def _occurrences(texts: DataFrame, width: int, filters: Broadcast) -> DataFrame:
    """One row per document and piece: which text (owner, print of the text), the piece, and the number of its first word."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, text = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            for words in words_of(batch.column(1)):
                pieces = _Pieces(words, width, *filters.value)
                row = words.row[pieces.at]
                arrays = [pieces.key.view(np.int64), pieces.print.view(np.int64), owner[words.begin + row], text[words.begin + row], pieces.at - words.first[row]]
                yield pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], names=["key", "piece", "_owner", "_text", "at"])

    return texts.select("_owner", "text", "_text").mapInArrow(find, "key long, piece long, _owner long, _text long, at long")


def _reference(texts: DataFrame, width: int, filters: Broadcast, shards: int) -> DataFrame:
    """The pieces' words with the smallest owner; a task sends each piece about once."""
    def gather(words: Words, owner: np.ndarray, seen: dict[int, int]) -> pa.RecordBatch:
        pieces = _Pieces(words, width, *filters.value)
        owners = owner[words.begin + words.row[pieces.at]]
        new = []
        for i, (piece, who) in enumerate(zip(pieces.print.tolist(), owners.tolist())):
            known = seen.get(piece)
            if known is None or who < known:
                seen[piece] = who
                new.append(i)
        at, count = pieces.at[new], pieces.runs[new] + width - 1
        ends = np.cumsum(count)
        each = np.arange(ends[-1] if len(ends) else 0) + np.repeat(at - (ends - count), count)
        codes = np.ascontiguousarray(words.codes[each].view(np.uint8).reshape(-1, 8)[:, :_CODE])
        offsets = np.concatenate(([0], ends * _CODE)).astype(np.int32)
        text = pa.Array.from_buffers(pa.binary(), len(new), [None, pa.py_buffer(offsets), pa.py_buffer(codes)])
        key = pieces.key[new]
        shard = (mix(key) % np.uint64(shards)).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(shard), pa.array(key.view(np.int64)), pa.array(pieces.print[new].view(np.int64)), pa.array(owners[new]), text],
                                          names=["shard", "key", "piece", "owner", "words"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, int] = {}
        for batch in batches:
            owner = batch.column(0).to_numpy()
            for words in words_of(batch.column(1)):
                yield gather(words, owner, seen)
                if len(seen) > SEEN:
                    seen.clear()

    return texts.select("_owner", "text").mapInArrow(find, "shard long, key long, piece long, owner long, words binary")


def _first_holders(reference: DataFrame, width: int) -> DataFrame:
    """Per piece and run in it: the smallest owner of any text that holds the run."""

    def stream(shard: pa.Table) -> pa.Table:
        key, piece, owner = (shard.column(c).to_numpy() for c in ("key", "piece", "owner"))
        order = np.lexsort((owner, piece, key))
        once = np.ones(len(order), bool)
        once[1:] = (key[order][1:] != key[order][:-1]) | (piece[order][1:] != piece[order][:-1])
        order = order[once]
        order = order[np.argsort(owner[order], kind="stable")]
        texts = shard.column("words").take(pa.array(order)).to_pylist()
        codes = np.zeros((sum(map(len, texts)) // _CODE, 8), np.uint8)
        codes[:, :_CODE] = np.frombuffer(b"".join(texts), np.uint8).reshape(-1, _CODE)
        symbols = np.unique(codes.view(np.uint64).ravel(), return_inverse=True)[1].tolist()
        automaton, sequences, begin = SuffixAutomaton(), [], 0
        for text, who in zip(texts, owner[order].tolist()):
            end = begin + len(text) // _CODE
            sequences.append(symbols[begin:end])
            automaton.add(sequences[-1], who)
            begin = end
        firsts = [automaton.first_labels(words, width) for words in sequences]
        return pa.table({"key": key[order], "piece": piece[order], "firsts": pa.array(firsts, pa.list_(pa.int64()))})

    return reference.groupBy("shard").applyInArrow(stream, "key long, piece long, firsts array<long>")


def drop_repeated_passages(documents: DataFrame, width: int = 13) -> DataFrame:
    """``documents`` without the passages that a document with a smaller doc_id holds.

    ``text`` becomes the words that stay, joined by one blank; ``n_words`` (words
    before) and ``n_removed`` are added, replacing columns of that name.  Needs
    the columns doc_id and text; all others pass through.  A word is a run of
    anything but blank and ``\\t\\n\\v\\f\\r``, and must be equal byte for byte.  NULL
    and empty texts have no words and come back empty.  Rows that share a doc_id
    don't take words from each other; a NULL doc_id ranks below all others.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    binary = documents.drop("n_words", "n_removed").withColumn("text", F.col("text").cast("binary"))
    columns = binary.columns
    named = binary.withColumns({"_owner": F.coalesce("doc_id", F.lit(-(2 ** 63))), "_text": F.xxhash64("text")})
    held = (_anchor_rows(named, width).groupBy("anchor").agg(F.min("owner").alias("least"), F.max("owner").alias("most"), F.count("*").alias("times"))
            .where("least < most").select("anchor", (F.col("times") > CROWDED).alias("crowded")).checkpoint())
    filters = documents.sparkSession.sparkContext.broadcast(
        tuple(bit_filter(rows.select("anchor"), size) for rows, size in zip((held, held.where("crowded")), FILTER_BITS)))
    shards = held.count() // SHARD_ANCHORS + 1
    firsts = _first_holders(_reference(named, width, filters, shards), width)
    earlier = F.expr("transform(filter(sequence(0, size(firsts) - 1), i -> firsts[i] < _owner), i -> at + i)")
    lost = (_occurrences(named, width, filters).join(firsts, ["key", "piece"])
            .select("_owner", "_text", earlier.alias("runs")).where("size(runs) > 0")
            .groupBy("_owner", "_text").agg(F.flatten(F.collect_list("runs")).alias("_runs")).checkpoint())
    joined = join_few(named, lost, ["_owner", "_text"]).select(*columns, "_runs")
    at_text = columns.index("text")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, before, removed = [], [], []
            runs = batch.column("_runs")
            for i, text in enumerate(batch.column(at_text)):
                words = (text.as_py() or b"").split()
                before.append(len(words))
                if runs[i].is_valid:
                    change = np.zeros(len(words) + 1, np.int64)
                    begins = np.unique(runs[i].values.to_numpy())
                    change[begins] += 1
                    change[begins + width] -= 1
                    words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
                removed.append(before[-1] - len(words))
                texts.append(b" ".join(words))
            arrays = [batch.column(k) for k in range(len(columns))]
            arrays[at_text] = pa.array(texts, pa.binary())
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(before, pa.int64()), pa.array(removed, pa.int64())], names=[*columns, "n_words", "n_removed"])

    schema = joined.select(*columns).schema.add("n_words", "long").add("n_removed", "long")
    return joined.mapInArrow(rewrite, schema).withColumn("text", F.col("text").cast("string"))
