"""Find documents that contain passages of a benchmark, also in another order.

Words are runs of letters and digits, lower-cased.  Runs of ``tile`` words of the
benchmark are seeds.  An item needs only some of its seeds to be found: without
them, all its other seeds together wouldn't cover enough of it.  These are its
rarest, so a phrase that a thousand items share brings none of them up.  A
fixed-size bit filter of the needed seeds picks the documents that may hold one;
their seeds are then joined with the benchmark's, which gives pairs of document
and item.  Each pair is tiled greedily: the longest match that
is not covered yet is marked until none of ``tile`` words is left.  Karp-Rabin
hashes of word runs find the matches.  An item whose words are covered to at
least ``coverage`` counts as contained, in whatever order its parts stand.
"""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.bit_filter import bit_filter, may_hold
from tally.llm.words import WordHashes, windows
from tally.session import ensure_checkpoint_dir

_WORD = re.compile(r"\w+")


def _words(known: WordHashes, text: str | None) -> np.ndarray:
    return known.of([w.encode() for w in _WORD.findall((text or "").lower())])


def longest_tiles(item: np.ndarray, text: np.ndarray, tile: int) -> list[tuple[int, int, int]]:
    """Greedy tiles (start in item, start in text, length), longest first; none overlap in either."""
    if min(len(item), len(text)) < tile:
        return []
    own, other = windows(item, tile), windows(text, tile)
    order = np.argsort(own, kind="stable")
    places = np.flatnonzero(np.isin(other, own))
    first, end = (np.searchsorted(own[order], other[places], side) for side in ("left", "right"))
    many = end - first
    at_text = np.repeat(places, many)
    at_item = order[np.repeat(first - np.concatenate(([0], np.cumsum(many)[:-1])), many) + np.arange(many.sum())] if len(places) else at_text
    # Seeds that follow each other on a diagonal are one match.
    diagonal = at_text - at_item
    sort = np.lexsort((at_item, diagonal))
    diagonal, at_item = diagonal[sort], at_item[sort]
    breaks = np.flatnonzero((np.diff(diagonal) != 0) | (np.diff(at_item) != 1)) + 1
    starts = np.concatenate(([0], breaks)) if len(at_item) else breaks
    lengths = np.diff(np.append(starts, len(at_item))) + tile - 1
    queue = [(-int(n), int(at_item[s]), int(at_item[s] + diagonal[s])) for s, n in zip(starts, lengths)]
    heapq.heapify(queue)
    used, seen, tiles = np.zeros(len(item), bool), np.zeros(len(text), bool), []
    while queue:
        length, i, j = heapq.heappop(queue)
        free = ~(used[i:i - length] | seen[j:j - length])
        if free.all():
            used[i:i - length] = seen[j:j - length] = True
            tiles.append((i, j, -length))
            continue
        edges = np.flatnonzero(np.diff(np.concatenate(([0], free.astype(np.int8), [0]))))
        for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if b - a >= tile:
                heapq.heappush(queue, (a - b, i + a, j + a))
    return tiles


def needed_seeds(runs: np.ndarray, held: np.ndarray, tile: int, least: float) -> np.ndarray:
    """Seeds of which a text must hold one to cover ``least`` words of an item.

    ``runs`` are the item's runs of ``tile`` words in order and ``held`` how many
    items hold each.  The most common runs are left out as long as the words
    under all of them stay fewer than ``least``.
    """
    distinct, first, which = np.unique(runs, return_index=True, return_inverse=True)
    rank = np.empty(len(distinct), np.int64)
    rank[np.lexsort((distinct, -held[first]))] = np.arange(len(distinct))
    beyond = np.full(tile - 1, len(distinct))
    # The most common run that covers each word.
    over = np.sort(np.lib.stride_tricks.sliding_window_view(np.concatenate((beyond, rank[which], beyond)), tile).min(axis=1))
    enough = max(1, math.ceil(least))
    return distinct[rank >= over[enough - 1]] if enough <= len(over) else distinct[:0]


def _suspects(documents: DataFrame, seeds: DataFrame, tile: int) -> DataFrame:
    """Documents that may hold a seed: row, doc_id, print, words and the seeds."""
    shared = documents.sparkSession.sparkContext.broadcast(bit_filter(seeds.select("seed")))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, filled = WordHashes(), shared.value
        for batch in batches:
            rows, words, hits = [], [], []
            for at, text in enumerate(batch.column("text")):
                own = _words(known, text.as_py())
                if len(own) < tile:
                    continue
                runs = windows(own, tile)
                held = runs[may_hold(filled, runs)]
                if len(held):
                    rows.append(at)
                    words.append(own.view(np.int64))
                    hits.append(np.unique(held).view(np.int64))
            kept = batch.select(["row", "doc_id", "print"]).take(pa.array(rows, pa.int64()))
            lists = [pa.array(each, pa.list_(pa.int64())) for each in (words, hits)]
            yield pa.RecordBatch.from_arrays([*kept.columns, *lists], names=["row", "doc_id", "print", "words", "hits"])

    named = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.xxhash64("text").alias("print"), "text")
    return named.mapInArrow(scan, "row long, doc_id long, print long, words array<long>, hits array<long>")


def contained_items(documents: DataFrame, benchmark: DataFrame, tile: int = 5, coverage: float = 0.5) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    Returns doc_id, item_id, n_words (of the item), n_covered, n_tiles and ``print``, a
    hash of the document's text.  Items and texts with fewer than ``tile`` words,
    NULL ones too, are in no pair.  Repeated rows give repeated pairs.
    """
    ensure_checkpoint_dir(documents.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            words = [_words(known, text.as_py()) for text in batch.column("text")]
            runs = [windows(own, tile) if len(own) >= tile else own[:0] for own in words]
            lists = [pa.array([each.view(np.int64) for each in column], pa.list_(pa.int64())) for column in (words, runs)]
            yield pa.RecordBatch.from_arrays([batch.column("item"), batch.column("item_id"), *lists], names=["item", "item_id", "item_words", "runs"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = []
            for row in batch.column("rows"):
                at, seed, held = (row.values.field(name).to_numpy() for name in ("at", "seed", "held"))
                order = np.argsort(at)
                chosen.append(needed_seeds(seed[order].view(np.uint64), held[order], tile, coverage * (len(at) + tile - 1)).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("item"), pa.array(chosen, pa.list_(pa.int64()))], names=["item", "seeds"])

    items = (benchmark.select(F.monotonically_increasing_id().alias("item"), "item_id", "text")
             .mapInArrow(read, "item long, item_id long, item_words array<long>, runs array<long>").checkpoint())
    runs = items.select("item", F.posexplode("runs").alias("at", "seed"))
    held = runs.select("item", "seed").distinct().groupBy("seed").agg(F.count("*").alias("held"))
    seeds = (runs.join(held, "seed").groupBy("item").agg(F.collect_list(F.struct("at", "seed", "held")).alias("rows"))
             .mapInArrow(choose, "item long, seeds array<long>").select("item", F.explode("seeds").alias("seed")).checkpoint())
    suspects = _suspects(documents, seeds, tile).checkpoint()
    pairs = suspects.select("row", F.explode("hits").alias("seed")).join(seeds, "seed").select("row", "item").distinct()

    def cover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiles = [longest_tiles(*(x.values.to_numpy().view(np.uint64) for x in both), tile)
                     for both in zip(batch.column("item_words"), batch.column("words"))]
            counts = [pa.array([len(x.values) for x in batch.column("item_words")], pa.int64()),
                      pa.array([sum(n for *_, n in each) for each in tiles], pa.int64()), pa.array(list(map(len, tiles)), pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("item_id"), *counts, batch.column("print")],
                                             names=["doc_id", "item_id", "n_words", "n_covered", "n_tiles", "print"])

    return (pairs.join(suspects.drop("hits"), "row").join(items.drop("runs"), "item")
            .mapInArrow(cover, "doc_id long, item_id long, n_words long, n_covered long, n_tiles long, print long")
            .where(F.col("n_covered") >= F.col("n_words") * coverage))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, tile: int = 5, coverage: float = 0.5) -> DataFrame:
    """``documents`` without those that contain a benchmark item; all columns stay."""
    found = contained_items(documents, benchmark, tile, coverage).select(F.col("doc_id").alias("_id"), F.col("print").alias("_print")).distinct()
    return documents.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_print")), "left_anti")
