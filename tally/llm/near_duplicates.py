"""Group documents whose word shingles overlap, with an exact similarity join.

Documents link when the Jaccard similarity of their shingle sets is at least
``percent`` / 100.  All copies of one set are a class that is compared once, by
its smallest doc_id.

Each set is hashed into a sketch: every shingle is XORed into one of ``p`` words.
A shingle that only one of two sets has changes at most one word, so the number
of differing words is a lower bound of the sets' symmetric difference.  Similar
sets of a size band differ in at most ``d`` shingles, hence agree in ``p - d`` words
or more.  Each set is indexed under its ``d + 1`` fullest words; two similar sets
then always share an indexed word, because the fullest word in which they agree
is among them.  A set is entered in its own size band, and in the one below if a
smaller set there could be similar.

Sets that share a word are compared in two steps, each with parity sketches of
256 and 4096 bits as filters before the shingles themselves:

1. with the smallest id under the word, which joins large groups of near copies
   without listing their pairs;
2. with the sets under the word that step 1 left in other groups.  Many sets under
   one word are cut into blocks by group, and the pairs of blocks that aren't
   all of one group are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.bit_filter import rows_with, rows_without
from tally.llm.components import components
from tally.llm.words import WordHashes, mix, split_words, windows
from tally.session import ensure_checkpoint_dir

BAND = 1.5
_LANES = ["s0", "s1", "s2", "s3"]
_BLOCK = 512
_SPREAD = 4_096
_WIDE = 12


def shingle_set(known: WordHashes, text: bytes | None, width: int) -> np.ndarray:
    return np.unique(windows(known.of(split_words(text)), width))


@lru_cache(None)
def band_limits(band: int, percent: int) -> tuple[int, int, int]:
    """Of a size band: its smallest size, the largest size that a set of the band can be similar to, and ``d``."""
    low, high = int(BAND ** band + 0.999999), int(BAND ** (band + 1) + 0.999999) - 1
    largest = high * 100 // percent
    return low, largest, (high + largest) * (100 - percent) // (100 + percent)


def bands_of(size: int, percent: int) -> list[int]:
    own = max(0, int(np.log(size) / np.log(BAND)) - 1)
    while band_limits(own + 1, percent)[0] <= size:
        own += 1
    return [b for b in (own - 1, own) if b >= 0 and size <= band_limits(b, percent)[1]]


def indexed_words(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys under which similar sets meet."""
    if not len(shingles):
        return shingles
    out = []
    for band in bands_of(len(shingles), percent):
        kept = band_limits(band, percent)[2] + 1
        parts = kept + kept // 4 + 3
        part = (shingles % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        counts = np.bincount(part, minlength=parts)
        filled = np.flatnonzero(counts)
        words = np.zeros(parts, np.uint64)
        starts = np.concatenate(([0], np.cumsum(counts[filled])[:-1]))
        words[filled] = np.bitwise_xor.reduceat(shingles[order], starts)
        fullest = np.argsort(-(counts * parts + np.arange(parts)))[:kept]
        out.append(mix(words[fullest] ^ mix((fullest + (band << 32) + 1).astype(np.uint64))))
    return np.concatenate(out)


def parity_sketch(shingles: np.ndarray, power: int = 8) -> np.ndarray:
    """2 ** power bits; each says whether an odd number of shingles hash to it."""
    odd = np.bincount((shingles >> np.uint64(64 - power)).astype(np.int64), minlength=2 ** power) & 1
    return np.packbits(odd.astype(bool), bitorder="little").view(np.int64)


def _sets(documents: DataFrame, width: int) -> DataFrame:
    """doc_id, size, a 128-bit hash of the shingle set and its parity sketch."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            rows = np.zeros((len(batch), 7), np.int64)
            for i, text in enumerate(batch.column(1)):
                found = shingle_set(known, text.as_py(), width)
                rows[i, 0] = len(found)
                rows[i, 1:3] = np.frombuffer(xxhash.xxh3_128_digest(found.tobytes()), np.int64)
                rows[i, 3:] = parity_sketch(found)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, rows.T.copy())], names=["doc_id", "size", "high", "low", *_LANES])

    lanes = ", ".join(f"{lane} long" for lane in _LANES)
    return documents.select("doc_id", F.col("text").cast("binary")).mapInArrow(describe, f"doc_id long, size long, high long, low long, {lanes}")


def _derived(documents: DataFrame, width: int, derive: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """doc_id, the ``size`` of its shingle set and ``values``, what ``derive`` makes of that set."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                sizes, found = [], []
                for text in part.column(1):
                    shingles = shingle_set(known, text.as_py(), width)
                    sizes.append(len(shingles))
                    found.append(derive(shingles).view(np.int64))
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                values = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes, pa.int64()), values], names=["doc_id", "size", "values"])

    return documents.select("doc_id", F.col("text").cast("binary")).mapInArrow(read, "doc_id long, size long, values array<long>")


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether sizes and parity sketches allow the similarity."""
    apart = sum((F.bit_count(F.col(f"{a}.{lane}").bitwiseXOR(F.col(f"{b}.{lane}"))) for lane in _LANES), F.lit(0))
    return apart * (100 + percent) <= (F.col(f"{a}.size") + F.col(f"{b}.size")) * (100 - percent)


def _block_pairs(rows: DataFrame, spread: int) -> DataFrame:
    """Both blocks, as side 0 and 1, of each pair of blocks under a word that aren't all of one group.

    ``rows`` are numbered by ``at`` in order of their group, from 1 to ``many`` under each word.
    """
    same = Window.partitionBy("word", "group")
    block, other, last = F.col("block"), F.col("other"), F.floor((F.col("many") - 1) / spread)
    # Of the first row's group: its last place.  Of the last row's group: the places before it.
    blocks = (rows.withColumns({"upto": F.max("at").over(same), "before": F.min("at").over(same) - 1, "block": F.floor((F.col("at") - 1) / spread)})
              .groupBy("word", "many", "block")
              .agg(F.min("upto").alias("upto"), F.max("before").alias("before"), F.collect_list(F.struct("doc_id", "group", "size", *_LANES)).alias("held")))
    later = F.when(F.col("upto") < F.col("many"), F.sequence(F.greatest(block, F.floor(F.col("upto") / spread)), last))
    earlier = F.when(F.col("before") > 0, F.sequence(F.lit(0).cast("long"), F.least(block, F.floor((F.col("before") - 1) / spread))))
    return (blocks.withColumn("side", F.explode(F.array(F.lit(0).cast("long"), F.lit(1).cast("long"))))
            .withColumn("other", F.explode(F.when(F.col("side") == 0, later).otherwise(earlier)))
            .select(F.xxhash64("word", F.least(block, other), F.greatest(block, other)).alias("word"), "side", "held")
            .repartition("word").sortWithinPartitions("word", "side").select("word", "side", F.inline("held")))


def _pairs_apart(rows: DataFrame, percent: int, spread: int = _SPREAD) -> DataFrame:
    """Pairs (a, b) under the same word, in different groups, that may link.  Some come twice."""
    order = Window.partitionBy("word").orderBy("group", "doc_id")
    every = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    placed = (rows.select("word", "doc_id", "group", "size", *_LANES)
              .withColumns({"low": F.first("group").over(every), "high": F.last("group").over(every), "many": F.count("*").over(every),
                            "at": F.row_number().over(order).cast("long")}).where("low != high"))
    few = placed.where(F.col("many") <= spread).withColumn("side", F.lit(0).cast("long"))
    return _compared(few, percent).union(_compared(_block_pairs(placed.where(F.col("many") > spread), spread), percent))


def _compared(rows: DataFrame, percent: int) -> DataFrame:
    """Pairs of different groups that may link: of side 0 with side 1, or of all rows where a word has only side 0.

    ``rows`` come sorted by word and side.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []  # rows of the word that may go on in the next batch
        for batch in batches:
            if not len(batch):
                continue
            held.append(np.stack([c.to_numpy() for c in batch.columns]))
            if held[0][0, 0] != held[-1][0, -1]:
                rows = np.concatenate(held, axis=1)
                last = np.searchsorted(rows[0], rows[0, -1])
                yield from each_word(rows[:, :last])
                held = [rows[:, last:]]
        if held:
            yield from each_word(np.concatenate(held, axis=1))

    def each_word(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        ends = np.append(np.flatnonzero(np.diff(rows[0])) + 1, rows.shape[1])
        for start, end in zip(np.append(0, ends), ends):
            for pairs in blocks(rows[1:, start:end]):
                pairs.sort(axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy())], names=["a", "b"])

    def blocks(rows: np.ndarray) -> Iterator[np.ndarray]:
        side, ids, group, size, lanes = *rows[:4], rows[4:].T
        ends = int(np.searchsorted(side, 1))
        alone = ends == len(ids)
        for i in range(0, ends, _BLOCK):
            for j in range(i if alone else ends, len(ids), _BLOCK):
                a, b = slice(i, min(i + _BLOCK, ends)), slice(j, j + _BLOCK)
                if group[a].min() == group[b].max() and group[a].max() == group[b].min():
                    continue  # all of one group
                apart = np.bitwise_count(lanes[a, None] ^ lanes[None, b]).sum(axis=2, dtype=np.int64)
                near = apart * (100 + percent) <= (size[a, None] + size[None, b]) * (100 - percent)
                near &= group[a, None] != group[None, b]
                x, y = np.nonzero(np.triu(near) if alone and i == j else near)
                if len(x):
                    yield np.stack((ids[a][x], ids[b][y]), axis=1)

    return rows.select("word", "side", "doc_id", "group", "size", *_LANES).mapInArrow(compare, "a long, b long")


def _where(pairs: DataFrame, documents: DataFrame, width: int, derive: Callable[[np.ndarray], np.ndarray], similar: Column) -> DataFrame:
    """The ``pairs`` (a, b) for which ``similar`` holds.  It sees what :func:`_derived` gives of both, as the structs x and y."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    derived = _derived(rows_with(documents, ids), width, derive).checkpoint()
    x, y = (derived.select(F.col("doc_id").alias(end), F.struct("size", "values").alias(name)) for end, name in (("a", "x"), ("b", "y")))
    return pairs.join(x, "a").join(y, "b").where(similar).select("a", "b").checkpoint()


def _links(pairs: DataFrame, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose shingle sets are similar enough."""
    # Long texts fill the short sketch, so most of their chance pairs go here, before any shingles are shuffled.
    apart = F.aggregate(F.zip_with("x.values", "y.values", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, x: total + x)
    sizes = F.col("x.size") + F.col("y.size")
    pairs = _where(pairs.distinct().checkpoint(), documents, width, lambda found: parity_sketch(found, _WIDE), apart * (100 + percent) <= sizes * (100 - percent))
    common = F.size(F.array_intersect("x.values", "y.values"))
    return _where(pairs, documents, width, lambda found: found, common * 100 >= (sizes - common) * percent)


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``documents``: doc_id, n_shingles and component_id.

    Shingles are runs of ``width`` words; a text with fewer words is one shingle.
    ``component_id`` is the smallest doc_id that can be reached by links.  Texts
    without words have no shingles and link with nothing; so do rows without a
    doc_id, whose component is NULL.  Repeated rows get the same result each.

    These are the components of the similarity join, not its links: documents that
    are already connected aren't compared with each other, so neither all similar
    pairs nor a document's number of links can be had from here.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    documents = documents.select("doc_id", "text")
    described = _sets(documents, width).checkpoint()
    classes = described.where("size > 0").groupBy("high", "low").agg(F.min("doc_id").alias("first")).checkpoint()
    # One text stands for each class of equal sets.
    firsts = (described.join(classes, ["high", "low"]).where("doc_id = first")
              .select("doc_id", "size", *_LANES).dropDuplicates(["doc_id"]).checkpoint())
    copies = described.where("size > 0 AND doc_id IS NOT NULL").join(firsts, "doc_id", "left_anti").select("doc_id").distinct().checkpoint()
    words = (_derived(rows_without(documents.where("doc_id IS NOT NULL"), copies), width, lambda found: indexed_words(found, percent))
             .select("doc_id", F.explode("values").alias("word")))
    same = Window.partitionBy("word")
    shared = (words.withColumns({"center": F.min("doc_id").over(same), "last": F.max("doc_id").over(same)})
              .where("center != last").select("word", "doc_id", "center").checkpoint())

    centers = shared.where("doc_id != center").select(F.col("center").alias("a"), F.col("doc_id").alias("b")).distinct()
    near = (centers.alias("pair").join(firsts.alias("x"), F.col("a") == F.col("x.doc_id"))
            .join(firsts.alias("y"), F.col("b") == F.col("y.doc_id")).where(_may_link("x", "y", percent)).select("a", "b"))
    links = _links(near, documents, width, percent)

    groups = components(links).withColumnRenamed("node", "doc_id")
    grouped = (shared.join(firsts, "doc_id").join(groups, "doc_id", "left")
               .withColumn("group", F.coalesce("component", "doc_id")))
    links = links.union(_links(_pairs_apart(grouped, percent), documents, width, percent))

    joined = components(links).withColumnRenamed("node", "first")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first", "doc_id"))
    return (described.join(classes, ["high", "low"], "left").join(joined, "first", "left")
            .select("doc_id", F.col("size").alias("n_shingles"), component.alias("component_id")))


def keep_one_of_each(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one row for each component: that of the smallest doc_id.  Rows without a doc_id stay."""
    found = near_duplicates(documents, width, percent).where("doc_id IS NOT NULL")
    # Most documents stay as they are; rows that repeat an id are rare.
    found = found.groupBy("doc_id").agg(F.min("component_id").alias("component_id"), F.count("*").alias("n")).checkpoint()
    single = rows_without(documents, found.where("doc_id != component_id OR n > 1").select("doc_id"))
    repeated = rows_with(documents, found.where("doc_id = component_id AND n > 1").select("doc_id")).dropDuplicates(["doc_id"])
    return single.unionByName(repeated.select(single.columns))
