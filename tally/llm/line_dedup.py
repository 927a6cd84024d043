"""Drop lines that many documents repeat.

Lines are compared by their key: the line without surrounding blanks and with
A-Z lower-cased.  A key of ``min_chars`` characters or more that is found in
``min_documents`` documents or more stays only in the document with the largest
``doc_id`` that holds it.

The distinct keys' 128-bit hashes are split into shards.  Each shard is one row:
a minimal perfect hash that numbers its keys, and arrays with a fingerprint, a
document count and the keeping document under each number.  Documents send
their key hashes to the shards and probe those arrays, so no line's text is
ever shuffled or joined.  Lines found in over one in ``HEAD`` documents would
crowd their shard; there are fewer of them than lines per document times
``HEAD``, and they are looked up from a broadcast index instead.  A shard that is
asked for much more often than others is copied, and the documents are dealt over
its copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.bit_filter import join_few
from tally.llm.perfect_hash import PerfectHash
from tally.session import ensure_checkpoint_dir

HEAD = 2_000
SHARD_ROWS = 200_000
_INDEX = "shard int, sizes binary, words binary, prints binary, counts binary, keepers binary"


def _key(line: bytes) -> bytes:
    return line.strip().lower()


def _long_enough(key: bytes, min_chars: int) -> bool:
    if len(key) < min_chars or len(key) >= 4 * min_chars:
        return len(key) >= min_chars
    return len(key.decode("utf-8", "replace")) >= min_chars


def _hashes(text: bytes | None, min_chars: int) -> list[bytes]:
    """128-bit hash of each line's key, in order; empty for keys that are too short."""
    return [xxhash.xxh3_128_digest(key) if _long_enough(key, min_chars) else b""
            for key in map(_key, (text or b"").split(b"\n"))]


def line_keys(documents: DataFrame, min_chars: int) -> DataFrame:
    """One row per document and distinct line key: doc_id and the key's hash as two longs."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [set(_hashes(text, min_chars)) - {b""} for text in batch.column(1).to_pylist()]
            halves = np.frombuffer(b"".join(h for each in found for h in each), np.int64).reshape(-1, 2)
            owner = np.repeat(np.arange(len(found)), [len(each) for each in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner, pa.int64())), pa.array(halves[:, 0]), pa.array(halves[:, 1])],
                names=["doc_id", "high", "low"])

    return documents.select("doc_id", F.col("text").cast("binary")).mapInArrow(keys, "doc_id long, high long, low long")


def line_index(repeated: DataFrame) -> DataFrame:
    """One row per shard of ``repeated`` (shard, high, low, documents, keeper)."""

    def build(table: pa.Table) -> pa.Table:
        high, low = (table.column(c).to_numpy().view(np.uint64) for c in ("high", "low"))
        numbered = PerfectHash.build(high, low)
        at = numbered.numbers(high, low)
        arrays = []
        for values in (high, table.column("documents").to_numpy(), table.column("keeper").to_numpy()):
            ordered = np.empty_like(values)
            ordered[at] = values
            arrays.append(ordered.tobytes())
        row = [table.column("shard")[0].as_py(), *numbered.dump(), *arrays]
        return pa.table([[value] for value in row], schema=pa.schema(
            [("shard", pa.int32())] + [(c, pa.binary()) for c in ("sizes", "words", "prints", "counts", "keepers")]))

    return repeated.groupBy("shard").applyInArrow(build, _INDEX)


def _probe(index: dict, high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys the index holds, and the keeping document of each."""
    high, low = high.view(np.uint64), low.view(np.uint64)
    at = PerfectHash.load(index["sizes"], index["words"]).numbers(high, low)
    prints, keepers = np.frombuffer(index["prints"], np.uint64), np.frombuffer(index["keepers"], np.int64)
    held = (at >= 0) & (prints[at] == high) if len(prints) else np.zeros(len(at), bool)
    return held, keepers[at] if len(keepers) else at


def _dropped_keys(probes: DataFrame, index: DataFrame, copies: DataFrame) -> DataFrame:
    """The (doc_id, low) of keys that another document keeps.

    ``copies`` (shard, copies) has the shards that need more than one task, at
    most one for every ``SHARD_ROWS`` probes.
    """

    def look_up(asked: pa.Table, shard: pa.Table) -> pa.Table:
        asked = asked.select(["doc_id", "low", "high"])
        if not len(shard) or not len(asked):
            return asked.select(["doc_id", "low"]).slice(0, 0)
        held, keeper = _probe(shard.to_pylist()[0], asked.column("high").to_numpy(), asked.column("low").to_numpy())
        own = asked.column("doc_id").to_numpy()
        return asked.select(["doc_id", "low"]).filter(pa.array(held & (keeper != own)))

    several = F.coalesce("copies", F.lit(1))
    dealt = probes.join(F.broadcast(copies), "shard", "left").withColumn("copy", F.pmod(F.xxhash64("doc_id"), several).cast("int")).drop("copies")
    copied = index.join(F.broadcast(copies), "shard", "left").withColumn("copy", F.explode(F.sequence(F.lit(0), several - 1))).drop("copies")
    return dealt.groupBy("shard", "copy").cogroup(copied.groupBy("shard", "copy")).applyInArrow(look_up, "doc_id long, low long")


def drop_repeated_lines(documents: DataFrame, min_chars: int = 20, min_documents: int = 3) -> DataFrame:
    """``documents`` with repeated lines taken out of ``text``.

    Adds ``n_lines`` (lines before) and ``n_dropped``.  Needs the columns doc_id
    and text; all others pass through, except that columns already called
    n_lines or n_dropped are replaced.  A NULL or empty text is one empty line
    and comes back empty.  Every row counts as a document of its own; rows that
    share a doc_id keep the same lines, and a NULL doc_id ranks below all others.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    lowest = -(2 ** 63)
    named = documents.drop("n_lines", "n_dropped").withColumn("_owner", F.coalesce(F.col("doc_id"), F.lit(lowest)))
    keys = line_keys(named.select(F.col("_owner").alias("doc_id"), "text"), min_chars).checkpoint()
    repeated = (keys.groupBy("high", "low")
                .agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper"))
                .where(F.col("documents") >= min_documents))
    total = keys.count()
    shards = total // SHARD_ROWS + 1
    shard = F.pmod("low", F.lit(shards)).cast("int").alias("shard")
    repeated = repeated.select(shard, "*").checkpoint()
    common = F.col("documents") > max(total // HEAD, min_documents)
    # At most HEAD keys can each make up more than one in HEAD of all rows.
    head = repeated.where(common)
    head_row = line_index(head.withColumn("shard", F.lit(0))).collect()
    head_index = head_row[0].asDict() if head_row else None
    rest = keys.join(F.broadcast(head.select("high", "low")), ["high", "low"], "left_anti").select(shard, "*")
    asked = repeated.where(~common).groupBy("shard").agg(F.sum("documents").alias("rows"))
    copies = asked.select("shard", F.expr(f"cast(1 + rows div {SHARD_ROWS} as int)").alias("copies")).where("copies > 1")
    lost = (_dropped_keys(rest, line_index(repeated.where(~common)), copies)
            .groupBy(F.col("doc_id").alias("_owner")).agg(F.collect_list("low").alias("_lost")).checkpoint())
    columns = [c for c in named.columns if c != "_owner"]
    at_text = columns.index("text")
    joined = join_few(named, lost, ["_owner"]).select(
        *[F.col(c).cast("binary") if c == "text" else F.col(c) for c in columns], "_owner", "_lost")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = [(text or b"").split(b"\n") for text in batch.column(at_text).to_pylist()]
            lost_here = batch.column("_lost").to_pylist()
            hashes = [_hashes(text, min_chars) if head_index or gone else [b""] * len(own)
                      for text, own, gone in zip(batch.column(at_text).to_pylist(), lines, lost_here)]
            drop = _in_head(hashes, batch.column("_owner").to_numpy())
            texts, dropped, start = [], [], 0
            for own, each, gone in zip(lines, hashes, lost_here):
                gone = {v.to_bytes(8, "little", signed=True) for v in gone or ()}
                kept = [line for i, (line, h) in enumerate(zip(own, each))
                        if not drop[start + i] and not (h and h[8:] in gone)]
                start += len(own)
                texts.append(b"\n".join(kept))
                dropped.append(len(own) - len(kept))
            arrays = [batch.column(i) for i in range(len(columns))]
            arrays[at_text] = pa.array(texts, pa.binary())
            counts = [pa.array([len(own) for own in lines], pa.int64()), pa.array(dropped, pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays + counts, names=[*columns, "n_lines", "n_dropped"])

    def _in_head(hashes: list[list[bytes]], owner: np.ndarray) -> np.ndarray:
        flat = [h for each in hashes for h in each]
        drop = np.zeros(len(flat), bool)
        where = np.array([i for i, h in enumerate(flat) if h], np.int64)
        if head_index and len(where):
            halves = np.frombuffer(b"".join(flat), np.int64).reshape(-1, 2)
            held, keeper = _probe(head_index, halves[:, 0].copy(), halves[:, 1].copy())
            drop[where] = held & (keeper != np.repeat(owner, [len(each) for each in hashes])[where])
        return drop

    schema = joined.select(*columns).schema.add("n_lines", "long").add("n_dropped", "long")
    out = joined.mapInArrow(rewrite, schema)
    return out.withColumn("text", F.col("text").cast("string"))
