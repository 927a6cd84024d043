"""Exact tokenizer lengths of documents without tokenizing them whole.

A byte-level BPE tokenizer first cuts a text into pre-tokens and then splits each
one by itself, so a document's token count is the sum of its pre-tokens' piece
counts.  The pieces of each distinct pre-token are counted once:

* the most frequent pre-tokens, at most ``HEAD`` of them, get their piece counts
  first and are broadcast; a document adds those up where it is read;
* every other pre-token of a document becomes a row (document, pre-token,
  frequency).  Equal pre-tokens meet in one task, which counts their pieces once
  and hands the products back to the documents.

Token ids are never kept.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tally.session import ensure_checkpoint_dir

HEAD = 300_000
LONGEST_HEAD = 64
CACHED = 200_000
# Documents and distinct pre-tokens that a task holds at a time.
TOGETHER = 500

# How byte-level BPE cuts a text.
CUT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Scripts in which no letters were added to Unicode lately: there, `regex` and the tokenizer agree on what a letter is.
SETTLED = regex.compile(r"[\x00-՗Ḁ-῿‐-⁯　-鿿가-힣]*+")


class PreTokenizer:
    """The pre-tokens of a text and their piece counts, for one tokenizer definition."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = specials(definition)

    def frequencies(self, text: str) -> tuple[Counter, int]:
        """How often each pre-token occurs, and the number of special tokens."""
        parts = self.added.split(text) if self.added else [text]
        found: Counter = Counter()
        for part in parts:
            if SETTLED.fullmatch(part):
                found.update(CUT.findall(part))
            else:
                found.update(part[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(part))
        return found, len(parts) - 1

    def pieces(self, tokens: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(tokens, add_special_tokens=False)]


def specials(definition: str) -> regex.Pattern | None:
    """Pattern of the special strings; fails for tokenizers that don't cut texts byte-level style."""
    parsed = json.loads(definition)
    cut, added = parsed.get("pre_tokenizer") or {}, parsed.get("added_tokens") or []
    if cut.get("type") != "ByteLevel" or cut.get("add_prefix_space") or not cut.get("use_regex", True) or parsed.get("normalizer"):
        raise ValueError("only byte-level BPE tokenizers without normalizer or prefix space are supported")
    if any(a["lstrip"] or a["rstrip"] or a["single_word"] for a in added):
        raise ValueError("special tokens that take in surrounding text are not supported")
    names = sorted((a["content"] for a in added), key=len, reverse=True)
    return regex.compile("|".join(map(regex.escape, names))) if names else None


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), TOGETHER):
            yield batch.slice(at, TOGETHER)


def _head_key(token: str) -> str | bytes:
    return token if len(token) <= LONGEST_HEAD else xxhash.xxh3_128_digest(token.encode())


def _frequent(documents: DataFrame, definition: str) -> dict[str | bytes, int]:
    """Piece counts of the most frequent pre-tokens, at most HEAD of them.

    Which ones these are only decides where pieces are counted, so pre-tokens
    seen once or twice among thousands of documents are left to the other way.
    """

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut = PreTokenizer(definition)
        seen: Counter = Counter()
        for texts in _slices(batches):
            for text in texts.column(0).to_pylist():
                seen.update(cut.frequencies(text or "")[0])
            if len(seen) > CACHED:
                yield common(seen)
                seen.clear()
        yield common(seen)

    def common(seen: Counter) -> pa.RecordBatch:
        often = [(token, n) for token, n in seen.items() if n > 2]
        return pa.RecordBatch.from_arrays([pa.array([t for t, _ in often], pa.string()),
                                           pa.array([n for _, n in often], pa.int64())], names=["token", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut = PreTokenizer(definition)
        for batch in batches:
            tokens = batch.column(0).to_pylist()
            keys = [_head_key(t) for t in tokens]
            yield pa.RecordBatch.from_arrays(
                [pa.array([k if isinstance(k, str) else None for k in keys], pa.string()),
                 pa.array([k if isinstance(k, bytes) else None for k in keys], pa.binary()),
                 pa.array(cut.pieces(tokens), pa.int64())], names=["token", "digest", "pieces"])

    totals = documents.select("text").mapInArrow(tally, "token string, n long").groupBy("token").agg(F.sum("n").alias("n"))
    totals = totals.checkpoint()
    size = F.floor(F.log2("n") * 4)
    room, least = HEAD, None
    for row in totals.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():
        room -= row["count"]
        if room < 0:
            break
        least = row["size"]
    if least is None:
        return {}
    head = totals.where(size >= least).select("token").mapInArrow(count, "token string, digest binary, pieces long")
    return {token if token is not None else bytes(digest): pieces for token, digest, pieces in head.toArrow().to_pandas().itertuples(index=False)}


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Per row of ``documents``: doc_id, n_bytes (UTF-8) and n_tokens.

    ``tokenizer_path`` names a byte-level BPE definition of the ``tokenizers``
    library that the process building the query can read.  Special strings inside
    a text count as one token each; nothing is added, cut off or padded.  A NULL
    or empty text has no tokens.  Repeated rows and NULL ids each give a row, no
    documents give none.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    specials(definition)
    head = spark.sparkContext.broadcast(_frequent(documents, definition))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut, known = PreTokenizer(definition), head.value
        for batch in _slices(batches):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            rows, lengths, counted = batch.column("row").to_pylist(), [], []
            owners: list[int] = []
            rest: list[str] = []
            times: list[int] = []
            for row, text in zip(rows, texts):
                found, total = cut.frequencies(text)
                for token, n in found.items():
                    pieces = known.get(token if len(token) <= LONGEST_HEAD else _head_key(token))
                    if pieces is None:
                        owners.append(row)
                        rest.append(token)
                        times.append(n)
                    else:
                        total += n * pieces
                lengths.append(len(text.encode()))
                counted.append(total)
            yield _rows(rows, batch.column("doc_id"), lengths, [None] * len(rows), counted)
            for at in range(0, len(rest), 100_000):
                part = slice(at, at + 100_000)
                none = [None] * len(rest[part])
                yield _rows(owners[part], pa.array(none, pa.int64()), none, rest[part], times[part])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut, known = PreTokenizer(definition), {}
        for batch in batches:
            tokens, counts = batch.column("token").to_pylist(), batch.column("n").to_pylist()
            if len(known) > CACHED:
                known.clear()
            new = list({t for t in tokens if t is not None and t not in known})
            known.update(zip(new, cut.pieces(new)))
            total = [n if t is None else n * known[t] for t, n in zip(tokens, counts)]
            yield _rows(batch.column("row"), batch.column("doc_id"), batch.column("n_bytes"), None, total)

    row = "row long, doc_id long, n_bytes long, "
    parts = (documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
             .mapInArrow(read, row + "token string, n long"))
    meet = F.xxhash64(F.coalesce("token", F.col("row").cast("string")))
    return (parts.repartition(meet).mapInArrow(finish, row + "n long")
            .groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.max("n_bytes").alias("n_bytes"), F.sum("n").alias("n_tokens"))
            .drop("row"))


def _rows(rows: Iterable, ids: pa.Array, lengths: Iterable, tokens: Iterable | None, counts: Iterable) -> pa.RecordBatch:
    arrays = [pa.array(rows, pa.int64()), ids, pa.array(lengths, pa.int64()), pa.array(counts, pa.int64())]
    names = ["row", "doc_id", "n_bytes", "n"]
    if tokens is not None:
        arrays.insert(3, pa.array(tokens, pa.string()))
        names.insert(3, "token")
    return pa.RecordBatch.from_arrays(arrays, names=names)
