"""Align the tokens that two tokenizers make of the same documents.

Tokenizer A is a byte-level BPE definition, tokenizer B a sentencepiece model.
Tokens of both are laid over the bytes of the text: an A and a B token are
linked where their bytes overlap, and the text is cut where tokens of both end.

All documents of a batch are merged in lockstep.  One vector holds where each
document stands in A and one where it stands in B; every step emits the link
between the tokens there, marks a cut where both end, and moves on whichever
ends first.  Finished documents leave the vectors.  A long document has several
places in them, one every ``LANE`` tokens, so it doesn't hold up the others.

A pair of ids counts the documents that hold it linked.  The most frequent pairs,
at most ``HEAD``, are looked up from a broadcast table; the others are joined.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tally.llm.token_counts import CUT, SETTLED, specials
from tally.session import ensure_checkpoint_dir

HEAD = 2_000_000
LANE = 256
# Bytes of text aligned at a time, and distinct pairs that a task counts before it hands them on.
TOGETHER = 2 ** 21
COUNTED = 2_000_000
_COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level BPE writes for each byte: printable ones stand for themselves, others follow from 256 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Tokens:
    """Ids and byte lengths of the tokens of both tokenizers."""

    def __init__(self, definition: str, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        specials(definition)
        parsed, letters = json.loads(definition), _byte_letters()
        vocabulary = parsed["model"]["vocab"]
        added = {t["content"] for t in parsed.get("added_tokens") or []}
        size = max([*vocabulary.values(), *(t["id"] for t in parsed.get("added_tokens") or [])]) + 1
        self.bytes_a = [b""] * size
        for token, number in vocabulary.items():
            self.bytes_a[number] = token.encode() if token in added else bytes(letters[c] for c in token)
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        self.library.encode_special_tokens = True
        merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in parsed["model"]["merges"]]
        order = [vocabulary[m] for m in merged]
        self.fast = None
        if all(x < y for x, y in pairwise(order)) and len(order) + 256 == len(vocabulary) - len(added & vocabulary.keys()):
            # Ids follow the order of merging, so they serve as ranks.
            ranks = {self.bytes_a[n]: n for t, n in vocabulary.items() if t not in added}
            self.fast = tiktoken.Encoding("a", pat_str=CUT.pattern, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.pieces.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in ((i, self.pieces.id_to_piece(i)) for i in range(self.pieces.get_piece_size()))]
        self.lengths_a, self.lengths_b = (np.fromiter(map(len, each), np.int64, len(each)) for each in (self.bytes_a, self.bytes_b))
        self.written_a = [b"%d%c" % (n, sep) for n in range(size) for sep in b",|"]
        self.written = self.written_a + [b"%d%c" % (n, sep) for n in range(len(self.bytes_b)) for sep in b",;"]

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of each text by A and by B; none where one of them doesn't give back the text."""
        spaced = [" " + t for t in texts]
        if self.fast:
            a = [self.fast.encode_ordinary(t) if SETTLED.fullmatch(t) else self._slow(t) for t in spaced]
        else:
            a = [self._slow(t) for t in spaced]
        b = self.pieces.encode(texts, num_threads=1)
        for i, text in enumerate(spaced):
            whole = text.encode()
            if not texts[i] or b"".join(map(self.bytes_a.__getitem__, a[i])) != whole or b"".join(map(self.bytes_b.__getitem__, b[i])) != whole:
                a[i], b[i] = [], []
        return a, b

    def _slow(self, text: str) -> list[int]:
        return self.library.encode(text, add_special_tokens=False).ids


def merge(ends_a: np.ndarray, ends_b: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links as two arrays of token numbers, and for each A and B token whether a cut follows it.

    ``ends_a`` and ``ends_b`` rise and end at the same byte.  ``begins`` has the
    A tokens at which a place in the vectors begins, 0 first.
    """
    at_a, stop = begins, np.append(begins[1:], len(ends_a))
    at_b = np.searchsorted(ends_b, np.where(at_a > 0, ends_a[at_a - 1], -1), "right")
    cut_a, cut_b = np.zeros(len(ends_a), bool), np.zeros(len(ends_b), bool)
    links_a, links_b = [], []
    while len(at_a):
        links_a.append(at_a)
        links_b.append(at_b)
        end_a, end_b = ends_a[at_a], ends_b[at_b]
        both = end_a == end_b
        cut_a[at_a[both]] = True
        cut_b[at_b[both]] = True
        at_a, at_b = at_a + (end_a <= end_b), at_b + (end_b <= end_a)
        going = at_a < stop
        if not going.all():
            at_a, at_b, stop = at_a[going], at_b[going], stop[going]
    return *(np.concatenate(each) if each else np.empty(0, np.int64) for each in (links_a, links_b)), cut_a, cut_b


def _runs(lengths: np.ndarray) -> np.ndarray:
    """0, 1, ... within each of the given lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def _align(tokens: Tokens, texts: list[str]) -> tuple[dict[str, np.ndarray], list[str], list[np.ndarray], list[np.ndarray]]:
    """For each text: its counts, the digest of its groups, and its distinct linked pairs with how often each occurs."""
    ids_a, ids_b = tokens.encode(texts)
    n_a, n_b = (np.fromiter(map(len, ids), np.int64, len(ids)) for ids in (ids_a, ids_b))
    a, b = (np.fromiter((t for ids in each for t in ids), np.int64, n.sum()) for each, n in ((ids_a, n_a), (ids_b, n_b)))
    begins = np.flatnonzero(_runs(n_a) % LANE == 0)
    link_a, link_b, cut_a, cut_b = merge(np.cumsum(tokens.lengths_a[a]), np.cumsum(tokens.lengths_b[b]), begins)
    row = np.repeat(np.arange(len(texts)), n_a)
    counts = {"n_a": n_a, "n_b": n_b, "n_groups": np.bincount(row[cut_a], minlength=len(texts)), "n_links": np.bincount(row[link_a], minlength=len(texts))}
    # Where each token stands when every group's A tokens are followed by its B tokens.
    group_a, group_b = np.cumsum(cut_a) - cut_a, np.cumsum(cut_b) - cut_b
    upto_a, upto_b = np.flatnonzero(cut_a) + 1, np.concatenate(([0], np.flatnonzero(cut_b) + 1))
    written = np.empty(len(a) + len(b), np.int64)
    written[np.arange(len(a)) + upto_b[group_a]] = a * 2 + cut_a
    written[np.arange(len(b)) + (upto_a[group_b] if len(b) else 0)] = len(tokens.written_a) + b * 2 + cut_b
    parts, bounds = written.tolist(), np.concatenate(([0], np.cumsum(n_a + n_b))).tolist()
    digests = [hashlib.sha256(b"".join(map(tokens.written.__getitem__, parts[i:j]))[:-1]).hexdigest() if j > i else "" for i, j in pairwise(bounds)]
    pair = a[link_a] * len(tokens.bytes_b) + b[link_b]
    held, times = np.unique((row[link_a] << 40) | pair, return_counts=True)
    parted = np.searchsorted(held >> 40, np.arange(1, len(texts)))
    return counts, digests, np.split(held & (2 ** 40 - 1), parted), np.split(times, parted)


def _pack(values: np.ndarray, times: np.ndarray) -> bytes:
    """Rising values and their counts, as steps cut into planes of bytes."""
    steps = np.diff(values, prepend=0)
    rare = np.flatnonzero(times > 1)
    head = np.array([len(values), len(rare)], np.int64).tobytes()
    planes = [np.ascontiguousarray(each.view(np.uint8).reshape(-1, 8).T[:5]).tobytes() for each in (steps, np.diff(rare, prepend=0), times[rare])]
    raw = head + b"".join(planes)
    return len(raw).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True)


def _unpack(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), codec="zstd"), np.uint8)
    many, few = raw[:16].view(np.int64).tolist()
    out, at = [], 16
    for size in (many, few, few):
        wide = np.zeros((size, 8), np.uint8)
        wide[:, :5] = raw[at:at + 5 * size].reshape(5, size).T
        out.append(wide.view(np.int64).ravel())
        at += 5 * size
    times = np.ones(many, np.int64)
    times[np.cumsum(out[1])] = out[2]
    return np.cumsum(out[0]), times


def _aligned(documents: DataFrame, definition: str, model: bytes) -> DataFrame:
    files = documents.sparkSession.sparkContext.broadcast((definition, model))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = Tokens(*files.value)
        for batch in batches:
            texts = [t or "" for t in batch.column(2).to_pylist()]
            ends = np.cumsum([len(t) for t in texts]) // TOGETHER
            for at in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(ends)) + 1):
                if not len(at):
                    continue
                counts, digests, pairs, times = _align(tokens, texts[at[0]:at[-1] + 1])
                part = batch.slice(at[0], len(at))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), *[pa.array(counts[c]) for c in _COUNTS], pa.array(digests, pa.string()), pa.array(map(_pack, pairs, times), pa.binary())],
                    names=["row", "doc_id", *_COUNTS, "groups_sha256", "pairs"])

    columns = ", ".join(f"{c} long" for c in ("row", "doc_id", *_COUNTS))
    return (documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
            .mapInArrow(read, f"{columns}, groups_sha256 string, pairs binary"))


def _pair_counts(aligned: DataFrame, size_b: int) -> DataFrame:
    """pair, in how many documents it is linked, and whether no other pair of its A id is in more."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, counts, waiting, size = np.empty(0, np.int64), np.empty(0, np.int64), [], 0

        def fold() -> tuple[np.ndarray, np.ndarray]:
            every = np.concatenate([seen, *waiting])
            distinct, where = np.unique(every, return_inverse=True)
            return distinct, np.bincount(where, np.concatenate([counts, np.ones(len(every) - len(seen), np.int64)]), len(distinct)).astype(np.int64)

        for batch in batches:
            for packed in batch.column(0):
                waiting.append(_unpack(packed.as_py())[0])
                size += len(waiting[-1])
                if size > COUNTED:
                    seen, counts = fold()
                    waiting, size = [], 0
                    if len(seen) > COUNTED:
                        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts)], names=["pair", "held"])
                        seen, counts = seen[:0], counts[:0]
        seen, counts = fold()
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts)], names=["pair", "held"])

    totals = aligned.select("pairs").mapInArrow(tally, "pair long, held long").groupBy("pair").agg(F.sum("held").alias("held")).checkpoint()
    own = F.expr(f"pair div {size_b}")
    highest = totals.groupBy(own.alias("_a")).agg(F.max("held").alias("_most"))
    return totals.join(highest, own == F.col("_a")).select("pair", "held", (F.col("held") == F.col("_most")).cast("long").alias("best")).checkpoint()


def _head(counts: DataFrame) -> DataFrame:
    """The rows of the most frequent pairs, ``HEAD`` at most."""
    size = F.floor(F.log2("held") * 4)
    room, least = HEAD, None
    for row in counts.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():
        room -= row["count"]
        if room < 0:
            break
        least = row["size"]
    return counts.where(size >= least if least is not None else F.lit(False))


def align_tokens(documents: DataFrame, tokenizer_path: str, model_path: str) -> DataFrame:
    """Per row of ``documents``: how its tokens by A and by B lie over each other.

    ``tokenizer_path`` names a byte-level BPE definition (A) and ``model_path`` a
    sentencepiece model that puts a space before the text (B), both readable by
    the process building the query; A gets the text with that space.  Special
    strings in a text are plain text.  Returns doc_id, the numbers of tokens
    ``n_a`` and ``n_b``, of groups between cuts ``n_groups`` and of links
    ``n_links``; ``groups_sha256`` of the groups written like ``a1,a2|b1;a3|b2``;
    ``count_sum``, over the links, of how many documents hold the pair linked; and
    ``n_best``, the links whose pair is in most documents for its A id.

    NULL and empty texts, and those that A or B doesn't give back byte for byte,
    have no tokens: zeros and an empty digest.  Repeated rows count each.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    with open(model_path, "rb") as file:
        model = file.read()
    size_b = len(Tokens(definition, model).bytes_b)
    aligned = _aligned(documents, definition, model).checkpoint()
    counts = _pair_counts(aligned, size_b)
    head = _head(counts)
    found = head.orderBy("pair").toArrow()
    table = documents.sparkSession.sparkContext.broadcast([found.column(c).to_numpy() for c in ("pair", "held", "best")])

    def look_up(packed: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Pairs of each row, how often they occur, where they are in the head, and whether they are."""
        known = table.value[0]
        for each in packed:
            pairs, times = _unpack(each.as_py())
            at = np.minimum(np.searchsorted(known, pairs), max(0, len(known) - 1))
            yield pairs, times, at, known[at] == pairs if len(known) else np.zeros(len(pairs), bool)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, held, best = table.value
        for batch in batches:
            sums = [((times[inside] * held[at[inside]]).sum(), (times[inside] * best[at[inside]]).sum()) for _, times, at, inside in look_up(batch.column("pairs"))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *[pa.array([int(s[k]) for s in sums], pa.int64()) for k in (0, 1)]],
                                             names=[*batch.schema.names[:-1], "_sum", "_best"])

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, (pairs, times, _, inside) in zip(batch.column(0).to_pylist(), look_up(batch.column(1))):
                if not inside.all():
                    left = pairs[~inside]
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(left), row)), pa.array(left), pa.array(times[~inside])], names=["row", "pair", "times"])

    schema = aligned.drop("pairs").schema.add("_sum", "long").add("_best", "long")
    rest = (aligned.select("row", "pairs").mapInArrow(others, "row long, pair long, times long").join(counts, "pair")
            .groupBy(F.col("row").alias("_row")).agg(F.sum(F.col("times") * F.col("held")).alias("_more"), F.sum(F.col("times") * F.col("best")).alias("_more_best")))
    whole = aligned.mapInArrow(add_up, schema).join(rest, F.col("row") == F.col("_row"), "left")
    total = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    return whole.select("doc_id", *_COUNTS, total("_best", "_more_best").alias("n_best"), total("_sum", "_more").alias("count_sum"), "groups_sha256")
