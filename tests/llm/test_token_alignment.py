import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tally.llm import token_alignment
from tally.llm.token_alignment import align_tokens

# Texts made up for the test.
TEXTS = [None, "", " ", "a", "It's the end.<|endoftext|>  And<s> </s>", "one  two\n\nthree\t four ", "naïve café 東京 한국어 🙂🙂 \u0085", "x" * 900, "▁ low line", "\x00 nul",
         "Understanding tokenization differences internationally", "The cat. The cat. The dog!", "word " * 3000, "مرحبا बहुत ไทย", "ﬁne ①", "a b", "՘a \U00010940b"]


def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def spans(tokens):
    out, at = [], 0
    for number, text in tokens:
        out.append((number, at, at + len(text)))
        at += len(text)
    return out


def expected(rows):
    a, b = Tokenizer.from_file(paths()[0]), sentencepiece.SentencePieceProcessor(model_file=paths()[1])
    a.encode_special_tokens = True
    letters = {chr(c): c for c in [*range(33, 127), *range(161, 173), *range(174, 256)]}
    letters |= {chr(256 + i): c for i, c in enumerate(c for c in range(256) if chr(c) not in letters)}
    out, held = [], defaultdict(set)
    for row, (doc, text) in enumerate(rows):
        left = spans([(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(" " + (text or ""), add_special_tokens=False).ids])
        right = spans([(i, bytes([int(p[3:5], 16)]) if p.startswith("<0x") else p.replace("▁", " ").encode()) for i, p in ((i, b.id_to_piece(i)) for i in b.encode(text or ""))])
        whole = (" " + (text or "")).encode()
        if not text or b"".join(b.id_to_piece(i).replace("▁", " ").encode() if not b.is_byte(i) else bytes([int(b.id_to_piece(i)[3:5], 16)]) for i, *_ in right) != whole:
            left = right = []
        links = [(i, j) for i, s, e in left for j, t, f in right if s < f and t < e]
        cuts = sorted({e for _, _, e in left} & {f for _, _, f in right})
        groups, begin = [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(i) for i, s, e in side if begin <= s and e <= cut) for side in (left, right)))
            begin = cut
        for pair in links:
            held[pair].add(row)
        out.append((doc, len(left), len(right), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    most = Counter()
    for (i, _), rows_with in held.items():
        most[i] = max(most[i], len(rows_with))
    return sorted(((doc, n_a, n_b, n_groups, len(links), sum(len(held[p]) == most[p[0]] for p in links), sum(len(held[p]) for p in links), digest)
                   for doc, n_a, n_b, n_groups, links, digest in out), key=str)


@pytest.mark.parametrize("head,lane,together", [(2_000_000, 256, 2 ** 21), (30, 7, 100), (0, 1, 2 ** 21)])
def test_aligns_as_brute_force_does(spark, monkeypatch, head, lane, together):
    for name, value in (("HEAD", head), ("LANE", lane), ("TOGETHER", together)):
        monkeypatch.setattr(token_alignment, name, value)
    rows = [(i if i % 7 else None, text) for i, text in enumerate([*TEXTS, *TEXTS[4:12]])]
    rows = [(doc, text[:600] if text else text) for doc, text in rows]
    table = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, row string").repartition(3)
    assert sorted(map(tuple, align_tokens(table, *paths()).collect()), key=str) == expected(rows)


def test_no_documents(spark):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), *paths()).collect() == []


def test_packed_pairs_come_back():
    values = np.unique(np.random.default_rng(1).integers(0, 2 ** 39, 5000))
    times = np.random.default_rng(2).integers(1, 4, len(values))
    for n in (0, 1, len(values)):
        got = token_alignment._unpack(token_alignment._pack(values[:n], times[:n]))
        assert (got[0] == values[:n]).all() and (got[1] == times[:n]).all()
