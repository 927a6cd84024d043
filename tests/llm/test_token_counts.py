import os
import subprocess
import sys
import tempfile

import pytest
from tokenizers import Tokenizer

from tally.llm import token_counts
from tally.llm.token_counts import count_tokens

TEXTS = [None, "", " ", "\n\n  x", "It's the end.<|endoftext|>  And<|endoftext|>", "<|endoftext|", "a b\u0085c\x1cd", "x" * 500, "naïve café 東京 한국어 🙂🙂",
         "՘a \U00010940b 12\U00012550", "don't  stop\t\tnow 12345 == 3.14 ", "word " * 20_000, "مرحبا बहुत ไทย"]


@pytest.mark.parametrize("head", [0, 300_000])
def test_counts_as_the_tokenizer_does(spark, monkeypatch, head):
    monkeypatch.setattr(token_counts, "HEAD", head)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = [(i % 30 if i else None, text, "clash") for i, text in enumerate(TEXTS * 3)]
    table = spark.createDataFrame(rows, "doc_id long, text string, row string").repartition(3)
    library = Tokenizer.from_file(path)
    want = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False))) for i, t, _ in rows]
    assert sorted(map(tuple, count_tokens(table, path).collect()), key=str) == sorted(want, key=str)


def test_refuses_other_tokenizers(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with pytest.raises(ValueError):
        count_tokens(spark.createDataFrame([], "doc_id long, text string"), path)


def test_no_documents(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), path).collect() == []


def test_runs_in_a_session_without_checkpoint_folder():
    job = """
import os
from pyspark.sql import SparkSession
from tally.llm.token_counts import count_tokens
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.warehouse.dir", os.getcwd()).getOrCreate()
table = spark.createDataFrame([(1, "two words")], "doc_id long, text string")
print("tokens", count_tokens(table, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).first().n_tokens)
"""
    top = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    done = subprocess.run([sys.executable, "-c", job], cwd=tempfile.mkdtemp(prefix="tally-test-"), env=os.environ | {"PYTHONPATH": top}, capture_output=True, text=True)
    assert "tokens 2" in done.stdout, done.stderr[-2000:]
