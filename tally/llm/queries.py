"""The operators with production settings over a folder of tables.

Every function takes the session and a folder of Parquet tables and reads its
whole table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.decontamination import contained_items
from tally.llm.language_model import score_texts
from tally.llm.line_dedup import drop_repeated_lines
from tally.llm.manifest import prove, write_manifest
from tally.llm.near_duplicates import near_duplicates
from tally.llm.nearest_vectors import nearest_vectors
from tally.llm.quality_model import fit_quality, score_quality
from tally.llm.repeated_passages import drop_repeated_passages
from tally.llm.source_mixing import mix_sources
from tally.llm.token_alignment import align_tokens
from tally.llm.token_counts import count_tokens
from tally.llm.url_filter import judge_urls, page_text
from tally.llm.web_archive import list_archive, write_archive
from tally.session import shared_root

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
URL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block")]


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A fixed fold for each document, 0 to ``folds`` - 1."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def line_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: lines before, lines dropped and the SHA-256 of the text that stays."""
    kept = drop_repeated_lines(_table(spark, tables, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def token_counts(spark: SparkSession, tables: str, tokenizers: str | None = None, limit: int = 1024) -> DataFrame:
    """Per document: bytes, byte-level BPE tokens, and whether they exceed ``limit``.

    ``tokenizers`` is the folder of tokenizer files, by default the one that TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = count_tokens(_table(spark, tables, "documents"), path)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: how many of its words a mixture with weights 1, 2, 3 by source takes."""
    return mix_sources(_table(spark, tables, "documents")).drop("source")


def page_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages in a new folder on shared storage and list the records read back."""
    folder = f"{shared_root(spark)}/tally/page_archive/{uuid.uuid4()}"
    write_archive(_table(spark, tables, "pages"), folder)
    return list_archive(spark, folder)


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its component under a 4-word shingle similarity of 0.85 or more."""
    return near_duplicates(_table(spark, tables, "documents"), width=4, percent=85)


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that contain a benchmark item, with how much of it and in how many pieces."""
    found = contained_items(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))
    return found.drop("print")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest rows of every fiftieth embedding."""
    return nearest_vectors(_table(spark, tables, "embeddings"))


def text_likelihood(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its log10 probability under a model of six sevenths of the documents."""
    return score_texts(_table(spark, tables, "documents"), held_out=_fold(7) == 2)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: the share of good text by a model that never saw a third of the labels."""
    documents = _table(spark, tables, "documents").select("doc_id", "text")
    held_out = F.coalesce(_fold(3) == 1, F.lit(False))
    model = fit_quality(documents, _table(spark, tables, "labels").where(~held_out))
    return score_quality(documents, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Per page: host, path, the rule that fits its url, and whether it is allowed.

    The examples are the pages themselves: the quality model, fit on the labelled documents, reads their text.
    """
    model = fit_quality(_table(spark, tables, "documents"), _table(spark, tables, "labels"))
    pages = _table(spark, tables, "pages").select("page_id", "url", "html", page_text(F.col("html")).alias("text"))
    read = score_quality(pages, model).withColumn("bad", F.when(F.length("text") > 1, F.col("score") < 0.5))
    return judge_urls(read, URL_RULES)


def dataset_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its proof in a Merkle tree over the table, checked on a copy in which every third text lost its capitals."""
    folder = f"{shared_root(spark)}/tally/manifest/{uuid.uuid4()}"
    lowered = F.translate("text", CAPITALS, CAPITALS.lower())
    write_manifest(_table(spark, tables, "documents"), folder, found=F.when(_fold(3) == 0, lowered).otherwise(F.col("text")))
    digest = lambda name: F.lower(F.hex(name))
    return prove(spark, folder).select(
        "doc_id", *[digest(c).alias(c) for c in ("leaf", "subroot", "root")],
        F.sha2(digest("proof"), 256).alias("proof_sha256"), digest("folded_root").alias("folded_root"), "verified")


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: words before, words dropped because an earlier document has them in the same 13 words, and the SHA-256 of the rest."""
    kept = drop_repeated_passages(_table(spark, tables, "documents").select("doc_id", "text"), width=13)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def token_alignment(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Per document: how its byte-level BPE tokens and its sentencepiece tokens lie over each other.

    ``tokenizers`` is the folder of tokenizer files, by default the one that TOKENIZER_DIR names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return align_tokens(_table(spark, tables, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
