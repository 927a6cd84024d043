"""Turn raw documents into a training mixture.

Five stages, each written as Parquet before the next one starts, so a lost
executor or a restart never repeats a finished stage.  All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.decontamination import drop_contaminated
from tally.llm.line_dedup import drop_repeated_lines
from tally.llm.near_duplicates import keep_one_of_each
from tally.llm.quality_model import fit_quality, score_quality
from tally.llm.source_mixing import mix_sources
from tally.session import shared_root


def keep_good_text(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents of which at least half is good text."""
    model = fit_quality(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return score_quality(docs, model).where("score >= 0.5").select(docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without the lines that others repeat; n_chars follows the text."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{tables}/benchmark.parquet")).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents of the mixture, with ``taken``: how many of their words it takes, repeats counted."""
    key = F.coalesce("doc_id", F.xxhash64("text"))  # a document without an id goes by its text
    plan = (mix_sources(docs.withColumn("doc_id", key)).where("taken > 0")
            .groupBy(F.col("doc_id").alias("_key")).agg(F.max("taken").alias("taken")))
    return docs.join(plan, key == F.col("_key")).select(*docs.columns, "taken")


STAGES = [
    ("quality", keep_good_text),
    ("line_dedup", drop_common_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixture", mix_to_weights),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the mixture, written in a new folder on shared storage."""
    folder = f"{shared_root(spark)}/tally/corpus/{uuid.uuid4()}"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, tables).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
