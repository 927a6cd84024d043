"""Mix sources to target weights with Sainte-Lague apportionment.

Every source has a weight and wants its share of all words, but never more than
``most_repeats`` times the words it has; what such a source leaves goes to the
others by weight.  Documents are dealt into shards of about equal size, each
within one source.  The mixture consists of equal blocks of words.  Blocks go to
shards by highest quotients ``votes / (2 * seats + 1)``, where a shard's votes are
its part of the source's target, so each shard gets a whole number of blocks.
Blocks are small beside the smallest of these parts, however large the other
sources are: otherwise small sources, and large ones of little weight, get none.
Within a shard, documents stand in a seeded order and the blocks are taken from
the front, starting over when the shard is used up.

Everything is DataFrame operations; no step depends on the order of input rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.session import ensure_checkpoint_dir


def word_count(text: Column) -> Column:
    """Runs of characters other than blank and \\t\\n\\v\\f\\r; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most_repeats: int) -> DataFrame:
    """Target words of each source.  ``sizes`` has source and source_size, one row a source.

    Sources in code point order, NULL last, take ``weights`` in turn.
    """
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weighed = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int")))
    limit = F.col("source_size") * most_repeats
    order = Window.orderBy(limit / F.col("weight"), "source")
    everything = Window.partitionBy()
    # If the sources before this one reach their limits, the others get this much a weight; the largest such level is the one that holds.
    before = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    level = (F.sum("source_size").over(everything) - before) / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    return (weighed.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", F.least(limit.cast("double"), F.col("level") * F.col("weight")).alias("target")))


def apportion(cells: DataFrame, votes: str, seats: Column) -> DataFrame:
    """``cells`` with ``quota``: ``seats`` whole seats by highest quotients votes / (2 * seats + 1).

    ``seats`` is the same for all rows.  A cell's seats differ from its exact share by at
    most one half plus that share times (number of cells) / (2 * seats), so only
    the seats within that distance are ranked: a few rows for each cell.
    """
    everything = Window.partitionBy()
    share = F.col(votes) * F.col("_seats") / F.col("_votes")
    slack = F.col("_cells") / (2 * F.col("_seats"))
    ranked = (cells.withColumns({"_seats": seats, "_votes": F.sum(votes).over(everything), "_cells": F.count("*").over(everything)})
              .where((F.col(votes) > 0) & (F.col("_seats") > 0))
              .withColumn("_sure", F.greatest(F.lit(0), F.floor(share * (1 - slack)) - 1))
              .withColumn("_open", F.col("_seats") - F.sum("_sure").over(everything))
              .withColumn("_seat", F.explode(F.sequence(F.col("_sure") + 1, F.ceil(share * (1 + slack)) + 1))))
    best = Window.orderBy(F.desc(F.col(votes) / (2 * F.col("_seat") - 1)), *cells.columns)
    won = F.count_if(F.col("_place") <= F.col("_open"))
    return (ranked.withColumn("_place", F.row_number().over(best)).groupBy(*cells.columns, "_sure")
            .agg(won.alias("_won")).select(*cells.columns, (F.col("_sure") + F.col("_won")).alias("quota")))


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most_repeats: int = 3,
                shards: int = 1_000, shard_blocks: int = 100, seed: int = 17) -> DataFrame:
    """How many words of each document the mixture takes.

    Returns doc_id, source, size, source_size, target (the source's) and taken.  A
    document taken more than once counts each time, at most ``most_repeats``
    times its size; the last one of a shard may be taken in part.  The mixture
    has as many words as the documents.  Its blocks are cut so that the shards of
    every source get ``shard_blocks`` or more on average, down to blocks of one word.
    NULL texts have size 0, documents without a source form one, repeated rows
    count one by one, and no documents give no rows.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    sized = documents.select("doc_id", "source", word_count(F.col("text")).alias("size")).checkpoint()
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything)
    smallest = F.min(F.when(F.col("target") > 0, F.col("target") / F.col("parts"))).over(everything)
    sources = (source_targets(sizes, weights, most_repeats)
               .withColumn("parts", F.greatest(F.lit(1), F.ceil(F.col("source_size") * shards / F.greatest(total, F.lit(1)))))
               .withColumn("block", F.greatest(F.lit(1), F.floor(smallest / shard_blocks)))
               .withColumn("seats", F.floor(total / F.col("block")))
               .checkpoint())
    placed = (sized.join(sources, sized["source"].eqNullSafe(sources["source"])).drop(sources["source"])
              .withColumn("place", F.xxhash64(F.lit(seed), "doc_id"))
              .withColumn("shard", F.pmod("place", "parts")))
    cells = (placed.groupBy("source", "shard", "block", "seats", "source_size", "target").agg(F.sum("size").alias("shard_size"))
             .withColumn("votes", F.col("target") * F.col("shard_size") / F.greatest("source_size", F.lit(1)))
             .select("source", "shard", "block", "shard_size", "votes", "seats"))
    quotas = (apportion(cells, "votes", F.col("seats"))
              .select(F.col("source").alias("_source"), F.col("shard").alias("_shard"),
                      F.least(F.col("quota") * F.col("block"), F.col("shard_size") * most_repeats).alias("wanted"), "shard_size"))
    queue = Window.partitionBy("source", "shard").orderBy("order", "doc_id", "size")
    earlier = F.sum("size").over(queue.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    rounds = F.floor(F.col("wanted") / F.col("shard_size"))
    last = F.col("wanted") - rounds * F.col("shard_size") - F.col("earlier")
    taken = rounds * F.col("size") + F.greatest(F.lit(0), F.least("size", last))
    return (placed.withColumn("order", F.xxhash64(F.lit(seed + 1), "doc_id")).withColumn("earlier", earlier)
            .join(quotas, F.col("source").eqNullSafe(F.col("_source")) & (F.col("shard") == F.col("_shard")), "left")
            .select("doc_id", "source", "size", "source_size", "target", F.coalesce(taken, F.lit(0)).cast("long").alias("taken")))
