"""Merkle manifests: one hash that vouches for every row of a document table.

A document's leaf is the SHA-256 of its fields.  The leaves of a language, in
order of ``doc_id``, are hashed in runs of eight, those hashes again in runs of
eight, and so on up to one subroot; the subroots of all languages are joined in
the same way to the root.

:func:`write_manifest` stores the tree as node rows that name their parent.
:func:`prove` climbs it with a recursive query: documents of the same first run
travel together, since they share all siblings above it.  Each step appends the
siblings met and folds the hashes of the documents as they were found, so the
root that comes out tells whether a document is still the one recorded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.numbering import numbered
from tally.session import ensure_checkpoint_dir

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
RUN = 8
# A node's id is 64 times the number of its first leaf plus its level; levels above JOINED join languages.
JOINED = 32
_LEAVES = "doc_id long, leaf binary, found binary, node long, slot int"
_NODES = "node long, parent long, slot int, children array<binary>"


def leaf_hash(*fields: Column) -> Column:
    """SHA-256 over each field's length in bytes, a colon and its value; ``-`` for NULL."""
    parts = [F.coalesce(F.concat(F.octet_length(f.cast("string")).cast("string"), F.lit(":"), f.cast("string")), F.lit("-")) for f in fields]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def _link(level: int) -> tuple[Column, Column]:
    """Id of the parent of a node (first, size, at, rank, groups) of ``level``, and its slot there."""
    run = F.expr(f"at div {RUN}")
    if level >= JOINED:
        above = run * (RUN ** (level - JOINED + 1) * 64) + (level + 1)
        return F.when(F.col("size") > 1, above), (F.col("at") % RUN).cast("int")
    above = (F.col("first") + run * RUN ** (level + 1)) * 64 + (level + 1)
    joined = F.when(F.col("groups") > 1, F.expr(f"rank div {RUN}") * (RUN * 64) + (JOINED + 1))
    inside = F.col("size") > 1
    return F.when(inside, above).otherwise(joined), F.when(inside, F.col("at") % RUN).otherwise(F.col("rank") % RUN).cast("int")


def _joined_hash(children: str) -> Column:
    return F.expr(f"unhex(sha2(array_join(transform({children}, c -> lower(hex(c))), ''), 256))")


def _next_level(nodes: DataFrame, level: int) -> DataFrame:
    """The parents of ``nodes``, runs of eight within each tree."""
    runs = nodes.where("size > 1").groupBy("first", "size", "rank", "groups", F.expr(f"at div {RUN}").alias("_run"))
    children = F.expr("transform(sort_array(_members), m -> m.hash)")
    above = (runs.agg(F.collect_list(F.struct("at", "hash")).alias("_members"))
             .select("first", F.expr(f"(size + {RUN - 1}) div {RUN}").alias("size"), "rank", "groups", F.col("_run").alias("at"), children.alias("children"))
             .withColumn("hash", _joined_hash("children")))
    reach = RUN ** (level - (JOINED if level >= JOINED else 0) + 1)
    node = (F.col("first") + F.col("at") * reach) * 64 + (level + 1)
    parent, slot = _link(level + 1)
    return above.select("*", node.alias("node"), parent.alias("parent"), slot.alias("slot"))


def write_manifest(documents: DataFrame, folder: str, found: Column | None = None) -> None:
    """Write the tree over ``documents`` to ``folder``, which must be new.

    Needs the columns doc_id, source, lang, n_chars and text; others are left
    out.  ``found`` is the text as it is found now, where that isn't the column
    text itself; its hash is kept beside the recorded one for :func:`prove`.
    Every row is a leaf, NULL fields included; rows of a language that share a
    doc_id follow each other by hash.  NULL is a language of its own and the
    first.  No documents give an empty tree.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    seen = leaf_hash(*[F.col(c) for c in FIELDS[:-1]], found) if found is not None else F.lit(None).cast("binary")
    hashed = documents.select("lang", "doc_id", leaf_hash(*map(F.col, FIELDS)).alias("leaf"), seen.alias("_seen"))
    hashed = hashed.select("lang", "doc_id", "leaf", F.coalesce("_seen", "leaf").alias("found")).checkpoint()
    leaves = numbered(hashed, F.asc_nulls_first("lang"), F.asc_nulls_first("doc_id"), F.asc("leaf"), F.asc("found"))
    groups = leaves.groupBy("lang").agg(F.min("at").alias("first"), F.count("*").alias("size"))
    groups = numbered(groups.checkpoint(), F.asc("first")).withColumnRenamed("at", "rank").checkpoint()
    many, largest = groups.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(0))).first()
    own = groups.withColumnRenamed("lang", "_lang")
    placed = (leaves.join(own, leaves["lang"].eqNullSafe(own["_lang"])).drop("_lang")
              .withColumn("at", F.col("at") - F.col("first")).withColumn("groups", F.lit(many)))
    node, slot = _link(0)
    placed.select("doc_id", "leaf", "found", node.alias("node"), slot.alias("slot"), "first", "size", "at", "rank", "groups").write.parquet(f"{folder}/leaves")
    spark.createDataFrame([], _NODES).write.parquet(f"{folder}/nodes/level=0")
    columns = ["first", "size", "at", "rank", "groups", "hash"]
    level = spark.read.parquet(f"{folder}/leaves").withColumnRenamed("leaf", "hash").select(columns)
    tops, number = level.where("size = 1"), 0
    while largest > 1:
        _next_level(level, number).write.parquet(f"{folder}/nodes/level={number + 1}")
        level = spark.read.parquet(f"{folder}/nodes/level={number + 1}").select(columns)
        tops, number, largest = tops.union(level.where("size = 1")), number + 1, -(-largest // RUN)
    level, number = tops.select(F.lit(0).cast("long").alias("first"), F.col("groups").cast("long").alias("size"), F.col("rank").alias("at"), F.lit(0).cast("long").alias("rank"), "groups", "hash"), JOINED
    while many > 1:
        _next_level(level, number).write.parquet(f"{folder}/nodes/level={number + 1}")
        level = spark.read.parquet(f"{folder}/nodes/level={number + 1}").select(columns)
        number, many = number + 1, -(-many // RUN)
    level.select("hash").write.parquet(f"{folder}/root")


_CLIMB = f"""
WITH RECURSIVE climb (pack, parent, slot, folds, path, subroot) AS (
  SELECT node, parent, slot, folds, CAST('' AS BINARY), CAST(NULL AS BINARY) FROM {{packs}}
  UNION ALL
  SELECT c.pack, n.parent, n.slot,
         transform(c.folds, f -> unhex(sha2(array_join(transform(n.children, (h, i) -> lower(hex(if(i = c.slot, f, h)))), ''), 256))),
         aggregate(filter(n.children, (h, i) -> i <> c.slot), c.path, (path, h) -> concat(path, h)),
         if(n.node % 64 = {JOINED + 1}, n.children[c.slot], c.subroot)
  FROM climb c JOIN {{nodes}} n ON n.node = c.parent)
SELECT pack, folds, path, subroot FROM climb WHERE parent IS NULL LIMIT ALL"""


def read_root(spark: SparkSession, folder: str) -> bytes | None:
    """The hash that stands for the whole table; None for an empty one."""
    top = spark.read.schema("hash binary").parquet(f"{folder}/root").first()
    return bytes(top["hash"]) if top else None


def prove(spark: SparkSession, folder: str) -> DataFrame:
    """Check every document recorded in ``folder`` against the root.

    Returns per document doc_id, ``leaf``, ``subroot`` and ``root`` as recorded,
    ``proof`` (all sibling hashes from the leaf to the root, left to right, 32
    bytes each), ``folded_root`` (the root that follows from the document as
    found and that proof) and ``verified``.  Hashes are binary.
    """
    ensure_checkpoint_dir(spark)
    nodes = spark.read.schema(_NODES).parquet(f"{folder}/nodes").select("node", "parent", "slot", "children")
    members = (spark.read.schema(_LEAVES).parquet(f"{folder}/leaves").where("node IS NOT NULL")
               .groupBy("node").agg(F.collect_list(F.struct("slot", "doc_id", "leaf", "found")).alias("members")))
    folds = "transform(members, m -> unhex(sha2(array_join(transform(children, (h, i) -> lower(hex(if(i = m.slot, m.found, h)))), ''), 256)))"
    packs = members.join(nodes, "node").withColumn("folds", F.expr(folds)).checkpoint()
    climbed = spark.sql(_CLIMB, packs=packs.select("node", "parent", "slot", "folds"), nodes=nodes)
    root = F.lit(read_root(spark, folder)).cast("binary")
    inner = (packs.select("node", "children", "members").join(climbed, F.col("node") == F.col("pack"))
             .withColumn("m", F.explode(F.expr("transform(members, (m, i) -> struct(m.slot, m.doc_id, m.leaf, folds[i] AS folded))")))
             .select("m.doc_id", "m.leaf",
                     F.when(F.col("node") % 64 == JOINED + 1, F.col("m.leaf")).otherwise(F.coalesce("subroot", root)).alias("subroot"),
                     F.expr("concat(aggregate(filter(children, (h, i) -> i <> m.slot), CAST('' AS BINARY), (all, h) -> concat(all, h)), path)").alias("proof"),
                     F.col("m.folded").alias("folded_root")))
    alone = (spark.read.schema(_LEAVES).parquet(f"{folder}/leaves").where("node IS NULL")  # a table of one document
             .select("doc_id", "leaf", F.col("leaf").alias("subroot"), F.lit(b"").alias("proof"), F.col("found").alias("folded_root")))
    return (inner.union(alone).withColumn("root", root).withColumn("verified", F.col("folded_root") == F.col("root"))
            .select("doc_id", "leaf", "subroot", "root", "proof", "folded_root", "verified"))
