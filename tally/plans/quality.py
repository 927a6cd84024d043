"""Data-quality reports: rule violations, reconciliation and key checks."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.money import LINE_VALUE_TYPE, line_value
from tally.sources.tables import TablesLike, open_tables


def _flag_known(df: DataFrame, key: str, dim: DataFrame, dim_key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``df[key]`` exists in ``dim[dim_key]``.

    The dimension is reduced to its distinct keys first, so duplicated keys
    cannot multiply the rows being checked.
    """
    keys = dim.select(F.col(dim_key).alias(f"__{flag}")).distinct().withColumn(flag, F.lit(True))
    out = df.join(keys, df[key] == keys[f"__{flag}"], "left").drop(f"__{flag}")
    return out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def validate_order_headers(spark: SparkSession, tables: TablesLike) -> DataFrame:
    """One row per order header and broken rule.

    Rules: unknown_buyer, unknown_territory, unknown_seller (non-NULL seller
    missing from seller), seller_mismatch (online orders must have no
    seller, others one), bad_dates (due or ship date before the order date)
    and negative_amount (subtotal, tax or freight below zero).  Every rule
    is checked on every order in one pass over the headers.
    """
    t = open_tables(spark, tables)
    h = t["order_header"].select("order_id", "buyer_id", "territory_id", "seller_id", "online",
                                 "order_date", "due_date", "ship_date", "subtotal", "tax_amount",
                                 "freight")
    h = _flag_known(h, "buyer_id", t["buyer"], "buyer_id", "__buyer_ok")
    h = _flag_known(h, "territory_id", t["territory"], "territory_id", "__territory_ok")
    h = _flag_known(h, "seller_id", t["seller"], "seller_id", "__seller_ok")
    zero = F.lit(0)
    rules = [
        ("unknown_buyer", ~F.col("__buyer_ok")),
        ("unknown_territory", ~F.col("__territory_ok")),
        ("unknown_seller", F.col("seller_id").isNotNull() & ~F.col("__seller_ok")),
        ("seller_mismatch", (F.col("online") & F.col("seller_id").isNotNull())
         | (~F.col("online") & F.col("seller_id").isNull())),
        ("bad_dates", (F.col("due_date") < F.col("order_date"))
         | (F.col("ship_date").isNotNull() & (F.col("ship_date") < F.col("order_date")))),
        ("negative_amount", (F.col("subtotal") < zero) | (F.col("tax_amount") < zero)
         | (F.col("freight") < zero)),
    ]
    broken = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])
    # Each order yields each rule at most once, and order_id is unique, so
    # the exploded rows are already distinct.
    return h.select("order_id", F.explode(F.filter(broken, lambda r: r.isNotNull())).alias("rule"))


def reconcile_order_subtotals(spark: SparkSession, tables: TablesLike,
                              tolerance: float = 0.01) -> DataFrame:
    """Orders whose header subtotal differs from the exact sum of their line values.

    Line values are summed per order first (each ``line_id`` once, NULL
    prices skipped), then joined to every header; an order without lines
    has a line sum of 0.
    """
    t = open_tables(spark, tables)
    lines = t.lines().select("order_id", "qty", "unit_price", "unit_price_discount")
    sums = (lines.where(F.col("unit_price").isNotNull())
            .groupBy("order_id").agg(F.sum(line_value()).alias("line_sum")))
    h = t["order_header"].select("order_id", "subtotal")
    out = h.join(sums, "order_id", "left")
    line_sum = F.coalesce(F.col("line_sum"), F.lit(0)).cast(LINE_VALUE_TYPE)
    # decimal(37,8) - decimal(19,4) is exact in decimal(38,8).
    diff = (F.col("subtotal") - line_sum.cast("decimal(37,8)")).cast(LINE_VALUE_TYPE)
    out = out.select("order_id", "subtotal", line_sum.alias("line_sum"), diff.alias("difference"))
    return out.where(F.abs(F.col("difference")) >= F.lit(Decimal(str(tolerance))))


# Dimension tables checked for key problems, and the references between them
# (table, column, referenced table, referenced column).
DIMENSIONS = ("product", "product_subcategory", "product_category", "territory", "seller",
              "buyer", "store", "person")
REFERENCES = (
    ("product", "subcategory_id", "product_subcategory", "subcategory_id"),
    ("product_subcategory", "category_id", "product_category", "category_id"),
    ("buyer", "person_id", "person", "person_id"),
    ("buyer", "store_id", "store", "store_id"),
    ("buyer", "territory_id", "territory", "territory_id"),
    ("seller", "territory_id", "territory", "territory_id"),
    ("seller", "seller_id", "person", "person_id"),
    ("store", "seller_id", "seller", "seller_id"),
)


def check_dimension_keys(spark: SparkSession, tables: TablesLike) -> DataFrame:
    """Count key and reference violations in the sales dimension tables.

    Each check yields exactly one row, even when nothing fails:
    ``duplicate_key`` counts rows whose (non-NULL) first column value
    appears more than once, ``null_key`` rows with a NULL first column, and
    ``dangling:<column>`` rows whose non-NULL reference is absent from the
    referenced id column.

    Each table is read once for its key checks (one grouped count on the
    key, then one global aggregate) and once for all of its outgoing
    references (one left join per referenced key set, reduced to distinct
    keys first, then one global aggregate).
    """
    t = open_tables(spark, tables)
    parts = []
    for name in DIMENSIONS:
        df = t[name]
        key = df.columns[0]
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        counts = per_key.agg(
            F.coalesce(F.sum(F.when(F.col(key).isNotNull() & (F.col("n") > 1), F.col("n"))),
                       F.lit(0)).cast("long").alias("duplicate_key"),
            F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).cast("long")
            .alias("null_key"))
        parts.append(_as_rows(counts, name, ["duplicate_key", "null_key"]))
    for name in dict.fromkeys(r[0] for r in REFERENCES):
        refs = [r for r in REFERENCES if r[0] == name]
        rows = t[name].select(*dict.fromkeys(col for _, col, _, _ in refs))
        checks = []
        for i, (_, col, ref, ref_col) in enumerate(refs):
            keys = (t[ref].select(F.col(ref_col).alias(f"__ref{i}")).distinct()
                    .withColumn(f"__hit{i}", F.lit(True)))
            rows = rows.join(keys, rows[col] == keys[f"__ref{i}"], "left")
            checks.append(F.count(F.when(F.col(col).isNotNull() & F.col(f"__hit{i}").isNull(),
                                         F.lit(1))).alias(f"dangling:{col}"))
        parts.append(_as_rows(rows.agg(*checks), name, [f"dangling:{col}" for _, col, _, _ in refs]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _as_rows(one_row: DataFrame, table: str, checks: list[str]) -> DataFrame:
    """Turn a one-row frame of named counts into (table_name, check_name, bad_rows) rows."""
    pairs = F.array(*[F.struct(F.lit(c).alias("check_name"), F.col(f"`{c}`").cast("long")
                               .alias("bad_rows")) for c in checks])
    return one_row.select(F.lit(table).alias("table_name"), F.explode(pairs).alias("__c")).select(
        "table_name", "__c.check_name", "__c.bad_rows")
