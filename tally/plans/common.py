"""Building blocks shared by the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.names import full_name
from tally.functions.time import in_period
from tally.operators.lookup import flatten_hierarchy, resolve_label
from tally.operators.membership import keep_possible
from tally.session import job_folder
from tally.sources.tables import TableSet


def job_output(spark: SparkSession, t: TableSet, job: str, output: str | None) -> str:
    """Where a job writes: ``output`` or, without one, a folder of its own for this input."""
    if output:
        return output.rstrip("/")
    if t.location is None:
        raise ValueError(f"{job}: give an output folder when tables are not read from a folder")
    return job_folder(spark, job, t.location)


def header_lines(t: TableSet, header_cols=(), line_cols=(), start=None, end=None,
                 header_filter=None) -> DataFrame:
    """Lines (each ``line_id`` once) of orders present in ``order_header``.

    Only the named columns are read.  Header filters (a half-open
    ``order_date`` period, or any ``header_filter``) are applied to the
    header scan, where Parquet can use them.  Lines of other orders are then
    dropped where they are read, by a filter of fixed size over the order ids.

    Copies of a line are always collapsed before the join:
    ``dropDuplicates`` is a two-phase aggregate whose map-side half keeps
    one row per ``line_id`` in each task, so even a line delivered millions
    of times leaves a task as one row.  (Exact copies compress so well that
    the shuffle's size statistics would not even show them as skew.)
    """
    hcols = list(dict.fromkeys(["order_id", *header_cols]))
    lcols = list(dict.fromkeys(["order_id", "line_id", *line_cols]))
    headers = t["order_header"].select(*hcols)
    if start is not None or end is not None:
        headers = headers.where(in_period("order_date", start, end))
    if header_filter is not None:
        headers = headers.where(header_filter)
    lines = t["order_line"].select(*lcols)
    if start is not None or end is not None or header_filter is not None:
        lines = keep_possible(lines, headers, "order_id")
    if not t.lines_unique:
        lines = lines.dropDuplicates(["line_id"])
    return lines.join(headers, "order_id")


def categorised_products(t: TableSet, how: str = "inner") -> DataFrame:
    """product_id with its subcategory and category names and ids."""
    product = t["product"].select("product_id", F.col("name").alias("product_name"),
                                  "subcategory_id", "list_price")
    sub = t["product_subcategory"].select("subcategory_id", "category_id",
                                          F.col("name").alias("subcategory_name"))
    cat = t["product_category"].select("category_id", F.col("name").alias("category_name"))
    return flatten_hierarchy(product, [(sub, "subcategory_id"), (cat, "category_id")], how)


def category_products(t: TableSet, category_name: str | None = None) -> DataFrame:
    """(category_name, product_id) for every catalogued product, optionally one category."""
    out = categorised_products(t).select("category_name", "product_id")
    if category_name is not None:
        out = out.where(F.col("category_name") == F.lit(category_name))
    return out


def orders_with_territory(t: TableSet, cols=()) -> DataFrame:
    """Order headers joined to territory; orders with an unknown territory drop."""
    terr = t["territory"].select("territory_id", F.col("name").alias("territory_name"))
    hcols = list(dict.fromkeys(["territory_id", *cols]))
    return t["order_header"].select(*hcols).join(terr, "territory_id")


def buyer_labels(t: TableSet, ids: DataFrame | None = None, ids_bounded: bool = False) -> DataFrame:
    """buyer_id with buyer_type and display_name.

    The store's name (as stored) when ``store_id`` finds a store, else the
    person's full name when ``person_id`` finds a person, else a single
    blank.  Each dimension is joined once on its unique key.

    With ``ids`` (a DataFrame with a ``buyer_id`` column, typically a few
    chosen buyers) the buyer, store and person tables are first cut to the
    rows those buyers need with semi joins, whose small side Spark can
    broadcast; the outer joins then run on a handful of rows instead of
    shuffling whole dimension tables.  Pass ``ids_bounded=True`` only when
    the number of ids has a proven small bound (such as a top-k): the id
    set and the buyer rows it selects are then broadcast explicitly.
    """
    buyer = t["buyer"].select("buyer_id", "store_id", "person_id")
    store = t["store"].select(F.col("store_id").alias("__sid"), F.col("name").alias("__store_name"))
    person = t["person"].select(F.col("person_id").alias("__pid"),
                                full_name("first_name", "last_name").alias("__person_name"))
    if ids is not None:
        small = F.broadcast if ids_bounded else (lambda df: df)
        buyer = buyer.join(small(ids.select("buyer_id").distinct()), "buyer_id", "left_semi")
        store = store.join(small(buyer.select(F.col("store_id").alias("__sid"))), "__sid", "left_semi")
        person = person.join(small(buyer.select(F.col("person_id").alias("__pid"))), "__pid",
                             "left_semi")
        buyer = small(buyer)
        store = small(store)
        person = small(person)
    out = resolve_label(buyer, [(store, "store_id", "__sid", F.col("__store_name")),
                                (person, "person_id", "__pid", F.col("__person_name"))],
                        "display_name", default=F.lit(" "), source="buyer_type",
                        source_names=["store", "person"], default_source="unknown")
    return out.select("buyer_id", "buyer_type", "display_name")
