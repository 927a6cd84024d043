"""A named set of tables, read lazily from one location.

Every report takes a :class:`TableSet` (or anything :func:`open_tables`
accepts: a folder path or a mapping of table name to DataFrame).  Tables are
read on first use, so a report only scans the files it needs, and Spark
prunes columns and pushes filters into those scans.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Union

from pyspark.sql import DataFrame, SparkSession

SALES_TABLES = (
    "order_header", "order_line", "product", "product_subcategory",
    "product_category", "territory", "seller", "buyer", "store", "person",
    "line_return",
)
SCHOOL_TABLES = ("enrolment", "teaching")


class TableSet(Mapping):
    """Lazily loaded tables keyed by name.

    ``location`` is a folder holding one table per name, found with
    ``pattern`` (by default ``<location>/<name>.parquet``, a file or a
    folder; use ``"{location}/{name}"`` for plain folders); ``fmt`` is the
    reader format.  ``frames`` overrides or supplies tables directly.  When
    ``lines_unique`` is true the order-line table is known to hold one row
    per ``line_id`` already (for example the output of the line loader), and
    :meth:`lines` skips its de-duplication shuffle.
    """

    def __init__(self, spark: SparkSession, location: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None,
                 fmt: str = "parquet", lines_unique: bool = False,
                 pattern: str = "{location}/{name}.parquet"):
        self.spark = spark
        self.location = location.rstrip("/") if location else None
        self.fmt = fmt
        self.pattern = pattern
        self.lines_unique = lines_unique
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def path(self, name: str) -> str:
        if self.location is None:
            raise KeyError(f"table {name!r} was not given and no location is set")
        return self.pattern.format(location=self.location, name=name)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self.spark.read.format(self.fmt).load(self.path(name))
        return self._frames[name]

    def __iter__(self):
        return iter(self._frames)

    def __len__(self) -> int:
        return len(self._frames)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]

    def lines(self) -> DataFrame:
        """Order lines with each ``line_id`` once.

        Repeated deliveries of a line are exact copies, so any copy serves.
        ``dropDuplicates`` plans as a two-phase aggregate: copies collapse
        inside each map task before the shuffle on ``line_id``, so even a
        line delivered millions of times sends at most one row per task.
        Only the columns a report uses are read and shuffled.
        """
        lines = self["order_line"]
        if self.lines_unique:
            return lines
        return lines.dropDuplicates(["line_id"])


def catalog_tables(spark: SparkSession, database: str, names=SALES_TABLES + SCHOOL_TABLES,
                   lines_unique: bool = True) -> TableSet:
    """A TableSet over tables registered in the session catalog under ``database``.

    Use it over tables written by :func:`tally.plans.loads.publish_tables`:
    their order lines are already unique per ``line_id`` and both order
    tables are bucketed on ``order_id``, so reports skip the line
    de-duplication and join headers to lines without a shuffle.
    """
    frames = {name: spark.table(f"{database}.{name}") for name in names
              if spark.catalog.tableExists(f"{database}.{name}")}
    return TableSet(spark, frames=frames, lines_unique=lines_unique)


TablesLike = Union[TableSet, str, Mapping[str, DataFrame]]


def open_tables(spark: SparkSession, tables: TablesLike, **options) -> TableSet:
    """Turn a folder path, a mapping of frames or a TableSet into a TableSet."""
    if isinstance(tables, TableSet):
        return tables
    if isinstance(tables, str):
        return TableSet(spark, location=tables, **options)
    if isinstance(tables, Mapping):
        return TableSet(spark, frames=tables, **options)
    raise TypeError(f"cannot read tables from {type(tables).__name__}")
