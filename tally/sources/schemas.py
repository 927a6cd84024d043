"""Declared schemas of the raw feeds, and strict reading against them."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Files whose schemas are read at the same time.
CHECKED_TOGETHER = 32

# The order-line feed as delivered.
ORDER_LINE_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("line_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("qty", T.IntegerType()),
    T.StructField("unit_price", T.DecimalType(19, 4)),
    T.StructField("unit_price_discount", T.DecimalType(10, 4)),
    T.StructField("special_offer_id", T.LongType()),
    T.StructField("carrier_tracking_number", T.StringType()),
    T.StructField("modified_at", T.TimestampNTZType()),
])

# The enrolment feed as delivered.
ENROLMENT_SCHEMA = T.StructType([
    T.StructField("student_id", T.StringType()),
    T.StructField("course_id", T.StringType()),
    T.StructField("grade", T.IntegerType()),
    T.StructField("term", T.StringType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
])


class SchemaMismatch(ValueError):
    """The stored data does not have the declared columns and types."""


def check_schema(actual: T.StructType, declared: T.StructType, source: str = "table") -> None:
    """Raise :class:`SchemaMismatch` unless names and types match exactly.

    Nullability is not compared: Parquet writers mark most columns nullable.
    """
    got = [(f.name, f.dataType) for f in actual.fields]
    want = [(f.name, f.dataType) for f in declared.fields]
    if sorted(got, key=lambda x: x[0]) != sorted(want, key=lambda x: x[0]):
        missing = sorted(set(want) - set(got), key=str)
        extra = sorted(set(got) - set(want), key=str)
        raise SchemaMismatch(f"{source}: declared columns missing or retyped: {missing}; "
                             f"unexpected: {extra}")


def read_declared(spark: SparkSession, path: str, declared: T.StructType,
                  fmt: str = "parquet") -> DataFrame:
    """Read ``path`` with the declared schema, failing instead of coercing.

    Every file's own schema is read from its metadata, by a small task each, and
    compared with the declaration before the read is planned: a column that some
    file lacks or stores in another type is never filled with NULLs.  No data is
    scanned.
    """
    whole = spark.read.format(fmt).load(path)
    check_schema(whole.schema, declared, path)
    files = whole.inputFiles()
    if len(files) > 1:
        own = lambda file: spark.read.format(fmt).option("basePath", path).load(unquote(file)).schema
        with ThreadPoolExecutor(max_workers=CHECKED_TOGETHER) as pool:
            for file, stored in zip(files, pool.map(own, files)):
                check_schema(stored, declared, file)
    return spark.read.format(fmt).schema(declared).load(path).select(
        *[f.name for f in declared.fields])
