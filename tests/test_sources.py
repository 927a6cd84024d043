"""Strict schema reading, job folders and command-line parameter parsing."""

import datetime as dt
import os

import pytest
from pyspark.sql import types as T

from tally.__main__ import _value
from tally.session import job_folder, shared_root
from tally.sources.schemas import ORDER_LINE_SCHEMA, SchemaMismatch, check_schema, read_declared
from tally.sources.tables import TableSet, open_tables


def test_check_schema_accepts_any_column_order():
    reordered = T.StructType(list(reversed(ORDER_LINE_SCHEMA.fields)))
    check_schema(reordered, ORDER_LINE_SCHEMA)


@pytest.mark.parametrize("change", ["drop", "extra", "retype"])
def test_check_schema_rejects_changes(change):
    fields = list(ORDER_LINE_SCHEMA.fields)
    if change == "drop":
        fields = fields[1:]
    elif change == "extra":
        fields = fields + [T.StructField("note", T.StringType())]
    else:
        fields = [T.StructField("qty", T.LongType()) if f.name == "qty" else f for f in fields]
    with pytest.raises(SchemaMismatch):
        check_schema(T.StructType(fields), ORDER_LINE_SCHEMA)


def test_read_declared_returns_declared_column_order(spark, data_dir):
    df = read_declared(spark, os.path.join(data_dir, "sf0.001", "order_line.parquet"), ORDER_LINE_SCHEMA)
    assert df.columns == [f.name for f in ORDER_LINE_SCHEMA.fields]


def test_read_declared_checks_every_file(spark, data_dir, tmp_path):
    lines = spark.read.parquet(os.path.join(data_dir, "sf0.001", "order_line.parquet")).limit(5)
    lines.write.parquet(f"{tmp_path}/feed")
    lines.withColumn("product_id", lines.product_id.cast("int")).write.mode("append").parquet(f"{tmp_path}/feed")
    with pytest.raises(SchemaMismatch):
        read_declared(spark, f"{tmp_path}/feed", ORDER_LINE_SCHEMA)


def test_job_folders_are_stable_and_keep_uris(spark):
    root = shared_root(spark)
    a = job_folder(spark, "job", "/data/sales/")
    assert a == job_folder(spark, "job", "/data/sales") and a.startswith(f"{root}/tally/job/")
    assert job_folder(spark, "job", "s3a://bucket/sales") != job_folder(spark, "job", "/bucket/sales")


def test_table_sets_from_paths_mappings_and_patterns(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    t = open_tables(spark, folder)
    assert t.path("product") == f"{folder}/product.parquet"
    assert open_tables(spark, t) is t
    custom = TableSet(spark, location=folder, pattern="{location}/{name}.parquet")
    assert custom["territory"].count() == t["territory"].count()
    frames = open_tables(spark, {"territory": t["territory"]})
    with pytest.raises(KeyError):
        frames["product"]


def test_command_line_values():
    assert _value("k", "20") == 20
    assert _value("min_list_price", "999.5") == 999.5
    assert _value("category", "Bikes") == "Bikes"
    assert _value("start", "20240101") == dt.datetime(2024, 1, 1)
    assert _value("as_of", "2026-01-01T00:00:00") == dt.datetime(2026, 1, 1)
