"""Refreshes: steps done, second runs without effect, and files of unchanged quarters left alone."""

import csv
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tickerbook import refresh
from tickerbook.operators.partitions import PartitionedTable


@pytest.fixture
def root():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def files(path):
    return {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{path}/*/*/*.parquet")}


def test_only_changed_partitions_are_written(spark, root):
    schema = "code string, year int, quarter int, value int, created_at int"
    table = PartitionedTable(spark, f"{root}/t", ["year", "quarter"])
    rows = [("a", 1, 1, 1, 0), ("b", 1, 1, 2, 0), ("a", 1, 2, 3, 0), ("a", 1, 3, 4, 0), (None, None, 3, 5, 0)]
    table.create(spark.createDataFrame(rows, schema))
    before = files(table.path)
    batch = spark.createDataFrame([("a", 1, 1, 9), ("a", 1, 2, 3), ("c", 2, 1, None), (None, None, 3, 5)], "code string, year int, quarter int, value int")
    report = table.upsert(batch, ["code", "year", "quarter"], ["code", "year", "quarter", "value", "created_at"], 7)
    got = {(r.year, r.quarter): (r.added, r.changed, r.unchanged, r.rewritten) for r in report.collect()}
    assert got == {(1, 1): (0, 1, 1, True), (1, 2): (0, 0, 1, False), (1, 3): (0, 0, 1, False), (2, 1): (1, 0, 0, True), (None, 3): (0, 0, 1, False)}
    after = files(table.path)
    assert {p for p in after if before.get(p) == after[p]} == {p for p in before if "year=1/quarter=1" not in p}
    now = {tuple(r) for r in table.read().select("code", "year", "quarter", "value", "created_at").collect()}
    assert now == {("a", 1, 1, 9, 0), *rows[1:], ("c", 2, 1, None, 7)}


def test_one_event_written_in_two_ways_is_one(spark):
    schema = "stock_code string, ex_dividend_date date, pre_price double, fill_result boolean, trading_days int"
    rows = [("a", 1, 5.0, True, 3), ("a", 1, 5.0, True, 3), ("b", 1, None, None, None), ("c", 1, 2.0, True, 4)]

    def made(rows):
        return spark.createDataFrame(rows, schema.replace("date date", "date int")).withColumn("ex_dividend_date", F.date_add(F.lit("2024-07-01"), F.col("ex_dividend_date")))

    after = [*rows[:3], ("c", 1, 2.0, False, None), ("d", 1, None, None, None)]
    got = {(r.stock_code, r.is_new, r.old_fill_result, r.new_fill_result) for r in refresh.changed_recoveries(made(rows), made(after)).collect()}
    assert got == {("c", False, True, False), ("d", True, None, None)}
