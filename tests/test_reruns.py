"""Reruns replace their tables, and exact rounding and counts at the edges."""

import tempfile

from pyspark.sql import functions as F

from supplyspark.functions.measures import percent
from supplyspark.jobs import JOBS
from supplyspark.operators.profile import column_profile
from supplyspark.plans.warehouse import Warehouse
from tests.fixture import write_fixture


def test_rerun_replaces_a_damaged_table(spark):
    source = write_fixture(spark, tempfile.mkdtemp(prefix="supplyspark-rerun-") + "/raw")
    before = {r.Table: r.RowsOut for r in JOBS["clean_all_tables"](spark, source).collect()}
    orders = Warehouse(spark, source).table("clean_orders")
    path = Warehouse(spark, source).store.path("clean_orders")
    spark.createDataFrame([], orders.schema).write.mode("overwrite").parquet(path)
    assert JOBS["clean_orders"](spark, source).count() == before["orders"]
    spark.createDataFrame([], orders.schema).write.mode("overwrite").parquet(path)
    assert {r.Table: r.RowsOut for r in JOBS["clean_all_tables"](spark, source).collect()} == before
    assert spark.read.parquet(path).count() == before["orders"] > 0


def test_percent_rounds_ties_up(spark):
    rows = spark.createDataFrame([(23, 160), (357, 1120), (1, 0)], "part long, whole long")
    got = [r[0] for r in rows.select(percent(F.col("part"), F.col("whole"))).collect()]
    assert got == [14.38, 31.88, None]


def test_column_profile_of_an_empty_table(spark):
    rows = column_profile(spark.createDataFrame([], "a long, b string"), "t").collect()
    assert sorted((r.ColumnName, r.Rows, r.Nulls, r.NullPct, r.DistinctValues) for r in rows) == [
        ("a", 0, 0, None, 0), ("b", 0, 0, None, 0)]
