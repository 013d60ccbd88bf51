"""A warehouse built from CSV extracts has the tables of one built from Parquet."""

import tempfile

from pyspark.sql import functions as F

from supplyspark.jobs import star
from supplyspark.plans.warehouse import CLEANED_TABLES, CsvWarehouse
from tests.fixture import write_fixture


def test_csv_extracts_give_the_same_star(spark):
    folder = tempfile.mkdtemp(prefix="supplyspark-csv-")
    source = write_fixture(spark, f"{folder}/parquet")
    for name in ("customers", "products", "suppliers", "warehouses", "orders", "shipments", "inventory"):
        rows = spark.read.parquet(f"{source}/raw_{name}.parquet")
        rows = (rows.orderBy("SourceLine") if name == "customers" else rows).drop("IngestedAt", "SourceLine")
        rows.select(*sorted(rows.columns)).coalesce(1).write.csv(f"{folder}/csv/raw_{name}.csv", header=True, nullValue="n/a")
    for _ in range(2):
        got = {r.TableName: r for r in star.build_warehouse_from_csv(spark, f"{folder}/csv").collect()}
    want = {r.TableName: (r.Rows, r.Rejected) for r in star.build_warehouse(spark, source).collect()}
    assert {name: (r.Rows, r.Rejected) for name, r in got.items()} == want
    assert got["dim_customer"].NullCells == 1 and got["fact_orders"].NullCells == 0
    csv_folder = CsvWarehouse(spark, f"{folder}/csv", namespace="from-csv").root + "/csv"
    for name in [*CLEANED_TABLES, "quality_report"]:
        assert spark.read.csv(f"{csv_folder}/{name}", header=True, multiLine=True).count() > 0
    customers = spark.read.csv(f"{csv_folder}/customers", header=True)
    assert customers.filter("CustomerID = 1").first().Segment == "Retail" and customers.filter(F.col("Country").isNull()).count() == 1
