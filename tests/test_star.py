"""Dimensions and facts: rows match reference SQL once keys are swapped for ids,
and surrogate keys are exactly 1..N."""

import pytest
from pyspark.sql import functions as F

from supplyspark.jobs import JOBS
from supplyspark.operators.checks import key_repeats, surrogate_key_repeats
from supplyspark.plans import star
from supplyspark.plans.checks import integrity_report
from supplyspark.plans.star_sql import with_star
from supplyspark.plans.warehouse import Warehouse
from supplyspark.schemas import STAR_KEYS, STAR_TABLES
from tests.compare import assert_same_rows

DIM_SQL = {
    "dim_customer": "SELECT * FROM dim_customer",
    "dim_product": "SELECT * FROM dim_product",
    "dim_supplier": "SELECT * FROM dim_supplier",
    "dim_warehouse": "SELECT * FROM dim_warehouse",
    "dim_carrier": """SELECT CarrierName FROM carrier_groups
                      UNION ALL SELECT NULL WHERE EXISTS (SELECT 1 FROM raw_shipments WHERE Carrier IS NULL)""",
}


def _assert_dense(df, key):
    r = df.agg(F.count("*").alias("n"), F.count_distinct(key).alias("d"), F.min(key).alias("lo"),
               F.max(key).alias("hi")).first()
    assert r.n == r.d and (r.n == 0 or (r.lo == 1 and r.hi == r.n)), r


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(DIM_SQL))
def test_dimension(spark, data_root, name, folder):
    source = f"{data_root}/{folder}"
    dim = JOBS[name](spark, source)
    _assert_dense(dim, STAR_KEYS[name])
    assert_same_rows(dim.drop(STAR_KEYS[name]), source, with_star(DIM_SQL[name]))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_facts_by_natural_ids(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    w = Warehouse(spark, source)
    fo = JOBS["fact_orders"](spark, source)
    for fact in ("fact_orders", "fact_shipments", "fact_inventory"):
        _assert_dense(w.table(fact), STAR_KEYS[fact])
    orders = (fo.join(w.table("dim_customer"), "CustomerKey").join(w.table("dim_product"), "ProductKey")
              .select("OrderID", "OrderDateKey", "CustomerID", "ProductID", "Category", "Quantity", "Revenue"))
    assert_same_rows(orders, source, with_star(
        "SELECT OrderID, OrderDateKey, CustomerID, ProductID, Category, Quantity, Revenue FROM fo"))
    ships = (JOBS["fact_shipments"](spark, source).join(fo.select("OrderKey", "OrderID"), "OrderKey")
             .join(w.table("dim_carrier"), "CarrierKey").join(w.table("dim_warehouse"), "WarehouseKey")
             .select("ShipmentID", "OrderID", "ShipDateKey", "DeliveryDateKey", "WarehouseID", "CarrierName",
                     "DeliveryDays", "OnTimeFlag"))
    assert_same_rows(ships, source, with_star("""
        SELECT fs.ShipmentID, fo.OrderID, CAST(strftime(fs.ShipDate, '%Y%m%d') AS INTEGER) AS ShipDateKey,
               CAST(strftime(fs.DeliveryDate, '%Y%m%d') AS INTEGER) AS DeliveryDateKey, fs.WarehouseID,
               fs.CarrierName, fs.DeliveryDays, fs.OnTimeFlag
        FROM fs JOIN fo ON fs.OrderKey = fo.OrderKey"""))
    inv = (JOBS["fact_inventory"](spark, source).join(w.table("dim_supplier"), "SupplierKey")
           .join(w.table("dim_warehouse").select("WarehouseKey", "WarehouseID"), "WarehouseKey")
           .select("DateKey", "WarehouseID", "ProductID", "SupplierID", "StockQuantity", "ReorderLevel"))
    assert_same_rows(inv, source, with_star("""
        SELECT CAST(strftime(InventoryDay, '%Y%m%d') AS INTEGER) AS DateKey, WarehouseID, ProductID, SupplierID,
               StockLevel AS StockQuantity, ReorderPoint AS ReorderLevel FROM fi"""))


def test_keys_do_not_depend_on_file_or_split_count(spark, tmp_path):
    from supplyspark.operators.keys import with_dense_key

    df = spark.range(0, 50000).withColumn("v", F.col("id") % 7)
    for parts in (1, 3, 17):
        path = str(tmp_path / f"p{parts}")
        df.repartition(parts).write.option("parquet.block.size", 64 * 1024).parquet(path)
        previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
        keys = {}
        for split_bytes in ("128m", "96k"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
            keyed = with_dense_key(spark.read.parquet(path), "k")
            _assert_dense(keyed, "k")
            keys[split_bytes] = {r.id: r.k for r in keyed.select("id", "k").collect()}
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
        assert keys["128m"] == keys["96k"]
        assert len(keys["128m"]) == 50000


def test_integrity_report_flags_only_data_nulls(spark, data_root):
    report = Warehouse(spark, f"{data_root}/odd").table("integrity_report")
    bad_keys = report.filter("Check = 'unique key' AND Violations > 0 AND ColumnName LIKE '%Key'").count()
    assert bad_keys == 0
    references = report.filter("Check = 'reference'").collect()
    assert len(references) == 12 and all(r.Violations == 0 for r in references)


def test_integrity_report_counts_orphan_keys(spark, data_root):
    w = Warehouse(spark, f"{data_root}/odd")
    star = {name: w.table(name) for name in STAR_TABLES}
    star["dim_carrier"] = star["dim_carrier"].limit(0)
    shipments = star["fact_shipments"].count()
    found = integrity_report(star).filter("Check = 'reference' AND Violations > 0").collect()
    assert [(r.TableName, r.ColumnName, r.Violations) for r in found] == [("fact_shipments", "CarrierKey", shipments)]


def test_generic_kpis_agree_with_reports(spark, data_root):
    import datetime as dt

    from supplyspark.plans import kpis

    source = f"{data_root}/sf0.001"
    w = Warehouse(spark, source)
    star = {n: w.table(n) for n in ("fact_orders", "fact_shipments", "dim_customer", "dim_product",
                                    "dim_warehouse", "dim_carrier")}
    inventory = w.table("clean_inventory")
    total = kpis.total_revenue(star, []).first()
    by_customer = JOBS["revenue_by_customer"](spark, source).agg(F.sum("Revenue"), F.sum("Orders")).first()
    assert (total.Revenue, total.Orders) == (by_customer[0], by_customer[1])
    company = kpis.inventory_turnover(star, inventory, dt.date(2024, 1, 1), dt.date(2024, 12, 31), []).first()
    year = JOBS["inventory_turnover_by_year"](spark, source).filter("Year = 2024").first()
    assert company.Units == year.UnitsSold
    assert abs(company.AvgStock - year.AvgStock) < 1e-6
    everything = kpis.on_time_delivery(star, []).first()
    assert everything.Shipments == star["fact_shipments"].count()


def test_loaded_rows_do_not_carry_what_only_rejects_need(spark):
    orders = spark.sql("SELECT id AS OrderID, DATE'2024-01-01' AS OrderDate, id AS CustomerID, 5L AS ProductID, 1 AS Quantity, "
                       "CAST(2 AS decimal(18,2)) AS UnitPrice, CAST(2 AS decimal(18,2)) AS Revenue FROM range(1, 3)")
    customers, products = spark.sql("SELECT 1L AS CustomerID, 10L AS CustomerKey"), spark.sql("SELECT 5L AS ProductID, 50L AS ProductKey")
    rows = {r.OrderID: r for r in star.judged_orders(orders, customers, products).collect()}
    assert (rows[1].CustomerKey, rows[1].CustomerID, rows[1].OrderDate, rows[1].Reason) == (10, None, None, None)
    assert (rows[2].CustomerID, rows[2].ProductID, rows[2].Reason) == (2, 5, "unknown customer")


def test_rejected_snapshots_come_once_without_a_shuffle(spark, tmp_path):
    inventory = spark.sql("""SELECT * FROM VALUES (1L, 1L, CAST(NULL AS int), 5, DATE'2024-01-01'), (1L, 1L, 7, 5, DATE'2024-01-01'),
        (1L, 9L, 7, 5, DATE'2024-01-01'), (1L, 1L, NULL, 5, DATE'2024-01-01')
        AS t(WarehouseID, ProductID, StockQuantity, ReorderLevel, InventoryDate)""")
    products = spark.createDataFrame([(1, 10), (1, 11)], "ProductID long, ProductKey long")
    suppliers = spark.createDataFrame([(1, 20), (1, 21), (1, 22)], "ProductID long, SupplierKey long")
    warehouses = spark.createDataFrame([(1, 30)], "WarehouseID long, WarehouseKey long")
    star.judged_inventory(inventory, products, warehouses, suppliers).write.parquet(f"{tmp_path}/judged")
    judged = spark.read.parquet(f"{tmp_path}/judged")
    rejected = star.rejected_rows(judged, inventory.columns)
    assert sorted(r.Reason for r in rejected.collect()) == ["missing measure", "missing measure", "unknown product"]
    assert star.loaded_rows(judged, "fact_inventory").count() == 6
    assert "Exchange" not in rejected._jdf.queryExecution().executedPlan().toString()


def test_surrogate_key_repeats_equal_a_count_of_every_key(spark):
    keys = [*range(1, 70_000), 5, 5, 40_000, 3_000_000_000, 3_000_000_000, None, None, 20_240_101]
    for values in (keys, list(range(1, 10)), [None], []):
        df = spark.createDataFrame([(v,) for v in values], "k long")
        found = surrogate_key_repeats(df, "t", "k").collect()
        assert found == key_repeats(df, "t", "k").collect()
    assert tuple(surrogate_key_repeats(spark.createDataFrame([(v,) for v in keys], "k long"), "t", "k").first()) == ("t", "k", 2, 3, 7)
