"""Cost reports and restatements on small made-up rows with worked-out results."""

import datetime as dt
from decimal import Decimal

from supplyspark.operators.keys import with_running_total
from supplyspark.plans import costs, history, star
from supplyspark.schemas import COST_SCHEMAS

D, M = dt.date, Decimal
EARLY, LATER = dt.datetime(2024, 1, 1), dt.datetime(2024, 6, 1)


def purchases(spark, rows):
    """(id, supplier, product, bought, promised, received, quantity, cost) that landed early, or later if an id repeats."""
    seen, out = set(), []
    for row in rows:
        out.append((*row, LATER if row[0] in seen else EARLY))
        seen.add(row[0])
    return spark.createDataFrame(out, COST_SCHEMAS["raw_purchases"])


def rows_of(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def test_orders_take_the_latest_cost_of_their_day(spark):
    orders = [(1, 20240110, 1, 1, 2, M("10.00"), M("20.00")), (2, 20240115, 1, 1, 1, M("10.00"), M("10.00")),
              (3, 20240120, 1, 1, 3, M("10.00"), M("30.00")), (4, 20240120, 1, 2, 1, M("5.00"), M("5.00"))]
    star_tables = {
        "fact_orders": spark.createDataFrame(
            [(i, i, *rest) for i, *rest in orders],
            "OrderKey long, OrderID long, OrderDateKey int, CustomerKey long, ProductKey long, Quantity int, UnitPrice decimal(18,2), Revenue decimal(18,2)"),
        "dim_product": spark.createDataFrame([(1, 7, "Food", None), (2, 8, None, None)], "ProductKey long, ProductID long, Category string, BasePrice decimal(18,2)"),
    }
    bought = purchases(spark, [
        (1, 1, 7, None, None, D(2024, 1, 15), 5, M("4.00")),  # counts from the order's own day on
        (2, 1, 7, None, None, D(2024, 1, 20), 5, M("6.00")), (3, 1, 7, None, None, D(2024, 1, 20), 5, M("7.00")),  # the greater id wins
        (4, 1, 7, None, None, D(2024, 1, 21), 5, M("1.00")), (5, 1, 7, None, None, D(2024, 1, 18), 5, None),
        (6, 1, 7, None, None, D(2024, 1, 2), 5, M("9.00")), (6, 1, 7, None, None, None, 5, M("9.00")),  # corrected: not received
        (7, 1, None, None, None, D(2024, 1, 1), 5, M("1.00"))])
    assert rows_of(costs.gross_margin_by_month_category(star_tables, bought)) == [
        ("2024-01", "Food", 3, M("60.00"), 2, M("40.00"), M("25.00"), 37.5),
        ("2024-01", None, 1, M("5.00"), 0, M("0.00"), M("0.00"), None)]


def test_charges_are_counted_once_each(spark):
    shipments = spark.createDataFrame([(1, "DHL", "APAC"), (1, "DHL ", "APAC"), (2, "dhl", None), (3, None, None), (None, "UPS", "APAC")],
                                      "ShipmentID long, Carrier string, Region string")
    charges = [(1, 1, "Freight", M("10.00"), EARLY), (1, 1, "Freight", M("12.00"), LATER), (2, 1, "Credit", M("-2.00"), EARLY),
               (3, 2, "Freight", None, EARLY), (4, 99, "Freight", M("7.00"), EARLY), (5, None, "Freight", M("100.00"), EARLY)]
    got = rows_of(costs.carrier_cost_per_shipment(shipments, spark.createDataFrame(charges, COST_SCHEMAS["raw_freight"])))
    assert got == [("DHL", "APAC", 1, 1, M("10.00"), 10.0), ("DHL", None, 1, 0, M("0.00"), None), (None, None, 2, 1, M("7.00"), 7.0)]


def test_open_and_late_purchases(spark):
    due, late = D(2024, 5, 10), D(2024, 5, 14)
    bought = purchases(spark, [
        (1, 1, 1, D(2024, 5, 1), due, due, 1, None), (2, 1, 1, D(2024, 5, 1), due, late, 1, None), (3, 1, 1, D(2024, 5, 1), due, None, 1, None),
        (4, 2, 1, D(2024, 5, 1), D(2025, 1, 1), None, 1, None), (5, None, 1, None, due, due, 1, None)])
    assert rows_of(costs.supplier_on_time_rate(bought)) == [(1, 3, 1, 1, 100 / 3, 4.0), (None, 1, 1, 0, 100.0, None)]
    suppliers = spark.createDataFrame([(1, "USA"), (1, "China"), (1, None), (2, None)], "SupplierID long, Country string")
    assert rows_of(costs.supplier_lead_time_trend(bought, suppliers)) == [
        ("China", "2024-05", 3, 2, 11.0, 13), (None, "2024-05", 1, 0, None, None), (None, None, 1, 0, None, None)]


def test_stock_is_valued_from_the_last_purchase_back(spark):
    stock = spark.createDataFrame([(1, 7, 30, dt.datetime(2024, 12, 1), EARLY), (2, 7, 12, dt.datetime(2024, 12, 1), EARLY),
                                   (1, 8, None, dt.datetime(2024, 12, 1), EARLY), (1, 9, 5, dt.datetime(2024, 12, 1), EARLY)],
                                  "WarehouseID long, ProductID long, StockLevel int, InventoryDate timestamp_ntz, IngestedAt timestamp_ntz") \
        .selectExpr("*", "1 AS ReorderPoint")
    day, before = D(2024, 11, 1), D(2024, 10, 1)
    bought = purchases(spark, [(1, 1, 7, None, None, before, 20, M("1.00")), (2, 1, 7, None, None, before, 20, M("2.00")),
                               (3, 1, 7, None, None, day, 15, M("3.00")), (4, 1, 7, None, None, D(2025, 1, 1), 50, M("9.00")),
                               (5, 1, 9, None, None, day, 3, M("4.00"))])
    # 15 at 3, 20 at 2 and the last 7 at 1; of product 9 only three units have a cost.
    assert rows_of(costs.inventory_value_fifo(stock, bought)) == [(7, 42, 42, M("92.00")), (8, 0, 0, M("0.00")), (9, 5, 3, M("12.00"))]


def test_revenue_as_known_at_closing(spark):
    schema = "OrderID long, OrderDate date, Revenue decimal(18,2), IngestedAt timestamp_ntz"
    rows = [(1, D(2024, 1, 31), M("10.00"), dt.datetime(2024, 2, 1)), (1, D(2024, 1, 31), M("8.00"), dt.datetime(2024, 2, 6)),
            (2, D(2024, 1, 5), M("5.00"), dt.datetime(2024, 1, 5)), (2, D(2024, 2, 5), M("6.00"), dt.datetime(2024, 3, 7)),
            (3, D(2024, 1, 9), M("3.00"), dt.datetime(2024, 4, 1)), (4, None, M("1.00"), dt.datetime(2024, 4, 1))]
    assert rows_of(history.revenue_restatement_by_month(spark.createDataFrame(rows, schema))) == [
        ("2024-01", 2, M("15.00"), 2, M("11.00"), M("3.00")), ("2024-02", 0, M("0.00"), 1, M("6.00"), M("0.00"))]


def test_running_totals_do_not_depend_on_the_files(spark, tmp_path):
    df = spark.range(1000).selectExpr("id", "id % 13 AS v").orderBy("id")
    df.repartitionByRange(7, "id").sortWithinPartitions("id").write.parquet(f"{tmp_path}/t")
    got = with_running_total(spark.read.parquet(f"{tmp_path}/t"), "rank", "v", "before").orderBy("id").collect()
    total = 0
    for i, r in enumerate(got):
        assert (r.rank, r.before) == (i + 1, total)
        total += r.v


def test_a_hot_customer_is_split_for_loaded_and_rejected_orders(spark, tmp_path):
    """Without broadcasts, a customer with most of the orders does not stay in one task."""
    orders = spark.range(200_000).selectExpr(
        "id AS OrderID", "DATE'2024-01-01' AS OrderDate", "if(id % 10 < 8, 17 + id % 2, id) AS CustomerID", "id % 50 AS ProductID",
        "1 AS Quantity", "CAST(1 AS decimal(18,2)) AS UnitPrice", "CAST(1 AS decimal(18,2)) AS Revenue")
    orders.repartition(8).write.parquet(f"{tmp_path}/orders")
    spark.range(1000).selectExpr("id AS CustomerID", "id AS CustomerKey").filter("CustomerID != 18").write.parquet(f"{tmp_path}/customers")
    spark.range(50).selectExpr("id AS ProductID", "id AS ProductKey").write.parquet(f"{tmp_path}/products")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        judged = star.judged_orders(*(spark.read.parquet(f"{tmp_path}/{t}") for t in ("orders", "customers", "products")))
        query = judged._jdf.queryExecution()
        assert query.toRdd().count() == 200_000
        assert "skew=true" in query.executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
