"""Streaming jobs on small landing files built here, stopped and restarted part way."""

import datetime as dt
import tempfile
from decimal import Decimal

from supplyspark.schemas import RAW_SCHEMAS
from supplyspark.streaming import jobs
from supplyspark.streaming.alerts import stream_unshipped_orders

D, T = dt.date, dt.datetime

# Made-up order rows in three landing files, oldest first: order 1 is corrected in a
# later file, order 2 repeats exactly, order 3 lands too late for the revenue stream,
# order 4 has no order day.
LANDINGS = [
    [(1, D(2024, 1, 1), 10, 5, 2, Decimal("3.00"), T(2024, 1, 1, 8)),
     (2, D(2024, 1, 1), 11, 5, 1, Decimal("4.00"), T(2024, 1, 1, 9)),
     (2, D(2024, 1, 1), 11, 5, 1, Decimal("4.00"), T(2024, 1, 1, 9))],
    [(1, D(2024, 1, 1), 10, 5, 7, Decimal("3.00"), T(2024, 1, 2, 8)),
     (3, D(2024, 1, 1), 12, 6, 1, None, T(2024, 1, 5, 0, 0, 1))],
    [(4, None, 13, 6, 3, Decimal("1.00"), T(2024, 1, 6)),
     (5, D(2024, 1, 6), 14, 6, 2, Decimal("2.50"), T(2024, 1, 8, 23, 59, 59))],
]


def _land(spark, root: str) -> str:
    landing = f"{root}/landing"
    for i, rows in enumerate(LANDINGS):
        spark.createDataFrame(rows, RAW_SCHEMAS["raw_orders"]).coalesce(1).write.parquet(f"{landing}/f{i}")
    return landing


def test_order_dedup_first_arrival_survives_restart(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing = _land(spark, root)
    args = (spark, landing, f"{root}/out", f"{root}/ckpt")
    jobs.stream_order_dedup(*args, stop_after_batches=1, state_partitions=4)
    out = jobs.stream_order_dedup(*args, state_partitions=4)
    got = {r.OrderID: (r.Quantity, r.IngestedAt) for r in out.collect()}
    assert got == {1: (2, T(2024, 1, 1, 8)), 2: (1, T(2024, 1, 1, 9)), 3: (1, T(2024, 1, 5, 0, 0, 1)),
                   4: (3, T(2024, 1, 6)), 5: (2, T(2024, 1, 8, 23, 59, 59))}
    assert out.count() == 5
    again = jobs.stream_order_dedup(*args, state_partitions=4)
    assert again.count() == spark.read.parquet(f"{root}/out").count() == 5


def test_daily_revenue_drops_late_rows(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing = _land(spark, root)
    out = jobs.stream_daily_revenue(spark, landing, f"{root}/out", f"{root}/ckpt", state_partitions=4)
    got = {r.OrderDate: (r.Orders, r.Units, r.Revenue) for r in out.collect()}
    # Order 3 landed after midnight three days on; order 4 has no day; order 5 is in time.
    assert got == {D(2024, 1, 1): (2, 3, Decimal("10.00")), D(2024, 1, 6): (1, 2, Decimal("5.00"))}


def test_latest_stock_keeps_newest_snapshot(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    # Made-up snapshots: a recount at the same time with a later landing wins,
    # negative stock is clipped, and a missing reorder point gives 'unknown'.
    files = [
        [(1, 7, 50, 20, T(2024, 1, 1), T(2024, 1, 1, 1)), (2, 7, -3, 10, T(2024, 1, 1), T(2024, 1, 1, 2))],
        [(1, 7, 15, 20, T(2024, 1, 1), T(2024, 1, 1, 5)), (3, 8, 9, None, T(2024, 1, 2), T(2024, 1, 2, 1))],
        [(1, 7, 70, 20, T(2023, 12, 1), T(2024, 1, 3))],
    ]
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, RAW_SCHEMAS["raw_inventory"]).coalesce(1).write.parquet(f"{root}/landing/f{i}")
    out = jobs.stream_latest_stock(spark, f"{root}/landing", f"{root}/out", f"{root}/ckpt", state_partitions=4)
    got = {(r.WarehouseID, r.ProductID): (r.StockLevel, r.Status) for r in out.collect()}
    assert got == {(1, 7): (15, "low"), (2, 7): (0, "out"), (3, 8): (9, "unknown")}


def test_first_arrival_with_one_hot_id(spark):
    # Made-up rows: one order id repeated 30,000 times in one file, split into many
    # small Arrow chunks, with its earliest row in the middle.
    root = tempfile.mkdtemp(prefix="stream-")
    base = spark.range(0, 30000).selectExpr(
        "CAST(7 AS BIGINT) AS OrderID", "DATE'2024-01-01' AS OrderDate", "CAST(id AS BIGINT) AS CustomerID",
        "CAST(1 AS BIGINT) AS ProductID", "CAST(1 AS INT) AS Quantity", "CAST(1.00 AS DECIMAL(18,2)) AS UnitPrice",
        "CAST(timestampadd(SECOND, abs(id - 15000) + 1, TIMESTAMP_NTZ'2024-01-01 00:00:00') AS TIMESTAMP_NTZ)"
        " AS IngestedAt")
    others = spark.createDataFrame([(8, D(2024, 1, 1), 1, 1, 1, Decimal("1.00"), T(2024, 1, 1, 1))],
                                   RAW_SCHEMAS["raw_orders"])
    base.unionByName(others).coalesce(1).write.parquet(f"{root}/landing/f0")
    previous = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    try:
        out = jobs.stream_order_dedup(spark, f"{root}/landing", f"{root}/out", f"{root}/ckpt", state_partitions=4)
        got = {r.OrderID: r.CustomerID for r in out.collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", previous)
    assert got == {7: 15000, 8: 1}


def test_correction_to_a_later_day_counts_once(spark):
    # Made-up orders: order 1 is corrected to a later day many batches on, and the
    # file with order 2 lands after newer files.
    root = tempfile.mkdtemp(prefix="stream-")
    files = [(1, 1, 2), (9, 40, 1), (9, 80, 1), (1, 90, 7), (2, 3, 5)]
    args = (spark, f"{root}/landing", f"{root}/out", f"{root}/ckpt")
    for i, (order, day, units) in enumerate(files):
        row = (order, D(2024, 1, 1) + dt.timedelta(day), 10, 5, units, Decimal("1.00"),
               T(2024, 1, 1, 8) + dt.timedelta(day))
        spark.createDataFrame([row], RAW_SCHEMAS["raw_orders"]).coalesce(1).write.parquet(f"{root}/landing/f{i}")
        out = jobs.stream_daily_revenue(*args, state_partitions=2)
    assert {r.OrderDate: r.Units for r in out.collect()} == {D(2024, 1, 2): 2, D(2024, 1, 4): 5, D(2024, 2, 10): 1}


def test_unshipped_orders_are_reported_once(spark):
    # Made-up landings, in days: order 1 is never shipped and lands again, 2 is shipped on its
    # last day, 3 a second too late, 4 was shipped long before it landed, 5 too long before,
    # 6 still waits when the data ends.
    root = tempfile.mkdtemp(prefix="stream-")
    start, second = T(2024, 1, 1), dt.timedelta(seconds=1)
    days = {(1, 200): 7, (2, 200): 8, (3, 200): 9, (4, 200): None, (5, 200): 1, (1, 210): 99, (6, 260): 1, (7, 280): 1}
    sent = {4: [20], 5: [19], 2: [230], 3: [230], 1: [240], 7: [280]}
    orders = [[(i, None, customer, 5, 1, None, start + dt.timedelta(day))] for (i, day), customer in days.items()]
    shipments = [[(i, i, 1, None, None, None, start + dt.timedelta(day) + second * (i == 3))] for i, at in sent.items() for day in at]
    for table, files in (("raw_orders", orders), ("raw_shipments", sorted(shipments, key=lambda rows: rows[0][-1]))):
        for i, rows in enumerate(files):
            spark.createDataFrame(rows, RAW_SCHEMAS[table]).coalesce(1).write.parquet(f"{root}/{table}/f{i}")
    args = (spark, f"{root}/raw_orders", f"{root}/raw_shipments", f"{root}/out", f"{root}/ckpt")
    stream_unshipped_orders(*args, stop_after_batches=1, state_partitions=2, files_per_batch=2)
    stream_unshipped_orders(*args, state_partitions=2, files_per_batch=2)
    got = stream_unshipped_orders(*args, state_partitions=2)
    landed = start + dt.timedelta(200)
    assert sorted(map(tuple, got.collect())) == [(1, landed, 7, 5), (3, landed, 9, 5), (5, landed, 1, 5)]


def test_unshipped_orders_are_reported_when_only_new_orders_land(spark):
    # Made-up landings, in days: all shipments are there from the start, orders follow one by one.
    root = tempfile.mkdtemp(prefix="stream-")
    start = T(2024, 1, 1)
    sent = [(1, 1, 1, None, None, None, start + dt.timedelta(300))]
    spark.createDataFrame(sent, RAW_SCHEMAS["raw_shipments"]).coalesce(1).write.parquet(f"{root}/raw_shipments/f0")
    found = []
    for order, day in ((1, 200), (2, 231)):
        row = (order, None, 7, 5, 1, None, start + dt.timedelta(day))
        spark.createDataFrame([row], RAW_SCHEMAS["raw_orders"]).coalesce(1).write.parquet(f"{root}/raw_orders/f{order}")
        alerts = stream_unshipped_orders(spark, f"{root}/raw_orders", f"{root}/raw_shipments", f"{root}/out", f"{root}/ckpt", state_partitions=2)
        found.append([r.OrderID for r in alerts.collect()])
    assert found == [[], [1]]
