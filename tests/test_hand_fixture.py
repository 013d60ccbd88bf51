"""Cleaning and loading of the hand-made fixture give the worked-out results."""

import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from supplyspark.jobs import JOBS
from supplyspark.plans.warehouse import Warehouse
from tests.fixture import write_fixture


@pytest.fixture(scope="module")
def source(spark):
    return write_fixture(spark, tempfile.mkdtemp(prefix="supplyspark-fixture-") + "/raw")


def test_clean_customers(spark, source):
    rows = {r.CustomerID: r for r in JOBS["clean_customers"](spark, source).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5]
    assert rows[1].Segment == "Retail" and rows[1].Region == "North America"
    assert rows[2].Region == "APAC" and rows[3].Region == "North America"
    assert rows[4].Region == "APAC" and rows[5].Region == "APAC"


def test_clean_suppliers_fill_median(spark, source):
    rows = {r.SupplierID: r.LeadTimeDays for r in JOBS["clean_suppliers"](spark, source).collect()}
    assert rows == {1: 10, 2: 20, 3: 20, 4: 30}


def test_clean_orders_revenue(spark, source):
    rows = {r.OrderID: r.Revenue for r in JOBS["clean_orders"](spark, source).collect()}
    assert rows == {100: Decimal("59.97"), 101: Decimal("201.00"), 102: Decimal("28.00"), 103: Decimal("21.00")}


def test_clean_shipments_dates_and_flags(spark, source):
    rows = {r.ShipmentID: r for r in JOBS["clean_shipments"](spark, source).collect()}
    expect = {1: ("2023-12-31", "2024-01-07", 7, 1), 2: ("2024-02-29", "2024-03-05", 5, 1),
              3: ("2024-03-02", "2024-03-05", 3, 1), 4: ("2024-03-02", "2024-03-10", 8, 0),
              5: ("2024-03-01", "2024-03-13", 12, 1), 6: ("2024-03-01", "2024-03-14", 13, 0),
              7: ("2024-03-06", "2024-03-06", 0, 0), 8: ("2024-01-01", "2024-01-04", 3, 1)}
    for sid, (ship, delivery, days, flag) in expect.items():
        r = rows[sid]
        assert (str(r.ShipDate), str(r.DeliveryDate), r.DeliveryDays, r.OnTimeFlag) == (ship, delivery, days, flag), sid
    assert rows[7].Region is None


def test_quality_report(spark, source):
    got = {r.Table: (r.RowCount, r.NullCount, r.DuplicateRows) for r in JOBS["quality_report"](spark, source).collect()}
    assert got == {"Customers": (5, 1, 0), "Suppliers": (4, 0, 0), "Orders": (4, 0, 0), "Shipments": (8, 1, 0),
                   "Inventory": (5, 0, 0)}


def test_warehouse_totals(spark, source):
    summary = {r.TableName: (r.Rows, r.Rejected) for r in JOBS["build_warehouse"](spark, source).collect()}
    assert summary["fact_orders"] == (3, 1)
    assert summary["fact_shipments"] == (7, 1)
    assert summary["fact_inventory"] == (5, 2)
    w = Warehouse(spark, source)
    assert w.table("fact_orders").agg(F.sum("Revenue")).first()[0] == Decimal("288.97")
    assert w.table("fact_shipments").agg(F.sum("OnTimeFlag")).first()[0] == 5
    assert w.table("fact_inventory").agg(F.sum("StockQuantity")).first()[0] == 360
    rejects = {(r.FactTable, r.Reason): r.Rows for r in JOBS["fact_rejects"](spark, source).collect()}
    assert rejects == {("orders", "unknown customer"): 1, ("shipments", "unknown order"): 1,
                       ("inventory", "no supplier"): 1, ("inventory", "date outside calendar"): 1}


def test_rebuild_is_repeatable(spark, source):
    first = sorted(tuple(r) for r in JOBS["build_warehouse"](spark, source).collect())
    second = sorted(tuple(r) for r in JOBS["resume_failed_build"](spark, source).collect())
    assert first == second


def test_interrupted_build_lists_only_whole_tables(spark, source):
    from supplyspark.jobs.star import BuildStopped, stop_after
    from supplyspark.plans.warehouse import STEPS

    interrupted = Warehouse(spark, source, namespace="interrupted", on_write=stop_after(6))
    with pytest.raises(BuildStopped):
        interrupted.build()
    check = Warehouse(spark, source, namespace="interrupted")
    finished = [name for name in STEPS if check.store.entry(name) is not None]
    assert 0 < len(finished) < len(STEPS)
    for name in finished:
        assert check.store.read(name).count() == check.store.rows(name)
    check.build()
    resumed = {n: check.rows(n) for n in ("fact_orders", "fact_shipments", "fact_inventory", "dim_customer")}
    fresh = Warehouse(spark, source)
    assert resumed == {n: fresh.rows(n) for n in resumed}


def test_failed_step_is_not_repeated_by_those_that_wait_for_it(spark, source):
    tried = []

    def fail(name):
        if name == "fact_orders_rejects":
            tried.append(name)
            raise RuntimeError("no room left")

    with pytest.raises(RuntimeError, match="no room left"):
        Warehouse(spark, source, namespace="failed-once", on_write=fail).build()
    assert tried == ["fact_orders_rejects"]
