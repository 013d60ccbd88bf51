"""Invariants of the cleaning and loading rules on the odd tables."""

import tempfile

import pytest
from pyspark.sql import functions as F

from supplyspark.functions.labels import standardize_label
from supplyspark.jobs import JOBS
from supplyspark.plans import cleaning
from supplyspark.sources.raw import read_raw


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_cleaning_is_idempotent(spark, odd):
    inventory = cleaning.clean_inventory(read_raw(spark, odd, "raw_inventory"))
    assert _same(cleaning.clean_inventory(inventory), inventory)
    suppliers = cleaning.clean_suppliers(read_raw(spark, odd, "raw_suppliers"))
    assert _same(cleaning.clean_suppliers(suppliers), suppliers)
    labels = read_raw(spark, odd, "raw_customers").select(standardize_label(F.col("Region")).alias("r"))
    assert _same(labels.select(standardize_label(F.col("r")).alias("r")), labels)


def test_no_delivery_before_shipping(spark, odd):
    shipments = JOBS["clean_shipments"](spark, odd)
    assert shipments.filter(F.col("DeliveryDate") < F.col("ShipDate")).count() == 0
    assert shipments.filter(F.col("DeliveryDays") < 0).count() == 0
    assert shipments.filter(F.col("OnTimeFlag").isNull()).count() == 0


def test_results_do_not_depend_on_partition_count(spark, odd):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = {}
    try:
        for parts in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            # A separate work folder per setting, so each builds from the raw tables.
            spark.conf.set("spark.supplyspark.work.dir", tempfile.mkdtemp(prefix=f"parts{parts}-"))
            results[parts] = {name: JOBS[name](spark, odd).collect() for name in
                              ("clean_customers", "quality_report", "fact_rejects", "revenue_by_customer",
                               "stock_risk_as_of", "top_products_per_category")}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    for name in results["3"]:
        assert sorted(map(tuple, results["3"][name]), key=repr) == sorted(map(tuple, results["17"][name]), key=repr), name


def test_every_cleaned_row_is_loaded_or_rejected(spark, odd):
    from supplyspark.plans.warehouse import Warehouse

    w = Warehouse(spark, odd)
    orders = w.table("clean_orders")
    rejects = w.table("fact_orders_rejects").drop("Reason")
    kept = orders.exceptAll(rejects)
    # The rejects are a sub-multiset of the cleaned rows, and every other row loaded.
    assert kept.count() + rejects.count() == orders.count()
    assert rejects.exceptAll(orders).count() == 0
    loaded_ids = w.table("fact_orders").select("OrderID").distinct()
    assert kept.join(loaded_ids, "OrderID", "left_anti").count() == 0
