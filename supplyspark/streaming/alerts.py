"""Alerts for orders that nobody ships.

Both tables are read in one streaming query. Its state holds one row per order id, the
first to land, so that repeats and corrections start no new wait. Each batch writes what
landed. Then it looks up the orders whose wait ended with this batch, among the landings
of their time only, and writes those without a shipment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from supplyspark.schemas import RAW_SCHEMAS
from supplyspark.streaming.landing import BATCH_COL, read_landing, read_output, run_to_end, write_batch

WAIT, LOOK_BACK = dt.timedelta(days=30), dt.timedelta(days=180)
ALERT = "OrderID long, LandedAt timestamp_ntz, CustomerID long, ProductID long"
#: Per order id its first landing, and per shipment row its own; LastAt also counts repeats of an order.
_LANDED = f"{ALERT}, LastAt timestamp_ntz, IsOrder boolean, IsNew boolean"
_REACHED = "Orders timestamp_ntz, Shipments timestamp_ntz"


def _time(at: dt.datetime) -> Column:
    return F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")


def _landings(spark: SparkSession, orders_dir: str, shipments_dir: str, files_per_batch: int) -> DataFrame:
    """Order ids that a batch touches, and its shipment rows.

    An id is new in the batch where the times of the first and the last batch that
    touched it are equal, also if that batch is replayed.
    """
    orders = read_landing(spark, orders_dir, RAW_SCHEMAS["raw_orders"], files_per_batch).filter("OrderID IS NOT NULL")
    details = [c for c in RAW_SCHEMAS["raw_orders"].fieldNames() if c not in ("OrderID", "IngestedAt")]
    first = orders.withColumn("_batch", F.current_timestamp()).groupBy("OrderID").agg(
        F.min(F.struct("IngestedAt", *details)).alias("_first"), F.max("IngestedAt").alias("LastAt"),
        (F.min("_batch") == F.max("_batch")).alias("IsNew"))
    shipments = read_landing(spark, shipments_dir, RAW_SCHEMAS["raw_shipments"], files_per_batch)
    none = F.lit(None).cast("long")
    return first.select("OrderID", F.col("_first.IngestedAt").alias("LandedAt"), "_first.CustomerID", "_first.ProductID", "LastAt",
                        F.lit(True).alias("IsOrder"), "IsNew").union(
        shipments.select("OrderID", "IngestedAt", none, none, "IngestedAt", F.lit(False), F.lit(True)))


def _unanswered(landed: DataFrame, since: dt.datetime | None, until: dt.datetime, wait: dt.timedelta, look_back: dt.timedelta) -> DataFrame:
    """Orders whose wait ended from ``since`` on and before ``until``, without a shipment in time."""
    orders, shipments = landed.filter("IsOrder AND IsNew").filter(F.col("LandedAt") < _time(until - wait)), landed.filter("NOT IsOrder")
    if since is not None:
        orders = orders.filter(F.col("LandedAt") >= _time(since - wait))
        shipments = shipments.filter(F.col("LandedAt") >= _time(since - wait - look_back))
    sent = shipments.filter(F.col("LandedAt") < _time(until)).select(F.col("OrderID").alias("_id"), F.col("LandedAt").alias("_at"))
    in_time = F.col("_at").between(F.col("LandedAt") - F.lit(look_back), F.col("LandedAt") + F.lit(wait))
    return orders.join(sent, (F.col("OrderID") == F.col("_id")) & in_time, "left_anti").select("OrderID", "LandedAt", "CustomerID", "ProductID")


def stream_unshipped_orders(spark: SparkSession, orders_dir: str, shipments_dir: str, output: str, checkpoint: str,
                            wait: dt.timedelta = WAIT, look_back: dt.timedelta = LOOK_BACK, stop_after_batches: int | None = None,
                            state_partitions: int | None = None, files_per_batch: int = 1) -> DataFrame:
    """Orders without a shipment that landed up to ``look_back`` before them or up to ``wait`` after, each written once.

    An order's wait is over when both folders hold a row that landed more than
    ``wait`` after it. Files must land in the order of their rows. The ``output``
    folder holds the alerts, the landings and how far these have come, by batch.
    """
    alerts, landed, reached = (f"{output}/{name}" for name in ("alerts", "landed", "reached"))

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, landed, batch_id)
        now = read_output(spark, f"{landed}/{BATCH_COL}={batch_id}", T._parse_datatype_string(_LANDED)).agg(
            F.max(F.when(F.col("IsOrder"), F.col("LastAt"))), F.max(F.when(~F.col("IsOrder"), F.col("LastAt")))).first()
        earlier = (spark.read.parquet(reached).filter(F.col(BATCH_COL) < batch_id).agg(F.max("Orders"), F.max("Shipments")).first()
                   if batch_id else (None, None))
        now = [max((at for at in pair if at is not None), default=None) for pair in zip(now, earlier)]
        write_batch(spark.createDataFrame([tuple(now)], _REACHED).coalesce(1), reached, batch_id)
        if None not in now:
            rows = spark.read.schema(f"{_LANDED}, {BATCH_COL} long").parquet(landed).filter(F.col(BATCH_COL) <= batch_id)
            write_batch(_unanswered(rows, None if None in earlier else min(earlier), min(now), wait, look_back), alerts, batch_id)

    run_to_end(_landings(spark, orders_dir, shipments_dir, files_per_batch).writeStream.outputMode("update").foreachBatch(process),
               checkpoint, stop_after_batches, state_partitions=state_partitions)
    return read_output(spark, alerts, T._parse_datatype_string(ALERT))
