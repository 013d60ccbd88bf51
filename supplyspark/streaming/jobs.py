"""Streaming versions of the landing jobs.

Each function starts a query over a landing folder, runs it over the files
that have landed, and returns the result table read from the output folder.
``on_batch`` is called after each batch is written, before it is committed;
an exception there stops the query the way a crash would, and rerunning
with the same folders resumes exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from supplyspark.functions.measures import clip_lower
from supplyspark.operators.dedup import latest_per_key
from supplyspark.plans import cleaning
from supplyspark.rules import DEFAULT_RULES, Rules
from supplyspark.schemas import RAW_SCHEMAS
from supplyspark.streaming.landing import read_landing, read_output, run_to_end, write_batch

BatchHook = Callable[[int], None] | None


def first_arrivals(spark: SparkSession, landing_dir: str, table: str, key: str, output: str, checkpoint: str,
                   keep: Callable[[DataFrame], DataFrame] | None = None, stop_after_batches: int | None = None,
                   state_partitions: int | None = None, files_per_batch: int = 1) -> DataFrame:
    """One row per ``key``: its earliest-landed row passing ``keep``.

    A streaming aggregate keeps the smallest row of each id, IngestedAt first
    and ties by the other columns, nulls lowest. Each batch writes the ids it
    touched, and the result takes the smallest row over those updates, so
    neither a file that lands late nor a later correction can drop an id or
    count it twice. The state holds one row per id; no row ever expires.
    """
    schema = RAW_SCHEMAS[table]
    rows = read_landing(spark, landing_dir, schema, files_per_batch)
    if keep is not None:
        rows = keep(rows)
    order = ["IngestedAt", *[c for c in schema.fieldNames() if c not in (key, "IngestedAt")]]

    def earliest(df: DataFrame) -> DataFrame:
        return df.groupBy(key).agg(F.min(F.struct(*order)).alias("_first")).select(key, "_first.*")

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, output, batch_id)

    run_to_end(earliest(rows).writeStream.outputMode("update").foreachBatch(process), checkpoint,
               stop_after_batches, state_partitions=state_partitions)
    return earliest(read_output(spark, output, schema)).select(*schema.fieldNames())


def _arrived_before(event_day: str, days: int) -> Callable[[DataFrame], DataFrame]:
    """Keeps rows whose IngestedAt is before midnight ``days`` days after the event day."""
    def keep(df: DataFrame) -> DataFrame:
        limit = F.date_add(F.col(event_day), days).cast("timestamp_ntz")
        return df.filter(F.col(event_day).isNotNull() & (F.col("IngestedAt") < limit))
    return keep


def stream_order_dedup(spark: SparkSession, landing_dir: str, output: str, checkpoint: str,
                       stop_after_batches: int | None = None, state_partitions: int | None = None,
                       files_per_batch: int = 1) -> DataFrame:
    """One row per OrderID, the first to land, appended once; later rows of an order are not applied.

    Files must land in the order of their rows. The state keeps the times of the
    first and the last batch that touched an id, which a replayed batch sees again
    unchanged. Only in the batch where an id is new are they equal, and only then is
    it written.
    """
    schema = RAW_SCHEMAS["raw_orders"]
    rest = [c for c in schema.fieldNames() if c not in ("OrderID", "IngestedAt")]
    rows = read_landing(spark, landing_dir, schema, files_per_batch).withColumn("_batch", F.current_timestamp())
    first = rows.groupBy("OrderID").agg(F.min(F.struct("IngestedAt", *rest)).alias("_first"),
                                        F.min("_batch").alias("_since"), F.max("_batch").alias("_last"))

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.filter("_since = _last").select("OrderID", "_first.*"), output, batch_id)

    run_to_end(first.writeStream.outputMode("update").foreachBatch(process), checkpoint,
               stop_after_batches, state_partitions=state_partitions)
    return read_output(spark, output, schema)


def stream_daily_revenue(spark: SparkSession, landing_dir: str, output: str, checkpoint: str,
                         lateness_days: int = 3, stop_after_batches: int | None = None,
                         state_partitions: int | None = None, files_per_batch: int = 1) -> DataFrame:
    """Daily orders, units and revenue from on-time, deduplicated order rows.

    A row is on time when it lands before midnight ``lateness_days`` after its
    order day; each order counts once, with its earliest on-time row.
    """
    kept = first_arrivals(spark, landing_dir, "raw_orders", "OrderID", output, checkpoint,
                          keep=_arrived_before("OrderDate", lateness_days),
                          stop_after_batches=stop_after_batches, state_partitions=state_partitions,
                          files_per_batch=files_per_batch)
    revenue = F.when(F.col("Quantity").isNotNull() & F.col("UnitPrice").isNotNull(),
                     F.col("Quantity") * F.col("UnitPrice"))
    return kept.groupBy("OrderDate").agg(
        F.count(F.lit(1)).alias("Orders"), F.sum("Quantity").cast("long").alias("Units"),
        F.coalesce(F.sum(revenue), F.lit(0)).cast("decimal(38,2)").alias("Revenue"))


def stream_shipments_by_warehouse_day(spark: SparkSession, landing_dir: str, output: str, checkpoint: str,
                                      lateness_days: int = 30, stop_after_batches: int | None = None,
                                      state_partitions: int | None = None,
                                      files_per_batch: int = 1) -> DataFrame:
    """Shipments and delivered shipments per (ship day, warehouse), late rows dropped."""
    kept = first_arrivals(spark, landing_dir, "raw_shipments", "ShipmentID", output, checkpoint,
                          keep=_arrived_before("ShipDate", lateness_days),
                          stop_after_batches=stop_after_batches, state_partitions=state_partitions,
                          files_per_batch=files_per_batch)
    return kept.groupBy("ShipDate", "WarehouseID").agg(
        F.count(F.lit(1)).alias("Shipments"), F.count("DeliveryDate").alias("Delivered"))


def stream_latest_stock(spark: SparkSession, landing_dir: str, output: str, checkpoint: str,
                        on_batch: BatchHook = None, state_partitions: int | None = None,
                        files_per_batch: int = 1) -> DataFrame:
    """Latest snapshot per (warehouse, product) with its stock status.

    A streaming aggregate keeps the greatest (InventoryDate, IngestedAt, ...)
    per pair in the state store; each batch writes the pairs it changed, and
    the result takes the latest row per pair over those updates.
    """
    schema = RAW_SCHEMAS["raw_inventory"]
    stream = read_landing(spark, landing_dir, schema, files_per_batch)
    order = ["InventoryDate", "IngestedAt", "StockLevel", "ReorderPoint"]
    latest = stream.groupBy("WarehouseID", "ProductID").agg(F.max(F.struct(*order)).alias("_last")) \
        .select("WarehouseID", "ProductID", *[F.col(f"_last.{c}").alias(c) for c in order])

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, output, batch_id)
        if on_batch is not None:
            on_batch(batch_id)

    run_to_end(latest.writeStream.outputMode("update").foreachBatch(process), checkpoint,
               state_partitions=state_partitions)
    cols = ["WarehouseID", "ProductID", *order]
    updates = read_output(spark, output, schema.__class__([schema[c] for c in cols]))
    final = latest_per_key(updates, ["WarehouseID", "ProductID"], order)
    sl, rp = clip_lower(F.col("StockLevel"), 0), F.col("ReorderPoint")
    status = (F.when(sl == 0, "out").when(sl.isNull() | rp.isNull(), "unknown").when(sl <= rp, "low")
              .otherwise("ok"))
    return final.select("WarehouseID", "ProductID", "InventoryDate", sl.alias("StockLevel"), "ReorderPoint",
                        status.alias("Status"))


def clean_shipments_stream(spark: SparkSession, landing_dir: str, orders: DataFrame, customers: DataFrame,
                           output: str, checkpoint: str, rules: Rules = DEFAULT_RULES,
                           on_batch: BatchHook = None, files_per_batch: int = 1) -> DataFrame:
    """Cleans shipments as they land into the cleaned shipment table, exactly once.

    ``orders`` and ``customers`` are the cleaned tables; each landed batch
    goes through the same cleaning as the batch job. Before joining, the
    tables are cut down to the ids of the batch by a semi-join with the
    batch's distinct ids, which Spark broadcasts while they are small.
    """
    stream = read_landing(spark, landing_dir, RAW_SCHEMAS["raw_shipments"], files_per_batch)

    def process(batch: DataFrame, batch_id: int) -> None:
        order_ids = (batch.select("OrderID").filter(F.col("OrderID").isNotNull()).distinct())
        batch_orders = orders.join(order_ids, "OrderID", "left_semi")
        customer_ids = (
            batch_orders.select("CustomerID").filter(F.col("CustomerID").isNotNull()).distinct())
        batch_customers = customers.join(customer_ids, "CustomerID", "left_semi")
        write_batch(cleaning.clean_shipments(batch, batch_orders, batch_customers, rules), output, batch_id)
        if on_batch is not None:
            on_batch(batch_id)

    run_to_end(stream.writeStream.foreachBatch(process), checkpoint)
    return spark.read.parquet(output).drop("batch_id")
