"""Ingestion, export and physical-layout jobs."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, functions as F

from supplyspark.operators.profile import compare_rows
from supplyspark.plans.warehouse import CLEANED_TABLES, Warehouse
from supplyspark.schemas import STAR_COLUMNS, TABLE_NAMES
from supplyspark.sources.csv import read_csv, write_csv
from supplyspark.sources.quarantine import quarantine
from supplyspark.sources.raw import read_raw


def ingest_raw_with_schema(spark: SparkSession, source_dir: str, parallel: int = 4) -> DataFrame:
    """Reads the seven extracts against declared schemas and quarantines bad rows.

    Each extract is written once, partitioned by Outcome: accepted rows, and
    rejected rows with the first rule they break. Counts come from the
    written tables; extracts are ingested concurrently.
    """
    w = Warehouse(spark, source_dir, namespace="ingest")

    def ingest(item: tuple[str, str]) -> tuple[str, int, int, int]:
        short, raw_name = item
        flagged = quarantine(read_raw(spark, source_dir, raw_name), raw_name, w.rules)
        written = w.store.write(short, flagged, partition_by=["Outcome"])
        counts = {r["Outcome"]: r["n"] for r in written.groupBy("Outcome").agg(F.count(F.lit(1)).alias("n")).collect()}
        accepted, rejected = counts.get("accepted", 0), counts.get("rejected", 0)
        return short, accepted + rejected, accepted, rejected

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        rows = list(pool.map(ingest, TABLE_NAMES.items()))
    return spark.createDataFrame(rows, "Table string, RowsRead bigint, RowsAccepted bigint, RowsRejected bigint")


def export_cleaned_csv(spark: SparkSession, source_dir: str, parallel: int = 4) -> DataFrame:
    """Writes the cleaned tables and the quality report as header CSV folders and
    checks that reading them back with the declared types gives the same rows.

    Rows that differ are counted as a multiset difference in both directions;
    tables are exported concurrently.
    """
    w = Warehouse(spark, source_dir)
    w.clean_all()
    names = [f"clean_{t}" for t in CLEANED_TABLES] + ["quality_report"]

    def export(name: str) -> tuple[str, int, int, int]:
        df = w.table(name)
        path = f"{w.root}/csv/{name.removeprefix('clean_')}"
        write_csv(df, path)
        return name.removeprefix("clean_"), *compare_rows(df, read_csv(spark, path, df.schema))

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        rows = list(pool.map(export, names))
    return spark.createDataFrame(rows, "Table string, RowsWritten bigint, RowsReadBack bigint, RowsDiffering bigint")


# Date key and lookup columns of each fact, in the order rows are sorted in files.
FACT_LAYOUT = {
    "fact_orders": ("OrderDateKey", ["OrderDateKey", "CustomerKey", "ProductKey"]),
    "fact_shipments": ("ShipDateKey", ["ShipDateKey", "WarehouseKey", "OrderKey"]),
    "fact_inventory": ("DateKey", ["DateKey", "WarehouseKey", "ProductKey"]),
}


def write_fact_by_year(df: DataFrame, path: str, date_key: str, sort_cols: list[str]) -> None:
    """Writes a fact partitioned by year, each file sorted by date then lookup keys.

    Range partitioning on the year and all sort columns gives each task a
    contiguous slice, and a busy day several tasks. Files within a year cover
    narrow date ranges, so Parquet min/max statistics skip most of them for a
    date filter; the year folders let a year filter skip whole directories.
    Adaptive execution sets the number of tasks from the size of the data.
    """
    laid = df.withColumn("Year", (F.col(date_key) / 10000).cast("int"))
    (laid.repartitionByRange("Year", *sort_cols).sortWithinPartitions(*sort_cols)
     .write.mode("overwrite").partitionBy("Year").parquet(path))


def write_partitioned_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the three facts laid out by year and reports rows per (fact, year)."""
    w = Warehouse(spark, source_dir)
    frames = []
    for name, (date_key, sort_cols) in FACT_LAYOUT.items():
        path = f"{w.root}/by_year/{name}"
        write_fact_by_year(w.table(name).select(*STAR_COLUMNS[name]), path, date_key, sort_cols)
        back = spark.read.parquet(path)
        frames.append(back.groupBy("Year").agg(F.count(F.lit(1)).alias("Rows"))
                      .select(F.lit(name).alias("TableName"), F.col("Year").cast("int"), "Rows"))
    return frames[0].unionByName(frames[1]).unionByName(frames[2])
