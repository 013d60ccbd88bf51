"""Typed reads of the raw extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplyspark.schemas import COST_SCHEMAS, RAW_SCHEMAS


def raw_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Reads one raw extract with its declared schema (no inference).

    Columns come back in declared order; Parquet column pruning and filter
    pushdown still apply to whatever the caller selects.
    """
    schema = (RAW_SCHEMAS | COST_SCHEMAS)[table]
    return spark.read.schema(schema).parquet(raw_path(source_dir, table)).select(*schema.fieldNames())


def read_all_raw(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {name: read_raw(spark, source_dir, name) for name in RAW_SCHEMAS}
