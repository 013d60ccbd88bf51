"""Integrity and profiling jobs over the raw extracts and the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplyspark.operators.profile import column_profile, quality_summary, union_all
from supplyspark.plans import checks
from supplyspark.plans.warehouse import Warehouse
from supplyspark.sources.raw import read_all_raw


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null counts of the required columns of the loaded star tables."""
    return checks.check_not_null(Warehouse(spark, source_dir).build())


def check_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null or repeated surrogate keys and natural ids in the star tables."""
    return checks.check_primary_key(Warehouse(spark, source_dir).build())


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows whose reference ids point to no row of the referenced table."""
    return checks.check_foreign_keys(read_all_raw(spark, source_dir))


def check_type_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw text values longer than the warehouse schema allows."""
    return checks.check_type_bounds(read_all_raw(spark, source_dir))


def raw_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, null cells and duplicate rows of each raw table, before cleaning."""
    raw = read_all_raw(spark, source_dir)
    return union_all([quality_summary(df, name) for name, df in raw.items()])


def column_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null and distinct counts for every column of every raw table."""
    raw = read_all_raw(spark, source_dir)
    return union_all([column_profile(df, name) for name, df in raw.items()])


def conflicting_natural_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated and conflicting natural ids in the raw extracts."""
    from supplyspark.plans.diagnostics import conflicting_natural_keys as conflicts

    return conflicts(read_all_raw(spark, source_dir))


def late_arrival_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long after the business event raw rows land, per table and lag bucket."""
    from supplyspark.plans.diagnostics import late_arrival_profile as profile

    return profile(read_all_raw(spark, source_dir))
