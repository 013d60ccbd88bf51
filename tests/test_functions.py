"""Scalar rules: label standardization, clipping, calendar columns, profiles."""

import datetime as dt

from pyspark.sql import functions as F

from supplyspark.functions.dates import calendar_columns, week_number
from supplyspark.functions.labels import carrier_match_key, region_from_country, standardize_label
from supplyspark.functions.measures import clip_lower, sla_flag
from supplyspark.operators.profile import column_profile, compare_rows, quality_summary
from supplyspark.operators.impute import round_half_up
from supplyspark.plans.star import dim_date


def test_standardize_label(spark):
    values = ["\tNA ", "asia pacific", "asia-pacific", None, "NORTH AMERICA", " apac ",
              " latin america ", "Ásia-pacífico", "Asia Pacific"]
    df = spark.createDataFrame([(v,) for v in values], "r string")
    got = [r[0] for r in df.select(standardize_label(F.col("r"))).collect()]
    assert got == ["North America", "APAC", "Asia-Pacific", None, "North America", "APAC",
                   "Latin America", "Ásia-Pacífico", "Asia Pacific"]


def test_region_from_country_is_exact(spark):
    df = spark.createDataFrame([("USA",), ("Canada",), ("usa",), ("USA ",), (None,), ("Japan",)], "c string")
    got = [r[0] for r in df.select(region_from_country(F.col("c"))).collect()]
    assert got == ["North America", "North America", "APAC", "APAC", "APAC", "APAC"]


def test_clip_keeps_null(spark):
    df = spark.createDataFrame([(-1,), (0,), (None,), (5,)], "s int")
    assert [r[0] for r in df.select(clip_lower(F.col("s"))).collect()] == [0, 0, None, 5]


def test_sla_flag_limits(spark):
    rows = [(7, "North America"), (8, "North America"), (12, "APAC"), (13, "APAC"), (0, None), (None, "APAC"),
            (1, "EMEA")]
    df = spark.createDataFrame(rows, "d int, r string")
    assert [x[0] for x in df.select(sla_flag(F.col("d"), F.col("r"))).collect()] == [1, 0, 1, 0, 0, 0, 0]


def test_carrier_match_key(spark):
    df = spark.createDataFrame([("Swiftway ",), (" Swiftway",), ("SWIFTWAY",), (None,)], "c string")
    assert [r[0] for r in df.select(carrier_match_key(F.col("c"))).collect()] == [
        "swiftway", " swiftway", "swiftway", None]


def test_week_number(spark):
    days = [dt.date(2021, 1, 1), dt.date(2024, 1, 6), dt.date(2024, 1, 7), dt.date(2024, 12, 31), dt.date(2000, 12, 31)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    assert [r[0] for r in df.select(week_number(F.col("d"))).collect()] == [1, 1, 2, 53, 54]


def test_dim_date_counts(spark):
    d = dim_date(spark).cache()
    assert d.count() == 2557
    sums = d.agg(*[F.sum(c).alias(c) for c in ["IsWeekend", "IsMonthStart", "IsMonthEnd", "IsQuarterStart",
                                                  "IsQuarterEnd", "IsYearStart", "IsYearEnd"]]).first()
    assert sums.IsWeekend == 730
    assert sums.IsMonthStart == sums.IsMonthEnd == 84
    assert sums.IsQuarterStart == sums.IsQuarterEnd == 28
    assert sums.IsYearStart == sums.IsYearEnd == 7
    row = d.filter("FullDate = DATE'2024-02-29'").first()
    assert (row.DateKey, row.DayName, row.DayOfWeek, row.MonthName, row.YearMonth, row.YearQuarter) == (
        20240229, "Thursday", 5, "February", "2024-02", "2024-Q1")
    assert len(d.columns) == 20


def test_calendar_columns_names(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 31),)], "d date")
    r = df.select(*calendar_columns(F.col("d"))).first()
    assert r.IsQuarterEnd == 1 and r.IsMonthEnd == 1 and r.IsYearEnd == 0 and r.QuarterNumber == 1


def test_duplicate_rows_treat_nulls_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "x")], "a int, b string")
    r = quality_summary(df, "t").first()
    assert (r.RowCount, r.NullCount, r.DuplicateRows) == (3, 2, 1)


def test_duplicate_rows_are_found_without_moving_their_text(spark):
    df = spark.createDataFrame([(1, None, "x"), (None, 1, "x"), (None, 1, "x"), (1, 1, "y")], "a int, b int, c string")
    summary = quality_summary(df, "t")
    assert summary.first()[1:] == (4, 3, 1)
    plan = summary._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "hashpartitioning(" in line and "c#" in line]


def test_column_profile_counts_numbers_as_numbers(spark):
    df = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), "a"), (2, dt.datetime(2024, 1, 2), "A"), (2, None, "a"), (None, None, None)],
                               "n int, at timestamp_ntz, t string")
    profile = column_profile(df, "t")
    assert {r.ColumnName: (r.Rows, r.Nulls, r.DistinctValues) for r in profile.collect()} == {"n": (4, 1, 2), "at": (4, 2, 2), "t": (4, 1, 2)}
    assert "as string" not in profile._jdf.queryExecution().optimizedPlan().toString()


def test_compare_rows_counts_repeats(spark):
    one = spark.createDataFrame([(1, None), (1, None), (2, "x")], "a int, b string")
    other = spark.createDataFrame([(2, "x"), (1, None), (3, "x"), (3, "x")], "a int, b string")
    assert compare_rows(one, other) == (3, 4, 3)
    assert compare_rows(one, one.orderBy("b")) == (3, 3, 0)


def test_quality_summary_empty(spark):
    r = quality_summary(spark.createDataFrame([], "a int"), "t").first()
    assert (r.RowCount, r.NullCount, r.DuplicateRows) == (0, 0, 0)


def test_round_half_up():
    assert round_half_up(16.5) == 17 and round_half_up(16.0) == 16 and round_half_up(None) is None
