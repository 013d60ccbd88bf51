"""Sources: CSV round trips, quarantine rules, on small built rows."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from supplyspark.schemas import RAW_SCHEMAS
from supplyspark.sources import files
from supplyspark.sources.csv import MISSING, HeaderMismatch, read_csv, write_csv
from supplyspark.sources.quarantine import quarantine


def _tmp(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=prefix)


def test_csv_round_trip_keeps_odd_values(spark):
    # Made-up values chosen to stress CSV quoting: edge spaces, tabs, quotes, commas,
    # a line break, an empty string, a no-break space, nulls and microsecond times.
    rows = [
        (1, " North America ", "\tAPAC", Decimal("10.50"), dt.date(2024, 2, 29), dt.datetime(2024, 1, 1, 0, 0, 0, 1)),
        (2, 'say "hi", ok', "a,b", None, None, None),
        (3, "line\nbreak", "", Decimal("-0.01"), dt.date(1904, 1, 1), dt.datetime(2030, 12, 31, 23, 59, 59, 999999)),
        (4, None, "Asia Pacific", Decimal("5000.00"), dt.date(2022, 1, 1), dt.datetime(2022, 1, 1, 12)),
    ]
    schema = "id long, a string, b string, price decimal(18,2), day date, at timestamp_ntz"
    df = spark.createDataFrame(rows, schema)
    path = _tmp("csv-") + "/t"
    write_csv(df, path)
    back = read_csv(spark, path, df.schema)
    assert df.exceptAll(back).count() == 0 and back.exceptAll(df).count() == 0
    write_csv(df.limit(1), path)
    assert read_csv(spark, path, df.schema).count() == 1


def test_written_csv_is_much_smaller_than_its_text(spark):
    df = spark.range(0, 20000, numPartitions=1).selectExpr("id", "'North America' AS region", "DATE'2024-01-01' AS day")
    path = _tmp("csv-") + "/t"
    write_csv(df, path)
    assert files.summary(spark, path)[0] < 20000 * len("12345,North America,2024-01-01\n") / 3
    assert read_csv(spark, path, df.schema).exceptAll(df).isEmpty()


def _csv_file(text: str) -> str:
    path = _tmp("csv-") + "/t.csv"
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write(text)
    return path


def test_csv_columns_bind_by_name_and_tokens_are_null_in_any_type(spark):
    schema = T._parse_datatype_string("id long, day date, price decimal(18,2), at timestamp_ntz, label string")
    path = _csv_file('label,price,id,at,day\n" NA ",NA,1,2024-01-02 03:04:05.000006,n/a\n'
                     'NULL,12.50,NaN,null,2024-02-29\n"a ""b"",\r\nc",,3,,\n"",0.10,4,None,1904-01-01\n')
    got = sorted(map(tuple, read_csv(spark, path, schema, MISSING).collect()), key=repr)
    assert got == sorted([
        (1, None, None, dt.datetime(2024, 1, 2, 3, 4, 5, 6), " NA "), (None, dt.date(2024, 2, 29), Decimal("12.50"), None, None),
        (3, None, None, None, 'a "b",\r\nc'), (4, dt.date(1904, 1, 1), Decimal("0.10"), None, None)], key=repr)


@pytest.mark.parametrize("header", ["a", "a,b,c", "a,B", "a,a"])
def test_csv_with_other_columns_fails(spark, header):
    with pytest.raises(HeaderMismatch):
        read_csv(spark, _csv_file(header + "\n"), T._parse_datatype_string("a long, b string"))


@pytest.mark.parametrize("row", ["x,1", "1", "1,2,3", "1.5,2"])
def test_csv_with_bad_values_fails(spark, row):
    with pytest.raises(Exception):
        read_csv(spark, _csv_file(f"a,b\n1,2\n{row}\n"), T._parse_datatype_string("a long, b string")).collect()


def test_csv_files_must_agree_on_their_order(spark):
    import os

    path = _csv_file("a,b\n1,2\n")
    with open(os.path.dirname(path) + "/u.csv", "w") as out:
        out.write("b,a\n3,4\n")
    with pytest.raises(Exception):
        read_csv(spark, os.path.dirname(path), T._parse_datatype_string("a long, b long")).collect()


def test_quarantine_rules(spark):
    long_name = "W" * 101
    rows = [(1, "ok", "APAC"), (None, "no id", "APAC"), (3, long_name, "APAC"), (4, "x" * 100, "r" * 51)]
    df = spark.createDataFrame(rows, RAW_SCHEMAS["raw_warehouses"])
    got = {r.WarehouseID: (r.Outcome, r.Rule) for r in quarantine(df, "raw_warehouses").collect()}
    assert got == {1: ("accepted", None), None: ("rejected", "missing WarehouseID"),
                   3: ("rejected", "WarehouseName longer than 100"), 4: ("rejected", "Region longer than 50")}


def test_quarantine_counts_characters_not_bytes(spark):
    df = spark.createDataFrame([(1, "é" * 50, "USA", "APAC", 2)], RAW_SCHEMAS["raw_customers"])
    assert quarantine(df, "raw_customers").first().Outcome == "accepted"
