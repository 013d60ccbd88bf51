"""Tables that change in place: files left alone, stops before the commit, and loads that add up to a full build."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from supplyspark.operators.impute import column_median
from supplyspark.plans.incremental import EVENTS, LookupsChanged, add_load, merge_dimension, publish_star, star_rows, upsert
from supplyspark.plans.versions import apply_extract
from supplyspark.plans.warehouse import Warehouse
from supplyspark.schemas import STAR_KEYS, STAR_TABLES
from supplyspark.sources.raw import read_all_raw
from supplyspark.sources.tables import TableSet


def fresh(spark) -> TableSet:
    return TableSet(spark, tempfile.mkdtemp(prefix="tables-") + "/set")


def contents(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def test_upsert_of_one_row_leaves_other_files_alone(spark):
    tables = fresh(spark)
    tables.replace("t", spark.range(100).selectExpr("id", "id % 7 AS v", "0 AS at").repartitionByRange(5, "id"))
    tables.commit()
    before = tables.files("t")
    batch = spark.createDataFrame([(3, 100, 1), (200, 5, 1), (4, 77, -1)], "id long, v long, at int")
    upsert(tables, "t", batch, ["id"], ["at"])
    assert len(before) == 5 and len(before & tables.files("t")) == 4
    got = {r.id: r.v for r in tables.read("t").collect()}
    assert got == {i: i % 7 for i in range(100)} | {3: 100, 200: 5} and tables.rows("t") == 101


def test_nothing_changes_before_the_commit(spark):
    tables = fresh(spark)
    tables.replace("t", spark.range(3))
    tables.commit()
    stopped = TableSet(spark, tables.root)
    stopped.swap("t", spark.range(5, 6), gone=spark.range(1))
    assert contents(TableSet(spark, tables.root).read("t")) == [(0,), (1,), (2,)]
    stopped.commit()
    assert contents(TableSet(spark, tables.root).read("t")) == [(1,), (2,), (5,)]
    with pytest.raises(FileExistsError):
        tables.commit()


def test_merged_dimension_keeps_its_keys(spark):
    tables = fresh(spark)
    for ids in ((1, 2, 3), (2, 4), ()):
        rows = spark.createDataFrame([(i, f"v{i}-{len(ids)}") for i in ids], "id long, v string")
        merge_dimension(tables, "d", rows.coalesce(1), "k", "id")
    assert contents(tables.read("d")) == [(1, 1, "v1-3"), (2, 2, "v2-3"), (3, 3, "v3-3"), (4, 4, "v4-2")]


def by_ids(table) -> dict[str, list[tuple]]:
    """Every star table with natural ids in place of surrogate keys."""
    star = {name: table(name) for name in STAR_TABLES}
    customers = star["dim_customer"].withColumnsRenamed({c: f"c_{c}" for c in ("Segment", "Country", "Region")})
    products = star["dim_product"]
    orders = star["fact_orders"].join(customers, "CustomerKey").join(products, "ProductKey")
    shipments = (star["fact_shipments"].drop("ProductKey", "Quantity", "OrderDateKey").join(star["fact_orders"], "OrderKey")
                 .join(star["dim_carrier"], "CarrierKey").join(star["dim_warehouse"], "WarehouseKey"))
    stock = (star["fact_inventory"].join(products, "ProductKey").join(star["dim_warehouse"], "WarehouseKey")
             .join(star["dim_supplier"].withColumnRenamed("ProductID", "of").drop("Country"), "SupplierKey"))
    joined = star | {"fact_orders": orders, "fact_shipments": shipments, "fact_inventory": stock}
    keys = [k for k in STAR_KEYS.values() if k != "DateKey"]
    return {name: contents(df.select(*sorted(c for c in df.columns if c not in keys))) for name, df in joined.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_two_loads_equal_a_full_build(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    raw, tables = read_all_raw(spark, source), fresh(spark)
    early = F.expr("IngestedAt < TIMESTAMP_NTZ '2023-05-01 00:00:00'")
    first, second = (raw | {name: raw[name].filter(part) for name in EVENTS} for part in (early, ~early))
    assert add_load(tables, first)
    early_rows = star_rows(tables)
    assert add_load(TableSet(spark, tables.root), second)
    tables = TableSet(spark, tables.root)
    version, full = tables.version, Warehouse(spark, source)
    assert by_ids(tables.read) == by_ids(full.table)
    for fact in ("fact_orders", "fact_shipments", "fact_inventory"):
        rejects = full.table(f"{fact}_rejects")
        assert contents(tables.read(f"{fact}_rejects").select(*rejects.columns)) == contents(rejects)
        key = STAR_KEYS[fact]
        assert tables.read(fact).select(key).distinct().count() == tables.rows(fact) > early_rows[fact][0]
    again = {name: rows.repartition(3) for name, rows in second.items()}
    assert not add_load(tables, again) and TableSet(spark, tables.root).version == version
    with pytest.raises(LookupsChanged):
        add_load(tables, second | {"raw_products": raw["raw_products"].limit(1)})


def test_a_first_load_writes_shipments_once_before_they_are_numbered(spark, data_root, monkeypatch):
    staged, stage = [], TableSet.stage
    monkeypatch.setattr(TableSet, "stage", lambda self, rows, *args, **kw: staged.append(set(rows.columns)) or stage(self, rows, *args, **kw))
    tables = fresh(spark)
    assert add_load(tables, read_all_raw(spark, f"{data_root}/sf0.001"))
    assert sum("ShipmentID" in columns for columns in staged) == 1
    assert sum("StockQuantity" in columns for columns in staged) == 1
    keys = [r.ShipmentKey for r in tables.read("fact_shipments").collect()]
    assert sorted(keys) == list(range(1, tables.rows("fact_shipments") + 1))


def test_a_cut_off_delivery_is_not_published(spark, data_root):
    raw, published = read_all_raw(spark, f"{data_root}/odd"), fresh(spark)
    _, done = publish_star(published, raw)
    assert done
    seen = TableSet(spark, published.root)
    rows = star_rows(seen)
    cut = raw | {"raw_orders": raw["raw_orders"].filter("IngestedAt < TIMESTAMP_NTZ '2022-09-01 00:00:00'")}
    built, done = publish_star(seen, cut)
    assert not done and built.rows("fact_orders") < rows["fact_orders"][0]
    assert star_rows(TableSet(spark, published.root)) == rows and TableSet(spark, published.root).version == seen.version


def test_history_keeps_past_attributes(spark):
    root = fresh(spark).root
    days = [dt.date(2022, 1, 1), dt.date(2023, 1, 1), dt.date(2024, 1, 1)]
    extracts = [[(1, "a"), (2, None)], [(1, "b"), (2, None), (3, "c")], [(1, "a"), (3, "c")]]
    changes = [apply_extract(TableSet(spark, root), "h", spark.createDataFrame(rows, "id long, v string"), day, "id")
               for day, rows in zip(days, extracts) for _ in range(2)]
    assert changes == [True, False] * 3
    start = dt.date(2019, 1, 1)
    assert contents(TableSet(spark, root).read("h")) == sorted([
        (1, start, dt.date(2022, 12, 31), "a"), (1, days[1], dt.date(2023, 12, 31), "b"), (1, days[2], None, "a"),
        (2, start, None, None), (3, start, None, "c")], key=repr)


@pytest.mark.parametrize("values", [[], [None], [4], [1, 2], [7] * 30_000 + [9], list(range(50_000)),
                                    [i * i % 99_991 for i in range(40_001)], [-(2.0**i) for i in range(-500, 500)] * 21])
def test_median_of_many_values(spark, values):
    import statistics

    df = spark.createDataFrame([(v,) for v in values], f"v {'double' if values and isinstance(values[0], float) else 'long'}")
    known = [v for v in values if v is not None]
    assert column_median(df, "v") == (statistics.median(known) if known else None)
