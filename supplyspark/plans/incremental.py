"""Adding later extracts to tables that are already loaded.

:func:`add_load` adds newly landed orders, shipments and snapshots to a star
schema and ends with the tables that a full build over all rows would give, but
for the values of surrogate keys. Orders and snapshots only add rows. A shipment
depends on every row of its order, so shipments whose order landed late, again or
corrected are cleaned and judged anew, and take the place of their old rows and
rejects.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, functions as F

from supplyspark.functions.labels import carrier_match_key
from supplyspark.operators.checks import surrogate_key_repeats
from supplyspark.operators.dedup import latest_per_key
from supplyspark.operators.profile import union_all
from supplyspark.plans import cleaning, star
from supplyspark.plans.checks import check_star_foreign_keys
from supplyspark.rules import DEFAULT_RULES, Rules
from supplyspark.schemas import STAR_KEYS, STAR_TABLES
from supplyspark.sources.tables import TableSet

LOOKUPS = ("raw_customers", "raw_products", "raw_suppliers", "raw_warehouses")
EVENTS = ("raw_orders", "raw_shipments", "raw_inventory")


class LookupsChanged(ValueError):
    """The lookup extracts differ from those that the star was built with."""


def _side_by_side(*steps: Callable) -> list:
    """What independent ``steps`` return, each run in a thread of its own so that Spark can overlap their jobs."""
    with ThreadPoolExecutor(len(steps)) as pool:
        return [done.result() for done in [pool.submit(step) for step in steps]]


def content_id(frames: dict[str, DataFrame], names: tuple[str, ...]) -> str:
    """A name for the rows of some tables, whatever their order, files and number of deliveries."""
    sums = [frames[name].select(F.xxhash64(*frames[name].columns).alias("h")).agg(
        F.count("*"), F.bit_xor("h"), F.sum(F.col("h").cast("decimal(38,0)"))) for name in names]
    digest = hashlib.sha256()
    for name, row in zip(names, _side_by_side(*(table.first for table in sums))):
        digest.update(f"{name}:{tuple(row)};".encode())
    return digest.hexdigest()


def upsert(tables: TableSet, name: str, batch: DataFrame, keys: list[str], order_by: list[str]) -> None:
    """Merges ``batch`` into a table of one row per ``keys``; the greatest ``order_by`` wins.

    Only files that hold a key of the batch are rewritten. Replaying a batch gives
    the same rows, since a row that won wins again.
    """
    ids = batch.select(*keys).distinct()
    current = tables.read(name)
    known = current.join(ids, keys, "left_semi").select(*current.columns)
    tables.swap(name, latest_per_key(known.unionByName(batch.select(*current.columns)), keys, order_by), gone=ids)


def merge_dimension(tables: TableSet, name: str, incoming: DataFrame, key: str, natural_id: str) -> None:
    """Adds the incoming rows with new natural ids, numbered after the existing ones, which keep their keys."""
    if name in tables.names():
        incoming = incoming.join(tables.read(name).select(natural_id), natural_id, "left_anti").select(*incoming.columns)
    tables.add(name, incoming, key)


def add_load(tables: TableSet, raw: dict[str, DataFrame], rules: Rules = DEFAULT_RULES,
             accept: Callable[[TableSet], bool] = lambda tables: True) -> bool:
    """Adds one load to the star schema in ``tables``; False if that load is already part of it.

    ``raw`` holds the newly landed rows of orders, shipments and inventory and the
    whole extracts of customers, products, suppliers and warehouses, which must be
    the same in every load: a changed price or lead time would change rows that are
    already loaded, so :class:`LookupsChanged` asks for a full build. All tables
    change in one commit. A load is known by its content, so delivering it again
    changes nothing, wherever the files lie. ``accept`` sees the changed tables
    before anyone else; if it returns False, nothing is committed.
    """
    lookups, load = content_id(raw, LOOKUPS), content_id(raw, EVENTS)
    if tables.loads and tables.loads[0] != lookups:
        raise LookupsChanged("customers, products, suppliers or warehouses changed; build the warehouse anew")
    if load in tables.loads:
        return False
    if not tables.loads:
        _load_dimensions(tables, raw, rules)
        tables.loads.append(lookups)
    reordered = old_keys = None
    if "fact_orders" in tables.names():
        reordered = tables.stage(raw["raw_orders"].select("OrderID").distinct())
        old_keys = tables.stage(tables.read("fact_orders").join(reordered, "OrderID", "left_semi").select("OrderKey"))

    def sales() -> None:
        _side_by_side(lambda: _add_orders(tables, raw["raw_orders"], raw["raw_products"], rules),
                      lambda: _merge_carriers(tables, raw["raw_shipments"]))
        _add_shipments(tables, raw["raw_shipments"], reordered, old_keys, rules)

    _side_by_side(sales, lambda: _add_inventory(tables, raw["raw_inventory"], rules))
    if not accept(tables):
        tables.drop_staged()
        return False
    tables.commit(load)
    return True


def publish_star(published: TableSet, raw: dict[str, DataFrame], rules: Rules = DEFAULT_RULES) -> tuple[TableSet, bool]:
    """Builds the whole star from ``raw`` beside the published one and swaps all tables at once if it is sound.

    It is sound if every surrogate key is unique, no key points to a missing row and
    no table has fewer rows than the one that readers see, as it would after a
    delivery that was cut off. Returns the built tables and whether they were published.
    """
    def sound(built: TableSet) -> bool:
        star_tables = {name: built.read(name) for name in STAR_TABLES}
        keys = union_all([surrogate_key_repeats(star_tables[name], name, STAR_KEYS[name]) for name in STAR_TABLES])
        return (all(built.rows(name) >= published.rows(name) for name in STAR_TABLES if name in published.names())
                and keys.filter("NullKeys + RepeatedRows > 0").isEmpty()
                and check_star_foreign_keys(star_tables).filter("OrphanRows > 0").isEmpty())

    built = published.cleared()
    return built, add_load(built, raw, rules, sound)


def star_rows(tables: TableSet) -> dict[str, tuple[int, int]]:
    """Rows of each star table, and how many cleaned rows its load rejected."""
    return {name: (tables.rows(name), tables.rows(f"{name}_rejects") if name.startswith("fact_") else 0) for name in STAR_TABLES}


def _load_dimensions(tables: TableSet, raw: dict[str, DataFrame], rules: Rules) -> None:
    def customers() -> None:
        tables.replace("clean_customers", cleaning.clean_customers(raw["raw_customers"], rules))
        tables.replace("dim_customer", star.dim_customer(tables.read("clean_customers")), "CustomerKey")

    _side_by_side(
        customers,
        lambda: tables.replace("dim_product", star.dim_product(raw["raw_products"]), "ProductKey"),
        lambda: tables.replace("dim_supplier", star.dim_supplier(cleaning.clean_suppliers(raw["raw_suppliers"])), "SupplierKey"),
        lambda: tables.replace("dim_warehouse", star.dim_warehouse(raw["raw_warehouses"]), "WarehouseKey"),
        lambda: tables.replace("dim_date", star.dim_date(tables.spark, rules)))


def _split(tables: TableSet, fact: str, judged: DataFrame, cleaned: list[str], gone: DataFrame | None = None,
           gone_rejects: DataFrame | None = None) -> None:
    """Adds the loaded rows of a judged table to its fact and the others to its rejects."""
    judged = tables.stage(judged.withColumn("_loaded", F.col("Reason").isNull()), partition_by=["_loaded"])
    tables.swap(fact, judged.filter("_loaded").select(*star.FACT_COLUMNS[fact]), gone, STAR_KEYS[fact], staged=True)
    tables.swap(f"{fact}_rejects", star.rejected_rows(judged.filter("not _loaded"), cleaned), gone_rejects)


def _add_orders(tables: TableSet, raw_orders: DataFrame, products: DataFrame, rules: Rules) -> None:
    orders = tables.stage(cleaning.clean_orders(raw_orders, products))
    # What cleaning a shipment needs of every order row, loaded or not.
    tables.add("order_days", orders.select("OrderID", "OrderDate", "CustomerID"))
    _split(tables, "fact_orders", star.judged_orders(
        orders, tables.read("dim_customer"), tables.read("dim_product"), rules), orders.columns)


def _merge_carriers(tables: TableSet, raw_shipments: DataFrame) -> None:
    """Adds new carriers; one that gains a smaller spelling is renamed and keeps its key."""
    landed = raw_shipments.select("Carrier").distinct()
    if "dim_carrier" not in tables.names():
        return tables.replace("dim_carrier", star.dim_carrier(landed), "CarrierKey")
    known = tables.read("dim_carrier")
    named = star.dim_carrier(known.select(F.col("CarrierName").alias("Carrier")).union(landed))
    same = carrier_match_key(F.col("CarrierName")).eqNullSafe(F.col("_group"))
    carriers = tables.stage(named.join(
        known.select("CarrierKey", carrier_match_key(F.col("CarrierName")).alias("_group")), same, "left").select("CarrierKey", "CarrierName"))
    tables.add("dim_carrier", carriers.filter("CarrierKey IS NULL").select("CarrierName"), "CarrierKey")
    renamed = carriers.filter("CarrierKey IS NOT NULL").exceptAll(known)
    tables.swap("dim_carrier", renamed, gone=renamed.select("CarrierKey"))


def _add_shipments(tables: TableSet, landed: DataFrame, reordered: DataFrame | None, old_keys: DataFrame | None,
                   rules: Rules) -> None:
    """Loads the landed shipments, and earlier ones of reordered orders in place of their old rows.

    Cleaning and loading both bring shipments to their orders. Nothing is written
    in between, so that Spark moves the shipments once for both.
    """
    todo, order_days, orders = landed, tables.read("order_days"), tables.read("fact_orders")
    if "landed_shipments" in tables.names():
        again = tables.read("landed_shipments").join(reordered, "OrderID", "left_semi")
        todo = todo.unionByName(again)
        # Cutting the orders to those in question lets Spark leave the large tables where they are when the load is small.
        ids = tables.stage(todo.select("OrderID").distinct())
        order_days, orders = (rows.join(ids, "OrderID", "left_semi") for rows in (order_days, orders))
    tables.add("landed_shipments", landed)
    shipments = star.stage_shipments(cleaning.clean_shipments(todo, order_days, tables.read("clean_customers"), rules))
    judged = star.judged_shipments(shipments, orders, tables.read("dim_warehouse"), tables.read("dim_carrier"), rules)
    _split(tables, "fact_shipments", judged, shipments.columns, old_keys, reordered)


def _add_inventory(tables: TableSet, raw_inventory: DataFrame, rules: Rules) -> None:
    snapshots = star.stage_inventory(cleaning.clean_inventory(raw_inventory))
    _split(tables, "fact_inventory", star.judged_inventory(
        snapshots, tables.read("dim_product"), tables.read("dim_warehouse"), tables.read("dim_supplier"), rules), snapshots.columns)
