"""The warehouse build: cleaned tables, staging, dimensions and facts, in order.

:class:`Warehouse` knows how each table is made and from which others. Asking
it for a table builds whatever is missing or stale and returns the written
table, so reports read the loaded star schema rather than recomputing it, and
a build that stopped part way resumes from the tables it finished.
"""

from __future__ import annotations

import hashlib
import json
import pathlib
import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from supplyspark.operators.keys import with_dense_key
from supplyspark.plans import cleaning, star
from supplyspark.rules import DEFAULT_RULES, Rules
from supplyspark.schemas import RAW_SCHEMAS, STAR_KEYS, STAR_TABLES, TABLE_NAMES
from supplyspark.session import source_tag, work_root
from supplyspark.sources import files
from supplyspark.sources.csv import MISSING, read_csv, with_line_order, write_csv
from supplyspark.sources.raw import raw_path, read_raw
from supplyspark.sources.store import TableStore


def _code_version() -> str:
    digest = hashlib.sha1()
    for path in sorted(pathlib.Path(__file__).resolve().parents[1].rglob("*.py")):
        digest.update(path.read_bytes())
    return digest.hexdigest()[:16]


CODE_VERSION = _code_version()


@dataclass(frozen=True)
class Step:
    """How to make one or more tables: the inputs it needs and the builder."""
    outputs: tuple[str, ...]
    deps: tuple[str, ...]
    build: Callable[["Warehouse"], dict[str, DataFrame]]


def _one(name: str, deps: tuple[str, ...], fn: Callable[["Warehouse"], DataFrame]) -> Step:
    return Step((name,), deps, lambda w: {name: fn(w)})


CLEAN_STEPS = [
    _one("clean_customers", (), lambda w: cleaning.clean_customers(w.raw("raw_customers"), w.rules)),
    _one("clean_products", (), lambda w: w.raw("raw_products")),
    _one("clean_suppliers", (), lambda w: cleaning.clean_suppliers(w.raw("raw_suppliers"))),
    _one("clean_warehouses", (), lambda w: w.raw("raw_warehouses")),
    _one("clean_orders", (), lambda w: cleaning.clean_orders(w.raw("raw_orders"), w.raw("raw_products"))),
    _one("clean_shipments", ("clean_orders", "clean_customers"),
         lambda w: cleaning.clean_shipments(w.raw("raw_shipments"), w.table("clean_orders"),
                                            w.table("clean_customers"), w.rules)),
    _one("clean_inventory", (), lambda w: cleaning.clean_inventory(w.raw("raw_inventory"))),
    _one("quality_report",
         ("clean_customers", "clean_suppliers", "clean_orders", "clean_shipments", "clean_inventory"),
         lambda w: cleaning.quality_report({k: w.table(f"clean_{k}") for k in
                                            ("customers", "suppliers", "orders", "shipments", "inventory")})),
]

CLEANED_TABLES = ["customers", "products", "suppliers", "warehouses", "orders", "shipments", "inventory"]


def _fact_step(name: str, staged: str, deps: tuple[str, ...], judge: Callable[["Warehouse"], DataFrame]) -> Step:
    """Judges the rows of ``staged`` once; the fact and its rejects are cut from the written result."""
    def build(w: "Warehouse") -> dict[str, DataFrame]:
        judged = judge(w).withColumn("_loaded", F.col("Reason").isNull())
        written = w.store.stage(name, judged, partition_by=["_loaded"])
        keyed = with_dense_key(written.filter("_loaded"), STAR_KEYS[name])
        return {f"{name}_rejects": star.rejected_rows(written.filter("not _loaded"), w.table(staged).columns),
                name: keyed.select(STAR_KEYS[name], *star.FACT_COLUMNS[name])}
    return Step((f"{name}_rejects", name), (staged, *deps), build)


STAR_STEPS = [
    _one("stage_shipments", ("clean_shipments",), lambda w: star.stage_shipments(w.table("clean_shipments"))),
    _one("stage_inventory", ("clean_inventory",), lambda w: star.stage_inventory(w.table("clean_inventory"))),
    _one("dim_customer", ("clean_customers",), lambda w: star.dim_customer(w.table("clean_customers"))),
    _one("dim_product", ("clean_products",), lambda w: star.dim_product(w.table("clean_products"))),
    _one("dim_supplier", ("clean_suppliers",), lambda w: star.dim_supplier(w.table("clean_suppliers"))),
    _one("dim_warehouse", ("clean_warehouses",), lambda w: star.dim_warehouse(w.table("clean_warehouses"))),
    _one("dim_carrier", ("stage_shipments",), lambda w: star.dim_carrier(w.table("stage_shipments"), "CarrierName")),
    _one("dim_date", (), lambda w: star.dim_date(w.spark, w.rules)),
    _fact_step("fact_orders", "clean_orders", ("dim_customer", "dim_product"),
               lambda w: star.judged_orders(w.table("clean_orders"), w.table("dim_customer"),
                                            w.table("dim_product"), w.rules)),
    _fact_step("fact_shipments", "stage_shipments", ("fact_orders", "dim_warehouse", "dim_carrier"),
               lambda w: star.judged_shipments(w.table("stage_shipments"), w.table("fact_orders"),
                                               w.table("dim_warehouse"), w.table("dim_carrier"), w.rules)),
    _fact_step("fact_inventory", "stage_inventory", ("dim_product", "dim_warehouse", "dim_supplier", "dim_date"),
               lambda w: star.judged_inventory(w.table("stage_inventory"), w.table("dim_product"),
                                               w.table("dim_warehouse"), w.table("dim_supplier"), w.rules)),
]

def _integrity(w: "Warehouse") -> DataFrame:
    from supplyspark.plans.checks import integrity_report

    return integrity_report({name: w.table(name) for name in STAR_TABLES})


STAR_STEPS.append(_one("integrity_report", tuple(STAR_TABLES), _integrity))

STEPS: dict[str, Step] = {}
for _step in CLEAN_STEPS + STAR_STEPS:
    for _out in _step.outputs:
        STEPS[_out] = _step

FACT_REJECTS = {"fact_orders": "fact_orders_rejects", "fact_shipments": "fact_shipments_rejects",
                "fact_inventory": "fact_inventory_rejects"}


CLEAN_OUTPUTS = [*(f"clean_{t}" for t in CLEANED_TABLES), "quality_report"]


def input_fingerprint(spark: SparkSession, paths: list[str], rules: Rules) -> str:
    listing = [(path, *files.summary(spark, path)) for path in paths]
    payload = json.dumps([listing, repr(rules), CODE_VERSION])
    return hashlib.sha1(payload.encode()).hexdigest()


class Warehouse:
    """Cleaned tables and star schema derived from one folder of raw extracts.

    Tables live under ``<work root>/supplyspark/<source tag>/<namespace>``.
    """

    def __init__(self, spark: SparkSession, source_dir: str, namespace: str = "warehouse",
                 rules: Rules = DEFAULT_RULES, on_write: Callable[[str], None] | None = None,
                 root: str | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.rules = rules
        base = root or f"{work_root(spark)}/supplyspark/{source_tag(source_dir)}"
        self.root = f"{base}/{namespace}"
        self.store = TableStore(spark, self.root, input_fingerprint(
            spark, [self.raw_path(t) for t in TABLE_NAMES.values()], rules), on_write)
        self._locks: dict[str, threading.Lock] = {}
        self._locks_guard = threading.Lock()

    def _lock(self, name: str) -> threading.Lock:
        with self._locks_guard:
            return self._locks.setdefault(name, threading.Lock())

    def raw_path(self, name: str) -> str:
        return raw_path(self.source_dir, name)

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.source_dir, name)

    def prepared(self, name: str, rows: DataFrame) -> DataFrame:
        """What is stored of a table that was just made."""
        return rows

    def _done(self, step: Step) -> bool:
        return all(self.store.is_done(out, list(step.deps)) for out in step.outputs)

    def renew(self, names: list[str]) -> None:
        """Have ``names`` built again by their next use, whatever is stored."""
        for name in names:
            for out in STEPS[name].outputs:
                self.store.forget(out)

    def ensure(self, name: str, failures: list[Exception] | None = None) -> None:
        """Builds ``name`` and anything it needs that is missing or stale.

        Safe to call from several threads: each step is built under its own
        lock, after its inputs, so a table is never built twice at once. Threads
        that share ``failures`` start no further step once one has failed.
        """
        step = STEPS[name]
        for dep in step.deps:
            self.ensure(dep, failures)
        with self._lock(step.outputs[0]):
            if self._done(step):
                return
            if failures:
                raise failures[0]
            try:
                self._build(step)
            except Exception as failure:
                if failures is not None:
                    failures.append(failure)
                raise

    def _build(self, step: Step) -> None:
        frames = step.build(self)
        for out in step.outputs:
            key = STAR_KEYS.get(out)
            self.store.write(out, self.prepared(out, frames[out]), key=None if key in frames[out].columns else key, deps=list(step.deps))
        self.store.drop_stage(step.outputs[-1])

    def ensure_all(self, names: list[str], parallel: int = 4) -> None:
        """Builds ``names`` with up to ``parallel`` independent tables at a time.

        Spark runs jobs submitted from different threads concurrently, so
        small tables (dimensions, cleaned lookups) overlap instead of each
        leaving most of the cluster idle.
        """
        if parallel <= 1:
            for name in names:
                self.ensure(name)
            return
        failures: list[Exception] = []
        pool = ThreadPoolExecutor(max_workers=parallel)
        try:
            for future in [pool.submit(self.ensure, n, failures) for n in names]:
                future.result()
        finally:
            # On a failure, steps not yet started are dropped; running ones finish.
            pool.shutdown(wait=True, cancel_futures=True)

    def table(self, name: str) -> DataFrame:
        self.ensure(name)
        return self.store.read(name)

    def rows(self, name: str) -> int:
        self.ensure(name)
        return self.store.rows(name)

    def clean_all(self, parallel: int = 4, renew: bool = False) -> dict[str, DataFrame]:
        """The cleaned tables; with ``renew``, all written anew."""
        if renew:
            self.renew(CLEAN_OUTPUTS)
        self.ensure_all(CLEAN_OUTPUTS, parallel)
        return {t: self.store.read(f"clean_{t}") for t in CLEANED_TABLES}

    def build(self, parallel: int = 4) -> dict[str, DataFrame]:
        """Builds the cleaned tables and every star table, inputs first, and returns the star."""
        self.ensure_all(CLEAN_OUTPUTS + STAR_TABLES, parallel)
        return {name: self.store.read(name) for name in STAR_TABLES}

    def rejects(self) -> DataFrame:
        """All rejected fact rows as (FactTable, Reason)."""
        frames = [self.table(FACT_REJECTS[f]).select(F.lit(f.removeprefix("fact_")).alias("FactTable"), "Reason")
                  for f in ("fact_orders", "fact_shipments", "fact_inventory")]
        return frames[0].unionByName(frames[1]).unionByName(frames[2])


class CsvWarehouse(Warehouse):
    """The same tables from CSV extracts, with cleaned CSV files on the way.

    The folder holds one CSV file or folder with header lines per extract
    (``raw_orders.csv`` ...), without landing times. The first line of a customer
    wins. Cleaned tables and the quality report are written as CSV under ``csv``,
    and the star is loaded from those files.
    """

    def raw_path(self, name: str) -> str:
        return f"{self.source_dir.rstrip('/')}/{name}.csv"

    def raw(self, name: str) -> DataFrame:
        columns = [f for f in RAW_SCHEMAS[name].fields if f.name not in ("IngestedAt", "SourceLine")]
        extract = read_csv(self.spark, self.raw_path(name), T.StructType(columns), MISSING)
        return with_line_order(extract, "SourceLine") if name == "raw_customers" else extract

    def prepared(self, name: str, rows: DataFrame) -> DataFrame:
        if name not in CLEAN_OUTPUTS:
            return rows
        path = f"{self.root}/csv/{name.removeprefix('clean_')}"
        write_csv(rows, path)
        return read_csv(self.spark, path, rows.schema, MISSING)
