"""Parquet tables that change together, by rewriting only the files with changed rows.

A set of tables has numbered versions. A version lists the files of every table;
files are written once and never changed. Adding rows writes new files. Replacing
rows finds the files that hold them, writes what stays of those next to the new
rows, and leaves all other files alone. Nothing of that is visible until
:meth:`TableSet.commit` gives the next version its name, in one rename. So readers
see all changes or none, and a job that stops before has changed nothing. One
writer at a time may commit. Files of earlier versions stay for readers that still
use them, until an operator removes them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from supplyspark.operators.keys import with_dense_key
from supplyspark.sources import files


class TableSet:
    """The newest version of the tables under ``root``, and changes on top of it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.version = max((int(n) for name in files.names(spark, f"{self.root}/_versions")
                            if (n := name.removesuffix(".json")).isdigit()), default=0)
        text = files.read_text(spark, self._version_path(self.version)) if self.version else None
        state = json.loads(text) if text else {"loads": [], "tables": {}}
        self.loads: list[str] = state["loads"]
        self._tables: dict[str, dict] = state["tables"]
        self._staged: list[str] = []

    def _version_path(self, version: int) -> str:
        return f"{self.root}/_versions/{version:08d}.json"

    def cleared(self) -> "TableSet":
        """An empty set on top of the same version, to build all tables anew beside those that readers see."""
        fresh = TableSet(self.spark, self.root)
        fresh.loads, fresh._tables = [], {}
        return fresh

    def names(self) -> list[str]:
        return list(self._tables)

    def rows(self, name: str) -> int:
        return sum(rows for _, rows in self._tables[name]["files"].values())

    def files(self, name: str) -> set[str]:
        """Names of the files that hold the table now."""
        return set(self._tables[name]["files"])

    def read(self, name: str) -> DataFrame:
        """The table with all changes so far; later changes don't affect what is returned."""
        return self._scan(name, self._tables[name]["files"])

    def _scan(self, name: str, listed: dict[str, list]) -> DataFrame:
        schema = T.StructType.fromJson(self._tables[name]["schema"])
        if not listed:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{self.root}/{folder}/{file}" for file, (folder, _) in listed.items()))

    def _write(self, name: str, rows: DataFrame) -> dict[str, list]:
        folder = f"{name}/{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.root}/{folder}", compression=files.COMPRESSION)
        counts = self.spark.read.schema(rows.schema).parquet(f"{self.root}/{folder}").groupBy(
            F.col("_metadata.file_name").alias("file")).count()
        return {r["file"]: [folder, r["count"]] for r in counts.collect()}

    def replace(self, name: str, rows: DataFrame, key: str | None = None) -> None:
        """Makes ``rows`` the whole table; ``key`` is numbered from 1 if given."""
        self._tables[name] = {"schema": None, "next_key": 1, "files": {}}
        self.add(name, rows, key)

    def add(self, name: str, rows: DataFrame, key: str | None = None) -> None:
        """Adds ``rows``; ``key`` continues after the largest number ever given."""
        self.swap(name, rows, key=key)

    def swap(self, name: str, rows: DataFrame, gone: DataFrame | None = None, key: str | None = None,
             staged: bool = False) -> None:
        """Takes out the rows that match one of ``gone`` on all its columns, and adds ``rows``.

        Only files that hold such a row are rewritten; their other rows keep their keys.
        Rows that get a ``key`` are written once more to number them, unless they are
        ``staged``: read from :meth:`stage`, with whole files or none left out.
        """
        if name not in self._tables:
            self._tables[name] = {"schema": None, "next_key": 1, "files": {}}
        table = self._tables[name]
        listed = dict(table["files"])
        if gone is not None and listed:
            on = gone.columns
            places = self._scan(name, listed).select(*on, F.col("_metadata.file_name").alias("_file"))
            touched = {r["_file"]: listed.pop(r["_file"]) for r in places.join(gone, on, "left_semi").select("_file").distinct().collect()}
            if touched:
                listed |= self._write(name, self._scan(name, touched).join(gone, on, "left_anti").select(*self._columns(name)))
        if key is not None:
            rows = with_dense_key(rows if staged else self.stage(rows), key, table["next_key"])
        added = self._write(name, rows)
        if key is not None:
            table["next_key"] += sum(n for _, n in added.values())
        table["schema"] = table["schema"] or json.loads(rows.schema.json())
        table["files"] = listed | added

    def _columns(self, name: str) -> list[str]:
        return [field["name"] for field in self._tables[name]["schema"]["fields"]]

    def stage(self, rows: DataFrame, partition_by: list[str] = ()) -> DataFrame:
        """``rows`` written once, outside all tables, and read back; the next commit removes them."""
        path = f"{self.root}/_staged/{uuid.uuid4().hex}"
        rows.write.partitionBy(*partition_by).parquet(path, compression=files.COMPRESSION)
        self._staged.append(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def commit(self, load: str | None = None) -> None:
        """Makes all changes visible at once, and remembers the name of the ``load`` they came from."""
        if load is not None:
            self.loads.append(load)
        draft = f"{self.root}/_versions/draft-{uuid.uuid4().hex}"
        files.write_text(self.spark, draft, json.dumps({"loads": self.loads, "tables": self._tables}))
        files.rename_new(self.spark, draft, self._version_path(self.version + 1))
        self.version += 1
        self.drop_staged()

    def drop_staged(self) -> None:
        while self._staged:
            files.delete_own(self.spark, self._staged.pop())
