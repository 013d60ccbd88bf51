"""A folder of Parquet tables written all-or-nothing, with a build manifest.

Every table is written with Spark's overwrite mode, so a rerun replaces it and
never appends. A manifest entry is written only after the table's files are
committed and records the input fingerprint, the build id and the build ids of
the tables it was made from, and the size of its files, so a table that was
damaged since counts as unfinished. A build that stops part way therefore leaves each
table either finished (and listed) or unlisted; a restart rebuilds exactly the
unlisted tables and the ones depending on anything rebuilt.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from supplyspark.operators.keys import with_dense_key
from supplyspark.sources import files


class TableStore:
    def __init__(self, spark: SparkSession, root: str, fingerprint: str,
                 on_write: Callable[[str], None] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fingerprint = fingerprint
        self.on_write = on_write
        self._entries: dict[str, dict | None] = {}
        self._staged: dict[str, str] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _manifest_path(self, name: str) -> str:
        return f"{self.root}/_manifest/{name}.json"

    def entry(self, name: str) -> dict | None:
        """The finished-table record of ``name`` for this input, or None.

        Records are cached per store; this store is the only writer of its
        folder during a build, and every write refreshes the cache.
        """
        if name not in self._entries:
            self._entries[name] = self._load_entry(name)
        return self._entries[name]

    def _load_entry(self, name: str) -> dict | None:
        text = files.read_text(self.spark, self._manifest_path(name))
        if not text:
            return None
        try:
            entry = json.loads(text)
        except ValueError:
            return None
        if entry.get("state") != "done" or entry.get("fingerprint") != self.fingerprint:
            return None
        if entry.get("bytes") != files.summary(self.spark, self.path(name))[0]:
            return None
        return entry

    def forget(self, name: str) -> None:
        """Treat ``name`` as unfinished until it is written again."""
        self._entries[name] = None

    def is_done(self, name: str, deps: list[str] = ()) -> bool:
        entry = self.entry(name)
        if entry is None:
            return False
        for dep in deps:
            dep_entry = self.entry(dep)
            if dep_entry is None or entry.get("deps", {}).get(dep) != dep_entry.get("build_id"):
                return False
        return True

    def rows(self, name: str) -> int:
        entry = self.entry(name)
        return -1 if entry is None else int(entry["rows"])

    def read(self, name: str) -> DataFrame:
        entry = self.entry(name)
        fmt = entry.get("format", "parquet") if entry else "parquet"
        return self.spark.read.format(fmt).load(self.path(name))

    def stage(self, name: str, df: DataFrame, partition_by: list[str] = ()) -> DataFrame:
        """``df`` written once for several tables to be cut from; :meth:`drop_stage` removes it again."""
        path = f"{self.root}/_scratch/{name}-{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(path, compression=files.COMPRESSION)
        self._staged[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop_stage(self, name: str) -> None:
        if name in self._staged:
            files.delete_own(self.spark, self._staged.pop(name))

    def write(self, name: str, df: DataFrame, *, key: str | None = None, deps: list[str] = (),
              partition_by: list[str] | None = None, sort_by: list[str] | None = None) -> DataFrame:
        """Writes ``df`` as table ``name`` (adding a dense ``key`` if given) and lists it."""
        build_id = uuid.uuid4().hex
        dep_ids = {}
        for dep in deps:
            dep_entry = self.entry(dep)
            dep_ids[dep] = dep_entry.get("build_id") if dep_entry else None
        self._entries[name] = None
        files.write_text(self.spark, self._manifest_path(name),
                         json.dumps({"state": "writing", "build_id": build_id}))
        if key is not None:
            df = with_dense_key(self.stage(name, df), key)
        writer_df = df.sortWithinPartitions(*sort_by) if sort_by else df
        counted = Observation(f"rows_{name}_{build_id[:8]}")
        writer = writer_df.observe(counted, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name), compression=files.COMPRESSION)
        if key is not None:
            self.drop_stage(name)
        rows = int(counted.get["rows"])
        entry = {"state": "done", "build_id": build_id, "fingerprint": self.fingerprint,
                 "deps": dep_ids, "rows": rows, "format": "parquet",
                 "bytes": files.summary(self.spark, self.path(name))[0]}
        files.write_text(self.spark, self._manifest_path(name), json.dumps(entry))
        self._entries[name] = entry
        written = self.spark.read.parquet(self.path(name))
        if self.on_write is not None:
            self.on_write(name)
        return written
