"""Warehouse tables as Parquet folders that outlive a run.

A keyed table is split into parts by the hash of its key. A write adds a folder
with the parts that it replaces and is committed by one row in a small manifest;
a table's rows are the newest folder of each part. A write that fails leaves a
folder that nobody reads. Nothing is deleted unless ``drop_replaced`` is called.

The manifest also says which keys a write changed and how far it has read its
source, so that a table can catch up with another one whenever, and however
often, a run died in between.
"""

from __future__ import annotations

import datetime as dt
import json
import threading
import uuid
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Parts of a keyed table. A merge reads and writes only parts that hold a changed key, so large tables want more.
PARTS = 16

_MANIFEST_SCHEMA = ("table_name string, version long, folder string, parts array<int>, schema string, "
                    "logged boolean, positions map<string,long>, loaded_until timestamp_ntz, committed_at timestamp_ntz")
_Commit = T.Row(*(field.split()[0] for field in _MANIFEST_SCHEMA.split(", ")))


class TableStore:
    """Parquet tables under one root folder; always open it with the same number of parts."""

    def __init__(self, spark: SparkSession, root: str, parts: int = PARTS):
        self.spark, self.root, self.parts = spark, root.rstrip("/"), parts
        #: Conditions of bad rows per table and rule. They are counted while a whole table is written, without a scan
        #: of their own; the counts are then in ``failing_rows``.
        self.row_checks: dict[str, dict[str, Column]] = {}
        self.failing_rows: dict[str, dict[str, int]] = {}
        self._committing = threading.Lock()
        self._written: set[str] = set()  # folders that this run made
        try:
            commits = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{self.root}/_manifest").orderBy("version").collect()
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            commits = []
        self._commits: dict[str, list[T.Row]] = {}
        for commit in commits:
            self._commits.setdefault(commit.table_name, []).append(commit)

    def reopened(self) -> TableStore:
        """The store read anew from its folder, as the next run finds it."""
        again = TableStore(self.spark, self.root, self.parts)
        again._written = self._written
        return again

    def drop_replaced(self) -> None:
        """Delete the folders made through this store, or the one it was reopened from, whose rows later writes replaced.

        Earlier versions, and DataFrames read from them, can then no longer be read.
        """
        for name, commits in self._commits.items():
            taken: set[int] = set()
            for commit in reversed(commits):
                parts = set(range(self.parts)) if commit.parts is None else set(commit.parts)
                path = f"{self.root}/{name}/_version={commit.folder}"
                if parts <= taken and path in self._written:
                    folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
                    folder.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)
                    self._written.remove(path)
                taken |= parts

    def names(self) -> list[str]:
        """Names of the committed tables."""
        return sorted(self._commits)

    def exists(self, name: str) -> bool:
        return name in self._commits

    def version(self, name: str) -> int:
        """Number of the newest write, 0 before the first."""
        return self._commits[name][-1].version if name in self._commits else 0

    def position(self, name: str, source: str) -> int:
        """How far ``name`` has read ``source`` (a table's version or a stream's epoch); -1 if it never has."""
        return self._commits[name][-1].positions.get(source, -1) if name in self._commits else -1

    def loaded_until(self, name: str) -> dt.datetime | None:
        """The newest load time among all rows that ``name`` has ever taken in."""
        return self._commits[name][-1].loaded_until if name in self._commits else None

    def part_of(self, key: str) -> Column:
        """The part of a key: Spark's own partitioning hash, so a shuffle by the key already sorts rows into parts."""
        return F.pmod(F.hash(key), F.lit(self.parts))

    def touched_parts(self, keys: DataFrame, key: str) -> list[int]:
        """Parts that hold any of the keys."""
        return sorted(r[0] for r in keys.select(self.part_of(key)).distinct().collect())

    def read(self, name: str, parts: list[int] | None = None, version: int | None = None) -> DataFrame | None:
        """The rows of a table, or of some of its parts, now or as of an earlier version; None if never written."""
        commits = [c for c in self._commits.get(name, []) if version is None or c.version <= version]
        if not commits:
            return None
        newest, taken = {}, set()  # per folder, the parts that no later write replaced
        for commit in reversed(commits):
            if commit.parts is None:
                if not taken.issuperset(range(self.parts)):
                    newest[commit.folder] = ~F.col("_part").isin(sorted(taken))
                break
            own = set(commit.parts) - taken
            if own:
                newest[commit.folder] = F.col("_part").isin(sorted(own))
            taken |= own
        schema = T.StructType.fromJson(json.loads(commits[-1].schema)).add("_version", T.StringType()).add("_part", T.IntegerType())
        rows = self.spark.read.schema(schema).option("basePath", f"{self.root}/{name}").parquet(
            *[f"{self.root}/{name}/_version={folder}" for folder in newest])
        rows = rows.where(reduce(or_, [(F.col("_version") == folder) & own for folder, own in newest.items()]))
        return (rows if parts is None else rows.where(F.col("_part").isin(parts))).drop("_version", "_part")

    def write(self, name: str, rows: DataFrame, key: str | None = None, parts: list[int] | None = None,
              changed: DataFrame | None = None, positions: dict[str, int] | None = None,
              loaded_until: dt.datetime | None = None) -> DataFrame:
        """Replace a table, or only ``parts`` of it, and return the stored table.

        ``changed`` lists the keys that differ from before; without it, readers of
        the log take the whole table again. Tables can be written from several
        threads at once, each table from one.
        """
        folder = f"{self.version(name) + 1:06d}-{uuid.uuid4().hex[:8]}"
        schema = rows.drop("_part").schema.json()
        conditions = self.row_checks.get(name, {}) if parts is None else {}
        if conditions:
            seen = Observation()
            rows = rows.observe(seen, *[F.count_if(bad).alias(rule) for rule, bad in conditions.items()])
        if "_part" not in rows.columns:
            rows = rows.withColumn("_part", self.part_of(key) if key else F.lit(0))
        if changed is not None:
            changed.write.parquet(f"{self.root}/_changes/{name}/{folder}")
        path = f"{self.root}/{name}/_version={folder}"
        rows.write.partitionBy("_part").option("compression", "zstd").parquet(path)
        self._written.add(path)
        self.failing_rows.pop(name, None)
        if conditions:
            self.failing_rows[name] = seen.get
        before = self._commits.get(name, [])
        commit = (name, self.version(name) + 1, folder, parts, schema, changed is not None,
                  {**(before[-1].positions if before else {}), **(positions or {})},
                  loaded_until or (before[-1].loaded_until if before else None), dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
        with self._committing:
            self.spark.createDataFrame([commit], _MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/_manifest")
        self._commits.setdefault(name, []).append(_Commit(*commit))
        return self.read(name)

    def changed_since(self, name: str, version: int) -> DataFrame | None:
        """What the log says about writes after ``version``; None if one of them replaced the whole table."""
        later = [commit for commit in self._commits.get(name, []) if commit.version > version]
        if version < 0 or not all(commit.logged for commit in later):
            return None
        if not later:
            return self.spark.createDataFrame([], "id string")
        return self.spark.read.parquet(*[f"{self.root}/_changes/{name}/{commit.folder}" for commit in later])
