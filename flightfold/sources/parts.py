"""Histories stored in parts (scheduled dates, or home airports) behind a manifest.

Each run writes the parts it changes into folders of its own, ``data/<table>/run=<id>/<column>=<part>``,
and then publishes a manifest: for every part of the history, the run whose folder holds it. Parts
that a run leaves alone keep their folders, so versions share files. The manifest is a table of a
:class:`VersionedStore`, which switches readers to it in one step once it is complete; a run that
fails before that changes nothing for them, and its folders belong to no version.

A manifest has one row per part. That is a few thousand dates or airports at most, whatever the
number of flights, so it may pass through the driver.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from flightfold.sources.store import VersionedStore

SCHED_DATE = "sched_date"
_NO_PART = "__HIVE_DEFAULT_PARTITION__"
Part = dt.date | str | None


class PartStore:
    """Tables in parts by ``column``: dates (``kind`` date), or text that is safe as a folder name."""

    def __init__(self, spark: SparkSession, root: str, column: str = SCHED_DATE, kind: T.DataType = T.DateType()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.column, self.kind = column, kind
        self.versions = VersionedStore(spark, f"{self.root}/versions")
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._published: list[int] = []
        self._runs: set[tuple[str, str]] = set()

    def _run_dir(self, table: str, run: str) -> str:
        return f"{self.root}/data/{table}/run={run}"

    def manifest(self, table: str, version: int | None = None) -> dict[Part, str]:
        """The run that holds each part of ``table``; empty while nothing is published."""
        rows = self.versions.read(table, version)
        return {} if rows is None else {r.part: r.run for r in rows.collect()}

    def read(
        self, table: str, schema: T.StructType, parts: Collection[Part] | None = None, version: int | None = None
    ) -> DataFrame:
        """Rows of ``table``, with the part column; only the given parts' folders are listed and read."""
        manifest = self.manifest(table, version)
        kept = [p for p in manifest if parts is None or p in parts]
        typed = T.StructType([*schema.fields, T.StructField("run", T.StringType()), T.StructField(self.column, self.kind)])
        if not kept:
            return self.spark.createDataFrame([], typed).drop("run")
        paths = [f"{self._run_dir(table, manifest[p])}/{self.column}={_NO_PART if p is None else p}" for p in kept]
        rows = self.spark.read.schema(typed).option("basePath", f"{self.root}/data/{table}").parquet(*paths)
        if parts is not None:
            known = F.col(self.column).isin([p for p in kept if p is not None])
            rows = rows.where(known | F.col(self.column).isNull() if None in kept else known)
        return rows.drop("run")

    def _part(self, folder: str) -> Part:
        value = folder.partition("=")[2]
        return None if value == _NO_PART else dt.date.fromisoformat(value) if isinstance(self.kind, T.DateType) else value

    def publish(self, tables: dict[str, DataFrame], tag: str | None = None) -> int:
        """Replace, in each table, the parts that its frame has rows of; return the new version.

        Frames carry the part column. Other tables stay as they are. Rows are grouped by part before
        the write with a rebalance, so each part gets few files and one with a large share of the
        rows is still split.
        """
        data = self._path(f"{self.root}/data")
        known = [s.getPath().getName() for s in self._files.listStatus(data)] if self._files.exists(data) else []
        manifests = {table: self.manifest(table) for table in known if table not in tables}
        for table, rows in tables.items():
            run = uuid.uuid4().hex[:16]
            folder = self._run_dir(table, run)
            self._runs.add((table, run))
            rows.hint("rebalance", self.column).write.partitionBy(self.column).parquet(folder)
            written = [s.getPath().getName() for s in self._files.listStatus(self._path(folder))]
            changed = {self._part(name): run for name in written if name.startswith(f"{self.column}=")}
            manifests[table] = self.manifest(table) | changed
        schema = T.StructType([T.StructField("part", self.kind), T.StructField("run", T.StringType())])
        version, _ = self.versions.publish(
            {table: self.spark.createDataFrame(list(m.items()), schema).coalesce(1) for table, m in manifests.items() if m}, tag=tag
        )
        self._published.append(version)
        return version

    def expire(self, keep: int) -> list[int]:
        """Remove versions that this object published, but for the ``keep`` newest complete ones.

        A folder goes when no version that stays names it; that includes folders of this object's
        failed runs. Versions and folders that others made are never touched. Returns the versions
        removed. Readers still on a removed version fail, so keep as many as the longest read needs.
        """
        complete = self.versions.complete_versions()
        old = [v for v in complete[: max(len(complete) - keep, 0)] if v in self._published]
        stay = [v for v in complete if v not in old]
        tables = {table for table, _ in self._runs}
        needed = {(table, run) for table in tables for v in stay for run in self.manifest(table, v).values()}
        for version in old:
            self._files.delete(self._path(self.versions.version_dir(version)), True)
            self._published.remove(version)
        for table, run in self._runs - needed:
            self._files.delete(self._path(self._run_dir(table, run)), True)
        self._runs &= needed
        return old
