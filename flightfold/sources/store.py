"""Versioned history store: numbered, complete-marked versions in a shared folder.

Publishing never touches what readers currently see. Each publish writes every table of the
new version into its own folder ``<root>/v=<n>/<table>``, and only after all of them are
written does it create ``<root>/v=<n>/_COMPLETE``. Readers take the newest version with the
marker, so a write that fails part way leaves the previous version readable and unchanged,
and older versions stay readable. A single writer per store is assumed.

Writing to a new folder also cuts the lineage: the next run reads the stored files instead
of re-running the plan that produced them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

MARKER = "_COMPLETE"


class VersionedStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path_cls = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path_cls(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, *parts: str):
        return self._path_cls("/".join([self.root, *parts]))

    def version_dir(self, version: int) -> str:
        return f"{self.root}/v={version:08d}"

    def table_path(self, version: int, table: str) -> str:
        return f"{self.version_dir(version)}/{table}"

    def _all_versions(self) -> list[int]:
        root = self._path()
        if not self._fs.exists(root):
            return []
        out = []
        for status in self._fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("v=") and name[2:].isdigit():
                out.append(int(name[2:]))
        return sorted(out)

    def complete_versions(self) -> list[int]:
        return [v for v in self._all_versions() if self._complete(v)]

    def _complete(self, version: int) -> bool:
        return self._fs.exists(self._path_cls(f"{self.version_dir(version)}/{MARKER}"))

    def latest(self) -> int | None:
        """The newest complete version; checks folders newest first and stops at the first hit."""
        for v in reversed(self._all_versions()):
            if self._complete(v):
                return v
        return None

    def read(
        self, table: str, version: int | None = None, fmt: str = "parquet", options: dict | None = None,
        schema=None,
    ) -> DataFrame | None:
        """Rows of ``table`` as of the given (default: newest complete) version, or None.

        A version holds only the tables its run published; the others stay as the last complete
        version before it that has them.
        """
        for v in reversed(self._all_versions()):
            path = self.table_path(v, table)
            if (version is None or v <= version) and self._complete(v) and self._fs.exists(self._path_cls(path)):
                break
        else:
            return None
        reader = self.spark.read.format(fmt).options(**(options or {}))
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(path)

    def publish(
        self,
        frames: dict[str, DataFrame],
        partition_by: dict[str, list[str]] | None = None,
        fmt: str = "parquet",
        options: dict | None = None,
        tag: str | None = None,
    ) -> tuple[int, dict[str, int]]:
        """Write ``frames`` as one new version; return its number and each table's row count.

        Row counts are observed while writing, so reporting them costs no extra pass. A
        ``tag`` (for example the micro-batch that produced the version) is recorded with the
        completion marker so a retried producer can tell that its version already exists.
        """
        version = max(self._all_versions(), default=0) + 1
        counts: dict[str, int] = {}
        for table, df in frames.items():
            obs = Observation(f"rows_{table}_{uuid.uuid4().hex[:8]}")
            writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.format(fmt).options(**(options or {}))
            cols = (partition_by or {}).get(table)
            if cols:
                writer = writer.partitionBy(*cols)
            writer.save(self.table_path(version, table))
            counts[table] = int(obs.get["rows"])
        if tag:
            self._fs.create(self._path_cls(f"{self.version_dir(version)}/_TAG={tag}")).close()
        self._fs.create(self._path_cls(f"{self.version_dir(version)}/{MARKER}")).close()
        return version, counts

    def has_tag(self, tag: str) -> bool:
        """Whether the newest complete version carries ``tag``.

        A producer that publishes in sequence (such as a stream's micro-batches) and is retried
        after publishing finds its own tag on the newest version, so only that one is checked.
        """
        v = self.latest()
        return v is not None and self._fs.exists(self._path_cls(f"{self.version_dir(v)}/_TAG={tag}"))

    def tag(self) -> str | None:
        """The tag of the newest complete version."""
        v = self.latest()
        names = [] if v is None else [s.getPath().getName() for s in self._fs.listStatus(self._path_cls(self.version_dir(v)))]
        return next((name.removeprefix("_TAG=") for name in names if name.startswith("_TAG=")), None)
