"""Stored tables of the registry: versioned Parquet folders on the cluster's file system.

Each table is a folder of numbered versions (``v000001-<suffix>``, ...).  A write
always makes a new version, so a job may read a table and write its replacement in one
plan; a reader takes the newest version whose write committed (Spark leaves
``_SUCCESS`` on commit), so a job that dies half way leaves the previous version in
force, and two writers racing for a number write separate folders.  Stream batches
write plain ``vNNNNNN`` folders keyed by their batch id, replaced on replay.  Append-only
tables (the logs) keep one folder per load instead, which is never written again.
"""

from __future__ import annotations

import hashlib
import re
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseledger.session import enough_tasks

# A version folder: v + at least six digits, with a suffix that grows with time when written by ``write``.
_VERSION = re.compile(r"^v(\d{6,})(?:-[0-9a-f]+)?$")


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    # -- file system
    def _fs(self, path: str):
        p = self._Path(path)
        return p.getFileSystem(self._conf), p

    def _children(self, path: str) -> list[str]:
        fs, p = self._fs(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]

    def _committed(self, path: str) -> bool:
        fs, p = self._fs(path + "/_SUCCESS")
        return bool(fs.exists(p))

    def stamp(self, path: str) -> str:
        """A digest of the names, sizes and times of all files under ``path``."""
        fs, p = self._fs(path)
        files, found = fs.listFiles(p, True), []
        while files.hasNext():
            f = files.next()
            found.append(f"{f.getPath().toUri().getPath()} {f.getLen()} {f.getModificationTime()}")
        return hashlib.sha1("\n".join(sorted(found)).encode("utf-8")).hexdigest()

    # -- versioned tables
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _version_dirs(self, name: str) -> list[tuple[int, str]]:
        found = []
        for child in self._children(self.path(name)):
            m = _VERSION.match(child)
            if m:
                found.append((int(m.group(1)), child))
        return sorted(found, key=lambda v: (v[0], len(v[1]), v[1]))

    def versions(self, name: str) -> list[int]:
        return sorted({v for v, _ in self._version_dirs(name)})

    def _new_version_path(self, name: str, number: int | None = None) -> str:
        """A fresh version folder: the given or next number, and a suffix no other writer uses.

        The suffix starts with the time, so that of several attempts at a number the last counts.
        """
        existing = self._version_dirs(name)
        nxt = number or (existing[-1][0] + 1 if existing else 1)
        return f"{self.path(name)}/v{nxt:06d}-{time.time_ns():016x}{uuid.uuid4().hex[:8]}"

    def current_path(self, name: str, before: int | None = None) -> str | None:
        """The newest committed version, optionally of those numbered below ``before``."""
        for number, child in reversed(self._version_dirs(name)):
            candidate = f"{self.path(name)}/{child}"
            if (before is None or number < before) and self._committed(candidate):
                return candidate
        return None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def write(self, df: DataFrame, name: str, number: int | None = None) -> str:
        """Write ``df`` as the next version of ``name``, or as version ``number``; return its folder.

        Two writers racing for the same number write different folders, and readers
        take the last committed one in (number, folder name) order.
        """
        target = self._new_version_path(name, number)
        df.write.mode("errorifexists").parquet(target)
        return target

    def new_version_path(self, name: str) -> str:
        """A folder for a writer that lays out the next version itself."""
        return self._new_version_path(name)

    def read(self, name: str) -> DataFrame:
        current = self.current_path(name)
        if current is None:
            raise FileNotFoundError(f"no committed version of table {name} under {self.root}")
        return self.spark.read.parquet(current)

    # -- versions keyed by the caller (stream batches)
    def write_version(self, df: DataFrame, name: str, version: int) -> str:
        """Write ``df`` as version ``version`` of ``name``, replacing an earlier attempt."""
        target = f"{self.path(name)}/v{version:06d}"
        df.write.mode("overwrite").parquet(target)
        return target

    def committed_versions(self, name: str) -> list[int]:
        """Committed versions written by ``write_version`` (plain ``vNNNNNN`` folders)."""
        return [v for v in self.versions(name) if self._committed(f"{self.path(name)}/v{v:06d}")]

    def read_version(self, name: str, version: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.path(name)}/v{version:06d}")

    def latest_before(self, name: str, version: int) -> int | None:
        earlier = [v for v in self.committed_versions(name) if v < version]
        return earlier[-1] if earlier else None

    def read_all_versions(self, name: str, schema=None) -> DataFrame:
        paths = [f"{self.path(name)}/v{v:06d}" for v in self.committed_versions(name)]
        if not paths:
            if schema is None:
                raise FileNotFoundError(f"no versions of table {name} under {self.root}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*paths)

    # -- partition-versioned tables (merges that touch some partitions)
    PART, SPREAD, ASIDE = "_part", "_spread", "aside"

    def by_part(self, df: DataFrame, part_col: str, key: Sequence[str] | None = None, n_rows: int = 0) -> DataFrame:
        """Lay rows out as ``write_parts`` does, rows that agree in ``key`` (all columns by default) together.

        Groupings by ``part_col``, ``SPREAD`` and the key then move no row again.  ``n_rows``
        makes tasks small enough to sort their rows in memory.
        """
        # Range-partitioning on (partition value, row hash) gives each task a contiguous
        # run of partitions, so files stay few, while a partition holding a large share of
        # the rows is still split over several tasks by the hash.
        spread = F.xxhash64(*[F.col(c) for c in key or df.columns])
        return df.withColumn(self.SPREAD, spread).repartitionByRange(
            *enough_tasks(self.spark, n_rows), F.col(part_col), F.col(self.SPREAD)
        )

    def write_parts(self, df: DataFrame, name: str, part_col: str, number: int | None = None, aside: str | None = None) -> str:
        """Write the partitions present in ``df`` (by ``part_col``) as the next version, or as ``number``.

        Partitions absent from ``df`` keep the version they had, so a merge rewrites only
        what it touches.  ``part_col`` stays in the files; the folder name repeats it.
        Rows that ``by_part`` has laid out are written as they lie.  Rows in which the flag
        ``aside`` is true are no part of the table; ``read_aside`` finds them in the returned folder.
        """
        target = self._new_version_path(name, number)
        laid_out = (df if self.SPREAD in df.columns else self.by_part(df, part_col)).drop(self.SPREAD)
        folder = F.col(part_col).cast("string")
        if aside:
            folder = F.when(F.col(aside), F.lit(self.ASIDE)).otherwise(folder)
        laid_out.withColumn(self.PART, folder).drop(*filter(None, [aside])).write.mode("errorifexists").partitionBy(
            self.PART
        ).parquet(target)
        return target

    def read_aside(self, version_path: str, schema) -> DataFrame:
        """The rows that ``write_parts`` put aside in this version."""
        folder = f"{self.PART}={self.ASIDE}"
        if folder not in self._children(version_path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{version_path}/{folder}")

    def part_paths(self, name: str, values: list[str] | None = None, before: int | None = None) -> list[str]:
        """Folders of the newest committed version of each partition (optionally only
        of the partitions named by ``values``, as written in the folder names, and of
        versions numbered below ``before``)."""
        latest: dict[str, str] = {}
        for number, version_dir in self._version_dirs(name):
            folder = f"{self.path(name)}/{version_dir}"
            if (before is not None and number >= before) or not self._committed(folder):
                continue
            for child in self._children(folder):
                if child.startswith(f"{self.PART}=") and child != f"{self.PART}={self.ASIDE}":
                    latest[child] = f"{folder}/{child}"
        if values is not None:
            wanted = {f"{self.PART}={x}" for x in values}
            latest = {k: p for k, p in latest.items() if k in wanted}
        return [latest[k] for k in sorted(latest)]

    def read_parts(self, name: str, schema, values: list[str] | None = None, before: int | None = None) -> DataFrame:
        paths = self.part_paths(name, values, before)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def holds_model(self, name: str) -> bool:
        """Whether a fitted pipeline was saved whole: its stages are written last."""
        stages = f"{self.path(name)}/stages"
        children = self._children(stages)
        return bool(children) and all(self._committed(f"{stages}/{c}/metadata") for c in children)

    # -- append-only tables
    def append(self, df: DataFrame, name: str) -> str:
        """Add the rows of ``df`` to an append-only table; earlier rows are never touched."""
        target = f"{self.path(name)}/load={uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(target)
        return target

    def append_missing(self, df: DataFrame, name: str, key: str) -> None:
        """Append the rows that the table does not hold yet; ``key`` is never null."""
        held = self.read_loads(name, df.schema).alias("held")
        rows = df.alias("new")
        same = F.col(f"new.{key}") == F.col(f"held.{key}")
        for c in df.columns:
            same = same & F.col(f"new.{c}").eqNullSafe(F.col(f"held.{c}"))
        fresh = rows.join(held, same, "left_anti").select(*df.columns)
        if not fresh.isEmpty():
            self.append(fresh, name)

    def read_loads(self, name: str, schema=None) -> DataFrame:
        loads = [c for c in self._children(self.path(name)) if c.startswith("load=")]
        committed = [f"{self.path(name)}/{c}" for c in sorted(loads) if self._committed(f"{self.path(name)}/{c}")]
        if not committed:
            if schema is None:
                raise FileNotFoundError(f"no loads of table {name} under {self.root}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*committed)
