"""Writing result tables without ever replacing a folder that is already there.

Tables are Parquet folders; writing to an existing one is an error.  A keyed
table that is merged into repeatedly is kept as numbered versions: each merge
writes a new folder completely and then a small commit file that names it, so
a reader never sees a half-written version and a merge interrupted before its
commit is simply redone beside what the first attempt left.
"""

from __future__ import annotations

import os
import re
import uuid

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pulsekit.session import scratch_folder

_VERSION = re.compile(r"^v(\d{9})$")
_RUN = re.compile(r"^run-\d{6,}$")
#: Whether both sides of a join have to be dealt out by all of its keys, and not just by some.
_ALL_KEYS = "spark.sql.requireAllClusterKeysForCoPartition"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small text file."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new small text file so that readers see all of it or nothing."""
    fs, target = _fs(spark, path)
    _, part = _fs(spark, f"{path}.{uuid.uuid4().hex[:12]}.part")
    stream = fs.create(part, True)
    stream.write(bytearray(text.encode()))
    stream.close()
    if fs.exists(target) or not fs.rename(part, target):
        raise OSError(f"could not publish {path}")


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder; callers pass only folders that they wrote themselves."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def write_table(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write a result table to a new folder; an existing one is an error."""
    df.write.parquet(path, compression=compression)


@contextmanager
def bucketed(df: DataFrame, buckets: int, key: str) -> Iterator[DataFrame]:
    """``df`` stored in ``buckets`` by ``key`` for as long as the block runs.

    Joins on ``key`` and more columns read the stored rows where they are, if
    the other side comes from ``repartition(buckets, key)``; a checkpoint would
    be shuffled each time.
    """
    spark, name = df.sparkSession, f"pulsekit_{uuid.uuid4().hex}"
    path = scratch_folder(spark, "bucketed")
    df.write.bucketBy(buckets, key).option("path", path).saveAsTable(name)
    before = spark.conf.get(_ALL_KEYS)
    spark.conf.set(_ALL_KEYS, "false")
    try:
        yield spark.table(name)
    finally:
        spark.conf.set(_ALL_KEYS, before)
        spark.sql(f"DROP TABLE {name}")
        delete_folder(spark, path)


def new_run(spark: SparkSession, path: str) -> str:
    """A new numbered folder below ``path`` for all results of one run of a job."""
    numbers = [int(n[4:]) for n in child_names(spark, path) if _RUN.match(n)]
    return os.path.join(path, f"run-{max(numbers, default=0) + 1:06d}")


def latest_run(spark: SparkSession, path: str, last_table: str) -> str | None:
    """The newest run below ``path`` that got as far as writing ``last_table``, or None."""
    runs = sorted((n for n in child_names(spark, path) if _RUN.match(n)), reverse=True)
    done = (os.path.join(path, n) for n in runs if path_exists(spark, os.path.join(path, n, last_table, "_SUCCESS")))
    return next(done, None)


class VersionedTable:
    """A keyed table stored as committed, numbered Parquet versions under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _committed(self) -> list[int]:
        fs, root = _fs(self.spark, self.path)
        if not fs.exists(root):
            return []
        out = []
        for st in fs.listStatus(root):
            m = _VERSION.match(st.getPath().getName())
            if m and fs.exists(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_COMMITTED")):
                out.append(int(m.group(1)))
        return sorted(out)

    def latest_version(self) -> int | None:
        versions = self._committed()
        return versions[-1] if versions else None

    def read(self, schema=None, before: int | None = None) -> DataFrame | None:
        """The latest committed version (below ``before`` if given), or None when there is none."""
        versions = [v for v in self._committed() if before is None or v < before]
        v = versions[-1] if versions else None
        if v is None:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        folder = os.path.join(self.path, f"v{v:09d}")
        return reader.parquet(os.path.join(folder, read_text(self.spark, os.path.join(folder, "_COMMITTED"))))

    def commit(self, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as the given (or next) version and mark it committed; a committed version stays as it is."""
        if version is None:
            latest = self.latest_version()
            version = 0 if latest is None else latest + 1
        elif version in self._committed():
            return version
        folder, attempt = os.path.join(self.path, f"v{version:09d}"), f"data-{uuid.uuid4().hex[:12]}"
        df.write.parquet(os.path.join(folder, attempt))
        write_text(self.spark, os.path.join(folder, "_COMMITTED"), attempt)
        return version
