"""Exactly-once updates of stored keyed tables from micro-batches.

The aggregates of a stream are kept in stored tables rather than in Spark's
streaming state, which holds every key in memory.  ``foreachBatch`` combines
each micro-batch with the stored rows, and the commit names the micro-batch:
when Spark re-runs it after a failure, it isn't added a second time.  Tables
derived from those are replaced by key or by partition, with full values.
Restarting from the checkpoint therefore neither loses nor double counts rows.

Stored tables are partitioned (by month, or by a hash bucket of the key), and a
micro-batch rewrites only the partitions it touches.  Their new content is
written beside the old one and becomes visible with one small commit file that
lists which folder holds each partition.  A job that stops at any moment
leaves the table as the last commit describes it.
"""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.operators.storage import child_names, delete_folder, read_text, write_text

N_BUCKETS = 64


def key_bucket(*cols: str, n: int = N_BUCKETS) -> Column:
    """A stable hash bucket of key columns, used as the partition of keyed tables."""
    return F.pmod(F.xxhash64(*cols), F.lit(n)).cast("int")


def month_of(day: str) -> Column:
    """The month of a date column as yyyymm, used as the partition of day-keyed tables.

    New data mostly lands in recent months, so a micro-batch rewrites few
    partitions, while the table keeps a few dozen partitions rather than one
    per day.
    """
    return (F.year(day) * 100 + F.month(day)).cast("int")


def _null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


class KeyedTable:
    """A stored table with a key, partitioned by one column, updated by replacing rows by key."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], partition_by: str,
                 partition_value: Column | None = None):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.partition_by = partition_by
        self.partition_value = partition_value
        self._made: set[str] = set()

    def _with_partition(self, df: DataFrame) -> DataFrame:
        if self.partition_value is None or self.partition_by in df.columns:
            return df
        return df.withColumn(self.partition_by, self.partition_value)

    def _latest(self) -> tuple[int, dict[str, int], int | None]:
        """The last commit: its number, the version that holds each partition folder, and the micro-batch added last."""
        done = [int(n[:-5]) for n in child_names(self.spark, f"{self.path}/commits") if n.endswith(".json")]
        if not done:
            return 0, {}, None
        versions = json.loads(read_text(self.spark, f"{self.path}/commits/{max(done):09d}.json"))
        batch = versions.pop("batch", None)
        return max(done), versions, batch

    def _folder(self, value) -> str:
        return f"{self.partition_by}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"

    def read(self, partitions: list | None = None) -> DataFrame | None:
        """The stored rows, optionally only those of the given partition values; None if there are none."""
        _, versions, _ = self._latest()
        wanted = versions if partitions is None else [f for f in map(self._folder, partitions) if f in versions]
        paths = [f"{self.path}/data/version={versions[f]}/{f}" for f in wanted]
        if not paths:
            return None
        return self.spark.read.option("basePath", f"{self.path}/data").parquet(*paths).drop("version")

    def upsert(self, updates: DataFrame) -> list:
        """Replace (or insert) the rows of ``updates`` by key; return the touched partition values.

        The touched values are a short list (months of the history, or hash
        buckets) read to the driver to choose the partitions read and written.
        Folders that this object wrote are deleted once they are replaced;
        those of earlier runs stay on disk, unread.
        """
        updates = self._with_partition(updates)
        touched = [r[0] for r in updates.select(self.partition_by).distinct().collect()]
        if not touched:
            return touched
        prev, merged = self.read(touched), updates
        if prev is not None:
            prev = prev.select(*[F.col(f.name).cast(f.dataType) for f in updates.schema.fields])
            kept = prev.join(updates.select(*self.keys), _null_safe(prev, updates, self.keys), "left_anti")
            merged = kept.unionByName(updates)
        self._store(merged, touched)
        return touched

    def add(self, rows: DataFrame, combined: Sequence[Column], batch_id: int) -> list:
        """Combine the rows of a micro-batch with the stored rows of their keys; return the touched partition values.

        ``combined`` has one aggregate per value column, under that column's
        name, that may be applied to its own results, such as a sum.  A
        micro-batch that was already added stays as it is.  Micro-batch 0
        starts a stream and so the table.
        """
        touched = [r[0] for r in self._with_partition(rows).select(self.partition_by).distinct().collect()]
        if not touched or (batch_id and self._latest()[2] == batch_id):
            return touched
        prev = self.read(touched) if batch_id else None
        if prev is not None:
            rows = prev.select(*rows.columns).unionByName(rows)
        self._store(self._with_partition(rows.groupBy(*self.keys).agg(*combined)), touched, batch_id)
        return touched

    def replace(self, rows: DataFrame, partitions: list) -> None:
        """Put ``rows`` in place of everything stored in the given partitions, which may end up empty."""
        self._store(self._with_partition(rows), partitions)

    def last_partition(self) -> str | None:
        """The largest stored partition value, for partitions named by month; None if nothing is stored."""
        return max((f.split("=")[1] for f in self._latest()[1]), default=None)

    def _store(self, rows: DataFrame, partitions: list, batch_id: int | None = None) -> None:
        number, versions, _ = self._latest()
        if batch_id == 0:
            versions = {}
        # a run that stopped before its commit may have left a folder with the next number
        written = [int(n[8:]) for n in child_names(self.spark, f"{self.path}/data") if n.startswith("version=")]
        number = max([number, *written]) + 1
        # rebalance: few files per partition, and AQE splits a partition that is much larger than the rest
        (rows.hint("rebalance", self.partition_by).write.partitionBy(self.partition_by)
         .parquet(f"{self.path}/data/version={number}"))
        folders = {self._folder(v) for v in partitions}
        filled = folders.intersection(child_names(self.spark, f"{self.path}/data/version={number}"))
        self._publish(number, {f: v for f, v in versions.items() if f not in folders} | dict.fromkeys(filled, number)
                      | ({} if batch_id is None else {"batch": batch_id}))
        for f in folders:
            old = f"{self.path}/data/version={versions.get(f)}/{f}"
            if old in self._made:
                delete_folder(self.spark, old)
                self._made.remove(old)
        self._made.update(f"{self.path}/data/version={number}/{f}" for f in filled)

    def _publish(self, number: int, versions: dict[str, int]) -> None:
        write_text(self.spark, f"{self.path}/commits/{number:09d}.json", json.dumps(versions))


def run_until_caught_up(stream_writer, timeout_s: float | None = None):
    """Start a ``trigger(availableNow=True)`` query and wait until it has processed everything available."""
    q = stream_writer.trigger(availableNow=True).start()
    q.awaitTermination(timeout_s) if timeout_s else q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def stream_source(base_dir: str, table: str) -> str:
    """Path for streaming one export: its folder if it is one, else a glob matching the single file.

    (The file source of Structured Streaming reads folders or globs, not a
    bare file path.)
    """
    path = os.path.join(base_dir, f"{table}.parquet")
    if os.path.isdir(path):
        return path
    return os.path.join(base_dir, f"[{table[0]}]{table[1:]}.parquet")


def with_persisted(batch: DataFrame, fn):
    batch.persist()
    try:
        return fn(batch)
    finally:
        batch.unpersist()
