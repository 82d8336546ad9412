"""Session helpers: a local session for development and the shared work folder."""

from __future__ import annotations

import os
import uuid
import warnings

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app_name: str = "pulsekit") -> SparkSession:
    """Build (or reuse) a local session with the settings the library expects.

    On a cluster, build the session with the cluster's own settings instead;
    the library only needs ``spark.sql.session.timeZone`` to be irrelevant
    (all dates are derived from epoch seconds) and AQE left on.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage with ``DataFrame.checkpoint()`` there and
    jobs without an explicit output folder write their tables below it.  Set
    it to a shared file system when building the session on a cluster; without
    it a cluster session is refused.  A local session falls back to a folder
    below ``spark.sql.warehouse.dir``.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if not path:
            if not spark.sparkContext.master.split("[")[0] == "local":
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            warehouse = spark.conf.get("spark.sql.warehouse.dir")
            path = warehouse.rstrip("/") + "/_pulsekit_checkpoints"
            warnings.warn(f"spark.checkpoint.dir is not set; using {path}", stacklevel=2)
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir()
    return path


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return os.path.join(checkpoint_root(spark), "pulsekit", f"{name}-{uuid.uuid4().hex[:12]}")


def forget_checkpoint(df: DataFrame) -> None:
    """Delete the files of a DataFrame that ``checkpoint()`` returned and that nothing reads any more.

    Iterative jobs call it for each round once the next one is stored, so the
    checkpoint folder doesn't grow with the number of rounds.
    """
    file = df._jdf.queryExecution().logical().rdd().getCheckpointFile()
    if file.isDefined():
        context = df.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(file.get())
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
