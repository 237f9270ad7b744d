"""Session settings and shared working folders.

All time arithmetic in this package is defined in UTC. Jobs call ``prepare`` to pin
the session time zone, and ask ``work_dir`` for a folder on the shared file system
named by ``spark.checkpoint.dir`` when they need to write intermediate tables or
streaming checkpoints.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on: UTC session time, micros in Parquet."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    # a value that does not fit its type fails the job instead of vanishing
    spark.conf.set("spark.sql.ansi.enabled", "true")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for intermediate data: ``spark.checkpoint.dir``.

    When the session names none, a single-machine run (``local`` master) gets a
    private folder, registered as the checkpoint directory so later calls agree.
    On a cluster a machine-local folder would vanish with its executor, so the
    setting is required there.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder on the shared file system")
        root = tempfile.mkdtemp(prefix="sensorfuse-")
        spark.conf.set(CHECKPOINT_DIR_KEY, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, job: str) -> str:
    """An unused path for one run of ``job`` under the shared root; Spark's writers create it."""
    return f"{shared_root(spark).rstrip('/')}/sensorfuse/{job}/{uuid.uuid4().hex}"


def kept(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so that its users share one run of the work."""
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark can reach."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


def ship_package(spark: SparkSession) -> None:
    """Let Python workers import this package, also where it is not installed."""
    context = spark.sparkContext
    package = os.path.dirname(os.path.abspath(__file__))
    name = os.path.basename(package)
    if not any(file.endswith(f"/{name}.zip") for file in context.listFiles):
        # Spark deletes this folder when it stops
        base = os.path.join(SparkFiles.getRootDirectory(), "package", name)
        context.addPyFile(shutil.make_archive(base, "zip", os.path.dirname(package), name))
