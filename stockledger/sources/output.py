"""Where jobs write, and how a result is published only when complete.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``;
when that is unset (a local session) they fall back to the session's warehouse
folder. Every run writes to a fresh sub-folder, so no job ever overwrites or
deletes a path it did not create in the same run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``checkpoint()`` at the shared root if the session has no checkpoint folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/_checkpoints")


def new_run_dir(spark: SparkSession, job: str, base: str | None = None) -> str:
    """A fresh folder for one run of ``job``; nothing exists there yet."""
    root = (base or shared_root(spark)).rstrip("/")
    return f"{root}/stockledger/{job}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet. Spark's commit protocol publishes the folder (and its
    ``_SUCCESS`` marker) only after every task has committed, so readers never see a
    partial table; a failed attempt leaves no committed output behind."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None, compression: str = "none") -> str:
    """Write a report as CSV with a header, published by the same commit protocol."""
    writer = df.write.mode("errorifexists").option("header", True).option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
    return path


def publish(spark: SparkSession, written: str, path: str) -> str:
    """Move a folder that this run wrote, and has checked since, to the name readers know."""
    source, target = (spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p) for p in (written, path))
    if not source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(source, target):
        raise OSError(f"could not publish {path}")
    return path
