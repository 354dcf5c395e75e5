"""Publishing result tables so a reader never sees a partial one.

A table is written to a fresh staging folder beside its final location and renamed into
place only after Spark commits the write. The rename is atomic on HDFS and on local disks;
on object stores that emulate rename with copies, point ``spark.checkpoint.dir`` and the
output folders at a filesystem with atomic rename. Nothing is ever deleted: a replaced
table is moved aside, and staging folders of runs that stopped midway are left for the
owner to inspect.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_published(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a published table.

    Tables reach their final name only by a rename of a committed staging folder, so the
    name existing is the proof; this does not depend on the committer's ``_SUCCESS``
    marker, which clusters may switch off.
    """
    return path_exists(spark, path.rstrip("/"))


def _split(path: str) -> tuple[str, str]:
    parent, _, name = path.rstrip("/").rpartition("/")
    return parent, name


def publish(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    replace: bool = False,
    partition_by: list[str] | None = None,
    options: dict[str, str] | None = None,
) -> bool:
    """Write ``df`` as the table at ``path``; return True if this call wrote it.

    Without ``replace`` a table that is already published is kept as it is, which makes a
    rerun after a stop finish only the missing tables. With ``replace`` an existing table
    is moved to ``<parent>/_replaced/<name>-<id>`` before the new one is renamed in.
    """
    if not replace and is_published(spark, path):
        return False
    parent, name = _split(path)
    token = uuid.uuid4().hex
    staging = f"{parent}/_staging/{name}-{token}"
    writer = df.write.format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(staging)
    fs, final = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    fs.mkdirs(jvm.org.apache.hadoop.fs.Path(parent))
    if fs.exists(final):
        if not replace:
            return False
        aside = jvm.org.apache.hadoop.fs.Path(f"{parent}/_replaced/{name}-{token}")
        fs.mkdirs(aside.getParent())
        if not fs.rename(final, aside):
            raise RuntimeError(f"could not move {path} aside")
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(staging), final):
        raise RuntimeError(f"could not publish {path}")
    return True


class JobRun:
    """Progress of a job that publishes several tables under ``out``.

    A table published in this run is skipped when a stopped run is started again. Once a run
    is finished, the next one replaces every table, so it always reflects the current input.
    """

    def __init__(self, spark: SparkSession, out: str):
        self.spark, self.out = spark, out.rstrip("/")
        self.progress = f"{self.out}/_running"

    def has(self, name: str) -> bool:
        return path_exists(self.spark, f"{self.progress}/{name}")

    def publish(self, df: DataFrame, name: str) -> None:
        if not self.has(name):
            publish(self.spark, df, f"{self.out}/{name}", replace=True)
            fs, marker = _fs(self.spark, f"{self.progress}/{name}")
            fs.mkdirs(marker)

    def finish(self) -> None:
        """Move the progress marks aside, so that the next run starts anew."""
        fs, marks = _fs(self.spark, self.progress)
        aside = _fs(self.spark, f"{self.out}/_replaced/_running-{uuid.uuid4().hex}")[1]
        fs.mkdirs(aside.getParent())
        if fs.exists(marks) and not fs.rename(marks, aside):
            raise RuntimeError(f"could not move {self.progress} aside")
