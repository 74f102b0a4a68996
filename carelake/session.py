"""Session helpers: the shared work folder and recommended settings."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a warehouse job wants: adaptive execution re-plans joins and coalesces
# partitions at run time, and skewed join partitions are split.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming state (re-sent row hashes, running totals) kept on disk, not on the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or stage intermediate tables write under it, so that every
    executor sees the files and a lost executor loses nothing. When the setting is
    absent, a folder under the session's warehouse location (``spark.sql.warehouse.dir``,
    where the catalog keeps its tables) is named instead.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/carelake/{label}-{uuid.uuid4().hex[:12]}"


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Full paths of the files and folders in a folder, without hidden ones; none if it is absent."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [status.getPath() for status in system.listStatus(folder)] if system.exists(folder) else []
    return sorted(p.toString() for p in found if p.getName()[0] not in "._")


def file_sizes(spark: SparkSession, path: str) -> list[int]:
    """Sizes in bytes of the data files in a folder."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = system.listStatus(folder) if system.exists(folder) else []
    return [status.getLen() for status in found if status.getPath().getName()[0] not in "._"]


def move_file(spark: SparkSession, source: str, folder: str) -> None:
    """Move a file into a folder under its own name, unless the folder already has it."""
    jvm = spark.sparkContext._jvm.org.apache.hadoop.fs
    path, target = jvm.Path(source), jvm.Path(folder)
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    system.mkdirs(target)
    moved = jvm.Path(target, path.getName())
    if not system.exists(moved) and not system.rename(path, moved):
        raise OSError(f"cannot move {source} to {folder}")


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job made in this run, with all its files."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def new_name(label: str) -> str:
    return f"{label}_{uuid.uuid4().hex[:12]}"
