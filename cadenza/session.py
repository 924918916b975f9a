"""Session settings and the shared work folder.

Jobs that write intermediate or output datasets put them in a fresh folder under the
cluster's shared checkpoint directory (``spark.checkpoint.dir``), which every executor can
reach. Only a local session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, casts that fail on bad values (loads depend on
# it to reject a batch), runtime re-planning with skew splitting.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


# Spark lists many input files with a job of up to this many tasks; left at this default, a
# tree of small files (one per song) becomes one task per file.
LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LISTING_DEFAULT = "10000"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs need; safe to call repeatedly.

    File listing is sized to the cluster (four tasks per core, at least 64, at most Spark's
    default) unless the session already chose a value.
    """
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    if spark.conf.get(LISTING_PARALLELISM, LISTING_DEFAULT) == LISTING_DEFAULT:
        cores = spark.sparkContext.defaultParallelism
        spark.conf.set(LISTING_PARALLELISM, str(min(int(LISTING_DEFAULT), max(64, 4 * cores))))
    return spark


# Spark counts each file as this many bytes when it packs files into tasks; its default of 4 MB makes
# one task for 32 files, which a tree of a million small files turns into 30,000 tasks.
OPEN_COST = "spark.sql.files.openCostInBytes"
OPEN_COST_DEFAULT = str(4 << 20)


def pack_small_files(spark: SparkSession) -> None:
    """Let a task read up to 2,000 small files, unless the session already chose a packing."""
    if spark.conf.get(OPEN_COST, OPEN_COST_DEFAULT).removesuffix("b") == OPEN_COST_DEFAULT:
        spark.conf.set(OPEN_COST, str(64 << 10))


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent, a local session gets a fresh temporary folder, which is then
    also used as its checkpoint directory. A cluster session without the setting is refused,
    because a machine-local folder is not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cadenza-"))
        root = spark.sparkContext.getCheckpointDir()
    return root


def work_folder(spark: SparkSession, label: str) -> str:
    """A new, empty folder for one run of one job, under the shared root."""
    root = shared_root(spark)
    path = root.rstrip("/") + f"/cadenza/{label}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def local_path(spark: SparkSession, path: str) -> str | None:
    """``path`` on the local file system, or None if it lies on another one."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = found.getFileSystem(spark._jsc.hadoopConfiguration())
    return system.makeQualified(found).toUri().getPath() if system.getUri().getScheme() == "file" else None


def unique_name(prefix: str) -> str:
    """A catalog-safe unique identifier, for namespaces and temporary views."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"
