"""Session helpers and the shared storage root for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Tasks per core that list the folders of a table.
LISTING_TASKS = 2


def local_session(cores: int | None = None, shuffle_partitions: int | None = None,
                  app: str = "dropline") -> SparkSession:
    """A local session configured as the library expects (UTC, AQE on, no UI).

    On a cluster, build the session with the cluster's own settings instead;
    the library only reads ``spark.checkpoint.dir`` and the session time zone.
    """
    cores = cores or int(os.environ.get("DROPLINE_CORES", "8"))
    parts = shuffle_partitions or cores
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", os.environ.get("DROPLINE_DRIVER_MEMORY", "8g"))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    shared_root(spark)
    return spark


def shared_root(spark: SparkSession) -> str:
    """Folder shared by all executors, taken from ``spark.checkpoint.dir``.

    Written tables and reliable checkpoints live below it.  When the setting is
    absent in a local session, a private temporary folder is registered as the
    checkpoint directory; on a cluster that is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="dropline-")
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared root for one run."""
    return f"{shared_root(spark)}/dropline/{purpose}-{uuid.uuid4().hex[:12]}"


def limit_listing_tasks(spark: SparkSession) -> None:
    """Lets a few tasks per core list a table's folders, for the rest of the session.

    By default Spark starts a task for each of up to 10,000 folders, which takes far longer than listing one.
    A lower setting of the session stays.
    """
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    tasks = LISTING_TASKS * spark.sparkContext.defaultParallelism
    if int(spark.conf.get(key)) > tasks:
        spark.conf.set(key, str(tasks))
