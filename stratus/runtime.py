"""Where jobs keep their intermediate and output folders.

Jobs that write (sinks, checkpoints, staged tables) put their folders under
the shared folder named by ``spark.checkpoint.dir``. When a session has no
such setting, a local session gets one under its warehouse directory, so
``DataFrame.checkpoint`` works too; on a cluster that is an error.
Every run gets its own fresh sub-folder; nothing is ever deleted here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """Return the shared work folder, registering it as checkpoint dir if unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root:
        root = sc.getCheckpointDir()
    if not root and not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_stratus_work"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root.rstrip("/") + "/checkpoints")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder for one run of one job."""
    return f"{work_root(spark)}/runs/{label}-{uuid.uuid4().hex[:12]}"


# Aimed-for bytes per task when a job fixes its own partition count.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def partitions_for(df, target_bytes: int = TARGET_PARTITION_BYTES) -> int:
    """A partition count for an explicit repartition of ``df``.

    Adaptive execution does not resize an explicit ``repartitionByRange(n)``,
    so the count is chosen here: enough partitions for about ``target_bytes``
    each by Catalyst's size estimate of ``df``, and never fewer than the
    session's shuffle partition setting. A plan without statistics reports
    Spark's default size (unknown); then the setting is used as it is.
    """
    spark = df.sparkSession
    floor = int(spark.conf.get("spark.sql.shuffle.partitions"))
    setting = str(spark.conf.get("spark.sql.defaultSizeInBytes", str(2**63 - 1)))
    unknown = int(setting) if setting.isdigit() else 2**63 - 1
    estimate = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    # A projection scales the unknown size too: what no table reaches is unknown as well.
    if estimate >= unknown // 1000:
        return floor
    return max(floor, -(-estimate // target_bytes))
