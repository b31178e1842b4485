"""Spark session settings and shared-storage helpers.

Every job in this package is written against the DataFrame API and relies on
Catalyst and adaptive query execution for physical choices.  The settings here
are the ones the jobs assume: UTC session time, AQE with skew handling and
partition coalescing, Arrow for the few pandas-backed operators.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

#: Most bytes of a file, and about most of shuffled rows, that one task reads.  Both count packed bytes: the shop's
#: tables are mostly ids, which take ten to fifty times the room once they are sorted or counted.
TASK_SIZES = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}

#: Stored bytes of the tables for each partition that a shuffle begins with; Spark joins small partitions afterwards.
PARTITION_BYTES = 4 * 2**20


def size_tasks(spark: SparkSession, table_bytes: int = 0) -> None:
    """Let the session cut its work into tasks that hold little at a time, however large the tables are.

    A fixed number of shuffle partitions would grow with the tables, so larger ones begin with more.
    """
    for key, value in TASK_SIZES.items():
        spark.conf.set(key, value)
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), table_bytes // PARTITION_BYTES)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(partitions))


def build_session(
    master: str | None = None,
    app_name: str = "kirana",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    On a cluster, leave ``master`` unset and size ``shuffle_partitions`` so a
    shuffle partition holds roughly 128-256 MB of the largest fact table.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    size_tasks(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the cluster.

    The folder comes from ``SparkContext.setCheckpointDir`` or the
    ``spark.checkpoint.dir`` setting.  Only when neither is set does it fall
    back to a folder under the SQL warehouse, which on a cluster is shared
    storage as well.  Jobs that cut lineage or keep streaming progress need
    it; it must be storage every executor can reach.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir") or spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = f"{warehouse.rstrip('/')}/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder.

    Used between rounds of iterative jobs so that plans stay short and a lost
    executor never forces recomputation from the raw inputs.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
