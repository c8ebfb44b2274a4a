"""Session settings and shared-storage locations for dockwright jobs.

Every job in the library reads its inputs and writes its outputs through the
``SparkSession`` it is given; nothing is kept on the Spark driver.  Two things
the jobs rely on are provided here:

* ``builder``: the settings a deployment should start from (UTC session
  zone, adaptive execution with skew-join splitting, microsecond Parquet
  timestamps).  The operators themselves do not depend on the session zone:
  day arithmetic on instants is done in UTC explicitly.
* ``work_dir``: a fresh folder under the cluster's shared checkpoint folder
  (``spark.checkpoint.dir``), used for lineage cuts and for the tables a
  sample job writes when the caller gives no target.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (one entry per trip id for first arrivals) lives off-heap in RocksDB.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def builder(master: str | None = None, app_name: str = "dockwright", **extra: str):
    """A ``SparkSession.Builder`` with the settings the jobs are tuned for."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for key, value in {**RECOMMENDED_CONF, **extra}.items():
        b = b.config(key, value)
    return b


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or a directory already set on the
    SparkContext).  When nothing is configured and Spark runs in local mode,
    a new scratch folder is created and registered, so single-machine runs
    work out of the box; on a cluster a missing setting is an error, because
    a machine-local folder would not be visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="dockwright-ckpt-"))
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` with a reliable checkpoint in the shared folder.

    Used where a plan would otherwise be computed twice or where a long
    lineage would have to be replayed after a lost executor.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame, name: str) -> DataFrame:
    """Materialise ``df`` as a table in the shared folder and read it back.

    A checkpoint keeps every partition, however small, and hides its size from the
    planner.  A table's small files are read together, and small tables are joined
    without a shuffle, so steps that store often run far fewer tasks.
    """
    folder = work_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
