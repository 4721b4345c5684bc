"""Spark session helpers.

``build_session`` is a convenience for command-line runs and tests. On a cluster the
caller usually owns the session; every job here only needs it to be in UTC for
printing, since all time parsing is zone independent.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (deduplication ids, buckets, statistics) in RocksDB rather than
    # on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app: str = "shoplens",
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Without ``master`` the one given to ``spark-submit`` is used, or else this machine.
    ``shuffle_partitions`` defaults to the cluster's own setting, and to 8 on one machine.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    context = spark.sparkContext
    if context.master.startswith("local") and not (
            "spark.sql.shuffle.partitions" in settings or context.getConf().contains("spark.sql.shuffle.partitions")):
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    context.setLogLevel("ERROR")
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``).

    On a cluster the setting must name a shared folder and is only read here. A
    local session (``local[...]`` master) without the setting gets a private temporary
    folder, since there every task runs on this machine.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: shoplens needs a shared folder "
                "for checkpoints and working tables")
        configured = tempfile.mkdtemp(prefix="shoplens-checkpoints-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def shared_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for working tables inside the session's checkpoint folder.

    The checkpoint folder (``spark.checkpoint.dir``) is the one place every executor
    can reach on a cluster, so jobs that keep working state write there (see
    ``ensure_checkpoint_dir`` for how the folder is found).
    """
    root = ensure_checkpoint_dir(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once, as Parquet in the session's checkpoint folder.

    A checkpoint of the same rows takes several times the space, as it keeps them uncompressed.
    """
    path = shared_folder(df.sparkSession, "saved")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
