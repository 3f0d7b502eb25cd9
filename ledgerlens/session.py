"""Session defaults and the shared folder the library writes to.

Jobs that store tables or keep streaming progress write below one root folder:
the ``ledgerlens.store.dir`` setting when given, else a ``ledgerlens`` folder
inside the cluster's ``spark.checkpoint.dir`` (a shared file system on a cluster).
Only a local session without either setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

STORE_DIR_KEY = "ledgerlens.store.dir"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Jobs materialise intermediates with checkpoint(); let Spark remove those files
    # once the checkpointed data is no longer referenced in this application.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "ledgerlens",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Get or create a session with the settings the jobs rely on (UTC, ANSI, AQE)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder; set one only for a local session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlens-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set: point it at a shared folder (HDFS, S3, ...) "
        "so stored tables and streaming progress survive executor loss"
    )


def store_dir(spark: SparkSession) -> str:
    """Root folder of the table store (see module docstring)."""
    configured = spark.conf.get(STORE_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    # The folder as configured: the session's own checkpoint folder is new in every application.
    shared = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return shared.rstrip("/") + "/ledgerlens"
