"""Spark session helpers and the shared work folder for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Session settings every job assumes: UTC wall clock, adaptive execution with
#: skew-join splitting, and ANSI arithmetic so overflows fail instead of wrapping.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}

WORK_DIR_CONF = "ledgerline.work.dir"


def build_session(master: str | None = None, app_name: str = "ledgerline",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _checkpoint_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder.

    The cluster names a shared folder in ``spark.checkpoint.dir``; that setting
    always wins.  Only a local-mode session without one (a laptop or a test)
    gets a fresh temporary folder, because machine-local folders are not
    visible to other executors on a real cluster.
    """
    found = _checkpoint_dir(spark)
    if found:
        return found
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder (HDFS, S3, ...) "
            "that every executor can reach")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerline-ckpt-"))
    return spark.sparkContext.getCheckpointDir()


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's written tables.

    Uses ``ledgerline.work.dir`` when the session sets it, else a subfolder of
    the shared checkpoint folder.  Each call gets its own unique subfolder, so
    concurrent runs never share files.
    """
    root = spark.conf.get(WORK_DIR_CONF, None) or ensure_checkpoint_dir(spark).rstrip("/") + "/ledgerline"
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def ship_code_by_value() -> None:
    """Pickle this package's functions by value when Spark sends them to Python workers.

    Executors then need no installed copy of the package for the few steps
    that run Python code in tasks (model calls).
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__.split(".")[0]])


def reliable_checkpoint(df):
    """Write ``df`` to the shared checkpoint folder and return the checkpointed DataFrame.

    The rows are kept (memory, then disk) while the checkpoint is written, so
    the plan runs once instead of once for the action and again for the
    checkpoint files.  Lineage is cut: a lost executor is recovered from the
    checkpoint files, not by re-running the plan.
    """
    from pyspark import StorageLevel

    ensure_checkpoint_dir(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()
