"""Spark session defaults and the shared working folder.

All jobs run on the session they are given.  ``build_session`` is a convenience for
scripts and tests; on a cluster the session normally comes from ``spark-submit``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC so that date arithmetic on shop-local timestamps is
# not shifted, adaptive execution for runtime broadcast/skew/coalesce decisions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "shoprisk",
                  extra_conf: dict | None = None, driver_memory: str = "4g") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", driver_memory)
               # Remove checkpoint files of this application once nothing refers to them.
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_job_conf(spark)
    return spark


def ensure_job_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the jobs depend on to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job state.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When
    neither is set a local session uses its warehouse folder; on a cluster that would be a
    folder of one machine unless the warehouse is shared storage, so a local path is refused.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:  # a remote (Spark Connect) session has no local context
        sc = None
    if sc is not None:
        path = path or sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir") + "/_shoprisk_checkpoints"
        if sc is not None and not sc.master.startswith("local") and path.startswith(("/", "file:")):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    if sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def session_key(spark: SparkSession) -> str:
    """An id of the running application (for caches keyed by session)."""
    try:
        return spark.sparkContext.applicationId
    except Exception:
        return spark.conf.get("spark.app.id", None) or str(id(spark))


def default_parallelism(spark: SparkSession) -> int:
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
