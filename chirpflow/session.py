"""Session helpers: a sensible local session and the shared work folder.

Jobs that write files (topics, archives, checkpoints, quarantines) need a
folder every executor can reach.  On a cluster that is the folder named in
``spark.checkpoint.dir``; it is read from the session and never replaced.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "chirpflow",
                  shuffle_partitions: int = 8, driver_memory: str = "8g",
                  extra: dict | None = None) -> SparkSession:
    """A session configured the way the jobs expect: UTC, AQE on, no UI."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        # Iterative jobs write a checkpoint each round: drop those no longer referenced.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """All day, hour and text renderings of times are defined in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for job outputs and checkpoints.

    Taken from ``spark.checkpoint.dir`` (or the SparkContext's checkpoint
    folder).  In local mode, where every task runs on this machine, a fresh
    temporary folder is set when neither is given.  On a cluster it raises
    instead: a machine-local folder would break as soon as a second executor
    joined.
    """
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if not value:
        try:
            value = spark.sparkContext.getCheckpointDir()
        except Exception:
            value = None
    if not value and _is_local(spark):
        import tempfile
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="chirpflow-local-"))
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder all executors share")
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, setting ``fallback`` only when none is set."""
    value = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not value:
        # The conf is fixed once the context starts; the context's folder is not.
        spark.sparkContext.setCheckpointDir(fallback)
        value = spark.sparkContext.getCheckpointDir()
    return shared_dir(spark) if value else fallback.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/chirpflow-runs/{job}-{uuid.uuid4().hex[:12]}"


def ensure_context_checkpoint(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the shared folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_dir(spark)}/chirpflow-checkpoints")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly remote) file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` as the files below it report theirs: with its scheme, without escapes."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(p).toString()
