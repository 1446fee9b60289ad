"""Spark session settings the jobs rely on, and the shared work folder.

The jobs are plain DataFrame plans; these settings make them behave the same
on a laptop and on a large cluster:

* adaptive execution re-plans joins and shuffle sizes from runtime statistics,
  splits skewed join partitions and coalesces small ones;
* timestamps are rendered in UTC, the time zone every date rule is stated in;
* JSON with a repeated key keeps the last value, as Python's ``json`` does.
"""

from __future__ import annotations

import tempfile

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

#: Session settings every job expects. Values are strings, as Spark stores them.
JOB_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(master: str | None = None, app_name: str = "ledgerflow",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the job settings applied.

    On a cluster leave ``master`` unset so that spark-submit decides, and size
    ``shuffle_partitions`` so that one shuffle partition stays around
    100-200 MB at the target data size.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_settings(spark)
    return spark


def apply_job_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the jobs need to an existing session."""
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The folder shared by all executors where jobs keep tables and stream progress.

    It is the session's ``spark.checkpoint.dir`` (a static setting, fixed when
    the session starts). On a cluster it must name storage shared by all
    executors; in local mode, when it is unset, a fresh temporary folder is
    registered as the checkpoint folder instead.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    registered = spark.sparkContext.getCheckpointDir()
    if configured:
        if not registered:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not registered:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at storage shared by all executors")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerflow-"))
        registered = spark.sparkContext.getCheckpointDir()
    return registered.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run's outputs.

    Nothing is created here; Spark's writers create the folder on any file system.
    """
    import uuid

    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return it read back from there.

    This cuts the lineage, so later steps and retried tasks read the stored
    rows instead of recomputing the plan. The rows are persisted while they are
    written, because a reliable checkpoint otherwise computes the plan twice
    (once to run the job, once to write the files).
    """
    shared_dir(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint()
    finally:
        kept.unpersist()
