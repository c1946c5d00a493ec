"""Spark session helpers.

Every calendar field in this library (date, hour, month, year of a period
end) is defined in UTC, so jobs pin the session time zone to UTC before
building plans.  Work folders for restartable jobs (streaming checkpoints,
materialised stages) live under the cluster's shared checkpoint folder,
read from the session, never under a machine-local temporary folder.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


def build_session(
    master: str | None = None,
    app_name: str = "sunledger",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect.

    Adaptive execution stays on so that joins against small tables (national
    actuals, per-backtest horizon lists) turn into broadcasts only when their
    measured size is under the threshold, and skewed shuffle partitions are
    split at run time.  ``shuffle_partitions`` is left to the cluster unless
    given.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; calendar fields are UTC by definition."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_work_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Without one, a folder below ``spark.sql.warehouse.dir``, which every
    executor and a restarted driver can reach as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (root or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work").rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return f"{shared_work_root(spark)}/sunledger/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` that several branches of a plan consume.

    Writes ``df`` once to the shared checkpoint folder (a reliable checkpoint:
    it survives the loss of the executors that computed it) and returns a
    DataFrame reading it back.
    """
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(shared_work_root(df.sparkSession))
    return df.checkpoint(eager=True)


def report(rows: DataFrame, subject: str) -> DataFrame:
    """Write what a job reports beside its result as a table of its own, and log where it lies."""
    path = new_work_dir(rows.sparkSession, subject.replace(" ", "-"))
    rows.write.parquet(path)
    log.warning("%s: %s", subject, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any file system that Spark reaches."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def complete_versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the folders ``version=<n>`` below ``root`` that were written to the end, in order."""
    jvm = spark.sparkContext._jvm
    marks = jvm.org.apache.hadoop.fs.Path(f"{root}/version=*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(int(mark.getPath().getParent().getName().removeprefix("version=")) for mark in found or [])
