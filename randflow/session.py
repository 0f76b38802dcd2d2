"""Spark session settings and the shared work folder.

Jobs that must cut lineage or write intermediate tables use the cluster's
shared checkpoint folder (``spark.checkpoint.dir``). It is read from the
session; only a local session without it gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every randflow job relies on: UTC so that no value shifts through
# a time zone, ANSI arithmetic so that a decimal overflow fails loudly, and
# adaptive execution for runtime join choice, partition coalescing and skew.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


# Suggested settings for a large cluster (hundreds of executors, tens of TB of
# CDRs): input splits and shuffle partitions of a few hundred MB, more initial
# shuffle partitions than cores so adaptive execution can coalesce, skew
# splitting from a few hundred MB, and broadcasts only below 64 MB measured.
CLUSTER_CONF = {
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.parquet.compression.codec": "zstd",
}


def build_session(master: str | None = None, app_name: str = "randflow",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with :data:`SESSION_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SESSION_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)
    shared_dir(spark)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir``. A local session without the setting
    gets a fresh temporary folder; a cluster session without it is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="randflow-")
        spark.conf.set("spark.checkpoint.dir", path)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new, empty folder under the shared folder for one run of a job."""
    root = shared_dir(spark)
    return require_new_folder(spark, f"{root}/randflow/{label}-{uuid.uuid4().hex[:12]}")


def require_new_folder(spark: SparkSession, path: str) -> str:
    """Refuse a folder that already holds files; create it otherwise.

    Jobs replace their own outputs inside a run folder, so the folder must be
    new: nothing that another run or another writer made is ever replaced.
    """
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(target) and len(fs.listStatus(target)) > 0:
        raise FileExistsError(f"output folder is not new: {path}")
    fs.mkdirs(target)
    return path
