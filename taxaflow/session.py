"""Session helpers: a tuned local session for tests and tools, and the shared
folder that iterative jobs use to cut lineage and to stage written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in this library relies on: adaptive execution re-plans joins
# and aggregates from runtime sizes, splits skewed join partitions and coalesces
# small shuffle partitions; UTC keeps dates stable across machines.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Checkpoints of iterative jobs are removed once their DataFrames are gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "taxaflow", extra: dict | None = None) -> SparkSession:
    """A local-mode session configured like the cluster jobs expect."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    It is read from the session. Only a local-mode session without the setting
    gets a private temporary folder; a cluster session must name a shared one,
    because a machine-local folder would vanish with its executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder (HDFS, S3, ...) "
                "for iterative jobs and staged tables")
        configured = tempfile.mkdtemp(prefix="taxaflow-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, never-before-used folder under the shared folder."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/taxaflow-{label}-{uuid.uuid4().hex}"
