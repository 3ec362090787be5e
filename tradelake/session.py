"""Session construction and the shared working folder of a job."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Session settings every job here assumes: UTC wall clock for instants, the
# adaptive planner on (coalesces small shuffle partitions, splits skewed
# ones), and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(app_name: str = "tradelake", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with the settings above; ``conf`` entries win."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def _shared_base(spark: SparkSession) -> str:
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return (configured or f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints").rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job output.

    Read from the running context or ``spark.checkpoint.dir``; without
    either, a folder in the warehouse, which all of a cluster shares too.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get().rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    sc.setCheckpointDir(_shared_base(spark))
    return _shared_base(spark)


def job_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/tradelake/{job}/{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, job: str, source: str) -> str:
    """The folder that ``job`` keeps its output for the input ``source`` in:
    the same on every run, so that a rerun replaces the earlier output."""
    return f"{_shared_base(spark)}/tradelake/{job}/{hashlib.sha256(source.encode()).hexdigest()[:16]}"
