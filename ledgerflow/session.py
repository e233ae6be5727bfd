"""Session settings the jobs rely on, and where jobs keep their files."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job needs: UTC days and instants, and JSON objects whose
# repeated fields resolve to their last occurrence.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


PACKAGE_ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings in JOB_CONF to a session and return it.

    In local runs, Python workers are also pointed at this package, so the
    Pandas-backed steps import it whatever the working directory; on a
    cluster, ship the package with ``--py-files``.
    """
    for name, value in JOB_CONF.items():
        spark.conf.set(name, value)
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        paths = [p for p in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if p]
        if PACKAGE_ROOT not in paths:
            sc.environment["PYTHONPATH"] = os.pathsep.join([*paths, PACKAGE_ROOT])
    return spark


def build_session(master: str = "local[*]", app: str = "ledgerflow",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session for local runs and tests: AQE on, UI off, UTC."""
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true"))
    for name, value in {**JOB_CONF, **(extra or {})}.items():
        builder = builder.config(name, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return prepare(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job tables.

    Read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory). Jobs never fall back to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for "
                           "their tables and stream checkpoints")
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/ledgerflow/{job}/{uuid.uuid4().hex}"
