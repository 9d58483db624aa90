"""Spark session settings for the catalogue jobs, and the shared work area."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings the jobs are written for: AQE re-plans joins and partition counts at
# run time and splits skewed join partitions; timestamps are UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "marquee",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Creates (or returns) a session with the recommended settings."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the cluster's shared checkpoint directory.

    The directory comes from the session (`spark.checkpoint.dir`, or one set
    with `setCheckpointDir`). Only a local-mode session without one gets a
    directory of its own under the machine's temporary folder; on a cluster
    an unset directory is an error, because machine-local folders do not
    survive a lost executor.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
        base = tempfile.mkdtemp(prefix="marquee-")
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir() or base
    if base.startswith("file:"):
        base = base[len("file:"):]
    path = os.path.join(base, f"{name}-{os.getpid()}-{next(_counter)}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def _count():
    i = 0
    while True:
        i += 1
        yield i


_counter = _count()
