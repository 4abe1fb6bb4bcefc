"""Spark session settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: exact ANSI arithmetic, adaptive execution with
# skew-join splitting, and a fixed session time zone so that dates derived from
# timestamps do not depend on the machine.
DEFAULT_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ordercraft",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job state.

    Read from ``spark.checkpoint.dir``. On a local master with no setting, a
    fresh folder is created and set, so single-machine runs work; a cluster
    run without the setting is refused rather than writing to a machine-local
    folder that other executors cannot see.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
            spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="ordercraft-")
        spark.conf.set("spark.checkpoint.dir", root)
    root = root.rstrip("/")
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not current.isDefined() or root not in current.get():
        spark.sparkContext.setCheckpointDir(root)
    return root


def job_dir(spark: SparkSession, name: str, fresh: bool = False) -> str:
    """A folder for one job's stored output under the work root.

    With ``fresh`` a new unique sub-folder is returned, for runs that must not
    see an earlier run's state.
    """
    base = f"{work_root(spark)}/ordercraft/{name}"
    if fresh:
        base = f"{base}/run-{uuid.uuid4().hex[:12]}"
    path = spark._jvm.org.apache.hadoop.fs.Path(base)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)
    return base
