"""Session settings that every job relies on, and the shared working folder.

All time arithmetic in this package is written against a UTC session clock:
local wall-clock times are produced explicitly with ``from_utc_timestamp`` and
the zone of each row, never through the session time zone.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job needs to be correct (time zone) or to scale (adaptive
# execution: runtime broadcast of small join sides, splitting of skewed
# partitions, coalescing of small shuffle partitions).
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to an existing session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "bytemeter", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with this package's settings.

    On a cluster the master and resources come from spark-submit; ``master``
    is only for local runs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return configure(builder.getOrCreate())


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Uses the folder the cluster names in ``spark.checkpoint.dir``. Only a
    local session without one (local runs and tests) gets a fresh temporary
    folder; on a cluster a machine-local folder would not be shared, so the
    setting is required there.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="bytemeter-")
        spark.conf.set("spark.checkpoint.dir", configured)
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def checkpointed(df):
    """``df`` computed once and stored in the session's checkpoint folder.

    Used where several branches of one job read the same expensive
    intermediate result: the lineage is cut, later branches read the stored
    rows, and a lost executor does not send the job back to the sources.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return df.checkpoint(eager=True)


def new_work_path(spark: SparkSession, purpose: str) -> str:
    """A path under the shared folder that no earlier run has used."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def join_path(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *parts]) if "://" in base else os.path.join(base, *parts)
