"""Session settings and the shared folder used for written tables.

Jobs that write (sinks, incremental loads, streams) place their tables under
the cluster's shared checkpoint folder, read from the session's
``spark.checkpoint.dir``. Nothing is written to a machine-local folder unless
the caller sets that folder up, as tests do.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution with skew handling, zone-free
# timestamps shown in UTC, and dynamic partition overwrite for idempotent merges.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", app_name: str = "isobar", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name).config("spark.ui.enabled", "false")
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime settings the jobs expect on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by the session."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def output_dir(spark: SparkSession, job: str, inputs: str) -> str:
    """A stable folder for one job's written tables over one input folder.

    The same job over the same inputs always gets the same folder, so reruns
    replace their own output and resumes find it.
    """
    digest = hashlib.sha1(inputs.encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/isobar-output/{job}/{digest}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make DataFrame.checkpoint() use the session's shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/isobar-checkpoints")
