"""Spark session defaults and the shared scratch folder.

Jobs that must cut lineage (dense keys, resumable publishing) write to the
folder the cluster names in ``spark.checkpoint.dir``.  The setting is read from
the session; nothing here invents a machine-local folder.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "kennel", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the warehouse's defaults.

    ``conf`` entries override the defaults; pass ``spark.checkpoint.dir`` here
    when the cluster does not already name one.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, registering it with the context.

    Raises if the cluster names none: a machine-local fallback would break as
    soon as an executor on another host needs the files.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder that every executor can reach"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder for tables this library writes."""
    base = spark.conf.get("kennel.scratch.dir", None) or checkpoint_dir(spark)
    return "/".join([base.rstrip("/"), *parts])
