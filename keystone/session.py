"""Session helpers: a configured SparkSession, UTC time zone and the shared work folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and coalesces or splits
# partitions at run time, and all day boundaries are UTC.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def get_session(master: str | None = None, app_name: str = "keystone",
                conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a SparkSession with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Day boundaries in every job are UTC calendar days."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``. Only when the session names none does this
    fall back to a folder under the SQL warehouse, and it then registers that folder as the
    checkpoint directory so ``DataFrame.checkpoint()`` works too.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context = spark.sparkContext
    except Exception:  # sessions without a JVM context (Spark Connect) expose only the conf
        context = None
    if not base and context is not None:
        current = context.getCheckpointDir()
        if current:
            base = current.rsplit("/", 1)[0]
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_keystone_shared"
        if context is not None:
            context.setCheckpointDir(base + "/checkpoints")
    elif context is not None and not context.getCheckpointDir():
        context.setCheckpointDir(base)
    return base.rstrip("/")


def work_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A stable location in the shared folder for one job's output over one input folder.

    Reruns over the same input reuse (and overwrite) the same location; different input
    folders never collide.
    """
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
    return "/".join([shared_dir(spark), "keystone", tag, *parts])


def reliable_checkpoint(df):
    """``df.checkpoint()`` into the shared folder (registered first if the session has none).

    Cuts the lineage with data on shared storage, so lost executors never force a
    recomputation from the start.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
