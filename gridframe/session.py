"""Session settings the jobs rely on."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

# Settings every job assumes: UTC session time, adaptive execution with skew
# handling, and no web UI.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

# What one task reads at most from files or a shuffle. Stored series take a few bytes a row, but some fifty times as
# much in a task that sorts them by partition, so Spark's own limits (128 and 64 MB) let tasks outgrow an executor.
TASK_BYTES = 16 << 20
TASK_LIMITS = ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes")


def size_in_bytes(text: str) -> int:
    """The value of a size setting, such as ``16m``, ``64MB`` or ``134217728b``."""
    number, unit = re.fullmatch(r"(\d+)([a-z]?)[a-z]*", text.strip().lower()).groups()
    return int(number) << 10 * "bkmgtp".index(unit or "b")


def build_session(master: str | None = None, app_name: str = "gridframe",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session configured for the jobs in this package."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs need to an existing session: UTC session time and small enough tasks."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for limit in TASK_LIMITS:
        if size_in_bytes(spark.conf.get(limit)) > TASK_BYTES:
            spark.conf.set(limit, str(TASK_BYTES))
    return spark
