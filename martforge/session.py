"""Session helpers: a tuned builder and the shared folder for durable intermediate data."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on. Adaptive execution re-plans joins and shuffle
# partition counts from runtime sizes and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "martforge",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def small_methods(spark: SparkSession) -> Iterator[None]:
    """Within this block, Spark generates no method that is too long for the JVM to compile.

    The JVM only interprets a method of more than 8,000 bytes, and one projection that converts many texts
    soon exceeds that. Spark then splits the code into several methods instead of fusing the stage into one.
    """
    previous = spark.conf.get("spark.sql.codegen.hugeMethodLimit")
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.codegen.hugeMethodLimit", previous)


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``; that setting wins. Only
    when it is unset (a local test session) is a folder under the SQL
    warehouse directory chosen and registered.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, uniquely named folder under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/martforge-{purpose}-{uuid.uuid4().hex[:12]}"
