"""Helpers to build a SparkSession for command-line jobs and to copy a session with config overrides."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": False,
    # Capturing the Python call site of every expression slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": False,
    # A single build generates more classes than Spark's default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": 2000,
}


def build_session(
    app_name: str = "playledger",
    master: str | None = None,
    overrides: dict | None = None,
) -> SparkSession:
    """Get or create a SparkSession tuned for fast query planning. Jobs return the same results in any session.

    Resource sizing and ``spark.checkpoint.dir`` are left to ``spark-submit`` and the cluster defaults.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map=_DEFAULTS | (overrides or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def copy_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Copy a session with config overrides, so that a job never modifies its caller's session."""
    session = spark.newSession()
    for key, value in (
        spark.conf.getAll | dict(overrides)
    ).items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session
