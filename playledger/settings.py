"""Spark settings for tuning jobs to the data. All except ``SINGLE_LINE_SOURCES`` affect only the execution plan."""

from pyspark.sql import SparkSession

SINGLE_LINE_SOURCES = "spark.playledger.singleLineSources"
HOT_KEY_ROWS = "spark.playledger.hotKeyRows"
LOOKUP_BYTES = "spark.playledger.lookupBytes"
PARTITION_DAYS = "spark.playledger.partitionDays"
PARTITION_IDS = "spark.playledger.partitionIds"


def is_multi_line(spark: SparkSession, source_name: str) -> bool:
    """Return whether a source's CSV values may contain line breaks. True unless it is configured as single-line."""
    return (
        source_name
        not in spark.conf.get(SINGLE_LINE_SOURCES, "").replace(",", " ").split()
    )


def hot_key_rows(spark: SparkSession) -> int:
    """Return the minimum row count for splitting a skewed key. Below it, a single task is faster."""
    return _get_int_setting(spark, HOT_KEY_ROWS, 25_000)


def lookup_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold for lookup tables, in bytes on disk."""
    return _get_int_setting(spark, LOOKUP_BYTES, 8 << 20)


def partition_days(spark: SparkSession) -> int:
    """Return days per partition for new tables. The default shrinks with more cores, as merges rewrite whole partitions."""
    return _get_int_setting(
        spark, PARTITION_DAYS, max(1, 720 // spark.sparkContext.defaultParallelism)
    )


def partition_ids(spark: SparkSession) -> int:
    """Return the ID range size per partition for new tables. The default assumes larger clusters handle more IDs."""
    return _get_int_setting(
        spark, PARTITION_IDS, 4096 * spark.sparkContext.defaultParallelism
    )


def _get_int_setting(spark: SparkSession, key: str, default: int) -> int:
    return int(spark.conf.get(key, str(default)))
