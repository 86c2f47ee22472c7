"""Size checks and hot-key detection. These select an execution plan and never affect results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id, xxhash64

from playledger import settings
from playledger.functions.text import column
from playledger.sources.scratch import materialize

MAX_HOT_KEYS = 1024

_EXACT_TYPES = ("int", "bigint", "string", "date", "timestamp_ntz")
_MIN_SHARES = 200
_SAMPLE_BYTES_PER_SHARE = 4096
_MIN_ROW_BYTES = 8
# Spark reports a size near 2^63 for inputs whose size is unknown.
_UNKNOWN_SIZE = 1 << 62


def estimate_source_bytes(df: DataFrame) -> int:
    """Return the total size of the files and literal rows that a DataFrame is computed from.

    This bounds the size of filters, aggregates and one-to-one joins of those inputs. Spark's own
    estimate for a join is the product of its input sizes, which is too coarse even for two code tables.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the inputs of a table are within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_source_bytes(df) <= threshold


def is_small_lookup(df: DataFrame) -> bool:
    """Return whether the DataFrame's inputs are within the broadcast threshold for lookup tables."""
    return estimate_source_bytes(df) <= settings.lookup_bytes(df.sparkSession)


def shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def materialize_compact(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame, targeting one file per core or per megabyte of input, whichever is more.

    Iterative results shrink quickly, and the overhead of one small file per shuffle partition then dominates.
    """
    num_files = max(
        df.sparkSession.sparkContext.defaultParallelism, estimate_source_bytes(df) >> 20
    )
    return materialize(
        df.coalesce(num_files) if num_files < shuffle_partitions(df) else df
    )


def detect_hot_keys(
    df: DataFrame, keys: Sequence[str], other_df: DataFrame | None = None
) -> Column | None:
    """Return a predicate matching the keys that would overload a shuffle task, or None if there are none.

    Runs one job that reads only the key columns and counts a sample of them. Pass the DataFrame before
    any expensive filter. At most :data:`MAX_HOT_KEYS` hashes are collected. The scan is skipped if the
    source files are too small to contain a hot key.

    The predicate matches the same keys in ``other_df``, even if their data types differ.
    """
    if df.isStreaming:
        return None
    size_bytes = estimate_source_bytes(df)
    min_hot_rows = settings.hot_key_rows(df.sparkSession)
    if size_bytes < min_hot_rows * _MIN_ROW_BYTES:
        return None
    # A key is hot if it fills half of an average shuffle partition.
    num_shares = max(_MIN_SHARES, 2 * shuffle_partitions(df))
    sample_bytes = num_shares * _SAMPLE_BYTES_PER_SHARE
    fraction = (
        sample_bytes / size_bytes if sample_bytes < size_bytes < _UNKNOWN_SIZE else 1.0
    )
    combined_keys = df.select(*keys).union(
        (df if other_df is None else other_df).select(*keys)
    )
    key_hash = xxhash64(
        *(column(field.name).cast(field.dataType) for field in combined_keys.schema)
    )
    counts = (
        df.select(key_hash.alias("key")).sample(fraction, seed=1).rollup("key").count()
    )
    top_counts = dict(counts.orderBy(desc("count")).take(MAX_HOT_KEYS + 1))
    threshold = max(min_hot_rows * fraction, top_counts.pop(None, 0) / num_shares)
    hot_hashes = [
        key for key, row_count in top_counts.items() if row_count >= threshold
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def row_salt(df: DataFrame) -> Column:
    """Return a salt for distributing the rows of one key across partitions.

    Hashes the row with its input partition id, which also spreads out duplicate rows. Unlike a random
    salt, it is stable across task retries; floating-point columns, which may not be, are excluded.
    Drop unneeded columns first, because hashing them prevents column pruning.
    """
    exact_cols = (
        column(name) for name, data_type in df.dtypes if data_type in _EXACT_TYPES
    )
    return F.hash(spark_partition_id(), *exact_cols)


def combine_hot_keys(first: Column | None, second: Column | None) -> Column | None:
    """Combine two :func:`detect_hot_keys` predicates for the same key columns with a logical OR."""
    if first is None or second is None:
        return second if first is None else first
    return first | second
